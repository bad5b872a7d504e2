WITH saved AS (
    SELECT title AS name, count(*) AS entries, max(avg_rating) AS best FROM {{saved_ratings}} GROUP BY name
), listed AS (
    SELECT {{printed_title}} AS name, count(*) AS entries, max(avg_rating) AS best FROM {{top_rated}} GROUP BY name
)
SELECT name AS title,
       CASE WHEN saved.entries IS NULL THEN 'entered' WHEN listed.entries IS NULL THEN 'left' ELSE 'stayed' END
           AS status,
       coalesce(saved.entries, 0) AS old_entries, coalesce(listed.entries, 0) AS new_entries,
       saved.best AS old_avg, listed.best AS new_avg
FROM saved FULL JOIN listed USING (name)
WHERE name <> ''
