-- Going through text pads the shortest decimal form; printf would show the binary value's own digits.
CASE WHEN isnan(avg_rating) THEN 'NaN'
     WHEN isinf(avg_rating) THEN replace(CAST(avg_rating AS VARCHAR), 'inf', 'Infinity')
     ELSE CAST(TRY_CAST(CAST(avg_rating AS VARCHAR) AS DECIMAL(38, 16)) AS VARCHAR) END
