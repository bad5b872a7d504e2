"""Exact set-similarity join: find pairs of sets that share many members, such as movies that share users.

Nearly all pairs of sets that share a member do so by chance. ``reeltally.operators.meetings`` counts co-occurrences
over *regular* members, those in a bounded number of sets, so its cost is linear in the number of memberships.

One account that reviewed every movie would make that quadratic, so such *hot* members are excluded there. A set with
only a few hot members must also share regular ones, so its hot members are looked up only for pairs near the
threshold. Pairs of two *dense* sets, which have more hot members, are found by prefix filtering (Wang, Li and Feng,
"Can We Beat the Prefix Filtering?", 2012), which is also the fallback for all pairs if the rows cannot be packed:

1. A member's *degree* is the number of sets it is in. A set's *suffix* holds its highest-degree members and is
   smaller than the required overlap. The rest is its *prefix*, so two matching sets must share a prefix member.
2. Only prefix members generate pairs, through a self-join in tiles of bounded size.
3. A pair that could still reach its threshold is a *candidate*. Suffix members are looked up only for
   candidates, so they are fully counted without ever generating a pair.
4. The most frequent (``busy``) members are stored in a bitmap per set, and their overlap is counted in the join
   itself. They generate a pair only if that overlap alone meets the threshold, so chance matches are never shuffled.

Input rows are distinct ``(item, member)``, where ``item`` identifies the set. Both are fixed-width ids.
The tuning constants below affect only performance, not results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.meetings import can_pack, find_frequent_cooccurrences
from reeltally.operators.ordering import with_row_numbers
from reeltally.operators.skew import (
    HotKeys,
    filter_by_keys,
    salted_join,
    estimate_partitions,
)
from reeltally.sources.scratch import stage, stage_compact

# A member's sets are hashed into tiles of about this size. Each join key covers two tiles.
TILE_SIZE = 1024
COOCCURRENCES_PER_TASK = 250_000
# A member is hot if its sets fill more than this many tiles.
ORDINARY_TILES = 4
# Maximum number of members in the bitmap, and the degree a member must exceed to be included.
BUSIEST_MEMBERS, BUSY_DEGREE = 512, 256
# Members of equal degree are hashed into this many grades, so that a suffix can include just some of them.
GRADES_PER_DEGREE = 8

_PAIR_KEYS = ["item", "other_item"]
_MAX_GRADE = 2**62


@dataclass(frozen=True)
class Threshold:
    """Minimum overlap between two sets: ``min_shared`` members and ``min_percent`` percent of the larger set.

    ``by_sizes`` can raise the threshold based on both set sizes. It must be non-decreasing in each size.
    """

    min_shared: int
    min_percent: int = 0
    by_sizes: Callable[[Column, Column], Column] | None = None

    @classmethod
    def jaccard(
        cls, min_shared: int, percent: int, max_union: int | None = None
    ) -> Threshold:
        """Require a Jaccard similarity of ``percent`` percent, capping the union size at ``max_union`` if given."""

        def compute_min_overlap(size: Column, other_size: Column) -> Column:
            min_overlap = F.ceil((size + other_size) * percent / (100 + percent))
            return (
                F.least(min_overlap, F.ceil(F.lit(max_union * percent / 100)))
                if max_union
                else min_overlap
            )

        return cls(min_shared, percent, compute_min_overlap)

    def of_set(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs with any other set."""
        return F.greatest(F.lit(self.min_shared), F.ceil(size * self.min_percent / 100))

    def of_pair(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for two sets of the given sizes."""
        min_overlap = self.of_set(F.greatest(size, other_size))
        return (
            F.greatest(min_overlap, self.by_sizes(size, other_size))
            if self.by_sizes
            else min_overlap
        )


def overlapping_sets(memberships: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one ``(item, other_item, size, other_size, shared)`` row per pair of sets that meets ``threshold``.

    The order of the two sets within a pair is unspecified.
    """
    memberships = stage_compact(memberships.drop("value"))
    if not can_pack(memberships):
        return _prefix_filter_sets(memberships, threshold)
    indexed, sets = _index_sets_by_size(memberships, threshold.min_shared)
    matches, hot_matches, dense_memberships = _find_similar_pairs(
        indexed, sets.drop("id"), threshold
    )
    if hot_matches is not None:
        matches = matches.union(hot_matches.select(*_PAIR_KEYS, F.lit(1)))
    if dense_memberships is not None:
        matches = matches.union(
            _prefix_filter_sets(dense_memberships, threshold).select(
                *_PAIR_KEYS, "shared"
            )
        )
    pair_counts = stage(
        matches.groupBy(*_PAIR_KEYS).agg(F.sum("found").alias("shared"))
    )
    return (
        salted_join(pair_counts, _add_other_prefix(sets, *sets.columns), ["other_item"])
        .join(sets, "item")
        .filter(
            F.col("shared") >= threshold.of_pair(F.col("size"), F.col("other_size"))
        )
        .select(
            F.col("id").alias("item"),
            F.col("other_id").alias("other_item"),
            "size",
            "other_size",
            "shared",
        )
    )


def _index_sets_by_size(
    memberships: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the reindexed memberships and ``(item, id, size)`` rows of sets with at least ``min_size`` members.

    ``item`` becomes the set's row number by ascending size, and ``id`` holds its original id. The sets that co-occur
    most often thus have nearby indices at the end of every run, however far apart their original ids are.
    """
    sizes = _compute_set_sizes(memberships)
    ranked = with_row_numbers(
        sizes.filter(F.col("size") >= min_size).orderBy("size", "item")
    )
    hot_sets = HotKeys(sizes, ["item"], "size")
    salted = hot_sets.deal(memberships).repartition(
        estimate_partitions(memberships), *hot_sets.part_keys
    )
    index = F.col("place").alias("item")
    indexed = salted.join(
        hot_sets.copy(ranked.drop("size")).hint("shuffle_hash"), hot_sets.part_keys
    ).select(index, "member")
    sets = ranked.select(index, F.col("item").alias("id"), "size")
    return stage_compact(indexed.sortWithinPartitions("member", "item")), stage(sets)


def _prefix_filter_sets(memberships: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute ``overlapping_sets`` using prefix filtering."""
    entries = _build_index_entries(memberships, threshold)
    candidates = _filter_candidate_pairs(
        _generate_candidate_rows(entries, threshold), "size", "other_size"
    )
    pair_columns = [*_PAIR_KEYS, "size", "other_size"]
    suffix_entries = entries.filter(_is_in_suffix() & ~F.col("busy"))
    suffix_matches = _match_suffix_members(
        candidates, suffix_entries, entries, threshold
    ).select(*pair_columns, F.lit(1))
    return (
        candidates.select(*pair_columns, "found")
        .union(suffix_matches)
        .groupBy(*pair_columns)
        .agg(F.sum("found").alias("shared"))
        .filter(
            F.col("shared") >= threshold.of_pair(F.col("size"), F.col("other_size"))
        )
    )


def count_candidate_rows(memberships: DataFrame, threshold: Threshold) -> int:
    """Count the rows that prefix filtering would group by pair, which determines its cost."""
    return _generate_candidate_rows(
        _build_index_entries(stage(memberships), threshold), threshold
    ).count()


def shared_members(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(item, other_item, member, value, other_value)`` for every shared member of every candidate pair.

    Every pair that shares at least ``min_shared`` members is included, in one orientation. Some pairs that share
    fewer are too, so callers must check the count when they aggregate. ``memberships`` has two optional columns:

    - ``value`` is passed through for both sets.
    - ``settled`` flags, per member, the sets that do not need to be compared with each other.
      The member generates no candidates between them, so their pairs may be missing or incomplete.
    """
    memberships = stage(memberships)
    threshold = Threshold(min_shared)
    if "value" not in memberships.columns or not can_pack(memberships):
        return _prefix_filter_members(memberships, threshold)
    matches, hot_matches, dense_memberships = _find_similar_pairs(
        memberships, _compute_set_sizes(memberships), threshold
    )
    if hot_matches is not None:
        matches = matches.unionByName(hot_matches)
    return (
        matches
        if dense_memberships is None
        else matches.unionByName(_prefix_filter_members(dense_memberships, threshold))
    )


def _prefix_filter_members(memberships: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute ``shared_members`` using prefix filtering."""
    entries = _build_index_entries(memberships, threshold)
    candidate_rows = _generate_candidate_rows(entries, threshold)
    candidates = _filter_candidate_pairs(candidate_rows)
    columns = [*_PAIR_KEYS, "member", "value", "other_value"]
    prefix_matches = candidate_rows.filter(~F.col("busy")).join(
        candidates, _PAIR_KEYS, "left_semi"
    )
    lookup_matches = _match_suffix_members(
        candidates, entries.filter(_is_in_suffix() | F.col("busy")), entries, threshold
    )
    return prefix_matches.select(*columns).union(lookup_matches.select(*columns))


def _compute_set_sizes(memberships: DataFrame) -> DataFrame:
    return stage(memberships.groupBy("item").agg(F.count("*").alias("size")))


def _find_similar_pairs(
    memberships: DataFrame, sizes: DataFrame, threshold: Threshold
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Return candidate matches on regular members, those on hot members, and the memberships of dense sets.

    The first two exclude pairs of two dense sets. The last two are None if there are no such members or sets.
    """
    degree = F.col("degree")
    max_degree = ORDINARY_TILES * TILE_SIZE
    members = stage(
        memberships.groupBy("member")
        .agg(F.count("*").alias("degree"))
        .filter(degree > 1)
    )
    n_hot, n_cooccurrences = members.agg(
        F.count_if(degree > max_degree),
        F.sum(F.when(degree <= max_degree, F.expr("degree * (degree - 1) DIV 2"))),
    ).first()
    slack = min(n_hot, max(threshold.min_shared, 0) * 2 // 3)
    search_args = (
        n_cooccurrences or 0,
        threshold.min_shared,
        threshold.min_percent,
        slack,
    )
    if not n_hot:
        return find_frequent_cooccurrences(memberships, sizes, *search_args), None, None

    hot_members = members.filter(degree > max_degree).select("member")
    hot_memberships = stage(filter_by_keys(memberships, hot_members))
    matches = stage(
        find_frequent_cooccurrences(
            filter_by_keys(memberships, hot_members, "left_anti"), sizes, *search_args
        )
    )
    dense_sets = stage(
        hot_memberships.groupBy("item")
        .count()
        .filter(F.col("count") > slack)
        .select("item")
    )
    dense_memberships = None
    if not dense_sets.isEmpty():
        dense_memberships = stage(filter_by_keys(memberships, dense_sets))
        swap_map = {
            "item": "other_item",
            "other_item": "item",
            "value": "other_value",
            "other_value": "value",
        }
        swapped = filter_by_keys(matches, dense_sets).select(
            *(F.col(swap_map.get(name, name)).alias(name) for name in matches.columns)
        )
        matches = stage(filter_by_keys(matches.union(swapped), dense_sets, "left_anti"))
    probes = salted_join(
        matches.select(*_PAIR_KEYS).distinct(), hot_memberships, ["item"]
    )
    return (
        matches,
        probes.join(
            _add_other_prefix(hot_memberships, "item", "value"),
            ["other_item", "member"],
        ),
        dense_memberships,
    )


def _add_other_prefix(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"other_{name}" for name in names})


def _member_aggregates() -> list[Column]:
    return [
        F.count("*").alias("degree"),
        F.count_if(~F.col("settled")).alias("proposers"),
    ]


def _is_in_suffix() -> Column:
    return F.col("grade") > F.col("cutoff")


def _build_index_entries(memberships: DataFrame, threshold: Threshold) -> DataFrame:
    """Add member and set statistics to the staged ``memberships``, dropping rows that cannot contribute to a match."""
    default_columns = {
        name: F.lit(False)
        for name in ("value", "settled")
        if name not in memberships.columns
    }
    memberships = memberships.withColumns(default_columns)
    members = stage(memberships.groupBy("member").agg(*_member_aggregates()))
    grades, n_bits = _assign_grades(members)
    graded = HotKeys(members, ["member"], "degree").attach(memberships, grades)
    set_stats = _summarize_sets(graded, threshold, n_bits)
    entries = HotKeys(memberships, ["item"]).attach(
        graded.filter(F.col("degree") > 1), set_stats
    )
    return stage(entries.drop(*default_columns)).withColumns(default_columns)


def _assign_grades(members: DataFrame) -> tuple[DataFrame, int]:
    """Add ``grade``, a sort key that increases with degree, and ``busy``, which flags bitmap members.

    A bitmap member's grade encodes its bit position. The number of bitmap members is also returned.
    """
    grade = F.col("degree") * GRADES_PER_DEGREE + F.pmod(
        F.xxhash64("member"), F.lit(GRADES_PER_DEGREE)
    )
    graded = members.withColumns(
        {"grade": F.when(F.col("degree") > 1, grade).otherwise(0), "busy": F.lit(False)}
    )
    top_members = (
        members.filter(F.col("degree") > BUSY_DEGREE)
        .orderBy(F.desc("degree"), "member")
        .limit(BUSIEST_MEMBERS)
    )
    top_ids = top_members.select("member").toArrow()
    if not len(top_ids):
        return graded, 0
    bit_positions = members.sparkSession.createDataFrame(
        top_ids.append_column("bit", [list(range(len(top_ids)))])
    )
    overrides = {
        "grade": F.coalesce(_MAX_GRADE - F.col("bit"), "grade"),
        "busy": F.col("bit").isNotNull(),
    }
    return graded.join(F.broadcast(bit_positions), "member", "left").withColumns(
        overrides
    ).drop("bit"), len(top_ids)


def _summarize_sets(graded: DataFrame, threshold: Threshold, n_bits: int) -> DataFrame:
    """Compute each set's ``size``, bitmap and ``cutoff``, the highest grade in its prefix.

    The suffix is capped at two thirds of the required overlap, so that one chance match does not create a candidate.
    High-degree members extend it as far as exactness allows. ``held_back`` counts suffix members not in the bitmap.

    The window runs over a set's distinct grades; n memberships yield at most sqrt(2n) distinct degrees.
    """
    item_window = Window.partitionBy("item")
    histogram = (
        graded.groupBy("item", "grade", "degree", "busy")
        .agg(F.count("*").alias("members"))
        .withColumn(
            "as_busy", F.sum("members").over(item_window.orderBy(F.desc("grade")))
        )
        .withColumn("size", F.sum("members").over(item_window))
        .withColumn("needed", threshold.of_set(F.col("size")))
        .filter(F.col("size") >= F.col("needed"))
    )
    max_suffix_size = F.when(
        F.col("degree") > BUSY_DEGREE, F.col("needed") - 1
    ).otherwise(F.floor(F.col("needed") * 2 / 3))
    in_suffix = F.col("as_busy") <= max_suffix_size
    bit_expr = f"({_MAX_GRADE} - grade)"
    return histogram.groupBy("item", "size").agg(
        F.max(F.when(~in_suffix, F.col("grade"))).alias("cutoff"),
        F.sum(F.when(in_suffix & ~F.col("busy"), F.col("members")).otherwise(0)).alias(
            "held_back"
        ),
        *(
            F.expr(
                f"bit_or(if({bit_expr} DIV 64 = {word}, shiftleft(1L, int({bit_expr} % 64)), 0)) AS bitmap_{word}"
            )
            for word in range(-(-n_bits // 64))
        ),
    )


def _generate_candidate_rows(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one row per pair and shared prefix member that generates it. The set with the lower cutoff comes first."""
    bitmap_columns = [name for name in entries.columns if name.startswith("bitmap_")]
    entries = _select_prefix_entries(entries, bitmap_columns, threshold)
    n_tiles = F.ceil(F.col("proposers") / TILE_SIZE)
    n_other_tiles = F.ceil(F.col("degree") / TILE_SIZE)
    set_columns = [
        "item",
        "value",
        "size",
        "cutoff",
        "held_back",
        "settled",
        *bitmap_columns,
    ]
    left = entries.filter(~F.col("settled")).select(
        "member",
        "busy",
        *set_columns,
        F.pmod(F.xxhash64("item"), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_other_tiles - 1)).alias("other_tile"),
    )
    right = entries.select(
        "member",
        *set_columns,
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile"),
        F.pmod(F.xxhash64("item"), n_other_tiles).alias("other_tile"),
    )
    in_order = (F.col("cutoff") < F.col("other_cutoff")) | (
        (F.col("cutoff") == F.col("other_cutoff"))
        & (F.col("item") < F.col("other_item"))
    )
    min_overlap = threshold.of_pair(F.col("size"), F.col("other_size"))
    bitmap_overlap = sum(
        (
            F.bit_count(F.col(word).bitwiseAND(F.col(f"other_{word}")))
            for word in bitmap_columns
        ),
        F.lit(0),
    )
    can_meet_threshold = (
        F.when(F.col("busy"), bitmap_overlap).otherwise(F.least("size", "other_size"))
        >= min_overlap
    )

    # A settled set only appears on the right, so its pairs occur once and must be swapped if out of order.
    needs_swap = F.col("other_settled") & ~in_order
    oriented_columns = [
        F.when(needs_swap, F.col(second)).otherwise(F.col(first)).alias(first)
        for name in ("item", "value", "size", "held_back")
        for first, second in ((name, f"other_{name}"), (f"other_{name}", name))
    ]

    join_keys = ["member", "tile", "other_tile"]
    return (
        left.repartition(_estimate_join_partitions(entries), *join_keys)
        .join(_add_other_prefix(right, *set_columns), join_keys)
        .filter((in_order | F.col("other_settled")) & can_meet_threshold)
        .select(
            *oriented_columns,
            "member",
            "busy",
            bitmap_overlap.alias("busy_shared"),
            min_overlap.alias("needed"),
        )
    )


def _select_prefix_entries(
    entries: DataFrame, bitmap_columns: list[str], threshold: Threshold
) -> DataFrame:
    """Select the entries that take part in the candidate self-join.

    If a pair meets its threshold on bitmap members alone, its smaller set has enough of them to match a set of its
    own size. Sets with fewer do not need to be joined to each other on bitmap members.
    """
    entries = entries.filter(~_is_in_suffix())
    if bitmap_columns:
        too_few_bits = sum(map(F.bit_count, bitmap_columns)) < threshold.of_pair(
            F.col("size"), F.col("size")
        )
        bitmap_entries = (
            entries.filter("busy")
            .withColumn("settled", F.col("settled") | too_few_bits)
            .drop("degree", "proposers")
        )
        member_stats = bitmap_entries.groupBy("member").agg(*_member_aggregates())
        entries = entries.filter("NOT busy").unionByName(
            bitmap_entries.join(F.broadcast(member_stats), "member")
        )
    return entries.filter(F.col("proposers") > 0)


def _estimate_join_partitions(entries: DataFrame) -> int:
    """Estimate the self-join's partition count from its output size. Spark would use the much smaller input size."""
    n_cooccurrences = entries.agg(F.sum("proposers")).first()[0] or 0
    max_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(n_cooccurrences // COOCCURRENCES_PER_TASK + 1, max_partitions)


def _filter_candidate_pairs(
    candidate_rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the pairs that would meet their threshold if all of the first set's suffix members were shared.

    ``found`` counts the shared members known so far.
    """
    pair_counts = candidate_rows.groupBy(*_PAIR_KEYS).agg(
        (F.count_if(~F.col("busy")) + F.max("busy_shared")).alias("found"),
        F.max(F.col("needed") - F.col("held_back")).alias("required"),
        *(F.max(name).alias(name) for name in extra_columns),
    )
    return stage(
        pair_counts.filter(F.col("found") >= F.col("required")).drop("required")
    )


def _match_suffix_members(
    candidates: DataFrame,
    lookup_entries: DataFrame,
    entries: DataFrame,
    threshold: Threshold,
) -> DataFrame:
    """Return a candidate row for each member in the first set's ``lookup_entries`` that the other set also contains.

    The first set has the lower cutoff, so its suffix covers every shared member in either suffix. With a percentage
    threshold the suffix grows with the set size, so the lookup entries are salted. Otherwise they are few, and the
    candidates are salted instead.
    """
    lookup_entries = lookup_entries.select("item", "member", "value")
    if threshold.min_percent:
        probes = salted_join(
            lookup_entries.join(candidates, "item", "left_semi"), candidates, ["item"]
        )
    else:
        probes = salted_join(candidates, lookup_entries, ["item"])
    return probes.join(
        _add_other_prefix(entries.select("item", "member", "value"), "item", "value"),
        ["other_item", "member"],
    )
