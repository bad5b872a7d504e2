"""Co-occurrence counting for sets that share members, without shuffling a row per pair.

Each member has a posting list of its sets in a common order. A *run* is one set in that list plus all the sets after
it. A set's runs go to one *block*, which therefore has complete counts for its pairs and can prune the many infrequent
ones. Runs are shuffled as compressed, delta-encoded ids, at one or two bytes per co-occurrence. When a pair must share
a percentage of its larger set, sets are ordered by size and a run ends before the sets that are too large to match.

*Large* sets sort last, so their runs contain only other large sets. Those runs are salted across several blocks,
which see partial counts and must not prune. The constants below affect only performance, not results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reeltally.operators.skew import MAX_HOT_KEYS

MEETINGS_PER_BLOCK = 4_000_000
# Members are hashed into shards. Approximate limits per shard: memberships, and blocks' worth of co-occurrences.
MEMBERSHIPS_PER_SHARD = 500_000
BLOCKS_PER_SHARD = 4
# Sets above this size are salted into parts of about this many members.
LARGE_SET = 20_000


def can_pack(memberships: DataFrame) -> bool:
    """Return whether the only columns are the ids and an optional ``value``, all non-null 64-bit numbers."""
    dtypes = {"value": "double", **dict(memberships.dtypes)}
    if dtypes.pop("value") not in ("bigint", "double") or dtypes != {
        "item": "bigint",
        "member": "bigint",
    }:
        return False
    return memberships.where(
        " OR ".join(f"{name} IS NULL" for name in memberships.columns)
    ).isEmpty()


def find_frequent_cooccurrences(
    memberships: DataFrame,
    sizes: DataFrame,
    n_cooccurrences: int,
    min_shared: int,
    min_percent: int,
    slack: int,
) -> DataFrame:
    """Return co-occurrences for a superset of the pairs within ``slack`` of both thresholds, in one orientation.

    With a ``value`` column, the output is ``(item, other_item, member, value, other_value)``. Otherwise it is
    ``(item, other_item, found)`` counts, in one or more rows per pair. ``sizes`` has the columns ``(item, size)``.
    If ``min_percent`` is set, ids must increase with set size. ``n_cooccurrences`` only affects partitioning.
    """
    spark = memberships.sparkSession
    has_value = "value" in memberships.columns
    n_rows = sizes.agg(F.sum("size")).first()[0] or 0
    n_blocks = (n_cooccurrences + n_rows) // MEETINGS_PER_BLOCK + 1
    n_shards = max(n_blocks // BLOCKS_PER_SHARD, n_rows // MEMBERSHIPS_PER_SHARD) + 1
    large_sets = (
        sizes.where(F.col("size") > LARGE_SET)
        .orderBy(F.desc("size"), "item")
        .limit(MAX_HOT_KEYS)
    )
    large_sets_bc = spark.sparkContext.broadcast(
        large_sets.select("item", F.ceil(F.col("size") / LARGE_SET).alias("parts"))
        .toArrow()
        .combine_chunks()
    )
    # The minimum id for each set size; n memberships yield at most sqrt(2n) distinct sizes.
    min_ids = sizes.groupBy("size").agg(F.min("item").alias("item"))
    size_index_bc = spark.sparkContext.broadcast(
        min_ids.toArrow().sort_by("size").combine_chunks() if min_percent else None
    )
    schema, arrow_type = "item bigint, other_item bigint, found bigint", None
    if has_value:
        spark_type = memberships.schema["value"].dataType
        value_ddl = f"value {spark_type.simpleString()}, other_value {spark_type.simpleString()}"
        schema, arrow_type = (
            f"item bigint, other_item bigint, member bigint, {value_ddl}",
            to_arrow_type(spark_type),
        )
    run_columns = ["item", "length", *(["member", "value"] if has_value else [])]
    cooccurrence_columns = ["gap", *(["other_value"] if has_value else [])]

    # Nested so that they are pickled by value and executors do not need this package installed.
    def pack(numbers: np.ndarray) -> bytes:
        byte_planes = numbers.view(np.uint8).reshape(-1, 8).T.tobytes()
        return pa.compress(byte_planes, "zstd", asbytes=True)

    def unpack(packed: pa.ChunkedArray, counts: pa.ChunkedArray) -> np.ndarray:
        byte_planes = [
            np.frombuffer(
                pa.decompress(data, 8 * count, "zstd", asbytes=True), np.uint8
            ).reshape(8, count)
            for data, count in zip(packed.to_pylist(), counts.to_pylist())
        ]
        return (
            np.stack(np.concatenate(byte_planes, axis=1), axis=1).ravel().view(np.int64)
        )

    def encode_runs(shard: pa.Table) -> pa.Table:
        large_idx = (
            pc.index_in(shard["item"], large_sets_bc.value["item"])
            .fill_null(len(large_sets_bc.value))
            .to_numpy()
        )
        order = np.lexsort(
            (shard["item"].to_numpy(), -large_idx, shard["member"].to_numpy())
        )
        runs = {name: shard[name].to_numpy()[order] for name in shard.column_names}
        items, members = runs["item"], runs["member"]
        runs["length"] = find_run_ends(items, members) - np.arange(len(members)) - 1
        postings = {"gap": np.diff(items, prepend=0), "other_value": runs.get("value")}
        n_salts = np.append(large_sets_bc.value["parts"].to_numpy(), 1)[
            large_idx[order]
        ]
        block_ids = (hash_ids(items) + hash_ids(members) % n_salts) % n_blocks
        block_order = np.argsort(block_ids, kind="stable")
        packets = []
        for run_idx in np.split(
            block_order, np.flatnonzero(np.diff(block_ids[block_order])) + 1
        ):
            lengths = runs["length"][run_idx]
            other_idx = np.repeat(
                run_idx + 1 - (np.cumsum(lengths) - lengths), lengths
            ) + np.arange(lengths.sum())
            packets.append(
                {
                    "block": int(block_ids[run_idx[0]]),
                    "runs": len(run_idx),
                    "meetings": len(other_idx),
                }
                | {name: pack(runs[name][run_idx]) for name in run_columns}
                | {
                    name: pack(postings[name][other_idx])
                    for name in cooccurrence_columns
                }
            )
        return pa.Table.from_pylist(packets)

    def get_size_ranks(items: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(size_index_bc.value["item"].to_numpy(), items, "right") - 1
        )

    def find_run_ends(items: np.ndarray, members: np.ndarray) -> np.ndarray:
        list_ends = np.searchsorted(members, members, "right")
        if not min_percent:
            return list_ends
        distinct_sizes = size_index_bc.value["size"].to_numpy()
        size_ranks = get_size_ranks(items)
        end_ranks = np.searchsorted(
            distinct_sizes,
            np.maximum(distinct_sizes, distinct_sizes * 100 / min_percent),
            "right",
        )
        return np.searchsorted(
            (list_ends << 32) | size_ranks, (list_ends << 32) | end_ranks[size_ranks]
        )

    def hash_ids(ids: np.ndarray) -> np.ndarray:
        return (((ids ^ (ids >> 32)) * 0x61C8864680B583EB) >> 32) & 0xFFFFFFFF

    def count_cooccurrences(packets: pa.Table) -> pa.Table:
        runs = {name: unpack(packets[name], packets["runs"]) for name in run_columns}
        lengths = runs["length"]
        prefix_sums = np.append(
            0, np.cumsum(unpack(packets["gap"], packets["meetings"]))
        )
        other_ids = prefix_sums[1:] + np.repeat(
            runs["item"] - prefix_sums[np.cumsum(lengths) - lengths], lengths
        )
        other_encoded = pa.array(other_ids).dictionary_encode()
        items, item_codes, set_sizes = np.unique(
            runs["item"], return_inverse=True, return_counts=True
        )
        min_counts = np.maximum(min_shared, set_sizes * min_percent // 100) - slack
        min_counts[np.isin(items, large_sets_bc.value["item"].to_numpy())] = 1
        pair_keys = (
            np.repeat(item_codes << 32, lengths) | other_encoded.indices.to_numpy()
        )
        pairs, counts = np.unique(pair_keys, return_counts=True)
        is_candidate = counts >= min_counts[pairs >> 32]
        pairs = pairs[is_candidate]
        if not has_value:
            other_items = other_encoded.dictionary.take(pairs & 0xFFFFFFFF)
            return pa.table(
                {
                    "item": items[pairs >> 32],
                    "other_item": other_items,
                    "found": counts[is_candidate],
                }
            )
        match_idx = np.flatnonzero(
            pc.is_in(pair_keys, pa.array(pairs)).to_numpy(zero_copy_only=False)
        )
        run_idx = np.searchsorted(np.cumsum(lengths), match_idx, "right")
        id_columns = {
            "item": runs["item"][run_idx],
            "other_item": other_ids[match_idx],
            "member": runs["member"][run_idx],
        }
        raw_values = {
            "value": runs["value"][run_idx],
            "other_value": unpack(packets["other_value"], packets["meetings"])[
                match_idx
            ],
        }
        return pa.table(
            id_columns
            | {
                name: pa.array(column).view(arrow_type)
                for name, column in raw_values.items()
            }
        )

    packed_ddl = ", ".join(
        f"{name} binary" for name in run_columns + cooccurrence_columns
    )
    # Use one partition per shard. Hash partitioning would give some tasks several shards and others none.
    return (
        memberships.withColumn(
            "shard", F.pmod(F.xxhash64("member"), F.lit(n_shards)).cast("int")
        )
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            encode_runs, f"block bigint, runs bigint, meetings bigint, {packed_ddl}"
        )
        .repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(count_cooccurrences, schema)
    )
