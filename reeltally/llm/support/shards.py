"""Shuffle entries by key for workloads with tens of keys per kilobyte of text.

Each block sends one row of arrays per shard, which keeps the per-entry shuffle overhead low. The number of shards
grows with the corpus while the shard size stays constant.

With millions of shards, those rows would hold a single entry each, and a key present in every block would overload
its shard. Entries are therefore shuffled in multiple hops. Each hop resolves one digit of the shard id, and equal
keys are combined before every hop, so a group receives a bounded number of entries per key. One hop handles 32 GB
of text, and two handle 128 TB.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.llm.kernels.arrays import lengths_to_offsets, run_offsets, struct_array
from reeltally.llm.kernels.hashing import mix64
from reeltally.llm.kernels.texts import TextBlock
from reeltally.llm.support.blocks import Columns, arrow_schema, map_blocks, to_batch

# Approximate amount of input text per shard.
SHARD_BYTES = 8 << 20
# Maximum number of groups that a block or intermediate group sends entries to.
FANOUT = 4096

# A row's strings are compressed together because the shuffle codec has no entropy coder and compresses text poorly.
_STRINGS = "struct<lengths: array<int>, content: binary>"


def shard_count(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return the shard count for ``total`` at ``per_shard`` each, with at least two per shuffle partition."""
    return max(
        -(-total // per_shard), 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def text_shard_count(docs: DataFrame) -> int:
    """Return the shard count for ``docs``, scanning it once to measure the total text size."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    return shard_count(docs.sparkSession, total_bytes or 0, SHARD_BYTES)


@dataclass(frozen=True)
class Exchange:
    """The map, combine and reduce steps of a shuffle. Documents and entries must have the document key columns.

    - ``emit`` returns a block's entries: the columns of ``entry_schema``, plus a 64-bit hash as ``route``.
    - ``combine`` returns updated columns for any batch of entries. It may reroute all but the first entry per key.
    - ``settle`` reduces all entries of a shard to rows of ``schema``. Entries with the same route share a shard.
    """

    entry_schema: str
    emit: Callable[[TextBlock, pa.RecordBatch], Columns]
    combine: Callable[[pa.RecordBatch], Columns]
    settle: Callable[[pa.RecordBatch], Columns]
    schema: str

    def run(self, docs: DataFrame, n_shards: int) -> DataFrame:
        """Return the output of all shards. Row order within each partition of ``docs`` must be deterministic."""
        n_hops = next(n for n in count(1) if FANOUT**n >= n_shards)
        base = math.ceil(n_shards ** (1 / n_hops))
        hop_ddls = [f"route bigint, {self.entry_schema}"] * n_hops + [self.entry_schema]
        hop_schemas = [arrow_schema(ddl) for ddl in hop_ddls]
        output_schema = arrow_schema(self.schema)

        def partition_entries(
            hop: int, sender: int, entries: pa.RecordBatch
        ) -> Columns:
            combined = dict(zip(entries.schema.names, entries.columns)) | self.combine(
                entries
            )
            place_value = base**hop
            source_shard = sender % base**n_hops
            digits = np.asarray(combined["route"]).view(np.uint64) // place_value % base
            order = np.argsort(digits.astype(np.min_scalar_type(base)), kind="stable")
            offsets = run_offsets(digits[order])
            sorted_entries = to_batch(combined, hop_schemas[hop + 1]).take(order)
            target_shards = (
                source_shard
                + (
                    digits[order[offsets[:-1]]].view(np.int64)
                    - source_shard // place_value % base
                )
                * place_value
            )
            packed = {
                name: _pack_column(sorted_entries[name], offsets)
                for name in sorted_entries.schema.names
            }
            return {
                "shard": target_shards,
                "sender": np.full(len(target_shards), sender),
                **packed,
            }

        def map_block(texts: TextBlock, rows: pa.RecordBatch) -> Columns:
            entries = self.emit(texts, rows)
            signed_entries = {**entries, "route": entries["route"].view(np.int64)}
            return partition_entries(
                0,
                int(_document_hashes(rows).sum() >> 1),
                to_batch(signed_entries, hop_schemas[0]),
            )

        def make_hop_udf(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda packed: pa.table(
                partition_entries(hop, packed["shard"][0].as_py(), _unpack(packed))
            )

        def reduce_shard(packed: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [to_batch(self.settle(_unpack(packed)), output_schema)]
            )

        packed = map_blocks(docs, map_block, _packed_schema(hop_ddls[1]))
        for hop in range(1, n_hops):
            packed = packed.groupBy("shard").applyInArrow(
                make_hop_udf(hop), _packed_schema(hop_ddls[hop + 1])
            )
        return packed.groupBy("shard").applyInArrow(reduce_shard, self.schema)


def reroute_entries(entries: pa.RecordBatch, can_reroute: np.ndarray) -> np.ndarray:
    """Return the routes of ``entries``, redistributing those marked in ``can_reroute`` by document hash."""
    return np.where(
        can_reroute,
        _document_hashes(entries).view(np.int64),
        entries["route"].to_numpy(),
    )


def _document_hashes(rows: pa.RecordBatch) -> np.ndarray:
    return mix64(rows["rank"].to_numpy() ^ rows["variant"].to_numpy())


def _packed_schema(entry_schema: str) -> str:
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(entry_schema)
    }
    packed_fields = (
        f"{name} {_STRINGS}" if dtype == "binary" else f"{name} array<{dtype}>"
        for name, dtype in types.items()
    )
    return ", ".join(("shard bigint, sender bigint", *packed_fields))


def _unpack(packed: pa.Table) -> pa.RecordBatch:
    """Unpack a group's entries, sorting by sender so that the result is independent of shuffle fetch order."""
    columns = packed.sort_by("sender").drop_columns(["shard", "sender"])
    return pa.record_batch(
        {
            name: _unpack_column(columns[name].combine_chunks())
            for name in columns.column_names
        }
    )


def _pack_column(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    if values.type != pa.binary():
        return pa.ListArray.from_arrays(offsets, values)
    strings = TextBlock.of(values)
    compress = zstandard.ZstdCompressor(level=1).compress
    content = [
        compress(strings.raw[start:end])
        for start, end in pairwise(strings.offsets[offsets])
    ]
    lengths = pa.ListArray.from_arrays(
        offsets, np.diff(strings.offsets).astype(np.int32)
    )
    return struct_array(lengths=lengths, content=pa.array(content, pa.binary()))


def _unpack_column(rows: pa.Array) -> pa.Array:
    if pa.types.is_list(rows.type):
        return rows.flatten()
    content = b"".join(
        map(zstandard.ZstdDecompressor().decompress, rows.field("content").to_pylist())
    )
    return TextBlock(
        content, lengths_to_offsets(rows.field("lengths").flatten().to_numpy())
    ).to_arrow()
