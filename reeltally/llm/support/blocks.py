"""Apply a kernel to the texts of a DataFrame in blocks of a few megabytes.

Task memory scales with the block size or the longest text, not with the partition size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.llm.kernels.arrays import batch_slices, lengths_to_offsets
from reeltally.llm.kernels.texts import TextBlock

BLOCK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
ROW_BYTES = 256

Columns = Mapping[str, np.ndarray | pa.Array]


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a ``model`` of bounded size together with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_Prepickled(cloudpickle.dumps(model)))


class _Prepickled:
    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self) -> tuple[Any, ...]:
        return pickle.loads, (self.pickled,)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, ordered and cast to match ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that split texts, token id lists, or structs whose first field is a text into blocks."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    return batch_slices(
        lengths_to_offsets(sizes.fill_null(0).to_numpy() + ROW_BYTES), block_bytes
    )


def text_blocks(
    partition: Iterable[pa.RecordBatch],
) -> Iterator[tuple[TextBlock, pa.RecordBatch]]:
    """Yield the ``text`` column and the full record batch for each block of a partition."""
    for batch in partition:
        for block in block_slices(batch["text"]):
            yield TextBlock.of(batch["text"][block]), batch[block]


def map_blocks(
    df: DataFrame, kernel: Callable[[TextBlock, pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each block of ``df``. The kernel may return any number of rows."""
    output_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda partition: (
            to_batch(kernel(*block), output_schema) for block in text_blocks(partition)
        ),
        schema,
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to blocks of ``source``.

    Existing columns with the same names are replaced. All others are unchanged and never leave the JVM.
    """
    output_schema = arrow_schema(schema)

    def apply_kernel(partition: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in partition:
            for block in block_slices(values, block_bytes):
                yield to_batch(kernel(values[block]), output_schema).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    computed = F.arrow_udf(apply_kernel, schema).asNondeterministic()(source)
    temp_col = unused_column_name(df, "computed")
    return (
        df.withColumn(temp_col, computed)
        .withColumns({field: F.col(temp_col)[field] for field in output_schema.names})
        .drop(temp_col)
    )


def with_text_metrics(
    docs: DataFrame,
    kernel: Callable[[TextBlock], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the ``text`` column using ``with_computed_columns``. Null text is treated as empty."""
    return with_computed_columns(
        docs,
        valid_text(),
        lambda strings: kernel(TextBlock.of(strings)),
        schema,
        block_bytes,
    )
