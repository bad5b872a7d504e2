"""Small test corpora. All texts are synthetic, generated from nonsense syllables."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.kernels.texts import TextBlock
from tests.builders import make_df

SYLLABLES = "ba ko ri su te mo na li vé zu ña po".split()

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "rank",
    "variant",
    "score",
    "row",
    "kept",
    "item_id",
    "_rank",
    "_found",
    "_computed",
    "_rest",
    "a.b",
)


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Covers null and empty texts; null, negative and duplicate IDs; duplicate rows; non-Latin scripts;
# and long and repetitive texts.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\v\f"),
    (None, None),
    (None, generate_text("no id", 40)),
    (-(2**63), "One"),
    (2**40, "Two Words"),
    *[(903, generate_text("twice", 40))] * 2,
    (903, generate_text("same id", 40)),
    (904, "日本語のテキスト、空白なし。" * 30 + " É İ \x00 \x1c 🎞﻿"),
    (905, "a" * 3000),
    (906, "ab " * 700),
    (907, generate_text("long", 12_000)),
]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition ``(doc_id, text, ...)`` DataFrame with ``CONFLICTING_COLUMNS`` appended."""
    docs_df = make_df(
        spark, f"doc_id bigint, text string{extra_columns_ddl}", rows
    ).coalesce(3)
    return docs_df.select(
        "*",
        *(
            F.create_map(F.lit(1), F.lit("mine")).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def block(*texts: str | None) -> TextBlock:
    return TextBlock.of(pa.array(texts, pa.string()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def rank(doc_id: int | None) -> int:
    return 2**63 if doc_id is None else doc_id


def get_sample_dir(size: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{size}"


def read_sample_rows(
    table_name: str, *columns: str, size: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(f"{get_sample_dir(size)}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
