"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopshed.session import small_frame
from tests.support import sample_dir

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "spans lines size start end score digest key count rank position epoch toxicity row n_removed shard".split()
WORDS = [
    a + b + c
    for a in ("ba", "ké", "lo", "mi", "nu", "ßa")
    for b in ("r", "st", "n", "")
    for c in "aeiouyñ"
]


def random_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(WORDS, k=num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, texts: Iterable[str | None], odd_ids: bool = False
) -> DataFrame:
    """Build a DataFrame of the texts with IDs starting at 0, in reverse row order.

    ``odd_ids`` adds a duplicate of the first row and a row with a null ID.
    """
    rows = list(enumerate(texts))
    rows += [rows[0], (None, rows[0][1])] if odd_ids else []
    return with_conflicting_columns(
        small_frame(spark, rows[::-1], "doc_id long, text string")
    )


def index_by_id(df: DataFrame, key_col: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet")
