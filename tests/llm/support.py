"""Synthetic corpora and pure-Python reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()
VOCABULARY = [
    *_SYLLABLES,
    *(
        a + b + c
        for a in _SYLLABLES
        for b in _SYLLABLES
        for c in ("", "n", "ra", "stel")
    ),
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(2, len(VOCABULARY) + 2)]

# Synthetic edge cases: null, empty and blank text, unusual whitespace, multibyte characters, a NUL, a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Solo",
    "a\x0bb\x0cc d",
    "É é İ 😀 漢字 A a",
    "nul\x00 nul",
    "x" * 3000 + " y",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "size weight count key row score words file digest shard lot start low toxic bytes epoch".split()


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    words = rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    return " ".join(
        word + "." if rng.random() < 0.08 else word for word in words
    ).capitalize()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("clash")
            for name in _INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text) pairs, with extra columns to expose name collisions."""
    return with_clashing_columns(
        table(spark, "doc_id long, text string", *rows).coalesce(3)
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(statement).to_arrow_table()


def record_tile_row_counts(monkeypatch, module) -> list[int]:
    """Spy on ``module.search_tiles`` and return a list that records the number of rows sent to tiles per call."""
    search_tiles, row_counts = module.search_tiles, []

    def search_tiles_spy(members_df, *args):
        row_counts.append(members_df.agg(F.sum("parts")).first()[0] or 0)
        return search_tiles(members_df, *args)

    monkeypatch.setattr(module, "search_tiles", search_tiles_spy)
    return row_counts
