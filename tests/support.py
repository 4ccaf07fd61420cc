"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from muletrace import schemas
from muletrace.sources.literal import create_literal_df

RATES = {"US Dollar": 1.0, "Euro": 1.25, "Yen": 0.007, "Bitcoin": 20000.0}
NOON = datetime(2022, 9, 1, 12)
HEADER = (
    "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,"
    "Amount Paid,Payment Currency,Payment Format,Is Laundering"
)

INPUT_SCHEMAS = {
    "transfers": to_arrow_schema(schemas.TRANSFERS),
    "fx_rates": pa.schema({"currency": pa.string(), "to_usd": pa.float64()}),
    "pattern_lines": pa.schema({"line_no": pa.int64(), "line": pa.string()}),
    "feed_deliveries": pa.schema(
        {
            "delivery_id": pa.int64(),
            "file_name": pa.string(),
            "delivered_at": pa.timestamp("us"),
        }
    ),
    "feed_lines": pa.schema(
        {"delivery_id": pa.int64(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "bronze_objects": pa.schema(
        {
            "bronze_key": pa.string(),
            "size_bytes": pa.int64(),
            "ingestion_timestamp": pa.string(),
        }
    ),
}


class Transfer(NamedTuple):
    """A raw transfer record. All accounts and amounts in the tests are synthetic."""

    ts: datetime | None = NOON
    from_bank: str | None = "1"
    from_acct: str | None = "A"
    to_bank: str | None = "1"
    to_acct: str | None = "B"
    amount_received: float | None = 10.0
    receiving_currency: str | None = "US Dollar"
    amount_paid: float | None = 10.0
    payment_currency: str | None = "US Dollar"
    payment_format: str | None = "Wire"
    is_laundering: int | None = 0
    ingest_date: date = NOON.date()


def make_transfer(
    sender: str | None,
    receiver: str | None,
    usd: float | None = 10.0,
    ts: datetime | None = NOON,
    **rest,
) -> Transfer:
    """Build a transfer that, by default, stays within bank 1 and is ingested on its transaction date."""
    fields = {"ingest_date": (ts or NOON).date(), **rest}
    return Transfer(
        ts=ts, from_acct=sender, to_acct=receiver, amount_paid=usd, **fields
    )


def table(spark: SparkSession, schema, *rows: Sequence) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def feed(spark: SparkSession, *transfers: Transfer) -> DataFrame:
    return create_literal_df(spark, transfers, schemas.TRANSFERS)


def generate_transfers(
    spark: SparkSession, days: int, rows_per_day: int, ingest_date: date = NOON.date()
) -> DataFrame:
    """Generate one batch of transfers, one second apart from noon each day, with sequential sender IDs."""
    fields = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(schemas.TRANSFERS, Transfer())
    }
    seconds = f"id div {rows_per_day} * 86400 + id % {rows_per_day}"
    fields["ts"] = expr(f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '{NOON}')")
    fields |= {"from_acct": col("id").cast("string"), "ingest_date": lit(ingest_date)}
    return spark.range(days * rows_per_day).withColumns(fields).drop("id")


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, except ``fx_rates``, which defaults to ``RATES``."""
    tables.setdefault("fx_rates", RATES.items())
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples. Floats are compared last so that rounding errors do not affect the order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, duplicates included. Floats may differ by the relative ``tolerance``."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13)
        return left == right

    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    differences = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(values_match, left, right))
    ]
    assert differences[:3] == []
    assert [len(row) for row in actual] == [len(row) for row in expected]


def keyed(df: DataFrame, key: str = "account_id") -> dict:
    """Collect the rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def fail_first_calls(
    monkeypatch, target, name: str, times: int = 1, when=lambda *args: True
) -> None:
    """Patch ``target.name`` to raise a simulated storage error on the first ``times`` calls that match ``when``."""
    original = getattr(target, name)
    failures_left = [None] * times

    def flaky(*args, **kwargs):
        if failures_left and when(*args):
            failures_left.pop()
            raise OSError("made-up outage")
        return original(*args, **kwargs)

    flaky.__name__ = name
    monkeypatch.setattr(target, name, flaky)
