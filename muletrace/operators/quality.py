"""Data quality gates for Bronze objects and the Silver table. Each gate reports on every rule before failing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from muletrace.errors import QualityGateError
from muletrace.functions.clock import (
    HOUR,
    SECOND,
    to_epoch_micros,
    timestamp_ntz_literal,
)
from muletrace.functions.text import parse_iso_instant_micros

# Maximum number of failed objects listed in an error message. The report always includes all of them.
_MAX_OBJECTS_REPORTED = 20


@dataclass(frozen=True)
class BronzeLimits:
    """Size and freshness thresholds. A smaller object indicates a broken load, and an older one a missed refresh."""

    min_bytes: int = 100_000_000
    max_age_hours: float = 48


@dataclass(frozen=True)
class SilverLimits:
    """Silver quality thresholds. Valid timestamps range from ``earliest`` (inclusive) to ``latest`` (exclusive)."""

    min_rows: int = 1_000_000
    max_null_pct: float = 5.0
    max_usd: float = 1e12
    earliest: datetime = datetime(2022, 8, 1)
    latest: datetime = datetime(2022, 12, 31)
    required_columns: tuple[str, ...] = (
        "tx_id",
        "ts",
        "from_account",
        "to_account",
        "amount_usd",
        "is_laundering",
    )

    def is_bad_amount(self) -> Column:
        """Return a predicate matching negative or implausibly large amounts."""
        return ~col("amount_usd").between(0, self.max_usd)

    def is_bad_time(self) -> Column:
        """Return a predicate matching timestamps outside the expected range."""
        return (col("ts") < timestamp_ntz_literal(self.earliest)) | (
            col("ts") >= timestamp_ntz_literal(self.latest)
        )


class QualityRule(NamedTuple):
    """A check that yields one report row. ``observed`` and ``passed`` are aggregates over the columns in ``needs``."""

    rule: str
    subject: str
    threshold: float
    observed: Column
    passed: Column
    needs: tuple[str, ...] = ()


def null_percent(column: str) -> Column:
    """Return an aggregate for the percentage of nulls in ``column``. It evaluates to null on empty input."""
    return try_divide(count_if(isnull(column)) * 100.0, count("*"))


def build_silver_rules(
    columns: Sequence[str], limits: SilverLimits
) -> list[QualityRule]:
    """Build the row count, schema, null, amount and timestamp rules for a table with the given ``columns``."""
    row_count = count("*")
    n_missing_columns = lit(len(set(limits.required_columns) - set(columns)))
    n_bad_amounts = count_if(limits.is_bad_amount())
    n_bad_times = count_if(limits.is_bad_time())
    null_pcts = {column: null_percent(column) for column in limits.required_columns}
    return [
        QualityRule(
            "row_count",
            "table",
            limits.min_rows,
            row_count,
            row_count >= limits.min_rows,
        ),
        QualityRule("schema", "table", 0, n_missing_columns, n_missing_columns == 0),
        *(
            QualityRule(
                "nulls",
                column,
                limits.max_null_pct,
                pct,
                pct <= limits.max_null_pct,
                (column,),
            )
            for column, pct in null_pcts.items()
        ),
        QualityRule(
            "amount_sanity",
            "amount_usd",
            0,
            n_bad_amounts,
            n_bad_amounts == 0,
            ("amount_usd",),
        ),
        QualityRule(
            "ts_range",
            "ts",
            0,
            n_bad_times,
            (n_bad_times == 0) & (count("ts") > 0),
            ("ts",),
        ),
    ]


def evaluate(df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Evaluate ``rules`` in a single scan, returning one report row per rule. A rule that cannot be evaluated fails."""

    def build_result(rule: QualityRule) -> Column:
        observed, passed = (
            (rule.observed, rule.passed)
            if set(rule.needs) <= set(df.columns)
            else (None, False)
        )
        return struct(
            lit(rule.rule).alias("rule"),
            lit(rule.subject).alias("subject"),
            lit(observed).cast("double").alias("observed"),
            lit(float(rule.threshold)).alias("threshold"),
            coalesce(lit(passed), lit(False)).alias("passed"),
        )

    results = df.agg(array(*map(build_result, rules)).alias("lines"))
    return results.select(
        inline("lines"), array_min("lines.passed").alias("gate_passed")
    )


def silver_gate(silver: DataFrame, limits: SilverLimits = SilverLimits()) -> DataFrame:
    """Evaluate the Silver quality rules and return the report."""
    return evaluate(silver, build_silver_rules(silver.columns, limits))


def enforce_silver_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` listing every failed rule in ``report``, if there are any."""
    failures = [
        f"{row.rule}[{row.subject}] observed {row.observed}, limit {row.threshold}"
        for row in report.where(~col("passed")).collect()
    ]
    if failures:
        raise QualityGateError("; ".join(failures))


def bronze_gate(
    objects: DataFrame, now: datetime | Column, limits: BronzeLimits = BronzeLimits()
) -> DataFrame:
    """Check the size and freshness of every landed object, without reading its content.

    ``objects`` must have ``size_bytes`` and ``ingestion_timestamp``; the result columns replace the latter. It is
    either a UTC timestamp, as in an ingestion receipt, or an unvalidated string expected to be ISO 8601 with an offset.
    """
    ingestion_ts = col("ingestion_timestamp")
    if dict(objects.dtypes)["ingestion_timestamp"] == "string":
        is_missing = ingestion_ts.isNull() | (ingestion_ts == "")
        ingestion_micros = parse_iso_instant_micros(ingestion_ts)
    else:
        is_missing = ingestion_ts.isNull()
        ingestion_micros = to_epoch_micros(ingestion_ts)
    age = col("_age")
    freshness = col("stamp_state")
    failures = concat_ws(
        "; ",
        when(
            ~col("size_ok"),
            format_string(f"size %d < {limits.min_bytes}", "size_bytes"),
        ),
        when(
            freshness == "stale",
            f"stale: landed over {limits.max_age_hours:g} hours ago",
        ).when(freshness != "fresh", concat(freshness, lit(" ingestion stamp"))),
    )
    return (
        objects.withColumn(
            "_age",
            to_epoch_micros(
                timestamp_ntz_literal(now) if isinstance(now, datetime) else now
            )
            - ingestion_micros,
        )
        .withColumns(
            {
                "size_ok": col("size_bytes") >= limits.min_bytes,
                "stamp_state": when(is_missing, "missing")
                .when(age.isNull(), "unreadable")
                .when(age > int(limits.max_age_hours * HOUR), "stale")
                .otherwise("fresh"),
                "age_seconds": age / SECOND,
            }
        )
        .withColumns(
            {
                "dq": when(col("size_ok") & (freshness == "fresh"), "pass").otherwise(
                    "fail"
                ),
                "failures": failures,
            }
        )
        .drop("_age", "ingestion_timestamp")
    )


def storage_gate(
    inventory: DataFrame, now: datetime | Column, limits: BronzeLimits = BronzeLimits()
) -> DataFrame:
    """Run :func:`bronze_gate` on an inventory's ``stored_bytes``, also failing files whose ``state`` is not intact."""
    integrity_error = nullif("state", lit("intact"))
    report = bronze_gate(
        inventory.withColumn("size_bytes", col("stored_bytes")), now, limits
    ).drop("size_bytes")
    return report.withColumns(
        {
            "size_ok": coalesce("size_ok", lit(False)),
            "dq": when(integrity_error.isNull(), col("dq")).otherwise("fail"),
            "failures": concat_ws(
                "; ", concat(integrity_error, lit(" file")), nullif("failures", lit(""))
            ),
        }
    )


def enforce_bronze_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` describing the failed objects in ``report``, if there are any."""
    failed = report.where(col("dq") == "fail")
    reported_rows = failed.orderBy("bronze_key").take(_MAX_OBJECTS_REPORTED)
    if reported_rows:
        n_omitted = failed.count() - len(reported_rows)
        failures = " | ".join(
            f"{row.failures} ({row.bronze_key})" for row in reported_rows
        )
        raise QualityGateError(
            f"{failures} | and {n_omitted} more objects" if n_omitted else failures
        )
