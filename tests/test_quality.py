from datetime import datetime

import pytest

from muletrace import schemas
from muletrace.errors import QualityGateError
from muletrace.operators.quality import (
    SilverLimits,
    bronze_gate,
    enforce_bronze_gate,
    enforce_silver_gate,
    silver_gate,
)
from tests.support import NOON, table

SCHEMA = "tx_id bigint, ts timestamp_ntz, from_account string, to_account string, amount_usd double, is_laundering int"
VALID_ROW = {
    "tx_id": 1,
    "ts": NOON,
    "from_account": "a",
    "to_account": "b",
    "amount_usd": 1.0,
    "is_laundering": 0,
}
LIMITS = SilverLimits(min_rows=100)


def make_hundred_row_df(spark, *overrides):
    rows = [VALID_ROW | override for override in overrides] + [VALID_ROW] * (
        100 - len(overrides)
    )
    return table(spark, SCHEMA, *(list(row.values()) for row in rows))


def get_failed_rules(silver_df, limits=LIMITS):
    report = silver_gate(silver_df, limits).collect()
    failed_rules = {(row.rule, row.subject) for row in report if not row.passed}
    assert [row.gate_passed for row in report] == [not failed_rules] * 10
    return failed_rules


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ([{"to_account": None}] * 5, set()),
        ([{"to_account": None}] * 6, {("nulls", "to_account")}),
        ([{"amount_usd": amount} for amount in (0.0, 1e12, None)], set()),
        ([{"amount_usd": -0.01}], {("amount_sanity", "amount_usd")}),
        ([{"ts": datetime(2022, 8, 1)}, {"ts": datetime(2022, 12, 30, 23, 59)}], set()),
        ([{"ts": datetime(2022, 12, 31)}], {("ts_range", "ts")}),
        ([{"ts": None}] * 100, {("nulls", "ts"), ("ts_range", "ts")}),
    ],
)
def test_rules_at_boundary_values(spark, changes, expected):
    assert get_failed_rules(make_hundred_row_df(spark, *changes)) == expected


def test_missing_column_or_empty_table_fails_gate_without_raising(spark):
    assert get_failed_rules(make_hundred_row_df(spark).drop("ts")) == {
        ("schema", "table"),
        ("nulls", "ts"),
        ("ts_range", "ts"),
    }
    assert get_failed_rules(table(spark, SCHEMA)) == {
        ("row_count", "table"),
        ("ts_range", "ts"),
        *(("nulls", name) for name in VALID_ROW),
    }


def test_silver_gate_error_lists_every_failed_rule(spark):
    enforce_silver_gate(silver_gate(make_hundred_row_df(spark), LIMITS))
    with pytest.raises(
        QualityGateError,
        match=r"^DQ FAIL: row_count\[table].*; amount_sanity\[amount_usd]",
    ):
        enforce_silver_gate(
            silver_gate(make_hundred_row_df(spark, {"amount_usd": 2e12}))
        )


def test_bronze_gate_error_truncates_long_list_of_failed_objects(spark):
    objects = table(
        spark, schemas.BRONZE_OBJECTS, *((f"key{i}", 10**8, None) for i in range(23))
    )
    with pytest.raises(
        QualityGateError,
        match=r"^DQ FAIL: missing ingestion stamp \(key0\).*and 3 more objects$",
    ):
        enforce_bronze_gate(bronze_gate(objects, NOON))
