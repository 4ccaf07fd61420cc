"""Tests for single-table and multi-table overwrites under simulated write failures."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from muletrace.sources import files
from tests.support import fail_first_calls, to_sorted_tuples

TABLES = ("gold/a", "gold/b")


def summarize_release(release) -> tuple:
    return release.number, *(table.count() for table in release.tables().values())


def raise_outage():
    raise OSError("made-up outage")


def test_table_remains_readable_after_failed_overwrite(spark, lake, monkeypatch):
    lake.write("silver/t", spark.range(3))
    with pytest.raises(PySparkException):
        lake.write(
            "silver/t",
            spark.range(100).select(
                when(col("id") < 50, 0).otherwise(raise_error("no"))
            ),
        )
    assert to_sorted_tuples(lake.read("silver/t")) == [(0,), (1,), (2,)]

    fail_first_calls(
        monkeypatch,
        files,
        "move",
        when=lambda _, source, target: target.endswith("silver/t"),
    )
    with pytest.raises(OSError):
        lake.write("silver/t", lake.read("silver/t").where("id > 0"))
    assert to_sorted_tuples(lake.read("silver/t")) == [(1,), (2,)]
    lake.write("silver/t", lake.read("silver/t").where("id > 1"))
    assert to_sorted_tuples(spark.read.parquet(lake.path("silver/t"))) == [(2,)]
