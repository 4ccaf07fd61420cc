"""Tests for lake table storage."""

from pathlib import Path


def test_table_compression_is_substantially_better_than_snappy(spark, lake, tmp_path):
    accounts = spark.range(20_000, numPartitions=1).selectExpr(
        "concat('010_', hex(xxhash64(id))) AS account_id"
    )
    accounts.write.parquet(str(tmp_path / "snappy"), compression="snappy")
    assert lake.write("accounts", accounts).collect() == accounts.collect()
    folders = Path(lake.path("accounts")), tmp_path / "snappy"
    lake_bytes, snappy_bytes = (
        sum(file.stat().st_size for file in folder.glob("*.parquet"))
        for folder in folders
    )
    assert lake_bytes < 0.75 * snappy_bytes
