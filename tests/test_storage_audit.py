"""Tests for reconciling bronze receipts against storage, using synthetic files and simulated corruption."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from muletrace.errors import QualityGateError
from muletrace.operators.quality import BronzeLimits
from muletrace.plans import ingest
from muletrace.sources.bronze import CONTENT_PATH, BronzeStore
from tests.support import NOON, to_sorted_tuples
from tests.test_intake import make_deliveries

LIMITS = BronzeLimits(min_bytes=8)
LONG_NAME = "выписка " * 9


def index_by_file_name(report, *columns) -> dict:
    return {
        row[0].split("/", 2)[2]: row[1:]
        for row in report.select("bronze_key", *columns).collect()
    }


@pytest.fixture
def damaged(spark, lake):
    names = ["intact", "lost", "torn", "emptied", "altered"]
    files = [
        (index, name, NOON, ["first", "second"]) for index, name in enumerate(names)
    ]
    BronzeStore(lake).land(*make_deliveries(spark, *files, (8, "empty", NOON, [])))
    BronzeStore(lake).land(
        *make_deliveries(spark, (9, LONG_NAME, NOON, ["no receipt"]))
    )
    max(Path(lake.path("bronze/receipts/_commits")).glob("*.json")).unlink()

    partition_dir = Path(lake.path(f"{CONTENT_PATH}/ingest_date={NOON.date()}"))
    for checksum_file in partition_dir.glob("*/.*.crc"):
        checksum_file.unlink()
    shutil.rmtree(partition_dir / "file=lost")
    for name, truncated_size in (("torn", 100), ("emptied", 0)):
        for part_file in partition_dir.glob(f"file={name}/*"):
            part_file.write_bytes(part_file.read_bytes()[:truncated_size])
    for part_file in partition_dir.glob("file=altered/*"):
        arrow_table = pq.ParquetFile(part_file).read()
        uppercase_lines = pc.utf8_upper(arrow_table["line"]).cast(pa.string())
        pq.write_table(
            arrow_table.set_column(
                arrow_table.column_names.index("line"), "line", uppercase_lines
            ),
            part_file,
        )
    (partition_dir / "left by hand.csv").write_text("twelve bytes")
    return lake


def test_audit_reports_all_failures_without_modifying_storage(damaged):
    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(damaged.path("bronze")).rglob("*")
        }

    mtimes_before = get_mtimes()
    report = ingest.audit_storage(damaged, NOON + timedelta(hours=1), LIMITS)
    assert index_by_file_name(
        report, "receipt_bytes", "stored_bytes", "state", "size_ok", "stamp_state", "dq"
    ) == {
        "intact": (13, 13, "intact", True, "fresh", "pass"),
        "empty": (0, 0, "intact", False, "fresh", "fail"),
        "lost": (13, None, "lost", False, "fresh", "fail"),
        "torn": (13, 0, "changed", False, "fresh", "fail"),
        "emptied": (13, 0, "changed", False, "fresh", "fail"),
        "altered": (13, 13, "changed", True, "fresh", "fail"),
        LONG_NAME: (None, 11, "unregistered", True, "fresh", "fail"),
        "left by hand.csv": (None, 12, "unregistered", True, "missing", "fail"),
    }
    assert get_mtimes() == mtimes_before
    with pytest.raises(
        QualityGateError,
        match=r"^DQ FAIL: changed file \(.*lost file \(raw_tx/[^)]*/lost\)",
    ):
        ingest.require_valid_storage(damaged, NOON, LIMITS)


def test_bronze_check_detects_missing_and_truncated_files_from_listing(damaged):
    report = ingest.check_bronze(damaged, BronzeLimits(min_bytes=0), day=NOON.date())
    assert index_by_file_name(report.where("dq = 'pass'"), "stored_bytes") == {
        "intact": (13,),
        "empty": (0,),
    }
    assert index_by_file_name(report, "failures").items() >= {
        ("lost", ("lost file",)),
        ("torn", ("changed file",)),
    }


def test_audit_of_empty_lake_returns_no_rows(lake):
    assert to_sorted_tuples(ingest.require_valid_storage(lake, NOON)) == []
