"""Tests for text file sources, the Bronze layer and the ingestion pipeline. All file contents are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from muletrace import schemas
from muletrace.cli import main
from muletrace.errors import QualityGateError
from muletrace.operators.quality import BronzeLimits, enforce_bronze_gate
from muletrace.plans import ingest
from muletrace.plans.detection import load_truth
from muletrace.plans.profile import profile_feed
from muletrace.queries import intake, streams
from muletrace.queries.upstream_sql import PARSED_LINES_CTE
from muletrace.session import clone_session
from muletrace.sources.bronze import CONTENT_PATH, BronzeStore
from muletrace.sources.lake import REJECTED_IMPORTS, SHORT_PATTERN_LINES
from muletrace.sources.text_files import export_deliveries, read_drop_folder, read_lines
from muletrace.sources.versioned import VersionedTable
from tests.support import (
    HEADER,
    NOON,
    assert_same_rows,
    fail_first_calls,
    feed,
    keyed,
    make_transfer,
    run_sql,
    table,
    to_sorted_tuples,
    write_inputs,
)

ONE_HOUR_LATER = NOON + timedelta(hours=1)


@pytest.fixture(scope="module")
def fragmented(spark):
    """A session that reads even a small file in many splits and sorts it into many partitions."""
    settings = {
        "spark.sql.files.maxPartitionBytes": 300,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, settings)


def make_deliveries(spark, *files):
    """Build the deliveries and lines DataFrames from (id, name, timestamp, lines) tuples."""
    lines = [
        (delivery_id, line_no, line)
        for delivery_id, _, _, content in files
        for line_no, line in enumerate(content)
    ]
    deliveries = table(spark, schemas.FEED_DELIVERIES, *(file[:3] for file in files))
    return deliveries, table(spark, schemas.FEED_LINES, *lines)


def read_bronze_lines(bronze):
    return to_sorted_tuples(bronze.lines(bronze.manifest()).select("line"))


def test_line_order_is_preserved_across_splits_and_files(fragmented, tmp_path):
    lines = ["x" * (i * 37 % 400) for i in range(40)]
    (tmp_path / "a.txt").write_text("\r\n".join(lines[:25]))
    (tmp_path / "b.txt").write_text("\n".join(lines[25:]) + "\n")
    assert_same_rows(
        read_lines(fragmented, str(tmp_path)).select("line_no", "line"),
        enumerate(lines, 1),
    )


def test_pattern_file_is_parsed_across_splits(fragmented, lake, tmp_path):
    long_block = [f"t,1,A{i},2,B" for i in range(200)]
    content = [
        "BEGIN LAUNDERING ATTEMPT - STACK",
        "BEGIN LAUNDERING ATTEMPT - cycle",
        *long_block,
        "too,short",
    ]
    (tmp_path / "patterns.txt").write_text(
        "\n".join([*content, "END LAUNDERING ATTEMPT", *long_block])
    )

    ground_truth = load_truth(
        lake, read_lines(fragmented, str(tmp_path / "patterns.txt"))
    )

    assert_same_rows(
        ground_truth,
        [(i + 3, 1, "UNKNOWN", f"1_A{i}", "2_B", None) for i in range(200)],
    )
    assert to_sorted_tuples(lake.read(SHORT_PATTERN_LINES)) == [(203, 1, "too,short")]


def test_file_round_trips_through_bronze_byte_for_byte(fragmented, lake, tmp_path):
    content = "".join(f' "{number}", é\t,\n\n' for number in range(150)).encode()
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "a [b]+c%20.csv").write_bytes(content)
    (drop_dir / "empty.csv").touch()
    bronze = BronzeStore(lake)

    bronze.land(*read_drop_folder(fragmented, str(drop_dir)))
    export_deliveries(
        table(
            fragmented, schemas.FEED_LINES, *bronze.lines(bronze.manifest()).collect()
        ),
        str(tmp_path / "out"),
    )

    sizes = {
        key.rpartition("/")[2]: row.size_bytes
        for key, row in keyed(bronze.manifest(), "bronze_key").items()
    }
    assert sizes == {"a [b]+c%20.csv": len(content), "empty.csv": 0}
    parts = sorted((tmp_path / "out").glob("delivery_id=*/part-*"))
    assert len(parts) > 1
    assert b"".join(part.read_bytes() for part in parts) == content


def test_already_ingested_file_is_skipped(spark, lake, tmp_path):
    drop_dir = tmp_path / "drop"
    bronze = BronzeStore(lake)
    drop_dir.mkdir()
    (drop_dir / "first.csv").write_text("old")
    bronze.land(*read_drop_folder(spark, str(drop_dir)))
    assert [
        to_sorted_tuples(df)
        for df in read_drop_folder(spark, str(drop_dir), bronze.receipts())
    ] == [[], []]

    (drop_dir / "second.csv").write_text("new")
    deliveries, lines = read_drop_folder(spark, str(drop_dir), bronze.receipts())
    assert to_sorted_tuples(
        lines.join(deliveries, "delivery_id", "full").select("file_name", "line")
    ) == [("second.csv", "new")]


def test_redelivery_overwrites_only_its_own_key(spark, lake):
    bronze = BronzeStore(lake)
    bronze.land(
        *make_deliveries(
            spark,
            (1, "a", NOON, ["old", "older"]),
            (2, "b", NOON, ["kept"]),
            (3, "c", NOON, ["gone"]),
        )
    )
    untouched_files = set(
        Path(lake.path(CONTENT_PATH)).glob("ingest_date=2022-09-01/file=b/*")
    )

    bronze.land(
        *make_deliveries(
            spark,
            (4, "a", ONE_HOUR_LATER, ["new"]),
            (5, "c", ONE_HOUR_LATER, []),
            (0, "b", NOON, ["overtaken"]),
        )
    )

    assert read_bronze_lines(bronze) == [("kept",), ("new",)]
    assert to_sorted_tuples(
        bronze.lines(bronze.receipts()).select("line")
    ) == read_bronze_lines(bronze)
    assert to_sorted_tuples(bronze.manifest().select("delivery_id", "size_bytes")) == [
        (2, 5),
        (4, 4),
        (5, 0),
    ]
    assert untouched_files and all(path.exists() for path in untouched_files)


def test_file_with_long_unicode_name_can_be_ingested_and_overwritten(spark, lake):
    bronze = BronzeStore(lake)
    name = "выписка/по переводам=" * 6 + ".csv"
    bronze.land(
        *make_deliveries(
            spark,
            (1, name, NOON, ["old"]),
            (2, name + "x", NOON, ["kept"]),
            (3, "", NOON, ["unnamed"]),
        )
    )
    bronze.land(*make_deliveries(spark, (4, name, ONE_HOUR_LATER, ["new"])))

    assert to_sorted_tuples(bronze.lines(bronze.receipts()).select("line")) == [
        ("kept",),
        ("new",),
        ("unnamed",),
    ]
    assert (
        keyed(bronze.manifest(), "delivery_id")[4].bronze_key
        == f"raw_tx/ingest_date=2022-09-01/{name}"
    )


def test_line_with_byte_order_mark_is_counted_once(spark, tmp_path):
    valid_line = "2022/09/01 10:00,1,A,1,B,1,Euro,1,Euro,Wire,0"
    lines = [
        (1, 1, "\ufeff" + valid_line),
        (1, 2, valid_line),
        (2, 1, "\ufeff" + HEADER),
        (2, 2, "\ufdd0" + valid_line),
        (2, 3, ""),
    ]
    input_dir = write_inputs(tmp_path, feed_lines=lines)

    assert to_sorted_tuples(
        intake.feed_csv_read(spark, input_dir).select("delivery_id")
    ) == [(1,)]
    assert to_sorted_tuples(
        intake.feed_rejects(spark, input_dir).select("delivery_id", "line_no")
    ) == [(1, 1), (2, 1), (2, 2)]
    assert [
        row[:4]
        for row in to_sorted_tuples(streams.stream_feed_ingest(spark, input_dir))
    ] == [(1, 1, 1, 0), (2, 0, 2, 1)]


def test_files_with_different_layouts_are_imported_by_header(lake, tmp_path):
    base_line = ",01,A,2,B,1.5,Euro,-2,Yen,Wire,1"
    reversed_header = ",".join(reversed(HEADER.split(",")))
    invalid_lines = {
        "timestamp": [
            "2022-02-30 10:00" + base_line,
            "2022/09/01T10:00" + base_line,
            " 2022-09-01 10:00" + base_line,
        ],
        "quoting": [
            '"' + base_line,
            base_line.replace("Wire", 'Wi"re'),
            base_line.replace("Wire", '"Wi"re'),
        ],
        "field_count": [base_line + ","],
        "amount": [base_line.replace("1.5", "1e5")],
        "label": [base_line + "1"],
    }
    files = {
        "a.csv": [
            "",
            "\ufeff" + HEADER,
            "2022/09/01 10:00" + base_line,
            HEADER,
            "",
            *sum(invalid_lines.values(), []),
        ],
        "b.csv": [
            f'"Note, free",{reversed_header}',
            'x,"0"," a ""b"", c",Yen,"",Euro,3,S,2,R,1,2022-09-01T10:00:59',
        ],
        "c.csv": [HEADER.replace("To Bank,Account", "To Bank,Payee"), base_line],
    }
    (tmp_path / "drop").mkdir()
    for name, lines in files.items():
        (tmp_path / "drop" / name).write_text("\n".join(lines))

    assert to_sorted_tuples(
        ingest.import_folder(lake, str(tmp_path / "drop")).drop("file_path")
    ) == [
        (
            2,
            datetime(2022, 9, 1, 10, 0, 59),
            "1",
            "S",
            "2",
            "R",
            3,
            "Euro",
            None,
            "Yen",
            ' a "b", c',
            0,
        ),
        (
            3,
            datetime(2022, 9, 1, 10),
            "01",
            "A",
            "2",
            "B",
            1.5,
            "Euro",
            -2,
            "Yen",
            "Wire",
            1,
        ),
    ]
    expected_rejects = [
        ("header", base_line),
        *((reason, line) for reason, lines in invalid_lines.items() for line in lines),
    ]
    assert_same_rows(
        lake.read(REJECTED_IMPORTS).select("reason", "line"), expected_rejects
    )


def test_import_by_header_matches_strict_reader_on_files_with_standard_header(
    spark, sample_dir
):
    expected_sql = f"""
        WITH {PARSED_LINES_CTE} SELECT * FROM parsed WHERE delivery_id IN (
            SELECT delivery_id FROM feed_lines WHERE line <> '' GROUP BY ALL HAVING min_by(line, line_no) = '{HEADER}')
    """
    imported = (
        intake.feed_import_by_header(spark, sample_dir, ["yyyy/MM/dd HH:mm"])
        .drop("line_no")
        .toArrow()
    )
    assert imported.num_rows > 0
    assert_same_rows(imported, run_sql(sample_dir, expected_sql))


def test_import_accepts_custom_timestamp_formats(spark, lake):
    _, lines = make_deliveries(
        spark, (1, "a", NOON, [HEADER, "01.09.2022,,,,,,,,,,", "01x09x2022,,,,,,,,,,"])
    )
    assert to_sorted_tuples(
        ingest.import_by_header(lake, lines, ["dd.MM.yyyy"]).select("ts")
    ) == [(datetime(2022, 9, 1),)]


def test_cli_quality_checks_fail_only_on_newly_ingested_files(spark, lake, tmp_path):
    BronzeStore(lake).land(*make_deliveries(spark, (1, "old and small", NOON, ["x"])))
    (tmp_path / "sound.csv").write_text("long enough")
    (tmp_path / "small.csv").write_text("x")

    def run_cli(command):
        return main([*command.split(), "--min-bytes", "5", "--lake", lake.root], spark)

    assert [
        run_cli(f"ingest --feed {tmp_path}/sound.csv"),
        run_cli("check-bronze"),
    ] == [0, 0]
    assert [
        run_cli(f"ingest --feed {tmp_path}/small.csv"),
        run_cli("check-bronze --day 2022-09-01"),
    ] == [1, 1]


def test_ingest_retries_and_records_each_delivery_once(spark, lake, monkeypatch):
    files = [(1, "a", NOON, ["long enough"]), (2, "a", ONE_HOUR_LATER, ["no"])]
    settings = {
        "limits": BronzeLimits(min_bytes=5),
        "retries": ingest.Retries(first_pause_seconds=0),
    }
    fail_first_calls(monkeypatch, VersionedTable, "append", times=2)
    fail_first_calls(monkeypatch, ingest, "bronze_gate")

    ingest.ingest(lake, *make_deliveries(spark, files[0]), **settings)
    ingest.ingest(lake, *make_deliveries(spark, *files), **settings)
    outcomes = ingest.ingest(lake, *make_deliveries(spark, *files), **settings)

    assert to_sorted_tuples(outcomes.drop("bronze_key")) == [
        (1, 12, "SUCCESS", None, None),
        (2, 3, "FAILED", "DQ FAIL: size 3 < 5", 1),
    ]
    assert read_bronze_lines(BronzeStore(lake)) == [("no",)]


def test_ingest_raises_after_exhausting_retries_and_can_be_resumed(
    spark, lake, monkeypatch
):
    delivery = make_deliveries(spark, (1, "a", NOON, ["line"]))
    fail_first_calls(monkeypatch, ingest, "bronze_gate", times=2)
    with pytest.raises(OSError):
        ingest.ingest(lake, *delivery, retries=ingest.Retries(first_pause_seconds=0))
    assert ingest.ingest(lake, *delivery).count() == 1


def test_bronze_gate_enforces_size_and_freshness(spark, lake):
    BronzeStore(lake).land(*make_deliveries(spark, (1, "a", NOON, ["1234"])))
    enforce_bronze_gate(
        ingest.check_bronze(
            lake, BronzeLimits(min_bytes=5), now=NOON + timedelta(hours=48)
        )
    )
    with pytest.raises(QualityGateError, match="^DQ FAIL: size 5 < 6; stale"):
        enforce_bronze_gate(
            ingest.check_bronze(
                lake,
                BronzeLimits(min_bytes=6),
                now=NOON + timedelta(hours=48, seconds=1),
            )
        )


def test_profile_reports_schema_sample_and_preview(spark, lake):
    lines = table(
        spark,
        schemas.PATTERN_LINES,
        *((line_no, f"line {line_no}") for line_no in range(50, 0, -1)),
    )
    profile_feed(lake, feed(spark, *[make_transfer("A", "B")] * 9), lines)

    assert lake.read_report("feed_schema")[0] == {
        "column": "ts",
        "type": "timestamp_ntz",
    }
    assert len(lake.read_report("feed_sample")) == 5
    assert [row["line_no"] for row in lake.read_report("pattern_preview")] == list(
        range(1, 31)
    )
