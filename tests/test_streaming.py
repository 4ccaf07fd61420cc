"""Streaming cases not covered by replay queries: per-load batches, late data, side outputs and mid-batch failures."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from muletrace.sources.versioned import VersionedTable
from muletrace.streaming.alerts import FanAlerts, RoundTrips, StructuringRuns
from muletrace.streaming.ingest import AccountTotals, SilverTransactions
from muletrace.streaming.job import build_stream_session, watch_transfers
from muletrace.streaming.monitors import HourlyFlags, QualityMonitor
from muletrace.streaming.replay import replay_loads
from tests.support import NOON, fail_first_calls, feed, make_transfer, to_sorted_tuples

DAY = timedelta(days=1)


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that appends transfers to the source directory and returns a stream reading from it."""
    session = build_stream_session(spark, state_partitions=2)
    source_dir = str(tmp_path / "inbox")

    def append_transfers(*transfers):
        feed(spark, *transfers).coalesce(1).write.parquet(source_dir, mode="append")
        return watch_transfers(session, source_dir)

    return append_transfers


def test_late_payment_merges_two_structuring_runs(lake, fx_rates, inbox):
    job = StructuringRuns(lake, fx_rates)
    ingest_date = (NOON + 2 * DAY).date()
    job.run(
        inbox(
            *(
                make_transfer("A", receiver, 9000.0, ts)
                for ts in (NOON, NOON + 2 * DAY)
                for receiver in "BC"
            )
        )
    )
    assert job.result().count() == 2

    job.run(
        inbox(
            make_transfer("A", "B", 9000.0, NOON + DAY, ingest_date=ingest_date),
            make_transfer("A", "B", 9000.0, NOON, ingest_date=ingest_date),
        )
    )
    assert to_sorted_tuples(job.result()) == [("1_A", NOON, NOON + 2 * DAY, 5, 45000)]


def test_upserted_rows_are_compressed_with_zstandard(lake, fx_rates, inbox):
    job = AccountTotals(lake, fx_rates)
    job.run(inbox(make_transfer("A", "B")))
    assert job.result().count() == 2
    assert {
        file.suffixes[-2] for file in Path(lake.root).rglob("version=*/*.parquet")
    } == {".zstd"}


def test_watermark_keeps_oldest_on_time_row_after_latest_and_future_timestamps(
    lake, fx_rates, inbox
):
    job = HourlyFlags(lake, fx_rates)
    midnight = datetime(2022, 9, 1)
    latest_valid_ts = midnight + 3 * DAY - timedelta(microseconds=1)
    overrides = {"ingest_date": latest_valid_ts.date()}
    future_row = make_transfer("A", "B", ts=datetime(2031, 1, 1), **overrides)
    late_row = make_transfer("A", "B", ts=midnight - DAY, **overrides)

    for rows in (
        [make_transfer("A", "B", ts=latest_valid_ts), future_row],
        [late_row],
        [make_transfer("A", "B", ts=midnight, **overrides)],
    ):
        job.run(inbox(*rows))

    assert to_sorted_tuples(job.result().select("hour_start", "n_tx")) == [
        (midnight, 1),
        (datetime(2022, 9, 3, 23), 1),
    ]
    assert to_sorted_tuples(job.set_aside()) == to_sorted_tuples([future_row, late_row])


def test_duplicates_share_one_state_entry_and_expired_state_is_evicted(
    lake, fx_rates, inbox
):
    job = HourlyFlags(lake, fx_rates)
    state_operators = []
    for day in (0, 5, 6):
        queries = job.start(inbox(*[make_transfer("A", "B", ts=NOON + day * DAY)] * 50))
        for query in queries:
            query.awaitTermination()
        state_operators.append(queries[0].lastProgress["stateOperators"])

    assert [operator["numRowsUpdated"] for operator in state_operators[0]] == [1, 1]
    assert [operator["numRowsRemoved"] for operator in state_operators[2]] == [1, 1]
    assert to_sorted_tuples(job.result().select("n_tx")) == [(1,)] * 3


def test_detects_round_trips_when_transfers_arrive_out_of_order(lake, fx_rates, inbox):
    job = RoundTrips(lake, fx_rates)
    job.run(inbox(make_transfer("B", "A", ts=NOON + DAY)))
    job.run(
        inbox(
            *(
                make_transfer("A", "B", usd, ingest_date=(NOON + DAY).date())
                for usd in (1.0, 2.0)
            )
        )
    )
    job.run(inbox(make_transfer("A", "B", ts=NOON + 2 * DAY)))
    assert to_sorted_tuples(job.result()) == [
        ("1_A", "1_B", 2, NOON + DAY, 1440),
        ("1_B", "1_A", 1, NOON + 2 * DAY, 1440),
    ]


def test_batch_retry_after_partial_write_is_idempotent(
    lake, fx_rates, inbox, monkeypatch
):
    job = FanAlerts(lake, fx_rates)
    job.run(inbox(*(make_transfer("A", f"R{n}") for n in range(9))))
    fail_first_calls(
        monkeypatch,
        VersionedTable,
        "commit",
        when=lambda table, *_: table.name.endswith("/alerts"),
    )
    with pytest.raises(StreamingQueryException):
        job.run(
            inbox(*(make_transfer("A", f"R{n}", ts=NOON + DAY) for n in range(7, 11)))
        )

    job.run(
        inbox(
            make_transfer("A", "R0", ts=NOON + 2 * DAY),
            make_transfer("A", "R11", ts=NOON + 2 * DAY),
        )
    )
    assert to_sorted_tuples(job.result()) == [
        ("1_A", "fan_out", (NOON + DAY).date(), 12)
    ]


def test_rows_without_fx_rate_are_quarantined(lake, fx_rates, inbox):
    job = SilverTransactions(lake, fx_rates)
    missing_rate_rows = [
        make_transfer("A", "B", payment_currency=currency)
        for currency in ("Doubloon", None)
    ]
    job.run(inbox(make_transfer("A", "B"), *missing_rate_rows))
    assert (job.result().count(), to_sorted_tuples(job.set_aside())) == (
        1,
        to_sorted_tuples(missing_rate_rows),
    )


def test_quality_monitor_continues_after_bad_load_and_updates_result(
    lake, fx_rates, inbox
):
    job = QualityMonitor(lake, fx_rates, interval="100 milliseconds")
    [query] = job.start(inbox(make_transfer("A", None)))
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(job.result().select("n_rows", "passed")) == [(1, False)]
        inbox(*[make_transfer("A", "B")] * 19)
        query.processAllAvailable()
        assert to_sorted_tuples(job.result().select("n_rows", "passed")) == [(20, True)]
    finally:
        query.stop()


def test_totals_are_correct_after_compaction_on_sixteenth_batch(spark, lake, fx_rates):
    days = [NOON + day * DAY for day in range(17)]
    duplicates = (make_transfer("A", "R0", ingest_date=day.date()) for day in days)
    transfers = feed(
        spark,
        *(make_transfer("A", f"R{n}", ts=day) for n, day in enumerate(days)),
        *duplicates,
    ).coalesce(1)
    totals = replay_loads(AccountTotals(lake, fx_rates), transfers).select(
        "account_id", "out_tx", "in_tx"
    )

    assert to_sorted_tuples(totals) == to_sorted_tuples(
        [("1_A", 17, 0), *((f"1_R{n}", 0, 1) for n in range(17))]
    )
    assert VersionedTable(
        lake, "streams/account_totals/accounts", ""
    ).last_commit().live == [15, 16]
