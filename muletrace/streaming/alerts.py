"""Streaming alerts that are raised as transfers arrive and updated by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.functions.clock import DAY, floor_micros, from_instant
from muletrace.functions.reasons import (
    FAN_COUNTERPARTY_THRESHOLD,
    TRANSFERS_PER_HOUR_THRESHOLD,
)
from muletrace.functions.transfers import is_between_distinct_accounts
from muletrace.operators.cleaning import enrich
from muletrace.operators.joins import lookup
from muletrace.operators.patterns import (
    count_daily_round_trips,
    sessionize_daily_activity,
    select_timed_payments,
)
from muletrace.sources.versioned import VersionedTable
from muletrace.streaming.job import TransferStreamJob, deduplicate_stream

_RUN_SCHEMA = "account_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_tx bigint, total_usd double"


class VelocityAlerts(TransferStreamJob):
    """Alerts when an account sends more than five transfers in a one-hour window that slides every 15 minutes."""

    name = "velocity_alerts"

    @property
    def _alerts(self) -> VersionedTable:
        schema = "account_id string, window_start timestamp_ntz, n_out bigint, usd_out double"
        return self._table("alerts", schema, "account_id", "window_start")

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        alerts = (
            self._clean_timely(source, is_between_distinct_accounts())
            .groupBy(
                col("from_account").alias("account_id"),
                window("event_time", "1 hour", "15 minutes"),
            )
            .agg(count("*").alias("n_out"), total("amount_usd").alias("usd_out"))
            .where(col("n_out") > TRANSFERS_PER_HOUR_THRESHOLD)
            .withColumn("window_start", from_instant(col("window.start")))
        )
        return [self._on_change(alerts, self._alerts.commit)]

    def result(self) -> DataFrame:
        return self._alerts.read()


class StructuringRuns(TransferStreamJob):
    """Alerts on two or more payments just under the threshold, each within 24 hours of the previous one.

    A session window would emit nothing until a run closes, and would send all of a high-volume sender's payments to one
    task. Instead, the stream aggregates by sender and day, and each micro-batch rebuilds its senders' runs from those
    aggregates. A late payment that bridges two runs therefore merges them.
    """

    name = "structuring_runs"

    @property
    def _days(self) -> VersionedTable:
        return self._table(
            "days",
            f"{_RUN_SCHEMA}, day timestamp_ntz",
            "account_id",
            "day",
            cluster_by="account_id",
        )

    @property
    def _alerts(self) -> VersionedTable:
        return self._table("alerts", _RUN_SCHEMA, "account_id")

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        daily_totals = (
            self._clean_timely(
                source, is_between_distinct_accounts() & col("is_sub_threshold")
            )
            .groupBy(
                col("from_account").alias("account_id"), window("event_time", "1 day")
            )
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                count("*").alias("n_tx"),
                F.sum("amount_usd").alias("total_usd"),
            )
            .withColumn("day", from_instant(col("window.start")))
        )
        return [self._on_change(daily_totals, self._rebuild_runs, cached=True)]

    def _rebuild_runs(self, batch_id: int, daily_updates: DataFrame) -> None:
        senders = self._days.commit(batch_id, daily_updates).select("account_id")
        self._alerts.commit(
            batch_id,
            sessionize_daily_activity(self._days.read(keys=senders)).where(
                col("n_tx") >= 2
            ),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class FanAlerts(TransferStreamJob):
    """Alerts once when an account reaches ten distinct receivers or senders, and keeps the exact count up to date.

    State is keyed by account pair rather than held as a set per account, so a hub account's counterparties are spread
    across all state stores. Each micro-batch counts only previously unseen pairs.
    """

    name = "fan_alerts"

    _SCHEMA = (
        "account_id string, direction string, alerted_on date, counterparties bigint"
    )
    _KEY = ("account_id", "direction")

    @property
    def _gains(self) -> VersionedTable:
        return self._table(
            "gains", "account_id string, direction string, load date, count bigint"
        )

    @property
    def _counts(self) -> VersionedTable:
        return self._table("counts", self._SCHEMA, *self._KEY, cluster_by="account_id")

    @property
    def _alerts(self) -> VersionedTable:
        return self._table("alerts", self._SCHEMA, *self._KEY)

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        payments = enrich(source, self.fx_rates).where(is_between_distinct_accounts())
        new_pairs = deduplicate_stream(
            payments, ["from_account", "to_account"], F.min("ingest_date").alias("load")
        )
        return [self._on_change(new_pairs, self._count_pairs)]

    def _count_pairs(self, batch_id: int, new_pairs: DataFrame) -> None:
        key = list(self._KEY)
        endpoints = stack(
            lit(2), "from_account", lit("fan_out"), "to_account", lit("fan_in")
        )
        deltas = self._gains.replace(
            new_pairs.select(endpoints.alias(*key), "load")
            .groupBy(*key, "load")
            .count()
        )
        running_count = zero_if_null("counterparties") + F.sum("count").over(
            Window.partitionBy(key).orderBy("load")
        )
        alert_date = F.min(
            when(col("counterparties") >= FAN_COUNTERPARTY_THRESHOLD, col("load"))
        )
        updated_counts = (
            deltas.join(
                self._counts.read(before=batch_id, keys=deltas.select(key)), key, "left"
            )
            .withColumn("counterparties", running_count)
            .groupBy(key)
            .agg(
                coalesce(F.min("alerted_on"), alert_date).alias("alerted_on"),
                F.max("counterparties").alias("counterparties"),
            )
        )
        self._alerts.commit(
            batch_id,
            self._counts.commit(batch_id, updated_counts).where(
                isnotnull("alerted_on")
            ),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class RoundTrips(TransferStreamJob):
    """Counts, per account pair, the transfers followed by one in the opposite direction within a day.

    A stream-stream self-join would emit every matching pair of transfers, which is quadratic for accounts that pay each
    other frequently. Instead, each micro-batch is stored and the affected days are recomputed for its account pairs.
    """

    name = "round_trips"

    @property
    def _ticks(self) -> VersionedTable:
        schema = (
            "from_account string, to_account string, at bigint, n_tx bigint, day bigint"
        )
        return self._table("ticks", schema, partition_by=("day",))

    @property
    def _days(self) -> VersionedTable:
        schema = (
            "origin string, counterparty string, return_day bigint, round_trips bigint, "
            "first_return_ts timestamp_ntz, shortest_minutes bigint"
        )
        return self._table("days", schema, "origin", "counterparty", "return_day")

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        payments = select_timed_payments(
            self._clean_timely(source, is_between_distinct_accounts())
        )
        return [self._on_change(payments, self._recount)]

    def _recount(self, batch_id: int, payments: DataFrame) -> None:
        tx_counts = payments.groupBy("from_account", "to_account", "at").agg(
            count("*").alias("n_tx")
        )
        new_counts = self._ticks.commit(
            batch_id, tx_counts.withColumn("day", floor_micros(col("at"), DAY))
        )
        first_day = new_counts.agg(floor_micros(F.min("at"), DAY)).first()[0]
        if first_day is None:
            return
        pair_key = {
            "low": least("from_account", "to_account"),
            "high": greatest("from_account", "to_account"),
        }
        recent_counts = self._ticks.read(
            where=col("day") >= first_day - DAY
        ).withColumns(pair_key)
        is_forward = col("from_account") < col("to_account")
        affected_pairs = (
            recent_counts.withColumn("is_new", lit(False))
            .union(new_counts.withColumns({**pair_key, "is_new": lit(True)}))
            .groupBy(*pair_key)
            .agg(
                (bool_or("is_new") & bool_or(is_forward) & bool_or(~is_forward)).alias(
                    "affected"
                )
            )
            .where("affected")
        )
        daily_round_trips = count_daily_round_trips(
            lookup(recent_counts, affected_pairs, list(pair_key), "left_semi")
        )
        self._days.commit(
            batch_id, daily_round_trips.where(col("return_day") >= first_day)
        )

    def result(self) -> DataFrame:
        return (
            self._days.read()
            .groupBy("origin", "counterparty")
            .agg(
                F.sum("round_trips").alias("round_trips"),
                F.min("first_return_ts").alias("first_return_ts"),
                F.min("shortest_minutes").alias("shortest_minutes"),
            )
        )
