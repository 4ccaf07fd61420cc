"""Streaming ingestion: parse delivered files into typed transfers, and load raw transfers into the Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from muletrace.functions.arithmetic import total
from muletrace.operators.accounts import account_totals
from muletrace.operators.cleaning import find_transfers_without_rate
from muletrace.operators.feed import (
    is_blank_or_header,
    parse_transfers,
    find_rejected_lines,
)
from muletrace.schemas import CLEAN, FEED, TRANSFERS, to_ddl
from muletrace.sources.versioned import VersionedTable
from muletrace.streaming.job import StreamJob, TransferStreamJob


class FeedIngest(StreamJob):
    """Appends transfers from CSV files as they arrive, and quarantines invalid lines."""

    name = "feed_ingest"

    @property
    def transfers(self) -> VersionedTable:
        """The table of typed transfers parsed from valid lines."""
        return self._table("transfers", f"delivery_id bigint, {to_ddl(FEED)}")

    @property
    def quarantine(self) -> VersionedTable:
        """The table of invalid lines and their rejection reasons."""
        return self._table(
            "quarantine", "delivery_id bigint, reason string, n_fields int, line string"
        )

    @property
    def _skipped(self) -> VersionedTable:
        return self._table("skipped", "delivery_id bigint, n_skipped bigint")

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        return [self._on_change(source, self._sort_lines, cached=True)]

    def _sort_lines(self, batch_id: int, lines: DataFrame) -> None:
        skipped_counts = (
            lines.where(is_blank_or_header())
            .groupBy("delivery_id")
            .agg(count("*").alias("n_skipped"))
        )
        self.transfers.commit(batch_id, parse_transfers(lines, "delivery_id"))
        self.quarantine.commit(batch_id, find_rejected_lines(lines, "delivery_id"))
        self._skipped.commit(batch_id, skipped_counts)

    def result(self) -> DataFrame:
        """Return each delivery's stored valid, rejected and skipped line counts, and its transfer time range."""
        valid_df = self.transfers.read().select(
            "delivery_id", "ts", lit(1).alias("n_valid")
        )
        rejected_df = self.quarantine.read().select(
            "delivery_id", lit(1).alias("n_rejected")
        )
        return (
            valid_df.unionByName(rejected_df, allowMissingColumns=True)
            .unionByName(self._skipped.read(), allowMissingColumns=True)
            .groupBy("delivery_id")
            .agg(
                *(
                    total(name).alias(name)
                    for name in ("n_valid", "n_rejected", "n_skipped")
                ),
                F.min("ts").alias("min_ts"),
                F.max("ts").alias("max_ts"),
            )
        )


class SilverTransactions(TransferStreamJob):
    """Appends cleaned, deduplicated transfers, and quarantines rows whose currency has no FX rate."""

    name = "silver_transactions"

    @property
    def _transactions(self) -> VersionedTable:
        return self._table("transactions", to_ddl(CLEAN))

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        return [
            self._on_change(self._clean(source), self._transactions.commit),
            self._append(find_transfers_without_rate(source, self.fx_rates), "no_rate"),
        ]

    def result(self) -> DataFrame:
        return self._transactions.read()

    def set_aside(self) -> DataFrame:
        """Return the raw rows quarantined for a missing FX rate."""
        return self.lake.spark.read.schema(TRANSFERS).parquet(self._path("no_rate"))


class AccountTotals(TransferStreamJob):
    """Upserts the running totals, label and latest activity time of each account in a micro-batch."""

    name = "account_totals"

    @property
    def _accounts(self) -> VersionedTable:
        schema = (
            "account_id string, bank string, out_tx bigint, in_tx bigint, out_usd double, in_usd double, "
            "is_laundering_account int, last_ts timestamp_ntz"
        )
        return self._table("accounts", schema, "account_id")

    def start(self, source: DataFrame) -> list[StreamingQuery]:
        return [
            self._on_change(
                account_totals(self._clean(source), last_ts=F.max("ts")),
                self._accounts.commit,
            )
        ]

    def result(self) -> DataFrame:
        return self._accounts.read()
