"""Ingest delivered files: land, validate and parse them."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when

from muletrace.errors import QualityGateError
from muletrace.operators.feed import parse_transfers, find_rejected_lines
from muletrace.operators.headed_csv import TIME_FORMATS, read_by_header
from muletrace.operators.inference import infer_columns
from muletrace.operators.quality import (
    BronzeLimits,
    bronze_gate,
    enforce_bronze_gate,
    storage_gate,
)
from muletrace.sources.bronze import BronzeStore, previous_delivery_id
from muletrace.sources.lake import (
    BRONZE_AUDIT,
    BRONZE_GATE,
    INFERRED_COLUMNS,
    REJECTED_IMPORTS,
    REJECTED_LINES,
    Lake,
)
from muletrace.sources.scratch import materialize
from muletrace.sources.text_files import read_lines
from muletrace.sources.versioned import VersionedTable

_OUTCOME_SCHEMA = (
    "delivery_id bigint, bronze_key string, size_bytes bigint, outcome string, message string, "
    "replaced_delivery_id bigint"
)

_log = logging.getLogger("muletrace")


@dataclass(frozen=True)
class Retries:
    """Maximum retries for each ingestion step, with exponential backoff (the delay doubles on each retry)."""

    landing: int = 2
    check: int = 1
    first_pause_seconds: float = 10


def _run_with_retries(
    step: Callable[[], object], retries: int, first_pause_seconds: float
) -> None:
    for attempt in range(retries):
        try:
            step()
            return
        except (PySparkException, Py4JError, OSError):
            _log.warning("%s failed; trying again", step.__name__, exc_info=True)
            time.sleep(first_pause_seconds * 2**attempt)
    step()


def ingest(
    lake: Lake,
    deliveries: DataFrame,
    lines: DataFrame,
    limits: BronzeLimits = BronzeLimits(),
    retries: Retries = Retries(),
) -> DataFrame:
    """Land each new delivery, validate it from its receipt and record the outcome. Return all outcomes so far.

    A delivery that fails the quality gate stays in Bronze and does not block the others. Both steps skip deliveries
    they have already recorded, so retries and restarts create no duplicates.
    """
    bronze = BronzeStore(lake)
    outcomes = VersionedTable(lake, "bronze/outcomes", _OUTCOME_SCHEMA)

    def land() -> None:
        bronze.land(deliveries, lines)

    def check() -> None:
        receipts = bronze.receipts().withColumn(
            "replaced_delivery_id", previous_delivery_id()
        )
        pending_receipts = receipts.join(outcomes.read(), "delivery_id", "left_anti")
        if pending_receipts.isEmpty():
            return
        has_failed = col("dq") == "fail"
        outcome_columns = {
            "outcome": when(has_failed, "FAILED").otherwise("SUCCESS"),
            "message": when(
                has_failed, concat(lit(QualityGateError.PREFIX), "failures")
            ),
        }
        outcomes.append(
            bronze_gate(
                pending_receipts, col("ingestion_timestamp"), limits
            ).withColumns(outcome_columns)
        )

    _run_with_retries(land, retries.landing, retries.first_pause_seconds)
    _run_with_retries(check, retries.check, retries.first_pause_seconds)
    return outcomes.read()


def require_valid_deliveries(
    lake: Lake, deliveries: DataFrame, limits: BronzeLimits = BronzeLimits()
) -> None:
    """Raise ``QualityGateError`` if any of these landed ``deliveries`` fails validation. Other files are ignored."""
    receipts = BronzeStore(lake).receipts().join(deliveries, "delivery_id", "left_semi")
    enforce_bronze_gate(bronze_gate(receipts, col("ingestion_timestamp"), limits))


def check_bronze(
    lake: Lake,
    limits: BronzeLimits = BronzeLimits(),
    now: datetime | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write and return the quality gate report on the Bronze files for ``day`` (default: all days).

    If ``now`` is omitted, each file is validated as of its ingestion time. Files are listed but not read, and any that
    have been lost or modified in storage fail.
    """
    landed_files = BronzeStore(lake).inventory(day).where(isnotnull("delivery_id"))
    return lake.write(
        BRONZE_GATE,
        storage_gate(landed_files, now or col("ingestion_timestamp"), limits),
    )


def audit_storage(
    lake: Lake,
    now: datetime,
    limits: BronzeLimits = BronzeLimits(),
    day: date | None = None,
) -> DataFrame:
    """Read all Bronze files for ``day`` (default: all days), then write and return the audit result for each key.

    Unlike :func:`check_bronze`, this checks each file's content and also lists files that have no receipt. It does not
    modify files or receipts, and returns the report even if files fail.
    """
    gate_results = storage_gate(
        BronzeStore(lake).inventory(day, read_content=True), now, limits
    )
    report_columns = (
        "receipt_bytes",
        "stored_bytes",
        "state",
        "size_ok",
        "stamp_state",
        "dq",
        "failures",
    )
    return lake.write(BRONZE_AUDIT, gate_results.select("bronze_key", *report_columns))


def require_valid_storage(
    lake: Lake,
    now: datetime,
    limits: BronzeLimits = BronzeLimits(),
    day: date | None = None,
) -> DataFrame:
    """Run :func:`audit_storage` and return its report, raising ``QualityGateError`` if any file failed."""
    report = audit_storage(lake, now, limits, day)
    enforce_bronze_gate(report)
    return report


def quarantine(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write and return the malformed ``lines``, with their source position and rejection reason."""
    return lake.write(
        REJECTED_LINES,
        find_rejected_lines(
            lines, *(column for column in lines.columns if column != "line")
        ),
    )


def read_transfers(lake: Lake, lines: DataFrame, *keep: str) -> DataFrame:
    """Parse ``lines`` into typed transfers, with the ``keep`` columns first. Malformed lines are quarantined."""
    quarantine(lake, lines)
    return parse_transfers(lines, *keep)


def import_by_header(
    lake: Lake,
    lines: DataFrame,
    time_formats: Sequence[str] = TIME_FORMATS,
    file: str = "delivery_id",
) -> DataFrame:
    """Parse the numbered ``lines`` of files with differing headers into typed transfers with their source position.

    Malformed lines, and all lines of a file whose header is missing a column, are quarantined without failing the job.
    """
    parsed = materialize(read_by_header(lines, file, time_formats), "imported")
    lake.write(
        REJECTED_IMPORTS,
        parsed.where(isnotnull("reason")).select(file, "line_no", "reason", "line"),
    )
    return parsed.where(isnull("reason")).drop("reason", "line")


def import_folder(
    lake: Lake, folder: str, time_formats: Sequence[str] = TIME_FORMATS
) -> DataFrame:
    """Run :func:`import_by_header` on a folder of CSV files, identifying each file by ``file_path``."""
    return import_by_header(
        lake, read_lines(lake.spark, folder, per_file=True), time_formats, "file_path"
    )


def infer_folder_schemas(
    lake: Lake,
    folder: str,
    share: float = 0.95,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Write and return the inferred schema of each CSV file in a folder. The files may have any headers."""
    lines = read_lines(lake.spark, folder, per_file=True)
    return lake.write(
        INFERRED_COLUMNS, infer_columns(lines, "file_path", share, time_formats)
    )
