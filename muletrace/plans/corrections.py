"""Keep the merged Silver table in sync with the valid Bronze files as files are added, replaced and repaired.

A day's valid files make up that day's load, whose checksum is the sum of the file checksums. If the previously merged
files still match the stored checksum, only newer files are read. Otherwise a file has been replaced or lost, and all of
the day's files are reconciled with its stored transfers. In both cases only the changes are written, in a single commit.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, lit

from muletrace.errors import LoadChangedError
from muletrace.functions.arithmetic import total
from muletrace.functions.clock import to_epoch_micros
from muletrace.operators.feed import parse_transfers, find_rejected_lines
from muletrace.operators.quality import (
    BronzeLimits,
    bronze_gate,
    enforce_bronze_gate,
    storage_gate,
)
from muletrace.plans.incremental import merged_silver, update_silver
from muletrace.plans.loads import Load, Update, applied_loads, transfer_days
from muletrace.plans.stages import once
from muletrace.session import run_concurrently
from muletrace.sources.bronze import BronzeStore
from muletrace.sources.lake import Lake
from muletrace.sources.scratch import materialize, materialize_measured

DELIVERY_QUARANTINE_TABLE = "quarantine/deliveries"

_EMPTY_LOAD = Load(rows=0, checksum=0, days=[], version=-1, last_file=[-(2**63), 0])


def validate_daily_files(
    lake: Lake, day: date, limits: BronzeLimits, now: datetime | None = None
) -> DataFrame:
    """Return the quality gate result for each file landed on ``day``, as of ``now`` (default: its ingestion time).

    A file that has since been lost or modified in storage fails, regardless of its receipt.
    """
    ingestion_ts = col("ingestion_timestamp")
    landed_files = BronzeStore(lake).inventory(day).where(isnotnull("delivery_id"))
    return storage_gate(
        landed_files.withColumn(
            "place", array(to_epoch_micros(ingestion_ts), "delivery_id")
        ),
        now or ingestion_ts,
        limits,
    )


def merge_files(
    lake: Lake,
    day: date,
    gate_results: DataFrame,
    fx_rates: DataFrame,
    trigger_delivery_id: int | None = None,
) -> Load:
    """Merge the files that passed validation into Silver as the load for ``day``, and return that load.

    ``gate_results`` is the materialized output of :func:`validate_daily_files`. Retracted transfers are attributed to
    ``trigger_delivery_id``, which defaults to the day's last delivery.
    """
    base_commit = merged_silver(lake).last_commit()
    load_name = day.isoformat()
    loads = applied_loads(base_commit)
    previous_load = loads.get(load_name, _EMPTY_LOAD)
    is_valid = col("dq") == "pass"
    is_new = col("place") > lit(previous_load.last_file).cast("array<bigint>")
    total_checksum, new_files_checksum, last_file = gate_results.agg(
        total("checksum", is_valid),
        total("checksum", is_valid & is_new),
        F.max("place"),
    ).first()
    if not last_file or int(total_checksum) == previous_load.checksum:
        return previous_load
    if not previous_load.last_file:
        raise LoadChangedError(
            f"The load of {load_name} was merged from a table, and files cannot add to it."
        )

    is_append_only = (
        int(total_checksum) - int(new_files_checksum) == previous_load.checksum
    )
    lines = BronzeStore(lake).lines(
        gate_results.where(is_valid & is_new if is_append_only else is_valid), day
    )
    parsed = parse_transfers(lines, "delivery_id").withColumn("ingest_date", lit(day))
    transfers, stats = materialize_measured(
        parsed, "load", rows=count("*"), days=transfer_days()
    )
    retained_load, replaced_load = (
        (previous_load, _EMPTY_LOAD) if is_append_only else (_EMPTY_LOAD, previous_load)
    )
    load = Load(
        retained_load.rows + stats["rows"],
        int(total_checksum),
        sorted({*retained_load.days, *stats["days"]}),
        base_commit.version + 1,
        last_file,
    )
    update = Update(
        base_commit,
        transfers,
        [] if is_append_only else [load_name],
        {*replaced_load.days, *stats["days"]},
        loads | {load_name: load},
    )
    update_silver(
        lake,
        update,
        fx_rates,
        last_file[1] if trigger_delivery_id is None else trigger_delivery_id,
    )
    return load


def apply_delivery(
    lake: Lake,
    delivery_id: int,
    deliveries: DataFrame,
    lines: DataFrame,
    fx_rates: DataFrame,
    limits: BronzeLimits = BronzeLimits(),
) -> None:
    """Land and validate one of the ``deliveries``, then merge it into Silver, even if its day was already merged.

    The file replaces any earlier file with the same name and day, even if it fails the quality gate and contributes no
    rows. Transfers no longer present in any valid file are retracted, and all others keep their IDs. Malformed lines
    are written to ``quarantine/deliveries``.

    Raises ``QualityGateError``, after all processing is complete, if and only if this file fails. The operation is
    idempotent: an interrupted run can be retried, and rerunning a completed one changes nothing.
    """
    bronze = BronzeStore(lake)
    is_current_delivery = col("delivery_id") == delivery_id
    bronze.land(deliveries.where(is_current_delivery), lines.where(is_current_delivery))
    delivery_result = bronze_gate(
        bronze.receipts().where(is_current_delivery), col("ingestion_timestamp"), limits
    )
    if not (result_rows := delivery_result.collect()):
        raise ValueError(f"There is no delivery {delivery_id}.")
    day = result_rows[0].ingest_date

    def quarantine_rejected_lines() -> None:
        lake.write(
            f"{DELIVERY_QUARANTINE_TABLE}/delivery_id={delivery_id}",
            find_rejected_lines(lines.where(is_current_delivery), "line_no"),
        )

    def validate_and_merge() -> DataFrame:
        gate_results = materialize(validate_daily_files(lake, day, limits), "verdicts")
        merge_files(lake, day, gate_results, fx_rates, delivery_id)
        return gate_results

    gate_results, _ = run_concurrently(
        lake.spark,
        validate_and_merge,
        lambda: once(lake, f"quarantine/{delivery_id}", quarantine_rejected_lines),
    )
    enforce_bronze_gate(
        delivery_result
        if result_rows[0].dq == "fail"
        else gate_results.where(is_current_delivery)
    )
