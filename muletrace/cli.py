"""Command-line interface with one subcommand per job. Commands exit with status 1 if a quality gate fails."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from muletrace import schemas
from muletrace.errors import QualityGateError
from muletrace.model.risk_model import BoostingParams
from muletrace.operators.alerts import QUEUE_SIZE
from muletrace.operators.headed_csv import TIME_FORMATS
from muletrace.operators.quality import (
    BronzeLimits,
    SilverLimits,
    enforce_bronze_gate,
    enforce_silver_gate,
)
from muletrace.plans import (
    daily,
    detection,
    end_to_end,
    features,
    gold,
    history,
    incremental,
    ingest,
    profile,
    retention,
    silver,
    training,
)
from muletrace.queries.catalogue import all_queries
from muletrace.session import build_session
from muletrace.sources.bronze import BronzeStore
from muletrace.sources.inputs import default_fx_rates
from muletrace.sources.lake import SAR_CANDIDATES, SILVER_GATE, TRANSACTIONS, Lake
from muletrace.sources.literal import create_literal_df
from muletrace.sources.scratch import temporary_scratch
from muletrace.sources.text_files import (
    read_drop_folder,
    read_lines,
    scan_lines,
    watch_delivery_folder,
)
from muletrace.streaming.alerts import (
    FanAlerts,
    RoundTrips,
    StructuringRuns,
    VelocityAlerts,
)
from muletrace.streaming.ingest import AccountTotals, FeedIngest, SilverTransactions
from muletrace.streaming.job import build_stream_session, watch_transfers
from muletrace.streaming.monitors import HourlyFlags, QualityMonitor
from muletrace.streaming.scoring import RiskScores

_STREAMING_JOBS = {
    job.name: job
    for job in (
        SilverTransactions,
        AccountTotals,
        QualityMonitor,
        HourlyFlags,
        VelocityAlerts,
        StructuringRuns,
        FanAlerts,
        RoundTrips,
        RiskScores,
    )
}

_OPTIONS = {
    "feed": {"required": True, "help": "a CSV file of transfers, or a folder of them"},
    "patterns": {
        "required": True,
        "help": "the text file of confirmed laundering attempts",
    },
    "rates": {
        "help": "a Parquet table of currency and to_usd; by default the built-in snapshot"
    },
    "min-bytes": {
        "type": int,
        "default": BronzeLimits.min_bytes,
        "help": "the size of the smallest sound file",
    },
    "max-age-hours": {
        "type": float,
        "default": BronzeLimits.max_age_hours,
        "help": "the age of the oldest fresh file",
    },
    "min-rows": {
        "type": int,
        "default": SilverLimits.min_rows,
        "help": "the fewest rows that Silver may have",
    },
    "earliest": {
        "type": datetime.fromisoformat,
        "default": SilverLimits.earliest,
        "help": "the first sound time",
    },
    "latest": {
        "type": datetime.fromisoformat,
        "default": SilverLimits.latest,
        "help": "the end of the sound times",
    },
    "trees": {
        "type": int,
        "default": BoostingParams.trees,
        "help": "the number of boosted trees",
    },
    "run-name": {
        "default": training.DEFAULT_RUN_NAME,
        "help": "the name of the training run",
    },
    "run-date": {
        "type": date.fromisoformat,
        "help": "the date on the performance row; by default today",
    },
    "queue-size": {"type": int, "default": QUEUE_SIZE, "help": "the number of alerts"},
    "loads": {
        "required": True,
        "help": "a Parquet table of typed transfers with their ingest_date",
    },
    "new-loads": {
        "help": "a Parquet table of typed transfers to merge first; by default none"
    },
    "corrections": {
        "action": "store_true",
        "help": "let a load that has changed replace the one merged earlier",
    },
    "share": {
        "type": float,
        "default": 0.95,
        "help": "the share of a column's values that must fit its type",
    },
    "release": {"type": int, "required": True, "help": "the number of a Gold release"},
    "accounts": {
        "nargs": "+",
        "help": "account ids; by default those of the current alert queue",
    },
    "tx-ids": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "ids of merged transfers, as alerts cite them",
    },
    "keep": {
        "type": int,
        "default": retention.RETAINED_VERSIONS,
        "help": "how many commits and releases must stay readable",
    },
    "only-day": {
        "type": date.fromisoformat,
        "help": "the day whose files are meant; by default all days",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "the day whose files are meant; by default the last with any",
    },
    "time-formats": {
        "nargs": "+",
        "default": TIME_FORMATS,
        "help": "such as 'dd.MM.yyyy HH:mm'",
    },
    "inputs": {"required": True, "help": "the folder of the input tables"},
    "name": {
        "required": True,
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"required": True, "choices": [FeedIngest.name, *_STREAMING_JOBS]},
    "inbox": {"required": True, "help": "the folder to watch"},
    "state-partitions": {
        "type": int,
        "help": "fixed by the job's first run; by default the shuffle partitions",
    },
    "files-per-batch": {
        "type": int,
        "help": "the most files to take at once; by default all that have arrived",
    },
    "interval": {
        "help": "such as '1 minute'; without it, the job takes what has arrived and ends"
    },
}
_SILVER_GATE_OPTIONS = ("min-rows", "earliest", "latest")
_GOLD_OPTIONS = ("run-name", "run-date", "queue-size")

Options = argparse.Namespace


def _get_fx_rates(lake: Lake, options: Options) -> DataFrame:
    if options.rates:
        return lake.spark.read.schema(schemas.FX_RATES).parquet(options.rates)
    return default_fx_rates(lake.spark)


def _load_transfers(lake: Lake, options: Options) -> DataFrame:
    return ingest.read_transfers(lake, scan_lines(lake.spark, options.feed))


def _read_new_files(lake: Lake, options: Options) -> tuple[DataFrame, DataFrame]:
    return read_drop_folder(lake.spark, options.feed, BronzeStore(lake).receipts())


def _build_silver_limits(options: Options) -> SilverLimits:
    return SilverLimits(
        min_rows=options.min_rows, earliest=options.earliest, latest=options.latest
    )


def _preview_alerts(alerts: DataFrame) -> DataFrame:
    return (
        alerts.select("candidate_id", "account_id", "risk_score", "explanation")
        .orderBy("candidate_id")
        .limit(5)
    )


def _cmd_profile(lake: Lake, options: Options) -> DataFrame:
    """Profile a raw feed and its pattern file before cleaning."""
    report = profile.profile_feed(
        lake, _load_transfers(lake, options), read_lines(lake.spark, options.patterns)
    )
    return report.orderBy("section", report.n.desc())


def _cmd_ingest(lake: Lake, options: Options) -> DataFrame:
    """Ingest new files into Bronze, record their quality gate results, and fail if any file is invalid."""
    (deliveries, lines), limits = _read_new_files(lake, options), BronzeLimits(
        options.min_bytes
    )
    outcomes = ingest.ingest(lake, deliveries, lines, limits)
    ingest.require_valid_deliveries(lake, deliveries, limits)
    return outcomes.join(deliveries, "delivery_id", "left_semi")


def _cmd_import(lake: Lake, options: Options) -> DataFrame:
    """Import CSV files with varying headers, quoting and timestamp formats into one typed table."""
    return lake.write(
        "imported/transfers",
        ingest.import_folder(lake, options.feed, options.time_formats),
    )


def _cmd_daily(lake: Lake, options: Options) -> DataFrame:
    """Ingest today's new and corrected files, update Silver from the valid ones, and fail if any is invalid."""
    deliveries, lines = _read_new_files(lake, options)
    now = datetime.now(timezone.utc)
    limits = BronzeLimits(options.min_bytes, options.max_age_hours)
    run_date = (
        deliveries.agg(F.max("delivered_at").cast("date")).first()[0] or now.date()
    )
    daily.load_day(
        lake, run_date, deliveries, lines, _get_fx_rates(lake, options), limits, now
    )
    return daily.daily_runs(lake).read(where=col("run_date") == run_date)


def _cmd_refresh(lake: Lake, options: Options) -> DataFrame:
    """Refresh the alert queue if the merged Silver table has changed."""
    loads = create_literal_df(lake.spark, [], schemas.TRANSFERS)
    if options.new_loads:
        loads = lake.spark.read.schema(schemas.TRANSFERS).parquet(options.new_loads)
    model_args = BoostingParams(trees=options.trees), options.run_name
    settings = {"queue_size": options.queue_size, "corrections": options.corrections}
    return _preview_alerts(
        daily.refresh_alerts(
            lake, loads, _get_fx_rates(lake, options), *model_args, **settings
        )
    )


def _cmd_withdrawn(lake: Lake, _: Options) -> DataFrame:
    """List evidence for issued alerts that was later withdrawn by a correction."""
    return lake.write("queries/withdrawn_evidence", daily.withdrawn_evidence(lake))


def _cmd_lookup(lake: Lake, options: Options) -> DataFrame:
    """Look up transfers by id and show whether they have been withdrawn."""
    tx_ids = create_literal_df(lake.spark, zip(options.tx_ids), "tx_id bigint")
    return lake.write(
        "queries/issued_transfers", incremental.issued_transfers(lake, tx_ids)
    ).orderBy("tx_id")


def _cmd_check_bronze(lake: Lake, options: Options) -> DataFrame:
    """Fail if any Bronze file for an ingest date is too small, stale or missing from storage."""
    limits = BronzeLimits(options.min_bytes, options.max_age_hours)
    ingest_date = (
        options.day or BronzeStore(lake).receipts().agg(F.max("ingest_date")).first()[0]
    )
    report = ingest.check_bronze(lake, limits, datetime.now(timezone.utc), ingest_date)
    enforce_bronze_gate(report)
    return report


def _cmd_audit(lake: Lake, options: Options) -> DataFrame:
    """Scan Bronze storage and fail if any file is missing, modified, unregistered, too small or stale."""
    limits = BronzeLimits(options.min_bytes, options.max_age_hours)
    return ingest.require_valid_storage(
        lake, datetime.now(timezone.utc), limits, options.only_day
    )


def _cmd_infer(lake: Lake, options: Options) -> DataFrame:
    """Infer the column names and types of CSV files with an unknown schema."""
    return ingest.infer_folder_schemas(
        lake, options.feed, options.share, options.time_formats
    ).orderBy("file_path", "position")


def _cmd_silver(lake: Lake, options: Options) -> None:
    """Clean a feed and build the Silver transactions and accounts tables."""
    silver.build_accounts(
        lake,
        silver.build_transactions(
            lake, _load_transfers(lake, options), _get_fx_rates(lake, options)
        ),
    )


def _cmd_check_silver(lake: Lake, options: Options) -> DataFrame:
    """Fail if the Silver transfers violate a data quality rule."""
    return silver.require_valid_silver(lake, _build_silver_limits(options))


def _cmd_graph(lake: Lake, _: Options) -> None:
    """Build the graph features."""
    features.build_graph_features(lake)


def _cmd_evaluate(lake: Lake, options: Options) -> None:
    """Evaluate the graph features against the pattern file."""
    detection.evaluate_detection(lake, read_lines(lake.spark, options.patterns))


def _cmd_features(lake: Lake, _: Options) -> None:
    """Build the model's account feature table."""
    features.build_model_features(lake)


def _cmd_train(lake: Lake, options: Options) -> DataFrame:
    """Train, evaluate and save the risk model."""
    return training.rank_features(
        lake,
        training.train(
            lake, BoostingParams(trees=options.trees), options.run_name
        ).model,
    )


def _cmd_runs(lake: Lake, options: Options) -> DataFrame:
    """List the training runs with the given name."""
    return training.list_runs(lake, options.run_name).orderBy(desc("run_no"))


def _cmd_curve(lake: Lake, options: Options) -> DataFrame:
    """Evaluate the latest model at each tree count and show the best counts by AUPRC."""
    return (
        training.evaluate_by_tree_count(lake, options.run_name)
        .orderBy(desc("auprc"), "trees")
        .limit(10)
    )


def _cmd_gold(lake: Lake, options: Options) -> DataFrame:
    """Score all accounts, and publish the four Gold tables as one release."""
    release = gold.publish_release(
        lake, options.run_date or date.today(), options.run_name, options.queue_size
    )
    return _preview_alerts(release.lake.read(SAR_CANDIDATES))


def _cmd_releases(lake: Lake, _: Options) -> DataFrame:
    """List the Gold releases, newest first, with the path of each table."""
    return gold.releases(lake).history()


def _cmd_restore(lake: Lake, options: Options) -> None:
    """Restore the Gold tables to an earlier release."""
    gold.releases(lake).restore(options.release)


def _cmd_expirable(lake: Lake, options: Options) -> DataFrame:
    """List the lake folders that are eligible for cleanup. Nothing is deleted."""
    return lake.write(
        "queries/expirable_folders", retention.expirable_folders(lake, options.keep)
    )


def _cmd_index(lake: Lake, _: Options) -> None:
    """Index transfers by account, using the merged Silver table if it exists."""
    if incremental.merged_silver(lake).last_commit().live:
        history.follow_merged_silver(lake)
    else:
        history.store_histories(lake, lake.read(TRANSACTIONS))


def _cmd_history(lake: Lake, options: Options) -> DataFrame:
    """Fetch and save the transfer history of the selected accounts, and report how much data was scanned."""
    accounts = options.accounts or gold.current_release(lake).lake.read(SAR_CANDIDATES)
    return lake.write(
        "queries/account_history", history.fetch_histories(lake, accounts).transfers
    )


def _cmd_run(lake: Lake, options: Options) -> DataFrame:
    """Run the full pipeline from delivered files to Gold, skipping stages that are up to date."""
    settings = end_to_end.RunSettings(
        bronze=BronzeLimits(options.min_bytes),
        silver=_build_silver_limits(options),
        boosting=BoostingParams(trees=options.trees),
        run_name=options.run_name,
        run_date=options.run_date or date.today(),
        queue_size=options.queue_size,
    )
    totals = end_to_end.run_to_gold(
        lake, *_read_new_files(lake, options), _get_fx_rates(lake, options), settings
    )
    enforce_silver_gate(lake.read(SILVER_GATE))
    return totals


def _merge(lake: Lake, options: Options) -> None:
    """Apply new daily loads to the merged Silver table and to the behaviour features."""
    transfers = lake.spark.read.schema(schemas.TRANSFERS).parquet(options.loads)
    fx_rates = _get_fx_rates(lake, options)
    incremental.merge_silver(lake, transfers, fx_rates, options.corrections)
    incremental.upsert_behaviour(lake, transfers, fx_rates, options.corrections)


def _cmd_query(lake: Lake, options: Options) -> DataFrame:
    """Run a predefined query on a folder of input tables and save the result."""
    return lake.write(
        f"queries/{options.name}",
        all_queries()[options.name](lake.spark, options.inputs),
    )


def _cmd_stream(lake: Lake, options: Options) -> DataFrame:
    """Run a streaming job on a folder of incoming files."""
    session = build_stream_session(lake.spark, options.state_partitions)
    if options.job == FeedIngest.name:
        job = FeedIngest(lake, options.interval)
        read_stream = watch_delivery_folder
    else:
        job = _STREAMING_JOBS[options.job](
            lake, _get_fx_rates(lake, options), options.interval
        )
        read_stream = watch_transfers
    job.run(read_stream(session, options.inbox, options.files_per_batch))
    return job.result()


_COMMANDS = {
    "run": (
        _cmd_run,
        ("feed", "rates", "min-bytes", *_SILVER_GATE_OPTIONS, "trees", *_GOLD_OPTIONS),
    ),
    "profile": (_cmd_profile, ("feed", "patterns")),
    "ingest": (_cmd_ingest, ("feed", "min-bytes")),
    "import": (_cmd_import, ("feed", "time-formats")),
    "check-bronze": (_cmd_check_bronze, ("min-bytes", "max-age-hours", "day")),
    "audit": (_cmd_audit, ("min-bytes", "max-age-hours", "only-day")),
    "infer": (_cmd_infer, ("feed", "share", "time-formats")),
    "silver": (_cmd_silver, ("feed", "rates")),
    "check-silver": (_cmd_check_silver, _SILVER_GATE_OPTIONS),
    "graph": (_cmd_graph, ()),
    "evaluate": (_cmd_evaluate, ("patterns",)),
    "features": (_cmd_features, ()),
    "train": (_cmd_train, ("trees", "run-name")),
    "runs": (_cmd_runs, ("run-name",)),
    "curve": (_cmd_curve, ("run-name",)),
    "gold": (_cmd_gold, _GOLD_OPTIONS),
    "releases": (_cmd_releases, ()),
    "restore": (_cmd_restore, ("release",)),
    "expirable": (_cmd_expirable, ("keep",)),
    "index": (_cmd_index, ()),
    "history": (_cmd_history, ("accounts",)),
    "daily": (_cmd_daily, ("feed", "rates", "min-bytes", "max-age-hours")),
    "refresh": (
        _cmd_refresh,
        ("new-loads", "corrections", "rates", "trees", "run-name", "queue-size"),
    ),
    "withdrawn": (_cmd_withdrawn, ()),
    "lookup": (_cmd_lookup, ("tx-ids",)),
    "merge": (_merge, ("loads", "corrections", "rates")),
    "query": (_cmd_query, ("name", "inputs")),
    "stream": (
        _cmd_stream,
        ("job", "inbox", "rates", "state-partitions", "files-per-batch", "interval"),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="muletrace", description="Monitor bank transfers for money laundering."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--lake", required=True, help="the root folder of all tables"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print a preview of its result, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("muletrace").setLevel(logging.INFO)
    spark = spark or build_session()
    with temporary_scratch(spark):
        try:
            result = options.handler(Lake(spark, options.lake), options)
        except QualityGateError as error:
            print(error, file=sys.stderr)
            return 1
        if result is not None:
            result.show(50, truncate=120)
    return 0
