"""Explicit input schemas and column lists shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bank codes and account numbers are strings: "010" must keep its leading zero, and "80001E100" is not a float.
FEED = StructType(
    [
        StructField("ts", TimestampNTZType()),
        StructField("from_bank", StringType()),
        StructField("from_acct", StringType()),
        StructField("to_bank", StringType()),
        StructField("to_acct", StringType()),
        StructField("amount_received", DoubleType()),
        StructField("receiving_currency", StringType()),
        StructField("amount_paid", DoubleType()),
        StructField("payment_currency", StringType()),
        StructField("payment_format", StringType()),
        StructField("is_laundering", IntegerType()),
    ]
)
FEED_COLUMNS = tuple(FEED.fieldNames())

TRANSFERS = StructType([*FEED.fields, StructField("ingest_date", DateType())])
FX_RATES = "currency string, to_usd double"
PATTERN_LINES = "line_no bigint, line string"
FEED_DELIVERIES = "delivery_id bigint, file_name string, delivered_at timestamp_ntz"
FEED_LINES = "delivery_id bigint, line_no bigint, line string"
BRONZE_OBJECTS = "bronze_key string, size_bytes bigint, ingestion_timestamp string"

FLAG_COLUMNS = (
    "is_self_loop",
    "is_cross_bank",
    "is_cross_currency",
    "is_round_amount",
    "is_sub_threshold",
)

# Schema of a clean transfer. The Silver table prepends tx_id to these columns.
CLEAN = StructType(
    [
        FEED["ts"],
        FEED["from_bank"],
        StructField("from_account", StringType()),
        FEED["to_bank"],
        StructField("to_account", StringType()),
        FEED["amount_paid"],
        FEED["payment_currency"],
        FEED["amount_received"],
        FEED["receiving_currency"],
        FEED["payment_format"],
        FEED["is_laundering"],
        StructField("amount_usd", DoubleType()),
        *(StructField(flag, BooleanType()) for flag in FLAG_COLUMNS),
    ]
)
CLEAN_COLUMNS = tuple(CLEAN.fieldNames())

# Clean transfer columns needed to build the behaviour features and the account graph.
FEATURE_INPUTS = (
    "ts",
    "from_account",
    "to_account",
    "payment_format",
    "is_laundering",
    "amount_usd",
    "is_self_loop",
    "is_cross_bank",
    "is_cross_currency",
    "is_sub_threshold",
)

BEHAVIOUR = (
    "account_id string, n_out bigint, n_in bigint, usd_out double, usd_in double, n_self bigint, usd_self double, "
    "sub_thr_rate_out double, sub_thr_rate_in double, cross_bank_rate double, cross_ccy_rate double, "
    "n_formats_out bigint, out_per_hr double, in_per_hr double, flow_imbalance double, label int"
)

BEHAVIOUR_FEATURES = (
    "n_out",
    "n_in",
    "usd_out",
    "usd_in",
    "n_self",
    "usd_self",
    "sub_thr_rate_out",
    "sub_thr_rate_in",
    "cross_bank_rate",
    "cross_ccy_rate",
    "n_formats_out",
    "out_per_hr",
    "in_per_hr",
    "flow_imbalance",
)
GRAPH_FEATURES = (
    "in_degree",
    "out_degree",
    "pagerank",
    "scc_size",
    "in_cycle_component",
    "community_size",
    "graph_isolated",
)
MODEL_FEATURES = BEHAVIOUR_FEATURES + GRAPH_FEATURES


def to_ddl(schema: StructType) -> str:
    """Convert ``schema`` to a DDL string. Unlike ``StructType.toDDL``, this does not need an active session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
