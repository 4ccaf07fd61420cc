"""Parse raw CSV lines into typed transfers, in batch or streaming mode.

The feed is unquoted CSV with columns in ``schemas.FEED`` order. Headers can repeat mid-file and contain ``Account``
twice, so columns are read by position. Spark's CSV reader would accept ``NaN`` or ``1e5`` as an amount and cannot
report why a line is malformed, so lines are validated against the declared schema here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split, substring_index, when
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from muletrace.functions.text import (
    FEED_TIME_PATTERN,
    parse_feed_timestamp,
    field_count,
    is_full_match,
)
from muletrace.schemas import FEED

HEADER_PREFIX = "Timestamp,"

# Regex for each field type. Any field may also be empty, which is parsed as null.
FIELD_PATTERNS = {
    TimestampNTZType(): FEED_TIME_PATTERN,
    StringType(): r"[^,]++",
    DoubleType(): r"-?[0-9]++(?:\.[0-9]++)?",
    IntegerType(): r"[01]",
}


def _matches_field_types(*types) -> Column:
    """Check that the line has the expected field count and that fields of the given types are well formed."""
    patterns = (
        FIELD_PATTERNS[field.dataType if field.dataType in types else StringType()]
        for field in FEED
    )
    return is_full_match(
        col("line"), ",".join(f"(?:{pattern})?" for pattern in patterns)
    )


def _has_valid_timestamp() -> Column:
    text = substring_index("line", ",", 1)
    return (text == "") | parse_feed_timestamp(text).isNotNull()


def is_blank_or_header() -> Column:
    """Return a predicate matching empty lines and headers anywhere in a file."""
    return (col("line") == "") | col("line").startswith(HEADER_PREFIX)


def is_valid() -> Column:
    """Return a predicate matching lines that contain a valid transfer."""
    return _matches_field_types(DoubleType(), IntegerType()) & _has_valid_timestamp()


def parse_transfers(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each valid ``line`` into typed feed columns, retaining ``passthrough_cols``."""

    def parse_field(index: int) -> Column:
        text, field = get("fields", index), FEED[index]
        value = (
            parse_feed_timestamp(text)
            if field.dataType == TimestampNTZType()
            else text.try_cast(field.dataType)
        )
        return when(text != "", value).alias(field.name)

    split_lines = lines.where(is_valid()).select(
        *passthrough_cols, split("line", ",").alias("fields")
    )
    return split_lines.select(*passthrough_cols, *map(parse_field, range(len(FEED))))


def find_rejected_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each invalid ``line`` with ``passthrough_cols``, its first rejection ``reason`` and ``n_fields``."""
    n_fields = field_count(col("line"))
    reason = (
        when(n_fields != len(FEED), "field_count")
        .when(~_has_valid_timestamp(), "timestamp")
        .when(~_matches_field_types(DoubleType()), "amount")
        .otherwise("label")
    )
    rejected = lines.where(~is_blank_or_header() & ~is_valid())
    return rejected.select(
        *passthrough_cols, reason.alias("reason"), n_fields.alias("n_fields"), "line"
    )
