"""Parse typed transfers from CSV exports with varying column order, quoting and timestamp formats.

A file's first non-empty line is its header. Fields follow RFC 4180, but cannot span lines, and are not trimmed. Each
header is resolved to feed column positions and joined to its file's lines, so a large file can be parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from muletrace.functions.text import (
    BYTE_ORDER_MARK,
    parse_timestamp,
    is_full_match,
    remove_prefix,
)
from muletrace.operators.feed import FIELD_PATTERNS
from muletrace.operators.joins import lookup
from muletrace.schemas import FEED, FEED_COLUMNS
from muletrace.sources.scratch import materialize

# Header name for each feed column. The first Account is the sender's, and the second is the receiver's.
HEADER_NAMES = (
    "Timestamp",
    "From Bank",
    "Account",
    "To Bank",
    "Account",
    "Amount Received",
    "Receiving Currency",
    "Amount Paid",
    "Payment Currency",
    "Payment Format",
    "Is Laundering",
)
TIME_FORMATS = tuple(
    base_format + seconds_suffix
    for base_format in ("yyyy/MM/dd HH:mm", "yyyy-MM-dd HH:mm", "yyyy-MM-ddTHH:mm")
    for seconds_suffix in ("", ":ss")
)

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_REJECT_REASON_BY_TYPE = {
    TimestampNTZType(): "timestamp",
    DoubleType(): "amount",
    IntegerType(): "label",
}


def _fields(line: Column) -> Column:
    """Split ``line`` into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(raw_fields, ",") == line, transform(raw_fields, unquote)
    )


def parse_file_headers(lines: DataFrame, file_col: str) -> DataFrame:
    """Return each file's ``header`` and parsed column ``names``, which is null if the quoting is malformed."""
    first_lines = (
        lines.where(col("line") != "")
        .groupBy(file_col)
        .agg(F.min("line_no").alias("line_no"))
    )
    header = remove_prefix(col("line"), BYTE_ORDER_MARK)
    headers = lines.join(
        materialize(first_lines, "headers"), [file_col, "line_no"]
    ).select(file_col, header.alias("header"))
    return materialize(
        headers.distinct().withColumn("names", _fields(col("header"))), "layouts"
    )


def parse_data_lines(lines: DataFrame, headers: DataFrame, file_col: str) -> DataFrame:
    """Join lines to ``headers`` by file and split them into ``fields``, skipping empty lines and header lines."""
    data_lines = lookup(lines.where(col("line") != ""), headers, file_col)
    data_lines = data_lines.where(
        remove_prefix(col("line"), BYTE_ORDER_MARK) != col("header")
    )
    return data_lines.withColumn("fields", _fields(col("line")))


def _resolve_file_layouts(lines: DataFrame, file_col: str) -> DataFrame:
    """Return each file's ``header``, its field count (``width``) and the feed column positions (``places``)."""

    def find_position(col_index: int) -> Column:
        name = HEADER_NAMES[col_index]
        matches = array_compact(
            transform("names", lambda field, index: when(field == name, index))
        )
        return get(matches, HEADER_NAMES[:col_index].count(name))

    positions = array(*map(find_position, range(len(FEED)))).alias("places")
    return parse_file_headers(lines, file_col).select(
        file_col, "header", size("names").alias("width"), positions
    )


def read_by_header(
    lines: DataFrame, file_col: str, time_formats: Sequence[str] = TIME_FORMATS
) -> DataFrame:
    """Parse lines into typed feed columns by header name, skipping headers and empty lines.

    ``lines`` must have the column named by ``file_col``, ``line_no`` and ``line``; the first two are passed through.
    Invalid rows keep their raw ``line`` and get the first applicable rejection ``reason``, in this order: ``header``,
    ``quoting``, ``field_count``, ``timestamp``, ``amount``, ``label``.
    """
    data_lines = parse_data_lines(
        lines, _resolve_file_layouts(lines, file_col), file_col
    )
    raw_values = [
        nullif(get("fields", get("places", i)), lit("")) for i in range(len(FEED))
    ]

    def parse_field(text: Column, dtype: object) -> Column:
        if dtype == TimestampNTZType():
            return coalesce(
                *(parse_timestamp(text, time_format) for time_format in time_formats)
            )
        return (
            text
            if dtype == StringType()
            else when(is_full_match(text, FIELD_PATTERNS[dtype]), text.try_cast(dtype))
        )

    reason = (
        when(exists("places", isnull), "header")
        .when(isnull("fields"), "quoting")
        .when(size("fields") != col("width"), "field_count")
    )
    typed_cols = {}
    for i, field in enumerate(FEED):
        typed_cols[field.name] = parse_field(col(f"text_{i}"), field.dataType)
        if field.dataType in _REJECT_REASON_BY_TYPE:
            reason = reason.when(
                isnotnull(f"text_{i}") & isnull(field.name),
                _REJECT_REASON_BY_TYPE[field.dataType],
            )
    parsed = data_lines.withColumns(
        {f"text_{i}": text for i, text in enumerate(raw_values)}
    ).withColumns(typed_cols)
    rejected_line = when(isnotnull("reason"), col("line")).alias("line")
    return parsed.withColumn("reason", reason).select(
        file_col, "line_no", *FEED_COLUMNS, "reason", rejected_line
    )
