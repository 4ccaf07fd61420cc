"""Schema inference for CSV files with an unknown layout.

Spark's built-in inference falls back to string on a single bad value, and reads the bank code 017 as the number 17.
Here a type is chosen if nearly all values parse as it, invalid values are counted, and zero-padded codes stay strings.
Every line of every file is scanned, but only a few counters per column are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from muletrace.functions.arithmetic import zero_if_null
from muletrace.functions.text import parse_timestamp, is_full_match
from muletrace.operators.feed import FIELD_PATTERNS
from muletrace.operators.headed_csv import (
    TIME_FORMATS,
    parse_data_lines,
    parse_file_headers,
)

# Candidate types in order of precedence. String is the fallback and accepts any value.
TYPES = ("boolean", "bigint", "double", "date", "timestamp_ntz", "string")

_TYPE_PATTERNS = {
    "boolean": "(?i:true|false)",
    "bigint": "-?[0-9]{1,18}",
    "double": FIELD_PATTERNS[DoubleType()],
}
_ZERO_PADDED_PATTERN = "0[0-9]++"


def try_parse_value(
    text: Column, dtype: str, time_formats: Sequence[str] = TIME_FORMATS
) -> Column:
    """Parse ``text`` as ``dtype``, one of ``TYPES``, returning null on failure."""
    if dtype in _TYPE_PATTERNS:
        return when(is_full_match(text, _TYPE_PATTERNS[dtype]), text.try_cast(dtype))
    if dtype == "string":
        return text
    formats = ["yyyy-MM-dd"] if dtype == "date" else time_formats
    return coalesce(
        *(parse_timestamp(text, time_format) for time_format in formats)
    ).cast(dtype)


def _filter_well_formed_lines(
    lines: DataFrame, headers: DataFrame, file_col: str
) -> DataFrame:
    header_widths = headers.select(file_col, "header", size("names").alias("width"))
    return parse_data_lines(lines, header_widths, file_col).where(
        size("fields") == col("width")
    )


def _extract_column_names(headers: DataFrame, file_col: str) -> DataFrame:
    header_fields = headers.select(file_col, posexplode("names").alias("index", "name"))
    duplicate_index = (
        row_number().over(Window.partitionBy(file_col, "name").orderBy("index")) - 1
    )
    suffixed_name = concat_ws(
        "_", "name", nullif(duplicate_index, lit(0)).cast("string")
    )
    return header_fields.select(
        file_col, "index", when(col("name") != "", suffixed_name).alias("column_name")
    )


def infer_columns(
    lines: DataFrame,
    file_col: str,
    share: float = 0.95,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Infer the schema of each file in the numbered ``lines``, with one row per 1-based header ``position``.

    ``column_name`` is the header field, or null if empty; duplicates are suffixed ``_1``, ``_2`` and so on. Names never
    affect types. ``inferred_type`` is the first of ``TYPES`` that parses at least ``share`` of the column's
    ``n_values``, and ``n_misfits`` counts the rest. A column with no values, or with a zero-padded number, is a string.
    ``n_nulls`` counts empty fields. Lines with malformed quoting or a different field count from the header are
    skipped, and a file whose header has malformed quoting produces no rows.
    """
    if not 0 < share <= 1:
        raise ValueError("The share must be above 0 and at most 1.")
    threshold = Fraction(share).limit_denominator(10_000)
    headers = parse_file_headers(lines, file_col)
    value = col("value")
    values = _filter_well_formed_lines(lines, headers, file_col).select(
        file_col, posexplode("fields").alias("index", "value")
    )
    column_stats = (
        values.withColumn("value", nullif(value, lit("")))
        .groupBy(file_col, "index")
        .agg(
            count_if(value.isNull()).alias("nulls"),
            bool_or(is_full_match(value, _ZERO_PADDED_PATTERN)).alias("is_code"),
            *(
                count(try_parse_value(value, dtype, time_formats)).alias(f"fit_{dtype}")
                for dtype in TYPES
            ),
        )
    )
    n_values = zero_if_null("fit_string")

    def evaluate_type(dtype: str) -> Column:
        n_parsed = zero_if_null(f"fit_{dtype}")
        is_eligible = ~col("is_code") & (
            n_parsed * threshold.denominator >= n_values * threshold.numerator
        )
        candidate = struct(
            lit(dtype).alias("type"), (n_values - n_parsed).alias("misfits")
        )
        return candidate if dtype == "string" else when(is_eligible, candidate)

    inferred = coalesce(*map(evaluate_type, TYPES))
    return (
        _extract_column_names(headers, file_col)
        .join(column_stats, [file_col, "index"], "left")
        .select(
            file_col,
            (col("index") + 1).alias("position"),
            "column_name",
            inferred["type"].alias("inferred_type"),
            n_values.alias("n_values"),
            zero_if_null("nulls").alias("n_nulls"),
            inferred["misfits"].alias("n_misfits"),
        )
    )


def read_inferred(
    lines: DataFrame,
    file_col: str,
    share: float = 0.95,
    time_formats: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Parse the well-formed ``lines`` of a single file with the inferred schema. Invalid values become null."""
    inferred = infer_columns(lines, file_col, share, time_formats)
    if len(lines.select(file_col).distinct().take(2)) > 1:
        raise ValueError(
            "Files may differ in their columns, so only one can be read at a time."
        )

    def parse_column(position: int, name: str | None, dtype: str) -> Column:
        text = nullif(get("fields", position - 1), lit(""))
        return try_parse_value(text, dtype, time_formats).alias(
            name or f"column_{position}"
        )

    column_specs = sorted(
        inferred.select("position", "column_name", "inferred_type").collect()
    )
    return _filter_well_formed_lines(
        lines, parse_file_headers(lines, file_col), file_col
    ).select([parse_column(*spec) for spec in column_specs])
