"""Sums, ratios and percentages with well-defined results for empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    when,
    xxhash64,
)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``. Nulls are ignored, and an empty sum is 0."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else when(where, value)))


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def checksum(*columns: str) -> Column:
    """Sum the row hashes. The checksum is order-independent, counts duplicates, and is additive across partitions."""
    # xxhash64 skips nulls, so also hash null indicators to detect a value moving into an adjacent null column.
    return total(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` for counts, or null if the denominator is zero.

    Rounds half up to four decimal places, using integer arithmetic to avoid floating-point errors on exact ties.
    """
    scaled_numerator = numerator.cast("decimal(30,0)") * 2_000_000 + denominator
    return (
        call_function("div", scaled_numerator, when(denominator > 0, denominator * 2))
        / 10_000.0
    )
