"""Strict readers for the text formats of the feed. Text that does not fit gives null and never an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring,
    when,
    year,
)

from muletrace.functions.clock import HOUR, MINUTE, to_epoch_micros

# Times in delivered files and in the pattern file are written yyyy/MM/dd HH:mm.
FEED_TIME_PATTERN = r"(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}"

BYTE_ORDER_MARK = "\ufeff"

_TIME_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_ISO_LOCAL_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_ISO_OFFSET = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Whether the whole of ``text`` fits ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """``text`` without leading and trailing Unicode white space; ``trim`` removes plain spaces only."""
    return regexp_replace(
        text, rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z", ""
    )


def remove_prefix(text: Column, prefix: str) -> Column:
    """``text`` less one leading ``prefix``, if it has that."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def field_count(line: Column) -> Column:
    """The number of comma-separated fields."""
    return octet_length(line) - octet_length(replace(line, lit(","), lit(""))) + 1


def parse_feed_timestamp(text: Column) -> Column:
    """The zone-less timestamp of a real time written exactly as ``yyyy/MM/dd HH:mm``."""
    return when(
        is_full_match(text, FEED_TIME_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("timestamp_ntz"),
    )


def parse_timestamp(text: Column, time_format: str) -> Column:
    """The zone-less timestamp of a real time written exactly in ``time_format``.

    That has ``yyyy``, ``MM`` and ``dd``, and may have ``HH``, ``mm`` and ``ss``. All else in it stands for itself.
    """
    parts = re.split(f"({'|'.join(_TIME_FIELDS)})", time_format)
    fields = parts[1::2]
    if len(set(fields)) < len(fields) or not set(_TIME_FIELDS[:3]) <= set(fields):
        raise ValueError(
            f"A time format needs yyyy, MM and dd, and no field twice: {time_format!r}"
        )
    pattern = "".join(
        f"(?<{part}>[0-9]{{{len(part)}}})" if part in fields else re.escape(part)
        for part in parts
    )
    in_iso = "{}-{}-{} {}:{}:{}".format(
        *(f"${{{field}}}" if field in fields else "00" for field in _TIME_FIELDS)
    )
    time = when(
        is_full_match(text, pattern),
        regexp_replace(text, pattern, in_iso).try_cast("timestamp_ntz"),
    )
    return when(year(time) > 0, time)


def parse_iso_instant_micros(text: Column) -> Column:
    """Microseconds since 1970 of a real ISO 8601 time that ends in ``Z`` or an offset such as ``+05:30``."""
    local = regexp_extract(text, _ISO_LOCAL_TIME, 0).try_cast("timestamp_ntz")
    span = (
        substring(text, -5, 2).try_cast("long") * HOUR
        + substring(text, -2, 2).try_cast("long") * MINUTE
    )
    offset = (
        when(text.endswith("Z"), 0)
        .when(substring(text, -6, 1) == "-", -span)
        .otherwise(span)
    )
    return when(
        is_full_match(text, _ISO_LOCAL_TIME + _ISO_OFFSET),
        to_epoch_micros(local) - offset,
    )
