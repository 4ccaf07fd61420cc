"""Time arithmetic on ``TIMESTAMP_NTZ`` values interpreted as UTC.

Several Spark built-ins convert these timestamps through the session time zone, which shifts them around daylight
saving time transitions. The expressions in this module are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    hour,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A timezone-aware ``dt`` is converted to UTC first."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(ts: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return call_function("div", ts - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``. Inverse of :func:`to_epoch_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_micros(micros: Column, unit: int) -> Column:
    """Round ``micros`` down to the start of its minute, hour or day (``unit``), including for times before 1970."""
    return micros - pmod(micros, lit(unit))


def to_whole_minutes(micros: Column) -> Column:
    """Convert a non-negative duration in microseconds to whole minutes, rounding down."""
    return call_function("div", micros, lit(MINUTE))


def count_hour_boundaries(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed between two timestamps. For example, 10:59 to 13:01 gives 3."""
    return (
        datediff(end.cast("date"), start.cast("date")).cast("long") * 24
        + hour(end)
        - hour(start)
    )


def to_instant(ts: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to the ``TIMESTAMP`` type required for watermarks."""
    return timestamp_micros(to_epoch_micros(ts))


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC. Inverse of :func:`to_instant`."""
    return from_epoch_micros(unix_micros(instant))
