"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The epoch is a midnight before any real date, so offsets are positive and truncation rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
NIGHT_STARTS, NIGHT_ENDS = 22, 6


def seconds(amount: int) -> Column:
    """Return an interval of ``amount`` seconds."""
    return F.expr(f"INTERVAL '{int(amount)}' SECOND")


def minutes(amount: int) -> Column:
    """Return an interval of ``amount`` minutes."""
    return seconds(60 * amount)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def second_index(ts: str) -> Column:
    """Return a timestamp's offset from ``_EPOCH_SQL`` in whole seconds."""
    return F.expr(f"CAST({ts} - {_EPOCH_SQL} AS BIGINT)")


def period_index(ts: str, period_seconds: int) -> Column:
    """Return the index of the period, such as an hour or a day, that contains a timestamp."""
    return F.expr(f"CAST({ts} - {_EPOCH_SQL} AS BIGINT) DIV {int(period_seconds)}")


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.expr(_EPOCH_SQL) + seconds(period_seconds) * index


def date_of(ts: str) -> Column:
    """Return the date of a timestamp, without time zone conversion."""
    return F.expr(f"CAST({ts} AS DATE)")


def is_night(ts: str) -> Column:
    """Test whether the time of day is between 22:00 (inclusive) and 06:00 (exclusive)."""
    return F.expr(f"hour({ts}) >= {NIGHT_STARTS} OR hour({ts}) < {NIGHT_ENDS}")


def night_start_date(ts: str) -> Column:
    """Return the start date of the night that contains a timestamp."""
    return date_of(f"{ts} - INTERVAL {NIGHT_ENDS} HOURS")
