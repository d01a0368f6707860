"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's date functions convert these timestamps through the session time zone, which shifts values that fall in a
daylight-saving gap. Interval arithmetic avoids this.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidystay.functions.parsing import integer_divide
from tidystay.functions.text import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return integer_divide(as_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def count_whole_periods(microseconds: Column, period: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``period``. Negative values also round down."""
    period_micros = F.lit(duration_to_micros(period))
    return integer_divide(
        microseconds - F.pmod(microseconds, period_micros), period_micros
    )


def epoch_days(timestamp: ColumnOrName) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return count_whole_periods(epoch_micros(timestamp), timedelta(days=1))


def period_start(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period, such as the hour or half hour."""
    offset_micros = F.pmod(epoch_micros(timestamp), F.lit(duration_to_micros(period)))
    return as_column(timestamp) - F.expr(_MICROSECOND) * offset_micros
