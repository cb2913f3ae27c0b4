"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import clamp

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime.date(1970, 1, 1)
# 0001-01-01 and 9999-12-31 as days since the epoch.
_FIRST_DAY = -719162
_LAST_DAY = 2932896
# Beyond this many seconds from the epoch, adding or subtracting timestamps can overflow 64 bits.
_MAX_SECONDS = 2**62


def period_index(seconds: Column | str, period_s: int) -> Column:
    """Return the number of whole periods of `period_s` seconds since the epoch."""
    return F.floor((F.col(seconds) if isinstance(seconds, str) else seconds) / period_s)


def period_start(seconds: Column | str, period_s: int) -> Column:
    """Return the period start, or null if it risks 64-bit overflow, so that reports group such rows separately."""
    index = period_index(seconds, period_s)
    return F.when(
        index.between(-_MAX_SECONDS // period_s, _MAX_SECONDS // period_s),
        index * period_s,
    )


def hour_start(seconds: Column | str = "timestamp") -> Column:
    return period_start(seconds, HOUR)


def hour_of_day(seconds: Column | str = "timestamp") -> Column:
    return F.pmod(period_index(seconds, HOUR), 24).cast("int")


def is_weekend(seconds: Column | str = "timestamp") -> Column:
    # The epoch was a Thursday, so offsets 2 and 3 are Saturday and Sunday.
    return F.pmod(period_index(seconds, DAY), 7).isin(2, 3)


def utc_day(seconds: Column | str = "timestamp") -> Column:
    """Return the UTC date, or null if the timestamp is out of range (e.g. from a faulty clock)."""
    epoch_day = period_index(seconds, DAY)
    return F.when(
        epoch_day.between(_FIRST_DAY, _LAST_DAY),
        F.date_from_unix_date(epoch_day.cast("int")),
    )


def partition_date(seconds: Column | str) -> Column:
    """Return a row's partition date: its UTC date, clamped to the supported date range."""
    return F.date_from_unix_date(
        clamp(period_index(seconds, DAY), _FIRST_DAY, _LAST_DAY).cast("int")
    )


def filing_day_of(seconds: float) -> datetime.date:
    """Return the partition date for a single timestamp. Scalar equivalent of `partition_date`."""
    return _EPOCH + datetime.timedelta(
        math.floor(min(max(seconds / DAY, _FIRST_DAY), _LAST_DAY))
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    return F.unix_micros(timestamp) / 1e6
