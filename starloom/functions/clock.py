"""Arithmetic on TIMESTAMP_NTZ values, which are plain clock readings.

Adding and subtracting intervals never consults the session time zone, unlike
``date_trunc`` and ``timestamp_diff``, which move clock times that fall in a
daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, independent of any zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_seconds(t: Column, n: Column | int) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), n)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in whole seconds."""
    return (end - start).cast("interval second").cast("bigint")


def epoch_seconds(t: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the clock time ``t``."""
    return seconds_between(ntz_literal(dt.datetime(1970, 1, 1)), t)


def from_epoch_seconds(s: Column) -> Column:
    """The clock time ``s`` whole seconds after 1970-01-01 00:00:00."""
    return add_seconds(ntz_literal(dt.datetime(1970, 1, 1)), s)


def trunc_hour(t: Column) -> Column:
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
