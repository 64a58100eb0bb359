"""Session-independent time helpers.

Report times are UTC instants. Spark renders and truncates timestamps in the session
time zone, so calendar days, hours and text renderings here are computed from epoch
seconds, which gives the same answer in every session.
"""

from __future__ import annotations

import calendar
import time

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "%Y-%m-%d %H:%M:%S"


def utc_literal(text: str) -> Column:
    """Timestamp literal for a UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``.

    The conversion is integer arithmetic on the calendar fields, so neither the Python
    process nor the Spark session time zone affects it. Catalyst folds it to a constant.
    """
    seconds = calendar.timegm(time.strptime(text, TEXT_FORMAT))
    return F.timestamp_seconds(F.lit(seconds))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Timestamp rounded down to a whole multiple of ``seconds`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / seconds) * seconds)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Integer index of the ``seconds``-wide epoch bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / seconds)


def utc_text(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` UTC wall-clock text, in any session time zone."""
    c = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    day, second = F.date_from_unix_date(F.floor(c / 86400).cast("int")), F.pmod(c, F.lit(86400))
    text = F.format_string("%s %02d:%02d:%02d", day.cast("string"), F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.when(c.isNotNull(), text)
