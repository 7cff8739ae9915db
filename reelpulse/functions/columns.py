"""Scalar column expressions.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` only,
so it stays inside whole-stage code generation. None depends on the session
time zone or on ANSI mode: times are zoneless, and every division and cast
that could fail is written out branch by branch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LIGHT_MAX, MEDIUM_MAX, PLAIN_NUMBER_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: _dt.datetime | str) -> Column:
    """A zoneless timestamp literal for the reporting instant."""
    text = as_of.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(as_of, _dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def parse_duration(text: Column | str) -> Column:
    """Running time from raw text; anything but a plain decimal number is null.

    The text is trimmed of spaces first, so ``' 95 '`` is 95 and ``'1e2'`` is
    100, while ``'95 min'``, ``'1h35m'``, ``'NaN'`` and empty text are null.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast("double"))


def watch_completion(watch_time: Column | str, duration: Column | str) -> Column:
    """Share of the running time watched, limited to [0, 1].

    A zero running time gives 1.0 for positive minutes, 0.0 for negative ones
    and null for zero; a missing running time gives null.
    """
    wt, dur = _col(watch_time), _col(duration)
    ratio = F.try_divide(wt, dur)
    return (F.when(dur.isNull() | wt.isNull(), F.lit(None).cast("double"))
            .when(dur > 0, F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)))
            .when(dur == 0, F.when(wt > 0, F.lit(1.0)).when(wt < 0, F.lit(0.0)))
            .otherwise(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))))


def time_of_day_micros(ts: Column | str) -> Column:
    """Microseconds since midnight of a zoneless timestamp."""
    t = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    return (F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def days_since_signup(signup: Column | str, as_of: _dt.datetime | str) -> Column:
    """Whole days from signup to ``as_of``, rounded down (4.25 gives 4, -0.25 gives -1)."""
    signup, end = _col(signup), as_of_literal(as_of)
    later_in_day = time_of_day_micros(signup) > time_of_day_micros(end)
    days = F.datediff(end.cast("date"), signup.cast("date")).cast("long")
    return (days - F.when(later_in_day, F.lit(1)).otherwise(F.lit(0))).cast("long")


def avg_daily_watch(watch_time: Column | str, days: Column | str) -> Column:
    """Total minutes per day of tenure.

    No tenure gives 0.0; zero days give +/-infinity by the sign of the
    minutes (0.0 for none), as a running average over no time would.
    """
    wt, d = _col(watch_time), _col(days)
    return (F.when(d.isNull() | wt.isNull() | (wt == 0), F.lit(0.0))
            .when(d == 0, F.when(wt > 0, F.lit(float("inf"))).when(wt < 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)))
            .otherwise(F.try_divide(wt, d.cast("double"))))


def engagement_level(avg: Column | str, light_max: float = LIGHT_MAX, medium_max: float = MEDIUM_MAX) -> Column:
    """Tier of an average daily watch: (0, 30] Light, (30, 120] Medium, above Heavy; else null."""
    a = _col(avg)
    return (F.when(a.isNull() | F.isnan(a), F.lit(None).cast("string"))
            .when(a > medium_max, F.lit("Heavy"))
            .when(a > light_max, F.lit("Medium"))
            .when(a > 0, F.lit("Light")))


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a zoneless timestamp."""
    return _col(ts).cast("date")


def iso_year(ts: Column | str) -> Column:
    """ISO 8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def iso_week(ts: Column | str) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(_col(ts)).cast("int")


def week_label(year: Column | str, week: Column | str) -> Column:
    """Label such as ``2026-W53``."""
    return F.format_string("%d-W%02d", _col(year), _col(week))


def month_label(ts: Column | str) -> Column:
    """Month such as ``2024-03``, taken from the calendar date."""
    return F.date_format(calendar_date(ts), "yyyy-MM")


def day_name(ts: Column | str) -> Column:
    """Full English weekday name of the calendar date."""
    return F.date_format(calendar_date(ts), "EEEE")


def short_title(title: Column | str, keep_below: int = 15, prefix: int = 12) -> Column:
    """The title if shorter than 15 code points, else its first 12 and ``...``."""
    t = _col(title)
    return F.when(F.length(t) < keep_below, t).otherwise(F.concat(F.substring(t, 1, prefix), F.lit("...")))


def percent_text(share: Column | str, decimals: int = 1) -> Column:
    """A share in [0, 1] as percent text such as ``33.3%``; null stays null."""
    s = _col(share)
    return F.when(s.isNotNull(), F.format_string(f"%.{decimals}f%%", s * 100.0))
