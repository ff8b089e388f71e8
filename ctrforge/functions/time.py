"""Time helpers as Spark Column expressions.

All of them work on epoch seconds, so results do not depend on the session
time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Time zone of the stored day, hour and minute columns.
REPORT_TZ = "Asia/Seoul"

#: Weekday abbreviations, Monday first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

#: Left-closed minute-bin edges; a minute at or past the last edge has no bin.
MINUTE_BIN_EDGES = (0, 9, 19, 29, 39, 49, 59)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def day_number(d: Column) -> Column:
    """A date as a yyyyMMdd integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def local_seconds(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    """Wall-clock seconds since the epoch in ``tz``."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    return F.date_from_unix_date(F.floor(local_seconds(ts, tz) / 86400).cast("int"))


def local_day_number(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    """yyyyMMdd of the calendar day in ``tz``."""
    return day_number(local_date(ts, tz))


def local_hour(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    return F.floor(F.pmod(local_seconds(ts, tz), F.lit(86400)) / 3600).cast("int")


def local_minute(ts: Column | str, tz: str = REPORT_TZ) -> Column:
    return F.floor(F.pmod(local_seconds(ts, tz), F.lit(3600)) / 60).cast("int")


def hour_key(hour_start: Column | str) -> Column:
    """yyyyMMddHH text of a UTC hour."""
    h = _col(hour_start)
    return F.format_string("%08d%02d", day_number(utc_day(h)),
                           F.floor(F.pmod(epoch_seconds(h), F.lit(86400)) / 3600).cast("int"))


def shift_hours(ts: Column | str, hours: int) -> Column:
    """Shift an instant by whole hours, across day, month and year ends."""
    return F.timestamp_seconds(epoch_seconds(ts) + F.lit(hours * 3600))


def weekday_number(d: Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def weekday_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1)


def month_phase(day_of_month: Column) -> Column:
    """Days 1-9 give 1, days 21-31 give 2, days 10-20 give 3."""
    return (F.when(day_of_month <= 9, F.lit(1))
            .when(day_of_month >= 21, F.lit(2))
            .otherwise(F.lit(3)).cast("int"))


def minute_bin(minute: Column, edges: tuple[int, ...] = MINUTE_BIN_EDGES) -> Column:
    """Index of the left-closed bin holding ``minute``; NULL past the last edge."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (minute >= edges[i]) & (minute < edges[i + 1])
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("int")


# ----------------------------------------------------------------- driver-side keys

def parse_hour_key(key: str) -> datetime:
    """yyyyMMddHH (UTC) to an aware datetime."""
    return datetime.strptime(key, "%Y%m%d%H").replace(tzinfo=timezone.utc)


def parse_day_key(key: str | int) -> datetime:
    return datetime.strptime(str(key), "%Y%m%d").replace(tzinfo=timezone.utc)


def format_hour_key(moment: datetime) -> str:
    return moment.astimezone(timezone.utc).strftime("%Y%m%d%H")


def next_hour_key(key: str, hours: int = 1) -> str:
    return format_hour_key(parse_hour_key(key) + timedelta(hours=hours))


def hour_keys_for_days(first_day: str | int, last_day: str | int, from_hh: int = 0) -> list[str]:
    """Every hour h >= from_hh of every day in the inclusive range.

    ``from_hh`` applies to each day, not only the first.
    """
    day = parse_day_key(first_day)
    last = parse_day_key(last_day)
    keys = []
    while day <= last:
        keys.extend(format_hour_key(day + timedelta(hours=h)) for h in range(from_hh, 24))
        day += timedelta(days=1)
    return keys


def day_numbers(first_day: str | int, last_day: str | int) -> list[int]:
    """yyyyMMdd integers of every day in the inclusive range."""
    day = parse_day_key(first_day)
    last = parse_day_key(last_day)
    out = []
    while day <= last:
        out.append(int(day.strftime("%Y%m%d")))
        day += timedelta(days=1)
    return out
