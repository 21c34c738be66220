"""Column expressions for click times, stored times and whole-day ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLICK_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"
_STATE_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def parse_click_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` text to a zone-less timestamp cut to whole seconds.

    Exactly three fraction digits are required; impossible dates and 24:00 give null.
    """
    seconds = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(_CLICK_TIME_PATTERN), seconds.try_cast("timestamp_ntz"))


def parse_state_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real time to a zone-less timestamp; else null."""
    return F.when(text.rlike(_STATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_counter(text: Column) -> Column:
    """Decimal integer text (optional minus sign) fitting 64 bits; else null."""
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def format_click_time(ts: Column) -> Column:
    """Zone-less timestamp back to click text with a zero fraction."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.000")


def elapsed_days(start: Column, end: Column) -> Column:
    """Signed complete 24-hour periods from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def utc_wall_time(ts: Column) -> Column:
    """An instant as its zone-less UTC wall time, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def utc_wall_seconds(ts: Column) -> Column:
    """An instant as its zone-less UTC wall time cut to whole seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch_ntz())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_time(ts))


def utc_hour(ts: Column) -> Column:
    """An instant cut to its UTC hour, kept as an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def ntz_epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less timestamp."""
    return F.timestamp_diff("SECOND", _epoch_ntz(), ts)


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """Zone-less timestamp a number of seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())
