"""Dates, hours and periods in UTC, whatever the time zone of the session or the machine."""

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar periods that callers may name, with their pandas frequencies.
PERIODS = {
    "second": "s",
    "minute": "min",
    "hour": "h",
    "day": "D",
    "week": "W",
    "month": "M",
    "quarter": "Q",
    "year": "Y",
}


def to_utc(moment: datetime) -> datetime:
    """The same instant in UTC. A time without a zone is taken to be UTC already."""
    return (
        moment.replace(tzinfo=timezone.utc)
        if moment.tzinfo is None
        else moment.astimezone(timezone.utc)
    )


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return F.expr(f"TIMESTAMP '{to_utc(moment).isoformat()}'")


def utc_date_sql(time: str) -> str:
    """SQL for the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({time}) / 86400) AS int))"


def utc_hour_sql(time: str) -> str:
    """SQL for the UTC hour of a timestamp, from 0 to 23."""
    return f"CAST(pmod(unix_seconds({time}), 86400) DIV 3600 AS int)"


def utc_wall_clock_sql(time: str) -> str:
    """SQL for what a UTC clock shows at a timestamp. Calendar arithmetic on it knows no daylight saving."""
    return f"timestampadd(MICROSECOND, unix_micros({time}), TIMESTAMP_NTZ '1970-01-01')"


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp column."""
    return F.expr(utc_date_sql(time))


def format_iso_timestamp(time: str) -> Column:
    """A timestamp column as ISO-8601 text with the offset ``+00:00``."""
    return F.expr(
        f"concat(replace(CAST({utc_wall_clock_sql(time)} AS string), ' ', 'T'), '+00:00')"
    )


def validate_period(period: str) -> str:
    """Return the name of a calendar period, or refuse an unknown one."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    return period


def subtract_periods(moment: datetime, count: int, period: str) -> datetime:
    """The instant a number of calendar periods earlier."""
    span = (
        {"months": 3 * count}
        if validate_period(period) == "quarter"
        else {f"{period}s": count}
    )
    return (pd.Timestamp(to_utc(moment)) - pd.DateOffset(**span)).to_pydatetime()
