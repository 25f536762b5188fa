"""Number series and date spines for filling gaps in data."""

from datetime import date, datetime, time

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tapeloom.functions.times import PERIODS, to_utc, validate_period


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a DataFrame with ``generated_number`` from 1 to ``upper_bound``, inclusive."""
    if upper_bound < 1:
        raise ValueError(f"upper_bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def count_periods(period: str, start: date, end: date) -> int:
    """Count the calendar period boundaries between two dates or timestamps, in UTC."""
    first, last = (
        pd.Period(_to_naive_utc(bound), PERIODS[validate_period(period)])
        for bound in (start, end)
    )
    return last.ordinal - first.ordinal


def date_spine(spark: SparkSession, period: str, start: date, end: date) -> DataFrame:
    """Generate one row per period from ``start`` up to, but excluding, the period containing ``end``.

    The columns are ``date_<period>`` and the 1-based ``<period>_number``. The spine contains dates if ``start`` is a
    date and the period is a day or longer, and timestamps otherwise.
    """
    timestamp_expr = f"timestampadd({validate_period(period)}, generated_number - 1, TIMESTAMP_NTZ '{_to_naive_utc(start)}')"
    if isinstance(start, datetime) or period in ("second", "minute", "hour"):
        value_expr = f"timestamp(concat(string({timestamp_expr}), 'Z'))"
    else:
        value_expr = f"date({timestamp_expr})"
    numbers = generate_series(spark, count_periods(period, start, end))
    return numbers.selectExpr(
        f"{value_expr} AS date_{period}", f"int(generated_number) AS {period}_number"
    )


def _to_naive_utc(value: date) -> datetime:
    return (
        to_utc(value).replace(tzinfo=None)
        if isinstance(value, datetime)
        else datetime.combine(value, time())
    )
