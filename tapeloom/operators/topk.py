"""Top-N selection and deduplication per group.

Spark also applies these limits on the map side (for up to 1,000 rows by default), so each task shuffles only a few rows
per key, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.columns import ColumnOrName


def top_n(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``position_col``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(window)).filter(
        f"{position_col} <= {n:d}"
    )


def deduplicate(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order, with all columns unchanged. Null keys are treated as equal."""
    return top_n(df, keys, order, 1, "_copy").drop("_copy")


def newest_first(time_col: str) -> list[Column]:
    """Return the sort order for log tables: timestamp descending with nulls first, then ``id`` descending."""
    return [F.desc_nulls_first(time_col), F.desc("id")]


def latest_n(
    df: DataFrame, time_col: str, n: int, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest ``n`` rows per key from a log table, with ``position`` 1 for the most recent."""
    return top_n(df, keys, newest_first(time_col), n)


def latest(
    df: DataFrame, time_col: str, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the latest row per key from a log table."""
    return deduplicate(df, keys, newest_first(time_col))
