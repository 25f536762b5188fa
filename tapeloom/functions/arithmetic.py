"""Exact rounding of monetary values, and arithmetic that handles nulls and division by zero."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.columns import ColumnOrName, as_column

# Prices and percentages have four decimal places, so scaling by this factor gives exact integers.
DECIMAL_SCALE_FACTOR = 10_000


def to_fixed_point(value: str) -> Column:
    """Convert a scale-4 decimal to a fixed-point bigint, which Spark sums and sorts much faster."""
    return F.expr(f"CAST(({value}) * {DECIMAL_SCALE_FACTOR} AS bigint)")


def rounded_ratio(
    numerator: str, denominator: str, precision: int, scale: int = 4
) -> Column:
    """Divide integer or decimal SQL expressions, rounding half away from zero. Division by zero returns null.

    Decimal division already rounds, and double rounding can be off by one unit in the last place. Integer division
    in half-units of the last place avoids this while preserving everything the final rounding depends on.
    """
    multiplier = 2 * 10**scale
    half_units = f"(({numerator}) * {multiplier}L) DIV nullif({denominator}, 0)"
    return F.expr(
        f"CAST(({half_units}) * {Decimal(1) / multiplier:f} AS decimal({precision},{scale}))"
    )


def percent_change(old: str, new: str) -> Column:
    """Return the percentage change from ``old`` to ``new``, rounded to four decimal places."""
    return rounded_ratio(f"(({new}) - ({old})) * 100", old, 22)


def rounded_mean(value: str, precision: int, scale: int = 4) -> Column:
    """Return an aggregate expression for the exactly rounded mean of the non-null decimals."""
    return rounded_ratio(f"sum({value})", f"count({value})", precision, scale)


def rounded_stddev(value: str) -> Column:
    """Return an aggregate expression for the sample standard deviation of scale-4 decimals, rounded to scale 4.

    The result is null for fewer than two values. Exact integer sums make it independent of row order. It falls back
    to floating point only if those sums overflow 38 digits.
    """
    scaled = f"CAST(({value}) * {DECIMAL_SCALE_FACTOR} AS decimal(18,0))"
    count = f"count({value})"
    total = f"sum({scaled})"
    sum_squares = f"try_sum({scaled} * {scaled})"
    numerator = f"try_subtract(try_multiply({count}, {sum_squares}), try_multiply({total}, {total}))"
    variance = f"try_divide(double({numerator}), double({count}) * ({count} - 1))"
    stddev = f"coalesce(sqrt({variance}), stddev_samp({scaled}))"
    return F.expr(
        f"CAST(CAST({stddev} AS decimal(18,0)) / {DECIMAL_SCALE_FACTOR} AS decimal(18,4))"
    )


def safe_add(columns: Sequence[ColumnOrName]) -> Column:
    """Sum the columns, treating null as 0."""
    return reduce(add, (F.zeroifnull(as_column(column)) for column in columns))


def safe_subtract(columns: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining columns from the first, treating null as 0."""
    return reduce(sub, (F.zeroifnull(as_column(column)) for column in columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding. Division by zero returns null."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def width_bucket(value: str, low: float, high: float, num_buckets: int) -> Column:
    """Return the 1-based equal-width bucket index: 0 below ``low``, and ``num_buckets + 1`` at or above ``high``.

    Decimal inputs use decimal arithmetic, so a boundary value such as 0.3 always falls in the upper bucket.
    """
    if num_buckets < 1 or not low < high:
        raise ValueError("buckets must be positive and low must be below high")
    start, end = Decimal(str(low)), Decimal(str(high))
    return F.expr(
        f"""CASE WHEN {value} < {start:f} THEN 0
                 WHEN {value} >= {end:f} THEN {num_buckets + 1}
                 ELSE CAST(floor(({value} - ({start:f})) * {num_buckets}L / {end - start:f}) AS int) + 1 END"""
    )
