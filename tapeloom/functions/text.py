"""Text tokenisation and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.columns import ColumnOrName


def words(text: ColumnOrName) -> Column:
    """Lowercase the text and split on Unicode whitespace. Punctuation stays attached; null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)\S+"), 0
    )


def format_two_decimals(value: str) -> Column:
    """Format a number with two decimal places and no thousands separators, rounding half away from zero."""
    return F.expr(f"CAST(CAST({value} AS decimal(38,2)) AS string)")


def format_dollars(value: str) -> Column:
    """Format a price in dollars, e.g. ``$12.50``."""
    return F.concat(F.lit("$"), format_two_decimals(value))


def format_signed_percent(value: str) -> Column:
    """Format a signed percentage, e.g. ``+1.25%``. The sign is taken before rounding, so -0.001 gives ``-0.00%``."""
    return F.concat(
        F.expr(f"IF({value} < 0, '-', '+')"),
        format_two_decimals(f"abs({value})"),
        F.lit("%"),
    )


def format_thousands(value: str) -> Column:
    """Format a number as an integer with commas as thousands separators."""
    return F.expr(f"format_number({value}, 0)")
