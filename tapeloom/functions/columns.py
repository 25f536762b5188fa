"""Helpers for naming columns and for controlling where they are evaluated."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Parse a string as a column name or SQL expression, or return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def slug(text: str) -> str:
    """Convert text to a column name that needs no quoting, e.g. ``3D Printing`` to ``_3d_printing``."""
    name = re.sub(r"[^a-z0-9_]", "", re.sub(r"[ -]+", "_", text.lower()))
    return f"_{name}" if name[:1].isdigit() else name


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Spark inlines a column's expression into every downstream filter that references it. Generator output is not
    inlined, so ``explode`` acts as an optimisation barrier.
    """
    return F.explode(F.array(value))
