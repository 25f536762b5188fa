"""Deterministic, hash-based surrogate keys and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.columns import ColumnOrName, as_column


def surrogate_key(columns: Sequence[ColumnOrName], null_marker: str = "") -> Column:
    """Return the MD5 of the columns joined by ``-``. Set ``null_marker`` to distinguish nulls from empty strings."""
    fields = [
        F.coalesce(as_column(column).cast("string"), F.lit(null_marker))
        for column in columns
    ]
    return F.md5(F.concat_ws("-", *fields))


def holdout_split(
    keys: Sequence[str], test_fraction: float = 0.2, seed: int = 42
) -> Column:
    """Assign a pseudorandom fraction of the keys to ``test`` and the rest to ``train``.

    The assignment depends only on the seed and the key, so it is stable across repartitioning and task retries.
    """
    hash_bucket = f"pmod(xxhash64({seed}L, {', '.join(keys)}), {2**32})"
    return F.expr(
        f"IF({hash_bucket} < {round(test_fraction * 2**32)}, 'test', 'train')"
    )
