"""Joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tapeloom import settings
from tapeloom.functions.columns import quoted
from tapeloom.operators.slicing import Slicing, sample_slices
from tapeloom.operators.windows import running_min, with_window_metrics

_ESTIMATED_FIELD_BYTES = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    one_to_one: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key. Supports inner, left, semi and anti joins.

    The lookup table's size is computed eagerly, and the table is broadcast if it is small. Otherwise both sides are
    shuffled, and each skewed key is salted in proportion to its row count. Skew detection requires an extra read of
    ``df``; set ``one_to_one`` to skip it when ``df`` also has one row per key.
    """
    if _measure_size_bytes(lookup) <= settings.max_broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    skewed_keys = None if one_to_one else _find_skewed_keys(df, key)
    if skewed_keys is None:
        return df.join(lookup, key, how)
    row_hash = f"xxhash64({', '.join(map(quoted, df.columns))})"
    # Null keys never match, so their rows can go to any partition.
    salt = (
        f"IF({quoted(key)} IS NULL, {row_hash}, pmod({row_hash}, coalesce(_salts, 1)))"
    )
    all_salts = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    salted = (
        df.join(skewed_keys, key, "left")
        .selectExpr("*", f"{salt} AS _salt")
        .drop("_salts")
    )
    replicated = (
        lookup.join(skewed_keys, key, "left")
        .selectExpr("*", f"{all_salts} AS _salt")
        .drop("_salts")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    output_col: str,
) -> DataFrame:
    """Match each left row to the earliest right row with the same join key and a strictly later timestamp.

    The match is added as the struct column ``output_col``, which is null for unmatched rows. Ties between right rows
    are broken by their remaining columns, in order. Both sides are unioned and scanned once in descending time order,
    which avoids generating candidate row pairs.
    """
    payload = ", ".join(
        quoted(column)
        for column in dict.fromkeys([right_time, *right.columns])
        if column != key
    )
    # Left rows sort first on equal timestamps, which excludes exact matches.
    left_rows = left.selectExpr(
        key, f"-2 * unix_micros({left_time}) AS _turn", "struct(*) AS _ask"
    )
    right_rows = right.filter(
        f"{key} IS NOT NULL AND {right_time} IS NOT NULL"
    ).selectExpr(
        key,
        f"-2 * unix_micros({right_time}) + 1 AS _turn",
        f"struct({payload}) AS _offer",
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    slicing = Slicing.fit(combined, [key], ["_turn"])
    if slicing.has_long_ties:
        slicing = Slicing.fit(combined, [key], ["_turn", "hash(_ask, _offer)"])
    matched = with_window_metrics(
        combined, slicing, {output_col: running_min("_offer")}
    )
    return matched.filter("_offer IS NULL").select("_ask.*", output_col)


def _measure_size_bytes(df: DataFrame) -> int:
    """Compute the approximate in-memory size of ``df`` in bytes."""
    size_exprs = [str(_ESTIMATED_FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
        elif not isinstance(data_type, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _find_skewed_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys that fill multiple slices with their salt counts, or None if there are none.

    There are fewer skewed keys than slices, so the result is safe to broadcast.
    """
    sample = sample_slices(df)
    if sample is None:
        return None
    skewed_keys = (
        sample.rows.groupBy(key)
        .agg(F.expr(f"count(*) DIV {sample.per_slice} AS _salts"))
        .filter("_salts > 1")
    )
    collected = skewed_keys.toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(collected, skewed_keys.schema))
        if collected.num_rows
        else None
    )
