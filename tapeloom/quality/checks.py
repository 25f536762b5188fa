"""Generic data quality checks for any table.

A check returns the failing rows or groups, so an empty result passes. A condition that evaluates to null is not a
failure. To check a subset of rows, filter the DataFrame first.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tapeloom.functions.columns import ColumnOrName, as_column, quoted
from tapeloom.functions.times import (
    timestamp_literal,
    subtract_periods,
    validate_period,
    utc_wall_clock_sql,
)
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.slicing import Slicing
from tapeloom.operators.windows import with_bounded_window

# Comparison operator between a range's upper bound and the next range's lower bound, for each gap policy.
GAP_RULES = {"allowed": "<=", "not_allowed": "=", "required": "<"}

_ROW_COUNT = "count(*) AS row_count"


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, str], rule_column: str
) -> DataFrame:
    """Return each row once per rule whose SQL condition it matches, with the rule name in ``rule_column``."""
    labels = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    violations = df.filter(
        " OR ".join(f"({condition})" for condition in rules.values())
    )
    return violations.selectExpr(
        f"explode(array({labels})) AS {rule_column}", "*"
    ).filter(f"{rule_column} IS NOT NULL")


def expression_is_true(
    df: DataFrame, condition: ColumnOrName, where: ColumnOrName = "true"
) -> DataFrame:
    """Return the rows matching ``where`` for which the condition is false."""
    return df.filter(as_column(where) & ~as_column(condition))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(F.isnull(column))


def accepted_range(
    df: DataFrame,
    column: str,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return the rows whose value is out of range. Both bounds are optional."""
    value, out_of_range = F.col(column), F.lit(False)
    if min_value is not None:
        out_of_range |= value < min_value if inclusive else value <= min_value
    if max_value is not None:
        out_of_range |= value > max_value if inclusive else value >= max_value
    return df.filter(out_of_range)


def not_accepted_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return the forbidden values found in the column, with their row counts."""
    return (
        df.filter(F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.expr(_ROW_COUNT))
    )


def not_empty_string(
    df: DataFrame, columns: Sequence[str], trim_spaces: bool = True
) -> DataFrame:
    """Return each row once per empty-string column, named in ``column_name``. Spaces are trimmed by default."""
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("_text"))
            for name in columns
        ]
    )
    violations = df.select("*", F.inline(fields)).filter(
        "trim(_text) = ''" if trim_spaces else "_text = ''"
    )
    return violations.selectExpr("* EXCEPT (_text)", "_text = '' AS empty_untrimmed")


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate value combinations. Nulls are treated as equal."""
    return df.groupBy(*columns).agg(F.expr(_ROW_COUNT)).filter("row_count > 1")


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values."""
    return unique_combination(df.filter(F.isnotnull(column)), [column])


def at_least_one(
    df: DataFrame, column: str, group_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the groups where the column has no non-null values. By default, the table is one group."""
    counts = df.groupBy(*group_by).agg(
        F.expr(_ROW_COUNT), F.count(column).alias("_filled")
    )
    return counts.filter("_filled = 0").drop("_filled")


def not_constant(
    df: DataFrame, column: str, group_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the groups with exactly one distinct non-null value in the column. By default, the table is one group."""
    min_max = F.min(column).alias("only_value"), F.max(column).alias("_top")
    return (
        df.groupBy(*group_by)
        .agg(*min_max, F.expr(_ROW_COUNT))
        .filter("only_value = _top")
        .drop("_top")
    )


def not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    group_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return groups whose non-null proportion is outside the inclusive range. By default, the table is one group."""
    proportion = F.try_divide(F.count(column), F.count("*")).alias(
        "not_null_proportion"
    )
    proportions = df.groupBy(*group_by).agg(F.expr(_ROW_COUNT), proportion)
    return proportions.filter(~F.col("not_null_proportion").between(at_least, at_most))


def recency(
    df: DataFrame,
    column: str,
    period: str,
    num_periods: int,
    as_of: datetime,
    ignore_time: bool = False,
    group_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the groups whose latest timestamp is more than ``num_periods`` periods old.

    By default, the table is one group. With ``ignore_time``, only UTC dates are compared.
    """
    threshold = subtract_periods(as_of, num_periods, period)
    latest_utc = _utc_timestamp_sql(df, column, f"max({quoted(column)})")
    if ignore_time:
        latest = df.groupBy(*group_by).agg(F.expr(f"date({latest_utc}) AS most_recent"))
        return latest.selectExpr("*", f"DATE '{threshold.date()}' AS threshold").filter(
            "most_recent < threshold"
        )
    is_stale = F.expr(
        f"{latest_utc} < TIMESTAMP_NTZ '{threshold.replace(tzinfo=None)}' AS _stale"
    )
    latest = df.groupBy(*group_by).agg(F.max(column).alias("most_recent"), is_stale)
    return (
        latest.filter("_stale")
        .drop("_stale")
        .withColumn("threshold", timestamp_literal(threshold))
    )


def relationships(
    children: DataFrame, column: str, parents: DataFrame, parent_column: str
) -> DataFrame:
    """Check referential integrity: return the child rows whose non-null foreign key has no matching parent."""
    parent_keys = parents.select(F.col(parent_column).alias(column)).distinct()
    return lookup_join(
        children.filter(F.isnotnull(column)), parent_keys, column, "left_anti"
    ).select(*children.columns)


def sequential_values(
    df: DataFrame,
    column: str,
    step: int = 1,
    period: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the values that do not equal the previous value in their group plus ``step``.

    If given, ``period`` is the time unit of the step. A duplicate is reported with itself as the previous value.
    Identical violations are aggregated into one row with a ``row_count``.
    """
    value_column = quoted(column)
    previous_column = quoted(f"previous_{column}")
    slicing = Slicing.fit(df, group_by, [value_column])
    values = df.filter(F.isnotnull(column))
    if slicing.has_long_ties:
        values = values.groupBy(*group_by, column).agg(
            F.expr("count(*) - 1 AS _repeats")
        )
    else:
        values = values.select(*group_by, column, F.expr("0L AS _repeats"))
    lagged = with_bounded_window(
        values,
        slicing,
        lambda window: {"_before": F.lag(column).over(window)},
        uses=[column],
        before=1,
    )
    if period is None:
        out_of_sequence = f"{value_column} != _before + {step}"
    else:
        current_utc, previous_utc = (
            _utc_timestamp_sql(df, column, name) for name in (value_column, "_before")
        )
        out_of_sequence = f"{current_utc} != timestampadd({validate_period(period)}, {step}, {previous_utc})"
    violations_sql = f"stack(2, _before, bigint({out_of_sequence}), {value_column}, _repeats) AS ({previous_column}, _rows)"
    return (
        lagged.filter(f"{out_of_sequence} OR _repeats > 0")
        .selectExpr("*", violations_sql)
        .filter("_rows > 0")
        .groupBy(*group_by, value_column, previous_column)
        .agg(F.expr("sum(_rows) AS row_count"))
    )


def exclusive_ranges(
    df: DataFrame,
    lower_column: str,
    upper_column: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length: bool = False,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the ranges with invalid bounds (``bounds_ok``) or an overlap or gap policy violation (``gap_ok``).

    Each range is compared with the next one in its partition, ordered by bounds (nulls last) and then ``tiebreakers``.
    ``gaps`` is ``allowed``, ``not_allowed`` or ``required``. Unlike nulls in other checks, a null bound is a failure.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {', '.join(GAP_RULES)}, not {gaps!r}")

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_lower_bound": F.lead("lower_bound").over(window),
            "_followed": F.lead(F.lit(True)).over(window),
        }

    ranges = df.withColumnsRenamed(
        {lower_column: "lower_bound", upper_column: "upper_bound"}
    )
    order_by = [
        "lower_bound IS NULL",
        "lower_bound",
        "upper_bound IS NULL",
        "upper_bound",
        *tiebreakers,
    ]
    slicing = Slicing.fit(ranges, partition_by, order_by)
    return (
        with_bounded_window(
            ranges,
            slicing,
            build_lead_columns,
            ["lower_bound", "upper_bound", *tiebreakers],
            after=1,
        )
        .selectExpr(
            "* EXCEPT (_followed)",
            f"(lower_bound {'<=' if zero_length else '<'} upper_bound) IS TRUE AS bounds_ok",
            f"_followed IS NULL OR (upper_bound {GAP_RULES[gaps]} next_lower_bound) IS TRUE AS gap_ok",
        )
        .filter("NOT (bounds_ok AND gap_ok)")
    )


def compare_row_counts(
    df_a: DataFrame,
    df_b: DataFrame,
    group_by: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return both row counts for every group, including passing groups, to evaluate two checks at once.

    ``diff_count`` is the absolute difference between the counts. ``row_count_delta`` is 0 if ``df_a`` has fewer rows,
    and otherwise its excess row count, with a minimum of 1. A group missing from one side has a null count and passes
    both checks, unless ``missing_as_zero`` is set.
    """
    counts = _counts_by_side(df_a, df_b, group_by)
    if group_by and not missing_as_zero:
        counts = counts.withColumns(
            {name: F.expr(f"nullif({name}, 0)") for name in ("count_a", "count_b")}
        )
    return counts.selectExpr(
        "*",
        "abs(count_a - count_b) AS diff_count",
        "IF(count_a >= count_b, greatest(count_a - count_b, 1), 0) AS row_count_delta",
    )


def count_row_count_failures(comparison: DataFrame) -> dict[str, int]:
    """Return the failure counts of both checks from a :func:`compare_row_counts` result."""
    totals = [
        "coalesce(sum(diff_count), 0) AS equal_rowcount",
        "coalesce(sum(row_count_delta), 0) AS fewer_rows_than",
    ]
    return comparison.selectExpr(*totals).first().asDict()


def cardinality_equality(
    df_a: DataFrame, column_a: str, df_b: DataFrame, column_b: str
) -> DataFrame:
    """Return the values whose row counts differ between the tables, with a count for each side that has the value."""
    counts = _counts_by_side(
        df_a, df_b.select(F.col(column_b).alias(column_a)), [column_a]
    ).filter("count_a != count_b")
    unpivoted = counts.selectExpr(
        quoted(column_a), "stack(2, 'a', count_a, 'b', count_b) AS (side, num_rows)"
    )
    return unpivoted.filter("num_rows > 0").select("side", column_a, "num_rows")


def equality(
    df_a: DataFrame, df_b: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct rows in only one table, tagged ``a_minus_b`` or ``b_minus_a``. Comparison is null-safe."""
    columns = columns or df_a.columns
    unmatched = _counts_by_side(df_a, df_b, columns).filter(
        "count_a = 0 OR count_b = 0"
    )
    return unmatched.select(
        F.expr("IF(count_b = 0, 'a_minus_b', 'b_minus_a') AS which_diff"), *columns
    )


def count_equality_failures(differences: DataFrame) -> int:
    """Count failures in an :func:`equality` result: its row count plus the absolute difference in per-side counts."""
    count_diff = (
        "abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"
    )
    return differences.selectExpr(f"count(*) + {count_diff}").first()[0]


def _counts_by_side(df_a: DataFrame, df_b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count both tables' rows per key, using a single aggregation instead of a join."""
    combined = df_a.select(*keys, F.expr("true AS _in_a")).unionByName(
        df_b.select(*keys, F.expr("false AS _in_a"))
    )
    return combined.groupBy(*keys).agg(
        F.expr("count_if(_in_a) AS count_a"), F.expr("count_if(NOT _in_a) AS count_b")
    )


def _utc_timestamp_sql(df: DataFrame, column: str, value_sql: str) -> str:
    """Build SQL that converts a value from a date or timestamp column to a UTC ``timestamp_ntz``."""
    is_tz_aware = isinstance(df.schema[column].dataType, TimestampType)
    return (
        utc_wall_clock_sql(value_sql)
        if is_tz_aware
        else f"CAST({value_sql} AS timestamp_ntz)"
    )
