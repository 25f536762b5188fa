"""Generic DataFrame reshaping. Column names supplied by the caller are matched case-insensitively."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import eq
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tapeloom.functions.columns import ColumnOrName, as_column, quoted, slug
from tapeloom.sources.catalog import find_tables


def select_except(
    df: DataFrame, exclude: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude``, preserving their order and optionally adding a prefix or suffix."""
    selected_cols = _exclude_names(df.columns, exclude)
    return df.selectExpr(
        *[
            f"{quoted(name)} AS {quoted(prefix + name + suffix)}"
            for name in selected_cols
        ]
    )


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in ``columns`` (default: all string columns). Whitespace is not trimmed."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in columns}
    )


def union_relations(
    relations: Mapping[str, DataFrame],
    column_types: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column: str | None = "source_table",
    where: ColumnOrName = "true",
) -> DataFrame:
    """Union tables by column name, filling missing columns with null and tagging each row with its source.

    Each column takes its type from the first table that contains it, unless overridden in ``column_types``.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    if not relations:
        raise ValueError("there are no tables to stack")
    overrides = {name.lower(): dtype for name, dtype in (column_types or {}).items()}
    columns: dict[str, tuple[str, str]] = {}
    for df in relations.values():
        for name, dtype in df.dtypes:
            columns.setdefault(name.lower(), (name, overrides.get(name.lower(), dtype)))
    selected_cols = _exclude_names(
        columns, _exclude_names(columns, include) if include else exclude
    )

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        present = {name.lower(): quoted(name) for name in df.columns}
        exprs = [
            f"CAST({present.get(key, 'NULL')} AS {columns[key][1]}) AS {quoted(columns[key][0])}"
            for key in selected_cols
        ]
        aligned_df = df.filter(as_column(where)).selectExpr(*exprs)
        return (
            aligned_df.select(F.lit(source).alias(source_column), "*")
            if source_column
            else aligned_df
        )

    return reduce(
        DataFrame.union, (align_schema(source, df) for source, df in relations.items())
    )


def union_by_pattern(
    spark: SparkSession,
    schema_pattern: str,
    table_pattern: str,
    exclude_pattern: str = "",
    **options,
) -> DataFrame:
    """Union the sharded tables that match the LIKE patterns, passing ``options`` to :func:`union_relations`.

    Source names omit the schema when all tables are in the same one.
    """
    tables = find_tables(spark, schema_pattern, table_pattern, exclude_pattern)
    if len({name.split(".")[0] for name in tables}) == 1:
        tables = {name.split(".", 1)[1]: df for name, df in tables.items()}
    return union_relations(tables, **options)


def pivot(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence[Any],
    aggregate: Callable[[Column], Column] = F.sum,
    then_value: Any = 1,
    else_value: Any = 0,
    compare: Callable[[Column, Any], Column] = eq,
    name: Callable[[str], str] = slug,
) -> DataFrame:
    """Pivot to one column per value, aggregating ``then_value`` for matching rows and ``else_value`` for the rest."""
    agg_exprs = [
        aggregate(
            F.when(compare(F.col(column), value), then_value).otherwise(else_value)
        ).alias(name(str(value)))
        for value in values
    ]
    return df.groupBy(*group_by).agg(*agg_exprs)


def unpivot(
    df: DataFrame,
    identifiers: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``identifiers`` or ``remove``. Rows with null values are preserved."""
    measures = _exclude_names(df.columns, [*identifiers, *remove])
    cast_df = df.withColumns(
        {name: F.expr(f"CAST({quoted(name)} AS {cast_to})") for name in measures}
    )
    return cast_df.unpivot(
        list(map(quoted, identifiers)),
        list(map(quoted, measures)),
        field_name,
        value_name,
    )


def _exclude_names(names: Iterable[str], exclude: Iterable[str]) -> list[str]:
    excluded_names = {name.lower() for name in exclude}
    return [name for name in names if name.lower() not in excluded_names]
