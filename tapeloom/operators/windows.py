"""Exact window functions over groups of any size.

Each function evaluates a regular window per slice (see :mod:`tapeloom.operators.slicing`) and supplies each slice with
context from the rest of its group: either a few overlap rows or a single aggregate value. If no group needs splitting,
the plan reduces to a regular window.

``first_by`` enables deduplication: among rows with equal keys and sort values, only the first when ordered by these
columns is kept. This reuses the window's shuffle, unless a row has too many duplicates for one task.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.columns import quoted
from tapeloom.operators.slicing import GROUP, SLICE_COLUMN, Slicing
from tapeloom.operators.topk import deduplicate

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowMetric(NamedTuple):
    """A window function decomposed into four SQL templates so that it can be computed per slice."""

    local: str  # the value within a slice, over {window}
    summary: str  # the partial aggregate of one slice
    carried: str  # the value carried into a slice by merging its group's {summary} values, over {window}
    result: str  # the final value, combining {local} and {carried}


def _ranking_metric(function: str) -> WindowMetric:
    carried = f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return WindowMetric(
        f"bigint({function}() OVER ({{window}}))",
        "count(*)",
        carried,
        "{local} + coalesce({carried}, 0)",
    )


def _running_metric(agg_function: str, expr: str, result: str) -> WindowMetric:
    summary = f"{agg_function}({expr})"
    carried = f"{agg_function}({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return WindowMetric(
        f"{summary} OVER ({{window}} {_RUNNING_FRAME})", summary, carried, result
    )


def _group_metric(summary: str, merge_function: str) -> WindowMetric:
    carried = f"{merge_function}({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    return WindowMetric(
        f"{summary} OVER ({{window}} {_UNBOUNDED_FRAME})",
        summary,
        carried,
        "coalesce({carried}, {local})",
    )


def row_number() -> WindowMetric:
    """Return a metric for the 1-based row number within the group."""
    return _ranking_metric("row_number")


def running_sum(expr: str) -> WindowMetric:
    """Return a metric for the sum of non-null values up to and including the current row."""
    return _running_metric(
        "sum", expr, "coalesce({local} + {carried}, {local}, {carried})"
    )


def running_min(expr: str) -> WindowMetric:
    """Return a metric for the minimum non-null value up to and including the current row."""
    return _running_metric("min", expr, "least({local}, {carried})")


def group_count() -> WindowMetric:
    """Return a metric for the number of rows in the group."""
    return _group_metric("count(*)", "sum")


def group_min(expr: str) -> WindowMetric:
    """Return a metric for the minimum value in the group."""
    return _group_metric(f"min({expr})", "min")


def group_max(expr: str) -> WindowMetric:
    """Return a metric for the maximum value in the group."""
    return _group_metric(f"max({expr})", "max")


def with_window_metrics(
    df: DataFrame,
    slicing: Slicing,
    metrics: dict[str, WindowMetric],
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each named metric: a row number, running aggregate or group aggregate."""
    if first_by and slicing.has_long_ties:
        return with_window_metrics(
            _deduplicate_by_shuffle(df, slicing.keys, slicing, first_by),
            slicing,
            metrics,
        )
    sliced = _deduplicate_by_sort(
        slicing.shuffle(slicing.assign(df)), slicing, first_by
    )
    sliced = _with_local_metrics(sliced, slicing, metrics)
    if not slicing.is_cut:
        return sliced.drop(SLICE_COLUMN)
    return _with_cross_slice_metrics(
        sliced,
        _deduplicate_by_shuffle(
            slicing.large_groups(df), [SLICE_COLUMN], slicing, first_by
        ),
        metrics,
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[str],
    output_col: str = "position",
    row_count: int | None = None,
) -> DataFrame:
    """Add a gapless, 1-based global row number. ``df`` is read repeatedly, so it should be materialized or cheap."""
    return with_window_metrics(
        df, Slicing.fit(df, [], order, row_count), {output_col: row_number()}
    )


def with_rank(df: DataFrame, slicing: Slicing, output_col: str) -> DataFrame:
    """Add each row's rank within its group. Ties share a rank and leave a gap."""
    metrics = {output_col: _ranking_metric("rank")}
    if not slicing.has_long_ties:
        return with_window_metrics(df, slicing, metrics)
    # All rows in an odd-numbered slice are tied, so it can be salted and each bucket ranked independently.
    salt = f"IF({SLICE_COLUMN} % 2 = 1, hash({', '.join(map(quoted, df.columns))}), 0)"
    ranked = _with_local_metrics(slicing.assign(df), slicing, metrics, salt)
    return _with_cross_slice_metrics(ranked, slicing.large_groups(df), metrics)


def with_bounded_window(
    df: DataFrame,
    slicing: Slicing,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    uses: Sequence[str],
    before: int = 0,
    after: int = 0,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``build_columns(window)``, whose functions read at most ``before`` preceding and ``after`` following rows.

    ``uses`` lists the columns read by the sort order and the window functions. Only these are copied between slices.
    """
    if first_by and slicing.has_long_ties:
        df = _deduplicate_by_shuffle(df, slicing.keys, slicing, first_by)
        first_by = ()
    sliced = slicing.assign(df).selectExpr("*", "false AS _borrowed")
    for num_rows, reverse in ((before, False), (after, True)):
        if num_rows and slicing.is_cut:
            large_groups = slicing.large_groups(
                df.select(*dict.fromkeys([*slicing.keys, *uses, *first_by]))
            )
            sliced = sliced.unionByName(
                _get_overlap_rows(large_groups, slicing, num_rows, reverse, first_by),
                allowMissingColumns=True,
            )
    sliced = _deduplicate_by_sort(
        slicing.shuffle(sliced), slicing, first_by
    ).withColumns(build_columns(slicing.window()))
    return sliced.filter("NOT _borrowed").drop(GROUP, SLICE_COLUMN, "_borrowed")


def with_tail_flag(
    df: DataFrame,
    slicing: Slicing,
    num_rows: int,
    output_col: str,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Flag the last ``num_rows`` rows of each slice, a small superset of the last ``num_rows`` rows of each group."""
    if first_by and slicing.has_long_ties:
        df = _deduplicate_by_shuffle(df, slicing.keys, slicing, first_by)
        first_by = ()
    sliced = _deduplicate_by_sort(
        slicing.shuffle(slicing.assign(df)), slicing, first_by
    )
    return sliced.withColumn(
        output_col, F.lead(F.lit(False), num_rows, True).over(slicing.window())
    ).drop(GROUP, SLICE_COLUMN)


def _deduplicate_by_shuffle(
    df: DataFrame, keys: Sequence[str], slicing: Slicing, first_by: Sequence[str]
) -> DataFrame:
    """Deduplicate in a separate shuffle, which removes most duplicates on the map side."""
    return (
        deduplicate(df, [*keys, *slicing.sort_columns()], first_by) if first_by else df
    )


def _deduplicate_by_sort(
    df: DataFrame, slicing: Slicing, first_by: Sequence[str]
) -> DataFrame:
    """Deduplicate using a sort that the per-slice window then reuses."""
    if not first_by:
        return df
    window = f"PARTITION BY {', '.join(slicing.partition)} ORDER BY {', '.join([*slicing.order, *first_by])}"
    matches_previous = [
        f"(lag({expression}) OVER ({window}) <=> ({expression}))"
        for expression in ("true", *slicing.order)
    ]
    return (
        df.selectExpr("*", f"{' AND '.join(matches_previous)} AS _repeat")
        .filter("NOT _repeat")
        .drop("_repeat")
    )


def _get_overlap_rows(
    large_groups: DataFrame,
    slicing: Slicing,
    num_rows: int,
    reverse: bool,
    first_by: Sequence[str],
) -> DataFrame:
    """Copy the ``num_rows`` rows preceding each slice (following it if ``reverse``), which may span several slices."""
    rank = F.dense_rank() if first_by else F.row_number()
    edge_window = Window.partitionBy(SLICE_COLUMN).orderBy(
        *slicing.sort_columns(not reverse)
    )
    edge_rows = large_groups.withColumn("_depth", rank.over(edge_window)).filter(
        f"_depth <= {num_rows}"
    )
    group_window = Window.partitionBy(GROUP).orderBy(*slicing.sort_columns(reverse))
    row_struct = F.struct(
        *[
            quoted(name)
            for name in large_groups.columns
            if name not in (GROUP, SLICE_COLUMN)
        ]
    )
    overlap_columns = {
        "_lender": F.lag(SLICE_COLUMN).over(group_window),
        "_rows": F.collect_list(row_struct).over(
            group_window.rowsBetween(-num_rows, -1)
        ),
    }
    return (
        _deduplicate_by_shuffle(edge_rows, [SLICE_COLUMN], slicing, first_by)
        .withColumns(overlap_columns)
        .filter(f"_lender != {SLICE_COLUMN}")
        .selectExpr("inline(_rows)", GROUP, SLICE_COLUMN, "true AS _borrowed")
    )


def _with_local_metrics(
    df: DataFrame, slicing: Slicing, metrics: dict[str, WindowMetric], *salt_exprs: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join([*slicing.partition, *salt_exprs])} ORDER BY {', '.join(slicing.order)}"
    return df.withColumns(
        {
            name: F.expr(metric.local.format(window=window))
            for name, metric in metrics.items()
        }
    )


def _with_cross_slice_metrics(
    df: DataFrame, large_groups: DataFrame, metrics: dict[str, WindowMetric]
) -> DataFrame:
    """Combine the slice-local metrics of large groups with partial aggregates from each group's other slices."""
    group_window = f"PARTITION BY {GROUP} ORDER BY {SLICE_COLUMN}"
    summaries, carried, results = [], {}, {}
    for index, (name, metric) in enumerate(metrics.items()):
        summaries.append(F.expr(f"{metric.summary} AS _summary{index}"))
        carried[f"_carried{index}"] = F.expr(
            metric.carried.format(summary=f"_summary{index}", window=group_window)
        )
        results[name] = F.expr(
            metric.result.format(local=quoted(name), carried=f"_carried{index}")
        )
    slice_aggregates = (
        large_groups.groupBy(GROUP, SLICE_COLUMN)
        .agg(*summaries)
        .withColumns(carried)
        .select(SLICE_COLUMN, *carried)
    )
    # Safe to broadcast: there is one row per slice, and the slice count is bounded.
    joined = df.join(F.broadcast(slice_aggregates), SLICE_COLUMN, "left")
    return joined.withColumns(results).drop(GROUP, SLICE_COLUMN, *carried)
