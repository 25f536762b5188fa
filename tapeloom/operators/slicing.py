"""Range partitioning of large ordered groups into slices that can be processed in parallel.

A window partitioned by symbol sends all of a symbol's rows to one task. This module uses a small sample to detect
groups that are too large for one task and to choose boundaries along their sort order, so that slices are roughly equal
in size regardless of how rows cluster in time. Sampling only affects load balancing: results are exact for any choice
of boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom import settings
from tapeloom.functions.columns import evaluate_once

GROUP = "_group"
SLICE_COLUMN = "_slice"

SLICES_PER_TASK = 8
SAMPLED_ROWS_PER_SLICE = 32
# Caps the size of the sample, the boundaries and every per-slice table, regardless of input size.
MAX_SLICES = 2**16


class Sample(NamedTuple):
    """Sampled rows, the number of sampled rows per slice, and the task count to use for the full DataFrame."""

    rows: DataFrame
    per_slice: int
    tasks: int


def sample_slices(df: DataFrame, row_count: int | None = None) -> Sample | None:
    """Sample ``df``, or return None if it is too small for any group to need splitting."""
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    num_tasks = settings.parallelism(spark)
    rows_per_slice = max(
        settings.min_slice_rows(spark),
        math.ceil(row_count / min(MAX_SLICES, SLICES_PER_TASK * num_tasks)),
    )
    if row_count < 2 * rows_per_slice:
        return None
    samples_per_slice = min(SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    return Sample(
        df.sample(fraction=samples_per_slice / rows_per_slice, seed=1),
        samples_per_slice,
        min(num_tasks, row_count // rows_per_slice),
    )


class SliceBoundaries(NamedTuple):
    """Slice boundaries for large groups. Both tables are held in memory so they are stable across plans and retries."""

    points: (
        DataFrame  # a single row with the boundaries of all large groups in one array
    )
    groups: DataFrame  # one row per large group: its keys, its id, and its start and end offsets in that array
    most_per_group: int
    has_long_ties: bool


@dataclass(frozen=True)
class Slicing:
    """The grouping keys and sort order of a window, with the slice boundaries of its large groups.

    ``keys`` are column names; if empty, all rows form one group. ``order`` holds SQL expressions that sort ascending
    with nulls first. Negate a number to sort it descending, and put ``x IS NULL`` before ``x`` for nulls last.
    """

    keys: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None
    cuts: SliceBoundaries | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Slicing:
        """Compute slice boundaries by eagerly counting and sampling ``df``.

        Pass an upper bound as ``row_count`` to skip the count. The result can be reused for similarly distributed
        data, so fit on a stored table rather than on an expensive plan derived from it.
        """
        sample = sample_slices(df, row_count)
        return (
            cls(keys, order, sample.tasks, _compute_boundaries(sample, keys, order))
            if sample
            else cls(keys, order)
        )

    @property
    def is_cut(self) -> bool:
        """Whether any group is split into multiple slices."""
        return self.cuts is not None

    @property
    def has_long_ties(self) -> bool:
        """Whether any run of rows with equal keys and sort values is larger than a slice."""
        return self.is_cut and self.cuts.has_long_ties

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice after :meth:`assign`."""
        return (
            list(self.keys)
            if self.keys and not self.is_cut
            else [*self.keys, SLICE_COLUMN]
        )

    def sort_columns(self, reverse: bool = False) -> list[Column]:
        """Return the columns that sort rows within a group, optionally in the reverse direction."""
        columns = [F.expr(expression) for expression in self.order]
        return [column.desc() for column in columns] if reverse else columns

    def window(self) -> WindowSpec:
        """Return the ordered window spec partitioned by slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.sort_columns())

    def assign(self, df: DataFrame) -> DataFrame:
        """Add group and slice ids to each row. Both are null for groups that are not split.

        Slice ids are unique across groups and increase with the sort order. Rows equal to a boundary get their own
        odd-numbered slice, which isolates long runs of ties from adjacent rows.
        """
        if not self.is_cut:
            return (
                df
                if self.keys
                else df.withColumn(SLICE_COLUMN, evaluate_once(F.expr("int(NULL)")))
            )
        boundaries = self.cuts.points.scalar()
        rows = self._with_groups(df).selectExpr("*", f"{_point(self.order)} AS _point")
        search_limit = "coalesce(IF(_point IS NULL, _cuts_start, _cuts_end), 0)"
        rows = rows.selectExpr(
            "*", "coalesce(_cuts_start, 0) AS _passed", f"{search_limit} AS _limit"
        )

        # Binary search for the boundaries preceding each row, unrolled so that it stays in Spark's codegen.
        for step in (
            2**power for power in reversed(range(self.cuts.most_per_group.bit_length()))
        ):
            is_past_boundary = (
                f"_passed + {step} <= _limit AND (_point > _cut) IS NOT FALSE"
            )
            rows = rows.withColumn(
                "_cut", F.get(boundaries, F.expr(f"_passed + {step - 1}"))
            )
            rows = rows.withColumn(
                "_passed", F.expr(f"_passed + IF({is_past_boundary}, {step}, 0)")
            )

        slice_id = F.expr(
            f"2 * ({GROUP} + _passed) + int(_passed < _cuts_end AND _point <=> _cut)"
        )
        rows = rows.withColumn("_cut", F.get(boundaries, "_passed")).withColumn(
            SLICE_COLUMN, evaluate_once(slice_id)
        )
        return rows.drop(
            "_cuts_start", "_cuts_end", "_point", "_passed", "_limit", "_cut"
        )

    def large_groups(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`assign` and keep only the rows of split groups."""
        return self.assign(df).filter(f"{GROUP} IS NOT NULL")

    def shuffle(self, assigned: DataFrame) -> DataFrame:
        """Repartition by slice. The partition count is fixed, as Spark would coalesce narrow rows into too few."""
        return (
            assigned.repartition(self.tasks, *self.partition)
            if self.tasks
            else assigned
        )

    def _with_groups(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.selectExpr(
                "*",
                f"0 AS {GROUP}",
                "0 AS _cuts_start",
                f"{self.cuts.most_per_group} AS _cuts_end",
            )
        aliases = {f"_key{index}": key for index, key in enumerate(self.keys)}
        join_condition = F.expr(
            " AND ".join(f"{key} <=> {alias}" for alias, key in aliases.items())
        )
        groups = self.cuts.groups.toDF(*aliases, GROUP, "_cuts_start", "_cuts_end")
        # Safe to broadcast: there are fewer large groups than slices, and the slice count is bounded.
        return df.join(F.broadcast(groups), join_condition, "left").drop(*aliases)


def _point(order: Sequence[str]) -> str:
    """Return SQL that combines the sort expressions into a single comparable sort key."""
    fields = ", ".join(
        f"{expression} AS c{index}" for index, expression in enumerate(order)
    )
    return order[0] if len(order) == 1 else f"struct({fields})"


def _compute_boundaries(
    sample: Sample, keys: Sequence[str], order: Sequence[str]
) -> SliceBoundaries | None:
    """Place a boundary every ``sample.per_slice`` sampled rows in each group that fills at least two slices."""
    step = sample.per_slice
    spark = sample.rows.sparkSession
    boundaries = (
        sample.rows.groupBy(*keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({_point(order)} AS point))).point AS _seen"
            )
        )
        .filter(f"size(_seen) >= {2 * step}")
        .selectExpr(
            "*",
            f"filter(_seen, (_, i) -> i % {step} = 0 AND i BETWEEN 1 AND size(_seen) - {step}) AS _steps",
        )
        .selectExpr(
            "*",
            "filter(_steps, (point, i) -> i = 0 OR NOT point <=> get(_steps, i - 1)) AS _points",
        )
        .selectExpr(*keys, "_points", "size(_points) < size(_steps) AS _has_long_ties")
    )
    collected = boundaries.toArrow()
    if not collected.num_rows:
        return None
    point_lists = collected["_points"].combine_chunks()
    ranges = {
        GROUP: range(len(point_lists)),
        "_cuts_start": point_lists.offsets[:-1],
        "_cuts_end": point_lists.offsets[1:],
    }
    groups = pa.table(
        {key: collected[key] for key in collected.column_names[: len(keys)]} | ranges
    )
    points = pa.table(
        {
            "_points": pa.ListArray.from_arrays(
                [0, len(point_lists.values)], point_lists.values
            )
        }
    )
    return SliceBoundaries(
        points=spark.createDataFrame(points, boundaries.select("_points").schema),
        groups=spark.createDataFrame(
            groups,
            boundaries.selectExpr(*keys, *(f"0 AS {name}" for name in ranges)).schema,
        ),
        most_per_group=max(point_lists.value_lengths().to_pylist()),
        has_long_ties=any(collected["_has_long_ties"].to_pylist()),
    )
