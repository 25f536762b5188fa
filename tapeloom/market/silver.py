"""The silver layer: clean ticks enriched with moving averages and tick-to-tick price changes.

A tick is valid if its price and volume are positive. Clean ticks are valid ticks deduplicated by symbol and event
time, keeping the lowest id.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.arithmetic import (
    DECIMAL_SCALE_FACTOR,
    to_fixed_point,
    percent_change,
    rounded_ratio,
)
from tapeloom.functions.times import timestamp_literal, utc_date_sql, utc_hour_sql
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.slicing import Slicing
from tapeloom.operators.topk import deduplicate, top_n
from tapeloom.operators.windows import with_bounded_window, with_tail_flag
from tapeloom.sources.ranges import MICROSECOND, Extent, get_partition_starts
from tapeloom.sources.schemas import TICK_FIGURES, conform_to_schema
from tapeloom.sources.scratch import materialize
from tapeloom.sources.table import Table

TICK_KEY = ["symbol", "event_time"]
IS_VALID = "price > 0 AND volume > 0"
AVERAGE_SIZES = (5, 20)
# Number of preceding ticks needed to compute a tick's metrics.
LOOKBACK = max(AVERAGE_SIZES) - 1
# Initial time margin when searching for stored ticks around incoming ones, and its growth factor per iteration.
_FIRST_MARGIN, _WIDENING = timedelta(days=1), 16

STAGED_TICKS_QUERY = f"""
    SELECT symbol, price, open, high, low, volume, ma5, ma20, price_change, pct_change, event_time,
           {utc_date_sql("event_time")} AS trade_date, {utc_hour_sql("event_time")} AS trade_hour
    FROM {{source}}
    WHERE {IS_VALID}
"""


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a positive price and volume."""
    return ticks.filter(IS_VALID)


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks, then deduplicate. Filtering first stops an invalid duplicate from displacing a valid tick."""
    first_value_aggs = [
        F.expr(f"min_by({name}, id) AS {name}")
        for name in ticks.columns
        if name not in TICK_KEY
    ]
    return (
        filter_valid_ticks(ticks)
        .groupBy(*TICK_KEY)
        .agg(*first_value_aggs)
        .selectExpr(*ticks.columns)
    )


def build_tick_slicing(ticks: DataFrame, row_count: int | None = None) -> Slicing:
    """Build a slicing that partitions by symbol, orders by event time and splits skewed symbols into slices."""
    return Slicing.fit(ticks, ["symbol"], ["event_time"], row_count)


def enrich_ticks(
    ticks: DataFrame,
    slicing: Slicing | None = None,
    next_price: bool = False,
    first_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Clean the ticks and add ``ma5``, ``ma20``, ``price_change``, ``pct_change`` and optionally ``next_price``.

    Window frames are row-based and cross day boundaries. Cleaning and all metrics share one shuffle and one sort.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {
            "_previous": F.lag("_units").over(window),
            "_seen": F.row_number().over(window),
        }
        for size in AVERAGE_SIZES:
            columns[f"_sum{size}"] = F.sum("_units").over(
                window.rowsBetween(1 - size, 0)
            )
        if next_price:
            columns["next_price"] = F.lead("price").over(window)
        return columns

    slicing = slicing or build_tick_slicing(ticks)
    df = filter_valid_ticks(ticks).withColumn("_units", to_fixed_point("price"))
    input_columns = ["event_time", "price", "_units"]
    df = with_bounded_window(
        df,
        slicing,
        build_window_columns,
        input_columns,
        before=LOOKBACK,
        after=int(next_price),
        first_by=first_by,
    )
    metrics = {
        f"ma{n}": rounded_ratio(
            f"_sum{n}", f"least(_seen, {n}) * {DECIMAL_SCALE_FACTOR}", 13
        )
        for n in AVERAGE_SIZES
    }
    metrics["price_change"] = rounded_ratio(
        "_units - _previous", str(DECIMAL_SCALE_FACTOR), 14
    )
    metrics["pct_change"] = percent_change("_previous", "_units")
    return df.withColumns(metrics).drop(
        "_units", "_previous", "_seen", *(f"_sum{n}" for n in AVERAGE_SIZES)
    )


def with_audit_columns(
    df: DataFrame, as_of: datetime, layer: str | None = None
) -> DataFrame:
    """Add ``processed_at`` and, if given, the name of the layer."""
    df = df.withColumn("processed_at", timestamp_literal(as_of))
    return df.withColumn("layer", F.lit(layer)) if layer else df


def build_silver(
    bronze: DataFrame, as_of: datetime, slicing: Slicing | None = None
) -> DataFrame:
    """Build the full silver layer, preserving all bronze columns."""
    return with_audit_columns(enrich_ticks(bronze, slicing), as_of, "silver")


def build_silver_since(
    bronze: DataFrame, cutoff: datetime, as_of: datetime
) -> tuple[DataFrame, int]:
    """Return the silver layer excluding rows before ``cutoff``, and the number of rows excluded.

    Earlier ticks are cleaned and counted. Only the last few per symbol are enriched, as lookback for later metrics.
    """
    slicing = build_tick_slicing(bronze)
    observation = Observation()
    is_before_cutoff = F.col("event_time") < timestamp_literal(cutoff)
    history_df = (
        filter_valid_ticks(bronze)
        .filter(is_before_cutoff)
        .select("id", *TICK_KEY, "price", "volume")
    )
    flagged_df = with_tail_flag(history_df, slicing, LOOKBACK, "_tail", first_by=["id"])
    lookback_df = materialize(
        flagged_df.observe(observation, F.expr("count(*) AS ticks"))
        .filter("_tail")
        .drop("_tail")
    )
    is_retained = ~is_before_cutoff | F.isnull("event_time")
    combined_df = bronze.filter(is_retained).unionByName(
        lookback_df, allowMissingColumns=True
    )
    return build_silver(combined_df, as_of, slicing).filter(
        is_retained
    ), observation.get.get("ticks", 0)


def get_latest_revisions(df: DataFrame) -> DataFrame:
    """Return the latest row for each tick. Corrections are appended with a higher ``revision``."""
    return (
        deduplicate(df, TICK_KEY, [F.desc("revision")]).drop("revision")
        if "revision" in df.columns
        else df
    )


def compute_silver_changes(
    silver: Table, incoming_df: DataFrame, as_of: datetime
) -> DataFrame | None:
    """Return the silver rows to upsert, with ``_replaces`` true for updates, or ``None`` if no valid ticks arrived.

    Each symbol is recomputed only over the time range of its incoming ticks, plus a few stored ticks on either side:
    preceding ticks provide the lookback, and following ticks have windows that overlap the range. Unchanged rows are
    excluded, so replaying ticks is idempotent.
    """
    incoming_df = filter_valid_ticks(incoming_df)
    extent = Extent.of(incoming_df)
    if extent is None:
        return None
    metrics_struct = f"struct({', '.join(TICK_FIGURES)})"
    stored_df = _read_surrounding_ticks(silver, extent).selectExpr(
        "*", f"{metrics_struct} AS _stored"
    )
    combined_df = stored_df.unionByName(incoming_df, allowMissingColumns=True)
    recomputed_df = enrich_ticks(
        combined_df.selectExpr("*", "_stored IS NULL AS _arrived"),
        first_by=["id", "_arrived"],
    )
    changes_df = recomputed_df.filter(
        f"_arrived OR (event_time >= _start AND _stored != {metrics_struct})"
    )
    flagged_df = changes_df.join(
        stored_df.selectExpr(*TICK_KEY, "true AS _replaces"), TICK_KEY, "left"
    )
    return with_audit_columns(
        flagged_df.drop("_start", "_end", "_stored", "_arrived"), as_of, "silver"
    )


def merge_into_silver(silver: Table, incoming_df: DataFrame, as_of: datetime) -> None:
    """Upsert incoming ticks into silver, producing the same result as a full rebuild.

    New rows are appended. A daily partition is rewritten only if a late-arriving tick changes its existing rows.
    """
    if not silver.exists:
        silver.replace(build_silver(incoming_df, as_of))
        return
    if not silver.is_written:
        silver.replace(silver.read())
    changes_df = compute_silver_changes(silver, incoming_df, as_of)
    if changes_df is not None and not (changes_df := materialize(changes_df)).isEmpty():
        affected_partitions = silver.partitions_of(changes_df.filter("_replaces"))
        upserts_df = conform_to_schema(changes_df, silver.layout.columns)
        silver.rewrite(
            affected_partitions,
            lambda stored_df: stored_df.join(
                upserts_df, TICK_KEY, "left_anti"
            ).unionByName(upserts_df),
        )
        silver.compact()


def _read_surrounding_ticks(silver: Table, extent: Extent) -> DataFrame:
    """Read the stored ticks in each symbol's time range, plus the nearest ``LOOKBACK`` ticks on either side.

    The search starts with a small margin around the range. The margin grows only for symbols that still have too few
    ticks on a side where the table extends beyond the range already scanned.
    """
    is_before_span = F.expr("event_time < _start")
    distance = F.expr("abs(unix_micros(event_time) - unix_micros(_start))")
    in_span = F.expr("event_time BETWEEN _start AND _end")
    partition_starts = get_partition_starts(silver).values()
    table_start = min(partition_starts, default=extent.last)
    table_end = (
        max(partition_starts, default=extent.first) + timedelta(days=1) // MICROSECOND
    )
    completed_dfs, margin = [], _FIRST_MARGIN
    while extent is not None:
        candidates_df = get_latest_revisions(extent.read(silver, margin, margin))
        adjacent_df = top_n(
            candidates_df.filter(~in_span),
            ["symbol", is_before_span],
            [distance],
            LOOKBACK,
        ).drop("position")
        context_df = materialize(candidates_df.filter(in_span).unionByName(adjacent_df))
        counts_df = context_df.groupBy("symbol").agg(
            F.expr("count_if(event_time < _start) AS _before"),
            F.expr("count_if(event_time > _end) AS _after"),
        )
        margin_micros = margin // MICROSECOND
        incomplete_spans_df = extent.spans.join(counts_df, "symbol", "left").filter(
            f"""(coalesce(_before, 0) < {LOOKBACK} AND unix_micros(_start) - {margin_micros} > {table_start})
                OR (coalesce(_after, 0) < {LOOKBACK} AND unix_micros(_end) + {margin_micros} < {table_end})"""
        )
        extent = Extent.of_spans(incomplete_spans_df.drop("_before", "_after"))
        margin = margin * _WIDENING
        completed_dfs.append(
            context_df
            if extent is None
            else lookup_join(
                context_df, extent.spans.select("symbol"), "symbol", "left_anti"
            )
        )
    return reduce(DataFrame.unionByName, completed_dfs)
