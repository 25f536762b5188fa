"""Tests that sliced windows and salted joins match their native Spark equivalents and mitigate key skew."""

import random
import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeloom import settings
from tapeloom.market.silver import enrich_ticks
from tapeloom.operators import windows
from tapeloom.operators.joins import lookup_join, forward_asof_join
from tapeloom.operators.series import date_spine, generate_series
from tapeloom.operators.slicing import MAX_SLICES, SLICE_COLUMN, Slicing
from tapeloom.operators.topk import latest_n
from tapeloom.sources.schemas import SILVER, conform_to_schema
from tests.helpers import ago, assert_same_rows, configured, make_df, records, values

COLUMNS = {"id": "bigint", "key": "string", "at": "int", "value": "int"}


@pytest.fixture(params=[[], [None] * 15 + [50] * 30], ids=["short_ties", "long_ties"])
def lopsided(spark, request):
    """Return a skewed DataFrame with a hot key, a null key, many ties, and nulls in the sort and value columns."""
    rng = random.Random(7)
    rows = [
        {
            "id": id,
            "key": rng.choice(["hot"] * 6 + ["warm", "warm", None, f"cold{id % 9}"]),
            "at": rng.choice([None, *range(150), *request.param]),
            "value": rng.choice([None, *range(-5, 20)]),
        }
        for id in range(400)
    ]
    return make_df(spark, COLUMNS, rows)


def deduplicate_by_min_id(df):
    return df.join(
        df.groupBy("key", "at").agg(F.min("id").alias("id")).select("id"), "id"
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_metrics_match_native_windows(lopsided, either_size, keys):
    metrics = {
        "n": windows.row_number(),
        "total": windows.running_sum("value"),
        "low": windows.running_min("value"),
        "size": windows.group_count(),
        "least": windows.group_min("value"),
        "most": windows.group_max("value"),
    }
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(F.desc_nulls_first("at"), "id")
    native_metrics = {
        "n": F.row_number().over(ordered_window).cast("bigint"),
        "total": F.sum("value").over(ordered_window),
        "low": F.min("value").over(ordered_window),
        "size": F.count("*").over(group_window),
        "least": F.min("value").over(group_window),
        "most": F.max("value").over(group_window),
    }
    sliced_df = windows.with_window_metrics(
        lopsided, Slicing.fit(lopsided, keys, ["-at", "id"]), metrics
    )
    assert_same_rows(
        sliced_df.select(*COLUMNS, *metrics), lopsided.withColumns(native_metrics)
    )


def test_tied_rows_get_same_rank(lopsided, either_size):
    ranked_df = windows.with_rank(
        lopsided, Slicing.fit(lopsided, ["key"], ["at"]), "rank"
    )
    native_rank = F.rank().over(Window.partitionBy("key").orderBy("at")).cast("bigint")
    assert_same_rows(
        ranked_df.select(*COLUMNS, "rank"), lopsided.withColumn("rank", native_rank)
    )


def test_window_metrics_deduplicate_rows(lopsided, either_size):
    slicing = Slicing.fit(lopsided, ["key"], ["at"])
    sliced_df = windows.with_window_metrics(
        lopsided, slicing, {"total": windows.running_sum("value")}, first_by=["id"]
    )
    expected_df = deduplicate_by_min_id(lopsided).withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(sliced_df.select(expected_df.columns), expected_df)


def test_slicing_detects_long_ties(lopsided, as_if_large, request):
    assert Slicing.fit(lopsided, ["key"], ["at"]).has_long_ties == (
        request.node.callspec.id == "long_ties"
    )


def nearby(window):
    return {"ids": F.collect_list("id").over(window.rowsBetween(-30, 2))}


def test_bounded_window_spans_multiple_slices(lopsided, either_size):
    slicing = Slicing.fit(lopsided, ["key"], ["at"])
    sliced_df = windows.with_bounded_window(
        lopsided, slicing, nearby, ["at", "id"], before=30, after=2, first_by=["id"]
    )
    assert_same_rows(
        sliced_df,
        deduplicate_by_min_id(lopsided).withColumns(
            nearby(Window.partitionBy("key").orderBy("at"))
        ),
    )


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["hot", "other", None]), st.none() | st.integers(-9, 200)
        ),
        max_size=60,
    )
)
def test_slice_boundaries_fitted_on_other_data_give_exact_results(
    spark, lopsided, as_if_large, pairs
):
    df = make_df(
        spark,
        COLUMNS,
        [{"id": id, "key": key, "at": at} for id, (key, at) in enumerate(pairs)],
    )
    slicing = Slicing.fit(lopsided, ["key"], ["at", "id"])
    sliced_df = windows.with_bounded_window(
        df, slicing, nearby, ["at", "id"], before=30, after=2
    )
    assert_same_rows(
        sliced_df, df.withColumns(nearby(Window.partitionBy("key").orderBy("at", "id")))
    )


def test_hot_key_is_sliced_evenly_despite_skewed_sort_values(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "pow(id, 6) AS at"
    )
    sizes_df = (
        Slicing.fit(df, ["key"], ["at"]).assign(df).groupBy("key", SLICE_COLUMN).count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 3 * settings.min_slice_rows(spark)
    assert values(
        sizes_df.filter(f"{SLICE_COLUMN} IS NOT NULL").select("key").distinct(), "key"
    ) == [-1]


def test_codegen_stays_under_jit_limit_with_max_slices_on_widest_table(
    spark, tmp_path, capsys
):
    """The JVM does not JIT-compile methods larger than 8,000 bytes."""
    df = spark.range(2 * MAX_SLICES).selectExpr(
        "id", "'A' AS symbol", "timestamp_micros(id) AS event_time"
    )
    conform_to_schema(df, SILVER).write.parquet(str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    with configured(
        spark, {settings.MIN_SLICE_ROWS: 2, "spark.sql.shuffle.partitions": 10_000}
    ):
        slicing = Slicing.fit(wide_df, ["symbol"], ["event_time"])
    assert slicing.cuts.most_per_group == MAX_SLICES - 1

    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        enrich_ticks(wide_df, slicing).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_deduplication_and_window_share_one_shuffle_and_sort_without_large_groups(
    lopsided,
):
    slicing = Slicing.fit(lopsided, ["key"], ["at"])
    plan = get_physical_plan(
        windows.with_bounded_window(
            lopsided, slicing, nearby, ["at"], before=30, after=2, first_by=["id"]
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, lopsided, either_size, how):
    labels = [
        {"key": key, "label": f"is {key}"} for key in ("hot", "cold3", "absent", None)
    ]
    lookup_df = make_df(spark, {"key": "string", "label": "string"}, labels)
    assert_same_rows(
        lookup_join(lopsided, lookup_df, "key", how),
        lopsided.join(lookup_df, "key", how),
    )


def test_lookup_join_uses_salting_above_broadcast_threshold(lopsided, as_if_large):
    assert "_salt" in get_physical_plan(
        lookup_join(lopsided, lopsided.groupBy("key").count(), "key")
    )


def test_forward_asof_join_finds_earliest_strictly_later_row(spark, either_size):
    rng = random.Random(3)
    columns = {"key": "string", "time": "timestamp", "id": "bigint"}

    def make_rows(count):
        times = [None, *(ago(minutes=minute) for minute in range(40))]
        return [
            {"key": rng.choice([*"aaab", None]), "time": rng.choice(times), "id": id}
            for id in range(count)
        ]

    left, right = make_rows(60), make_rows(90)
    joined_df = forward_asof_join(
        make_df(spark, columns, left),
        make_df(spark, columns, right),
        "key",
        "time",
        "time",
        "next",
    )
    expected = {}
    for left_row in left:
        candidates = [
            row
            for row in right
            if left_row["key"]
            and row["key"] == left_row["key"]
            and row["time"]
            and left_row["time"]
        ]
        matches = [
            (row["time"], row["id"])
            for row in candidates
            if row["time"] > left_row["time"]
        ]
        expected[left_row["id"]] = min(matches)[1] if matches else None
    assert {
        row["id"]: row["next"] and row["next"]["id"] for row in records(joined_df)
    } == expected


def test_latest_n_orders_nulls_first_and_breaks_ties_by_highest_id(spark):
    times = [ago(days=1), ago(days=2), None, ago(days=1)]
    rows = [{"id": id, "symbol": "A", "time": time} for id, time in enumerate(times)]
    df = make_df(spark, {"id": "bigint", "symbol": "string", "time": "timestamp"}, rows)
    assert values(latest_n(df, "time", 3), "position", "id") == [(1, 2), (2, 3), (3, 0)]


def test_generate_series_and_date_spine(spark):
    assert values(generate_series(spark, 3), "generated_number") == [1, 2, 3]
    months_df = date_spine(spark, "month", date(2024, 12, 31), date(2025, 3, 1))
    assert values(months_df, "date_month") == [
        date(2024, 12, 31),
        date(2025, 1, 31),
        date(2025, 2, 28),
    ]
    hours = [datetime(2025, 3, 9, hour, tzinfo=timezone.utc) for hour in range(13)]
    assert (
        values(date_spine(spark, "hour", hours[0], hours[-1]), "date_hour")
        == hours[:-1]
    )
    with pytest.raises(ValueError, match="positive"):
        generate_series(spark, 0)
    with pytest.raises(ValueError, match="period"):
        date_spine(spark, "fortnight", date(2025, 1, 1), date(2025, 2, 1))
