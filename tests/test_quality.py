"""Data quality checks detect injected violations, and profiles stay within their error bounds."""

from datetime import date, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tapeloom.quality import assertions, checks, queries, sql
from tapeloom.sources import schemas
from tests.helpers import (
    NOW,
    Site,
    ago,
    assert_same_rows,
    make_df,
    records,
    run_sql,
    values,
)


@pytest.fixture
def column(spark):
    """Return a factory that builds a DataFrame from ``(part, x)`` pairs. Bare values default to group ``g``."""

    def make_column_df(data_type, *items):
        pairs = [item if isinstance(item, tuple) else ("g", item) for item in items]
        return make_df(
            spark,
            {"part": "string", "x": data_type},
            [{"part": part, "x": x} for part, x in pairs],
        )

    return make_column_df


def test_accepted_range_bounds_are_optional(column):
    df = column("int", 0, 5, 10, None)
    assert values(checks.accepted_range(df, "x", min_value=5), "x") == [0]
    assert values(
        checks.accepted_range(df, "x", max_value=5, inclusive=False), "x"
    ) == [5, 10]
    assert values(checks.accepted_range(df, "x"), "x") == []


def test_null_handling_in_row_and_uniqueness_checks(column):
    df = column("int", 1, 1, 2, None, None)
    assert values(
        checks.expression_is_true(df, "x > 5", where="x != 2 OR x IS NULL"), "x"
    ) == [1, 1]
    assert checks.not_null(df, "x").count() == 2
    assert values(checks.unique(df, "x"), "x") == [1]
    assert values(checks.unique_combination(df, ["part", "x"]), "x") == [None, 1]
    assert values(checks.not_accepted_values(df, "x", [1, 3]), "x", "row_count") == [
        (1, 2)
    ]


def test_not_empty_string_trims_only_spaces(column):
    df = column("string", "", "  ", "\t", " a ", None)
    assert values(checks.not_empty_string(df, ["x"]), "x", "empty_untrimmed") == [
        ("", True),
        ("  ", False),
    ]
    assert values(checks.not_empty_string(df, ["x"], trim_spaces=False), "x") == [""]


def test_grouped_checks_return_failing_groups(column):
    df = column(
        "int", ("none", None), ("one", 4), ("one", None), ("two", 4), ("two", 5)
    )
    assert values(checks.at_least_one(df, "x", ["part"]), "part") == ["none"]
    assert values(checks.not_constant(df, "x", ["part"]), "part", "only_value") == [
        ("one", 4)
    ]
    assert values(checks.not_null_proportion(df, "x", 0.5, 0.9, ["part"]), "part") == [
        "none",
        "two",
    ]
    assert (
        checks.at_least_one(df, "x").count(),
        checks.at_least_one(df.limit(0), "x").count(),
    ) == (0, 1)


def test_recency_by_timestamp_and_by_date(column):
    timestamps = {
        "edge": ago(days=7),
        "just": ago(days=7, microseconds=1),
        "old": ago(days=8),
        "never": None,
    }
    df = column("timestamp", *timestamps.items())
    assert values(
        checks.recency(df, "x", "week", 1, NOW, group_by=["part"]), "part"
    ) == ["just", "old"]
    assert values(
        checks.recency(df, "x", "day", 7, NOW, ignore_time=True, group_by=["part"]),
        "part",
    ) == ["old"]
    assert checks.recency(df.limit(0), "x", "quarter", 1, NOW).count() == 0


def test_relationships_preserves_duplicates_and_ignores_null_keys(column, either_size):
    child_df = column("int", *[1] * 9, *[2] * 9, None)
    parent_df = column("int", 1, 1, None)
    assert values(checks.relationships(child_df, "x", parent_df, "x"), "x") == [2] * 9


@pytest.mark.parametrize("copies", [2, 30])
def test_sequential_values_with_groups_step_and_duplicates(column, either_size, copies):
    df = column(
        "int", *range(0, 40, 2), *[44] * copies, 46, None, ("h", 1), ("h", 3), ("h", 4)
    )
    failures_df = checks.sequential_values(df, "x", step=2, group_by=["part"])
    assert values(failures_df, *failures_df.columns) == [
        ("g", 44, 38, 1),
        ("g", 44, 44, copies - 1),
        ("h", 4, 3, 1),
    ]


def test_sequential_values_with_timestamps_and_dates(column):
    days_df = column("timestamp", *(ago(days=n) for n in range(10) if n != 1))
    assert values(checks.sequential_values(days_df, "x", period="day"), "x") == [NOW]
    months_df = column("date", *(date(2025, month, 1) for month in (1, 2, 3, 5)))
    assert values(checks.sequential_values(months_df, "x", period="month"), "x") == [
        date(2025, 5, 1)
    ]


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({}, ["overlaps", "empty", "before unknown", "unknown"]),
        ({"zero_length": True}, ["overlaps", "before unknown", "unknown"]),
        (
            {"gaps": "not_allowed"},
            ["gap", "overlaps", "empty", "before unknown", "unknown"],
        ),
        (
            {"gaps": "required"},
            ["touches", "overlaps", "empty", "before unknown", "unknown"],
        ),
    ],
)
def test_exclusive_ranges(spark, either_size, options, failing):
    ranges = [
        ("touches", 0, 1),
        ("gap", 1, 2),
        ("overlaps", 3, 6),
        ("empty", 5, 5),
        ("before unknown", 7, 8),
    ]
    schema = {"name": "string", "start": "int", "end": "int"}
    df = make_df(
        spark,
        schema,
        [dict(zip(schema, row)) for row in [*ranges, ("unknown", None, 9)]],
    )
    assert values(
        checks.exclusive_ranges(df, "start", "end", **options), "name"
    ) == sorted(failing)


def test_row_count_comparisons(column):
    df_a = column("int", *[("more", 0)] * 3, ("same", 0), ("fewer", 0), ("only a", 0))
    df_b = column("int", ("more", 0), ("same", 0), *[("fewer", 0)] * 5)
    assert checks.count_row_count_failures(
        checks.compare_row_counts(df_a, df_b, ["part"])
    ) == {
        "equal_rowcount": 6,
        "fewer_rows_than": 3,
    }
    assert list(
        checks.count_row_count_failures(
            checks.compare_row_counts(df_a, df_b, ["part"], True)
        ).values()
    ) == [7, 4]
    assert list(
        checks.count_row_count_failures(
            checks.compare_row_counts(df_a, df_b.limit(0))
        ).values()
    ) == [6, 6]


def test_set_and_cardinality_comparisons(column):
    df_a = column("int", 1, 1, 2, 3, None)
    df_b = column("int", 1, 4, None)
    diff_df = checks.equality(df_a, df_b)
    assert values(diff_df, "which_diff", "x") == [
        ("a_minus_b", 2),
        ("a_minus_b", 3),
        ("b_minus_a", 4),
    ]
    assert checks.count_equality_failures(diff_df) == 4
    mismatches = values(
        checks.cardinality_equality(df_a, "x", df_b, "x"), "side", "x", "num_rows"
    )
    assert mismatches == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("a", 3, 1),
        ("b", 1, 1),
        ("b", 4, 1),
    ]


@pytest.mark.parametrize("is_broken", [False, True])
def test_all_mart_assertions_can_pass_and_fail(spark, tmp_path, is_broken):
    valid_row = {
        "symbol": "A",
        "date": date(2025, 3, 7),
        "high": 1,
        "low": 1,
        "close": 1,
        "volume": 1,
        "daily_return": -50,
    }
    warehouse = Site(spark, tmp_path, daily_stock_summary=[valid_row]).open()
    if is_broken:
        invalid_row = {
            "date": date(2025, 3, 6),
            "high": 1,
            "low": 2,
            "close": 0,
            "volume": -1,
            "daily_return": 50.0001,
        }
        warehouse.performance.replace(
            make_df(spark, schemas.STOCK_PERFORMANCE, [invalid_row, {"symbol": "A"}])
        )
        duplicate_rows = [{"symbol": "A", "volatility": 0}] * 2
        warehouse.symbol_stats.replace(
            make_df(spark, schemas.SYMBOL_STATS, [*duplicate_rows, {"total_days": 0}])
        )
    result = assertions.check_marts(warehouse)
    assert list(result.failures.values()) == [int(is_broken)] * 14
    assert result.passed != is_broken


def test_calendar_coverage_by_week(spark, tmp_path, either_size):
    start = date(2025, 2, 3)
    rows = [
        {"symbol": symbol, "date": start + timedelta(n)}
        for symbol, n in zip("AAABBX", (-1, 0, 6, 0, 40, 7))
    ]
    watchlist = [
        {"symbol": "A", "is_active": True},
        {"symbol": "B", "is_active": True, "added_at": ago(days=5)},
    ]
    site = Site(spark, tmp_path, daily_stock_summary=rows, watched_symbols=watchlist)
    coverage_df = site.run(
        queries.calendar_coverage, start=start, end=date(2025, 3, 17), period="week"
    )
    assert values(
        coverage_df, "week_number", "stored_rows", "expected_symbols", "missing_symbols"
    ) == [
        *[(1, 3, 1, 0), (2, 1, 1, 1), (3, 0, 1, 1)],
        *[(4, 0, 1, 1), (5, 0, 2, 2), (6, 1, 2, 1)],
    ]


def test_quality_report_matches_reference_sql(spark, samples, either_size):
    report_df = queries.quality_report(spark, str(samples / "sf0.01"))
    assert_same_rows(
        report_df.drop("row_json"), run_sql(samples / "sf0.01", sql.REPORT_METRICS)
    )
    assert len(set(values(report_df, "section"))) == 13
    assert report_df.filter("try_parse_json(row_json) IS NULL").count() == 0
