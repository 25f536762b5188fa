"""Tests for the reshaping operators and their options."""

from operator import ge

import pytest
from pyspark.sql import functions as F

from tapeloom.reshaping import tables
from tests.helpers import make_df, values


@pytest.fixture
def frames(spark):
    first_df = make_df(
        spark, {"id": "int", "lucky": "string"}, [{"id": 1, "lucky": "pi"}]
    )
    second_df = make_df(
        spark,
        {"a.b": "boolean", "LUCKY": "int", "id": "bigint"},
        [{"id": 2, "LUCKY": 7, "a.b": True}],
    )
    return {"first": first_df, "second": second_df}


def test_union_uses_first_seen_column_type_unless_overridden(frames):
    union_df = tables.union_relations(frames, column_types={"ID": "double"})
    assert union_df.dtypes == [
        ("source_table", "string"),
        ("id", "double"),
        ("lucky", "string"),
        ("a.b", "boolean"),
    ]
    assert union_df.collect() == [("first", 1, "pi", None), ("second", 2, "7", True)]


def test_union_selects_columns_and_filters_rows(frames):
    assert tables.union_relations(
        frames, include=["Lucky"], source_column=None, where="id > 1"
    ).collect() == [("7",)]
    assert tables.union_relations(frames, exclude=["Lucky"]).columns == [
        "source_table",
        "id",
        "a.b",
    ]
    with pytest.raises(ValueError, match="not both"):
        tables.union_relations(frames, include=["id"], exclude=["lucky"])


def test_union_by_pattern_matches_tables_across_schemas(spark, tmp_path):
    for schema, table_names in {
        "shop_a": ["sales_1", "sales_old", "costs_1"],
        "shop_b": ["sales_1"],
    }.items():
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / schema}'")
        for table_name in table_names:
            spark.range(1).write.saveAsTable(f"{schema}.{table_name}")
    spark.range(1).createOrReplaceTempView("sales_draft")
    union_df = tables.union_by_pattern(spark, "SHOP__", "Sales%", "%OLD")
    assert values(union_df, "source_table") == ["shop_a.sales_1", "shop_b.sales_1"]
    assert values(tables.union_by_pattern(spark, "shop_a", "%1"), "source_table") == [
        "costs_1",
        "sales_1",
    ]
    with pytest.raises(ValueError, match="no tables"):
        tables.union_by_pattern(spark, "shop%", "stock%")


def test_blank_to_null_and_select_except(spark):
    df = make_df(
        spark,
        {"a b": "string", "c": "string", "n": "int"},
        [{"a b": "", "c": " ", "n": 0}],
    )
    assert tables.blank_to_null(df).collect() == [(None, " ", 0)]
    assert tables.blank_to_null(df, ["c"]).collect() == [("", " ", 0)]
    assert tables.select_except(df, ["C"], prefix="x_", suffix="_y").columns == [
        "x_a b_y",
        "x_n_y",
    ]


def test_pivot_with_custom_comparisons_and_aggregates(spark):
    df = spark.range(5).selectExpr("id % 2 AS parity", "id")
    threshold_counts_df = tables.pivot(df, ["parity"], "id", [3, 9], compare=ge)
    assert values(threshold_counts_df, "parity", "_3", "_9") == [(0, 1, 0), (1, 1, 0)]
    max_id_df = tables.pivot(
        df, [], "parity", [0, 7], F.max, F.col("id"), None, name="top_{}".format
    )
    assert values(max_id_df, "top_0", "top_7") == [(4, None)]


def test_unpivot_preserves_nulls_and_casts_booleans_to_strings(frames):
    long_df = tables.unpivot(
        tables.union_relations(frames),
        ["id"],
        remove=["SOURCE_TABLE"],
        value_name="text",
    )
    assert sorted(long_df.collect()) == [
        (1, "a.b", None),
        (1, "lucky", "pi"),
        (2, "a.b", "true"),
        (2, "lucky", "7"),
    ]
