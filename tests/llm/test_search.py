"""Tests that branch-and-bound search matches brute-force results while scanning less data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries, sql
from tapeloom.llm.search import VerticalBlock, quantize, top_inner_products
from tests.helpers import assert_same_rows, run_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [1, 300, 2**27])
def test_handles_multiple_blocks_ties_and_variable_length_vectors(spark, largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (200, 50)).tolist()
    rows = list(
        enumerate([*vectors, *[vectors[0]] * 100, [0] * 50, [], vectors[1][:7]])
    )
    query_rows = [*rows[::20], *rows[-2:]]
    result = top_inner_products(
        spark.createDataFrame(query_rows, VECTOR_SCHEMA),
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        5,
        8,
        100,
    )
    assert sorted(map(tuple, result.collect())) == list(
        brute_force_top_k(query_rows, rows, 5)
    )


def test_large_magnitude_vectors_are_ranked_exactly(spark):
    rng = np.random.default_rng(0)
    vectors = [
        rng.integers(-(2**bits), 2**bits, 40).tolist()
        for bits in (8, 26, 35, 62)
        for _ in range(10)
    ]
    rows = list(enumerate([*vectors, [2**62] * 39 + [1], [2**62] * 39 + [2]]))
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    expected = [
        (*row[:3], row[3] if -(2**63) <= row[3] < 2**63 else None)
        for row in brute_force_top_k(rows, rows, 12)
    ]
    assert {row[3] is None for row in expected} == {True, False}
    assert (
        sorted(map(tuple, top_inner_products(df, df, 12, 16, 30).collect())) == expected
    )
    assert sorted(map(tuple, top_inner_products(df, df, 2).collect())) == [
        row for row in expected if row[1] <= 2
    ]


def test_handles_skewed_ids_and_duplicate_rows(spark):
    rows = [*((7, [n, 1]) for n in range(100)), *[(8, [99, 1])] * 100, (9, [0, 5])]
    query_rows = [(1, [1, 0]), (7, [0, 1]), (8, [-1, 0])]
    result = top_inner_products(
        spark.createDataFrame(query_rows, VECTOR_SCHEMA),
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        5,
        8,
        20,
    )
    assert sorted(map(tuple, result.collect())) == list(
        brute_force_top_k(query_rows, rows, 5)
    )


def test_prunes_most_candidates_before_final_dimensions():
    vectors = np.random.default_rng(0).integers(-50, 50, (5000, 64)).astype(np.float64)
    candidate_counts = [
        len(candidates)
        for candidates, _ in VerticalBlock(np.arange(5000), vectors).narrow(
            0, vectors[0], 5
        )
    ]
    assert candidate_counts[-2] < 1000 and candidate_counts[-1] == 5


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 2),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn(
        "score", F.lit("mine")
    )
    vectors = df.withColumn("vector", quantize(F.col("embedding")))
    score = 128 * 256 - 256
    assert sorted(top_inner_products(vectors, vectors).collect()) == [
        (0, 1, 1, score),
        (1, 1, 0, score),
        (1, 2, 0, score),
    ]
    assert top_inner_products(vectors, vectors.limit(0)).collect() == []
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).collect() == []


def test_job_matches_reference_sql(spark, samples):
    input_dir = samples / "sf0.1"
    assert_same_rows(
        queries.nearest_embeddings(spark, str(input_dir)),
        run_sql(input_dir, sql.HIGHEST_INNER_PRODUCTS),
    )
