"""Tests that MinHash near-duplicate components match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.components import connected_components
from tapeloom.llm.minhash import (
    CirculantMinHash,
    MinHashOptions,
    drop_near_duplicates,
    near_duplicate_components,
)
from tapeloom.llm.staging import Staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    find_near_duplicate_components,
    generate_text,
    shingles,
    find_connected_components,
)


def assert_matches_all_pairs(result, texts, shingle_size):
    rows = collect_by_doc_id(result)
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == find_near_duplicate_components(texts, shingle_size)
    assert all(
        row.n_shingles == len(shingles(texts[doc_id], shingle_size))
        for doc_id, row in rows.items()
    )
    assert all(row.kept == (row.component_id == doc_id) for doc_id, row in rows.items())


@pytest.mark.parametrize("tile_documents", [3, 256])
def test_matches_all_pairs_near_threshold_and_with_shared_passage(
    spark, tile_documents
):
    base_text = generate_text(1, 100)
    passage = generate_text(2, 80)
    texts = [replace_random_words(base_text, seed, 2 + seed % 7) for seed in range(60)]
    texts += [
        f"{passage} {generate_text(50 + seed // 2, 8 + seed % 30)}"
        for seed in range(60)
    ]
    texts.append(generate_text(3, 200))
    for seed in range(15):
        texts.append(replace_random_words(texts[-1], seed, 9))
    texts += [
        "a b c d e",
        "a b c d e f",
        "ONE",
        "one two",
        "one\ttwo",
        generate_text(4, 30_000),
        generate_text(4, 29_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    options = MinHashOptions(shingle_words=2, tile_documents=tile_documents)
    assert_matches_all_pairs(
        near_duplicate_components(documents(spark, texts), options),
        dict(enumerate(texts)),
        2,
    )


@pytest.mark.parametrize("tile_documents", [2, 256])
def test_finds_near_duplicates_when_all_documents_share_one_bucket(
    spark, tile_documents
):
    texts = [generate_text(0, 60)] + [
        replace_random_words(generate_text(1 + seed % 5, 100), seed, seed % 4)
        for seed in range(40)
    ]
    options = MinHashOptions(
        bands=1, band_size=1, universe_bits=1, tile_documents=tile_documents
    )
    assert_matches_all_pairs(
        near_duplicate_components(documents(spark, texts), options),
        dict(enumerate(texts)),
        5,
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, 1500, np.uint64)
    minhash = CirculantMinHash(2000, 20, seed=0)
    assert np.mean(
        minhash.signature(hashes[:1200]) == minhash.signature(hashes[300:])
    ) == pytest.approx(0.6, abs=0.04)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:200]),
        (7, 7),
    ]
    edges += [(node, node + 1) for node in range(300, 330)]
    with Staging(spark, "components") as staging:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), staging
            ).collect()
        )
    assert {
        node: roots.get(node, node) for node in range(331)
    } == find_connected_components(range(331), edges)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(1, 30)
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, text),
            (2, text),
            (None, text),
            (3, None),
            (4, None),
        ],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "row", "buckets")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (n, "mine") for n in (0, 1, 1, 3, 4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_on_sample_data(spark, samples):
    input_dir = str(samples / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_all_pairs(queries.near_duplicates(spark, input_dir), texts, 2)
