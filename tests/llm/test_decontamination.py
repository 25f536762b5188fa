"""Test that the suffix automaton finds the same n-gram matches as a brute-force scan."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.decontamination import decontaminate, remove_test_passages
from tapeloom.llm.suffix_automaton import WindowAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    benchmark_hits,
    collect_by_doc_id,
    documents,
    generate_text,
    ngrams,
)

BENCHMARK_SCHEMA = "item_id long, text string"
TOKEN_SEQUENCES = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(TOKEN_SEQUENCES, max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
)
def test_automaton_finds_all_matching_windows_and_items(items, tokens, window):
    automaton = WindowAutomaton(list(enumerate(items)), window)
    matches = {
        (start, stop, item_id)
        for start, stop, key in automaton.occurrences(tokens)
        for item_id in automaton.items_of[key]
    }
    window_sizes = {
        item_id: min(window, len(item)) for item_id, item in enumerate(items) if item
    }
    assert matches == {
        (start, start + size, item_id)
        for item_id, size in window_sizes.items()
        for start, ngram in enumerate(ngrams(tokens, size))
        if ngram in ngrams(items[item_id], size)
    }


@pytest.mark.parametrize("shard_bytes", [400, 2**21])
def test_hits_item_ids_and_contamination_flags_match_reference(spark, shard_bytes):
    item_text = generate_text(1, 40)
    items = [
        (10, item_text),
        (9, generate_text(1, 14)),
        (9, generate_text(1, 14)),
        (2, "Two, words!"),
        (3, None),
        (4, "?!"),
        (None, generate_text(2, 13)),
    ]
    texts = [
        item_text.upper().replace(" ", ", "),
        generate_text(1, 12),
        "two",
        "words",
        generate_text(2, 13),
        "two words two words",
    ]
    texts += [
        f"{generate_text(5, num_filler_words)} {generate_text(1, 13)}"
        for num_filler_words in (247, 248, 40_000)
    ] + EDGE_CASE_TEXTS
    rows = collect_by_doc_id(
        remove_test_passages(
            documents(spark, texts),
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
            shard_bytes=shard_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row, words, (hit_positions, matched_ids) = (
            rows[doc_id],
            tokenize_alphanumeric(text),
            benchmark_hits(text, items, 13),
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            matched_ids,
        )
        assert row.contaminated == (0 < len(words) <= 20 * len(hit_positions))
        assert {
            position for span in row.hit_spans for position in range(*span)
        } == hit_positions
        assert tokenize_alphanumeric(row.text) == [
            word for position, word in enumerate(words) if position not in hit_positions
        ]
        assert hit_positions or row.text == text


def test_decontaminate_handles_duplicates_null_ids_and_column_collisions(spark):
    items = spark.createDataFrame(
        [(1, generate_text(1, 13)), (2, "short item")], BENCHMARK_SCHEMA
    )
    short_match_text = f"short item {generate_text(2, 100)}"
    clean_text = generate_text(3, 400)
    rows = [
        (1, generate_text(1, 13)),
        (None, generate_text(1, 13)),
        (2, short_match_text),
        (2, short_match_text),
        (None, f"{generate_text(1, 13)} {clean_text}"),
        (3, None),
    ]
    decontaminated = decontaminate(
        documents(spark, rows).withColumn("contaminated", F.lit(True)), items
    )
    assert sorted(
        map(tuple, decontaminated.collect()), key=lambda row: row[0] or 0
    ) == [
        (None, clean_text, True),
        (2, short_match_text, True),
        (2, short_match_text, True),
        (3, None, True),
    ]


def test_benchmark_sharding_does_not_change_results(spark, either_size):
    items = spark.createDataFrame(
        [(seed, generate_text(seed, 14)) for seed in range(6)], BENCHMARK_SCHEMA
    )
    contaminated_text = " and ".join(generate_text(seed, 14) for seed in range(6))
    rows = [
        *[(1, contaminated_text)] * 40,
        (1, generate_text(2, 14)),
        (None, generate_text(3, 13)),
        (None, generate_text(9, 50)),
        (2, None),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("digest", "row", "item_ids")}
    )
    unsharded, sharded = (
        remove_test_passages(docs, items, shard_bytes=size).collect()
        for size in (2**21, 300)
    )
    assert sorted(map(repr, sharded)) == sorted(map(repr, unsharded))
    assert sorted(len(row.item_ids) for row in sharded) == [0, 0, 1, 1, *[6] * 40]


def test_empty_tables(spark):
    empty_benchmark = spark.createDataFrame([], BENCHMARK_SCHEMA)
    assert decontaminate(documents(spark, []), empty_benchmark).collect() == []
    assert decontaminate(
        documents(spark, ["some text"]), empty_benchmark
    ).collect() == [(0, "some text")]


def test_job_matches_reference_on_sample_data(spark, samples):
    input_dir = str(samples / "sf0.001")
    items = spark.read.parquet(f"{input_dir}/benchmark.parquet").collect()
    rows = collect_by_doc_id(queries.benchmark_contamination(spark, input_dir))
    for doc in spark.read.parquet(f"{input_dir}/documents.parquet").collect():
        hit_positions, matched_ids = benchmark_hits(doc.text, items, 13)
        assert rows[doc.doc_id][2:5] == (
            len(hit_positions),
            len(matched_ids),
            hashlib.sha256(",".join(matched_ids).encode()).hexdigest(),
        )
