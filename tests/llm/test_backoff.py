"""Test that backoff scores from the partitioned count tables match an in-memory reference model."""

import random

import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.backoff import compute_backoff_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_alphanumeric,
    backoff_score,
    collect_by_doc_id,
    documents,
    generate_text,
)


def generate_small_vocab_text(seed: int, num_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            ["the", "The,", "of", *generate_text(0, 20).split(), f"rare{seed}"],
            k=num_words,
        )
    )


TEXTS = [
    *(generate_small_vocab_text(seed, 3 * seed) for seed in range(25)),
    generate_small_vocab_text(9, 27),
    "the " * 5000,
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    ("order", "chunk_bytes", "fan_in"), [(3, 1000, 512), (1, 2**22, 512), (2, 300, 3)]
)
def test_leave_one_out_scores_match_reference(spark, order, chunk_bytes, fan_in):
    rows = collect_by_doc_id(
        compute_backoff_scores(
            documents(spark, TEXTS), order=order, chunk_bytes=chunk_bytes, fan_in=fan_in
        )
    )
    for doc_id, text in enumerate(TEXTS):
        row, words, other_texts = (
            rows[doc_id],
            tokenize_alphanumeric(text),
            TEXTS[:doc_id] + TEXTS[doc_id + 1 :],
        )
        vocabulary = {
            word
            for other_text in other_texts
            for word in tokenize_alphanumeric(other_text)
        }
        assert (row.n_words, row.n_unknown) == (
            len(words),
            sum(word not in vocabulary for word in words),
        )
        assert row.log10_score == pytest.approx(backoff_score(text, other_texts, order))
        assert row.perplexity == (
            pytest.approx(10 ** (-row.log10_score / len(words))) if words else None
        )


def test_reference_corpus_scoring_handles_duplicates_null_ids_and_column_collisions(
    spark,
):
    rows = [
        (1, generate_small_vocab_text(30, 40)),
        (1, generate_small_vocab_text(30, 40)),
        (None, TEXTS[8]),
        (2, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"chunk": F.lit(1), "n_words": F.lit("mine")}
    )
    result = compute_backoff_scores(
        docs, documents(spark, TEXTS), order=4, chunk_bytes=1000
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.log10_score
        == pytest.approx(backoff_score(dict(rows)[row.doc_id], TEXTS, 4))
        for row in result
    )


def test_empty_tables(spark):
    assert compute_backoff_scores(documents(spark, []), order=2).collect() == []
    assert (
        compute_backoff_scores(
            documents(spark, ["two words"]), documents(spark, []), order=1
        )
        .first()
        .n_unknown
        == 2
    )


def test_job_scores_all_sample_documents(spark, samples):
    input_dir = str(samples / "sf0.001")
    first_doc, *other_docs = spark.read.parquet(
        f"{input_dir}/documents.parquet"
    ).collect()
    rows = collect_by_doc_id(queries.language_model_scores(spark, input_dir))
    assert len(rows) == 1 + len(other_docs)
    assert rows[first_doc.doc_id].log10_score == pytest.approx(
        backoff_score(first_doc.text, [row.text for row in other_docs], 3)
    )
