"""Tests that repeated-passage removal matches a brute-force scan."""

import random

import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries, sql
from tapeloom.llm.substrings import remove_repeated_passages
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    deduplicate_word_spans,
    generate_text,
    tokenize_whitespace,
)


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window, **options)
    )
    for doc_id, expected_words in deduplicate_word_spans(
        dict(enumerate(texts)), window
    ).items():
        row, word_count = rows[doc_id], len(tokenize_whitespace(texts[doc_id]))
        assert (tokenize_whitespace(row.text), row.n_words, row.n_removed) == (
            expected_words,
            word_count,
            word_count - len(expected_words),
        )
        assert (
            sum(span.stop - span.start for span in row.removed_spans) == row.n_removed
        )
        assert row.n_removed or row.text == texts[doc_id]


def test_handles_frequent_passages_periodic_text_and_edge_cases(spark):
    passage = generate_text(1, 60)
    line = generate_text(2, 12)
    texts = [
        f"{generate_text(10 + n, n % 30)} {passage}\n{line} {generate_text(100 + n, 25)}"
        for n in range(40)
    ]
    texts += [
        passage.replace(" ", "\t\n"),
        passage.upper(),
        "a " * 21,
        "b c " * 300,
        generate_text(3, 19),
        generate_text(3, 19),
    ]
    texts += [generate_text(4, 30_000), generate_text(4, 20_000), *EDGE_CASE_TEXTS]
    assert_matches_brute_force(spark, texts, 20, cell_segments=4)


@pytest.mark.parametrize("window", [1, 9])
def test_handles_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, window, cell_segments=50)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (None, "a b c d"),
        (2, "x\ny  a b c\n\nz"),
        (3, "p q r"),
        (3, "p q r s"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("version", "id", "removed_spans", "n_words")}
    )
    result = remove_repeated_passages(docs, 3).collect()
    assert {(row.version, row.id) for row in result} == {("mine", "mine")}
    assert [row.text for row in result if row.doc_id in (1, None)] == ["a b c d"] * 3
    assert [(row.text, row.removed_spans) for row in result if row.doc_id == 2] == [
        ("x\ny  z", [(2, 5)])
    ]
    assert sorted(row.n_removed for row in result if row.doc_id == 3) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    input_dir = samples / "sf0.01"
    assert_same_rows(
        queries.repeated_passages(spark, str(input_dir)),
        run_sql(input_dir, sql.WORDS_KEPT_AFTER_DEDUP),
    )
