"""Test language identification on held-out documents, including filters with high false positive rates."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.language import (
    identify_languages,
    filter_known_languages,
    learn_language_filters,
)
from tests.llm.corpus import SYLLABLES, documents, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for seed in range(10)
        for language in SYLLABLES
    ]
    rows += [
        (None, None, "aa"),
        (50, "12 34", "digits"),
        (51, generate_text(0, 50, "bb"), None),
        (52, generate_text(1, 30, "bb"), "aa"),
    ]
    return learn_language_filters(spark.createDataFrame(rows, LABELLED_SCHEMA))


def generate_text_in_script(script: int, seed: int, num_chars: int) -> str:
    return "".join(
        random.Random(seed).choices(
            [" ", *(chr(0x4E00 + 8 * script + n) for n in range(4))], k=num_chars
        )
    )


def test_identify_languages_handles_edge_cases(spark, filters):
    long_text = f"{generate_text(1, 50, 'aa')} {generate_text(2, 40_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, long_text),
        (5, "SCHUNG"),
        (5, "SCHUNG"),
        (None, generate_text(3, 9, "aa")),
    ]
    docs = documents(spark, rows).withColumns(
        {"score": F.lit("mine"), "lang": F.lit("zz")}
    )
    result = identify_languages(docs, filters).collect()
    expected = [
        (0, "aa"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "cc"),
        (5, "bb"),
        (5, "bb"),
    ]
    assert filters.languages == ("aa", "bb", "cc")
    assert sorted((row.doc_id or 0, row.lang_pred) for row in result) == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.8 < row.score <= 1
        for row in result
    )


def test_filtering_keeps_known_and_mixed_languages(spark, filters):
    texts = [
        generate_text(1, 20, "aa"),
        f"{generate_text(2, 20, 'bb')} {generate_text(3, 20, 'cc')}",
        "это другое письмо",
        "...",
        None,
    ]
    filtered = filter_known_languages(
        documents(spark, texts).withColumn("score", F.lit(-1)), filters
    )
    assert sorted(map(tuple, filtered.collect())) == [
        (0, texts[0], -1),
        (1, texts[1], -1),
    ]


def test_predict_handles_many_languages_ties_and_false_positives(spark):
    rows = [
        (script, generate_text_in_script(script, 0, 20_000), f"l{script:02d}")
        for script in range(11)
    ]
    duplicate_text_row = (11, rows[3][1], "twin")
    saturated_filters = learn_language_filters(
        spark.createDataFrame([*rows, duplicate_text_row], LABELLED_SCHEMA),
        slot_bits=12,
    )
    predicted_languages, scores = saturated_filters.predict(
        pa.array(
            [
                *(generate_text_in_script(script, 1, 500) for script in range(11)),
                generate_text(1, 3000),
            ]
        )
    )
    assert saturated_filters.false_positive_rates.min() > 0.3
    assert predicted_languages[:11] == [lang for _, _, lang in rows]
    assert scores[:11].min() > 0.9 and scores[11] < 0.3


@pytest.mark.parametrize("doc_id", [None, 1])
def test_sample_size_is_respected_when_all_rows_share_an_id(spark, doc_id):
    texts = [generate_text_in_script(script, 0, 60) for script in range(600)]
    labelled = spark.createDataFrame(
        [(doc_id, text, "aa") for text in texts], LABELLED_SCHEMA
    )
    _, scores = learn_language_filters(labelled, sample_documents=50).predict(
        pa.array(texts)
    )
    assert 25 < (scores > 0.9).sum() < 100


def test_empty_training_data_produces_empty_filters(spark):
    empty_filters = learn_language_filters(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, []), empty_filters).collect() == []
    assert identify_languages(documents(spark, ["word"]), empty_filters).first()[
        2:
    ] == ("und", 0)
    assert (
        filter_known_languages(documents(spark, ["word", "1"]), empty_filters).count()
        == 1
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    input_dir = str(samples / "sf0.01")
    predictions = queries.document_languages(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/documents.parquet"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.95
    )
