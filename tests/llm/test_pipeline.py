"""Tests that each corpus pipeline stage handles known dirty documents and leaves clean documents unchanged."""

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = generate_text(90, 60)
ITEM = generate_text(91, 30)
CLEAN_DOCS = {
    n: generate_text(n, 200, "aa" if n % 2 else "bb") for n in range(1, 9)
} | {
    9: generate_text(9, 30_000),
    10: f"{PASSAGE} {generate_text(10, 99)}",
}
DIRTY_DOCS = {
    20: None,
    21: "",
    22: "123 456",
    23: CLEAN_DOCS[1],
    24: replace_random_words(CLEAN_DOCS[3], 0, 2),
    25: f"{PASSAGE} {generate_text(25, 100)}",
    26: f"{generate_text(26, 100)} {ITEM}",
}


def write_tables(spark, input_dir, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    colliding_columns = {
        name: F.lit("mine")
        for name in ("score", "kept", "n_words", "contaminated", "length")
    }
    docs.withColumns(colliding_columns).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_pipeline_applies_each_stage_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, text, "bb" if n in (2, 4, 6, 8) else "aa", "web")
        for n, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    write_tables(
        spark, tmp_path, [*rows, rows[4], (None, generate_text(50, 50), None, None)]
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    dropped_ids = set()
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    for (name, _), stage_dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {23, 24}, set(), {26}]
    ):
        dropped_ids |= stage_dropped_ids
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}-1.parquet")
        assert stage_df.dtypes == input_dtypes
        assert sorted(row.doc_id or 0 for row in stage_df.collect()) == sorted(
            [0, 5, *{*CLEAN_DOCS, *DIRTY_DOCS} - dropped_ids]
        )
    final_rows = stage_df.collect()
    assert {row.doc_id: row.text for row in final_rows} == CLEAN_DOCS | {
        25: generate_text(25, 100),
        None: generate_text(50, 50),
    }
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in final_rows
    )
    assert {row.doc_id for row in pieces} == {row.doc_id for row in final_rows}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        pieces
    )

    sequences = corpus_pipeline.build_training_sequences(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    ids = dict(sequences.select("sequence_id", "ids").collect())
    assert sum(map(len, ids.values())) == 4 * sum(row.length for row in pieces)
    assert all(
        row.ids_crc32
        == zlib.crc32(ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in pieces
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_rows_with_null_or_empty_text(
    spark, tmp_path, name, stage
):
    write_tables(
        spark,
        tmp_path,
        [(1, None, None, None), (2, "", "aa", "web"), (None, None, None, None)],
    )
    assert (
        stage(
            spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
        ).count()
        == 3
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
