"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last return exactly their input columns, regardless of column names. Empty
input produces empty output at every stage, and texts are never truncated because of their length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import (
    decontamination,
    language,
    minhash,
    packing,
    queries,
    substrings,
)
from tapeloom.settings import build_session
from tapeloom.sources.files import Folder
from tapeloom.sources.scratch import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language filters on the document labels and drop texts that match no known language.

    Texts that are null, empty or contain no letters are dropped. Rows are not dropped for a missing label or id, and
    duplicate rows are kept or dropped together.
    """
    return language.filter_known_languages(docs, language.learn_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Rows with no words or no id are kept. Rows that share an id are kept or dropped together.
    """
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and drop documents left with no words.

    Input rows with no words or no id pass through unchanged. Duplicate rows count as one document.
    """
    return _refresh_n_chars(substrings.deduplicate_passages(docs))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that reach 5% benchmark overlap, and remove 13-word benchmark passages from the rest.

    Each row is evaluated independently. Rows with no words pass through unchanged.
    """
    return _refresh_n_chars(
        decontamination.decontaminate(
            docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return each chunk's position. Null text is treated as empty."""
    return queries.sequence_layout(docs)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result to ``<stage>-<attempt>.parquet``, and return the final one.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Pass the directory of an interrupted run
    to resume it, skipping completed stages.
    """
    return _run_stages(spark, STAGES, sf_dir, output_dir)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the sequences laid out by ``run``: ``sequence_id``, token ``ids``, ``doc_ids`` and their ``offsets``.

    Pass the output directory of a previous run to reuse its cleaned documents.
    """
    docs = _run_stages(spark, STAGES[:-1], sf_dir, output_dir)
    return packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_and_split(docs))
    )


def _run_stages(
    spark: SparkSession, stages: list, sf_dir: str, output_dir: str | None
) -> DataFrame:
    output_folder = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage in stages:
        attempts = output_folder.list(pattern=f"{stage_name}-*.parquet")
        table_name = f"{stage_name}-{len(attempts)}"
        if not output_folder.exists(f"{table_name}.parquet/_SUCCESS"):
            table_name = f"{stage_name}-{len(attempts) + 1}"
            stage(spark, docs, sf_dir).write.parquet(
                output_folder.path_of(f"{table_name}.parquet")
            )
        docs = queries.read_table(spark, output_folder.path, table_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for every stage's result"
    )
    parser.add_argument(
        "--sequences", help="a new folder for the sequences with their token ids"
    )
    arguments = parser.parse_args()
    session = build_session("corpus pipeline")
    run(session, arguments.input, arguments.output).show()
    if arguments.sequences:
        build_training_sequences(
            session, arguments.input, arguments.output
        ).write.parquet(arguments.sequences)
