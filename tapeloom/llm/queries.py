"""Jobs that run the corpus operators on a directory of Parquet tables and return compact per-document results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import (
    backoff,
    decontamination,
    language,
    licences,
    main_text,
    minhash,
    packing,
    search,
    substrings,
    token_files,
)
from tapeloom.sources.scratch import new_scratch_path

_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. Repartition a few small files across all cores, since rows are expensive to process."""
    table = spark.read.parquet(f"{input_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        table.repartition(cores)
        if size_bytes < cores * _BYTES_PER_CORE and len(table.inputFiles()) < cores
        else table
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash each document's remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        _texts(spark, input_dir), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's position."""
    return sequence_layout(_texts(spark, input_dir))


def sequence_layout(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum instead of its token ids."""
    pieces = packing.tokenize_and_split(docs, capacity, end_id=0)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train language filters on three quarters of the documents and predict the language of every document."""
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 4 = 2, false)")
    docs = read_table(spark, input_dir, "documents")
    filters = language.learn_language_filters(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), filters)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return main_text.extract_main_text(
        read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 50, find the five others with the highest inner product."""
    embeddings = spark.read.parquet(f"{input_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
    )
    return search.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def stored_tokens(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as compressed token files, read them back, and return each document's location and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        spark.read.parquet(f"{input_dir}/documents.parquet"), path, end_id=1
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize which items it matches."""
    items = spark.read.parquet(f"{input_dir}/benchmark.parquet")
    return decontamination.remove_test_passages(
        _texts(spark, input_dir), items
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_licences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the licences whose notices appear in each document."""
    docs = _texts(spark, input_dir)
    return licences.scan_licences(docs, licences.train_licence_model(docs))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram model."""
    return backoff.compute_backoff_scores(_texts(spark, input_dir), order=3)


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8, and flag one per cluster to keep."""
    return minhash.near_duplicate_components(
        _texts(spark, input_dir), minhash.MinHashOptions(shingle_words=2)
    )


def _texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select("doc_id", "text")
