"""Stupid Backoff language-model scoring (Brants et al., 2007), implemented by joining n-grams to count tables.

The model is fully distributed. For each n-gram order:

1. the documents are exploded into n-grams, which are hash-partitioned;
2. each partition is aggregated into the matching partition of the count table;
3. the count table is joined back to the exploded n-grams, partition by partition.

The counts are then joined back to the documents, and per-word log scores are summed. To limit shuffle cost, documents
are batched into *chunks* of a few megabytes. N-gram counts are pre-aggregated per chunk, so even the most frequent
word has only one entry per chunk. Each row stores a chunk's entries for one partition as compressed columns.

Each task merges a bounded number of chunks. Above that limit, each group of chunks gets its own count tables, which
are partitioned more finely and merged recursively. This keeps rows large and tasks small at any scale.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom import settings
from tapeloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    run_bounds,
    split_batches_by_size,
)
from tapeloom.llm.staging import Staging
from tapeloom.llm.words import ALPHANUMERIC_TRANSLATION, ODD_MULTIPLIER, Words, mix64
from tapeloom.sources.scratch import materialize

_START_TOKEN = 0
_NGRAMS_SCHEMA = "part long, chunk long, keys binary, counts binary"
_COUNT_TABLE_SCHEMA = "group long, part long, keys binary, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


def compute_backoff_scores(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    chunk_bytes: int = 2**22,
    fan_in: int = 512,
) -> DataFrame:
    """Score each document using n-gram counts from ``reference``, or by default leave-one-out counts from ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased, and n-grams are compared by
    64-bit hash. A word's score is its n-gram count divided by its context count. An unseen n-gram backs off to
    ``discount`` times the score at the next lower order. A unigram's score is its count (at least 1) divided by the
    number of counted words plus one. Contexts that extend before the start of a document are padded with start tokens.
    ``chunk_bytes`` and ``fan_in`` (the number of chunks merged at once) bound task memory and do not affect the result.

    Returns ``doc_id``, ``n_words``, ``n_unknown`` (out-of-vocabulary words), ``log10_score`` (summed over words) and
    ``perplexity``. Null or empty text has a log score of 0 and a null perplexity. Every row is treated as a separate
    document, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    if order < 1 or fan_in < 2 or not 0 < discount <= 1:
        raise ValueError(
            "order must be at least 1, fan_in at least 2, and discount must lie in (0, 1]"
        )
    spark = docs.sparkSession
    leave_out = reference is None
    with Staging(spark, "backoff") as staging:
        chunks = _build_chunks(docs, chunk_bytes).selectExpr(
            "*", "true AS scored", f"{leave_out} AS counted"
        )
        if reference is not None:
            chunks = chunks.union(
                _build_chunks(reference, chunk_bytes).selectExpr("*", "false", "true")
            )
        chunks = staging.table(
            chunks.withColumn("chunk", F.monotonically_increasing_id())
        )
        num_chunks, total_words = chunks.selectExpr(
            "count(*)", "coalesce(sum(n_words) FILTER (WHERE counted), 0)"
        ).first()
        num_partitions = min(max(num_chunks, 2 * settings.parallelism(spark)), fan_in)
        count_dfs = []
        chunks_to_score = chunks.filter("scored")
        for ngram_size in range(order, 0, -1):
            other_counts = _count_in_other_chunks(
                _explode_ngrams(chunks, ngram_size, num_partitions),
                num_chunks,
                num_partitions,
                fan_in,
                staging,
            )
            count_dfs.append(other_counts.withColumn("size", F.lit(ngram_size)))
        counts = reduce(DataFrame.union, count_dfs)
        if not leave_out:
            counts = counts.join(chunks_to_score.select("chunk"), "chunk", "left_semi")
        score_chunk = partial(
            _score_chunk,
            order=order,
            discount=discount,
            total=total_words,
            leave_out=leave_out,
        )
        scores = materialize(
            chunks_to_score.groupBy("chunk")
            .cogroup(counts.groupBy("chunk"))
            .applyInArrow(score_chunk, _SCORES_SCHEMA)
        )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, try_divide(-log10_score, n_words))")
    )


def _build_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Build one row per chunk with its document ids and lengths, word-hash vocabulary and dictionary-encoded text."""

    def encode_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, "text", chunk_bytes):
            words = Words(batch["text"], ALPHANUMERIC_TRANSLATION)
            hashes = np.insert(words.hashes(), words.offsets[:-1], _START_TOKEN)
            vocabulary, token_ids, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            # Assign the smallest ids to the most frequent words for better compression.
            frequency_order = np.argsort(-counts)
            encoded_text = _compress_array(
                np.argsort(frequency_order).astype(np.uint32)[token_ids]
            )
            yield [batch["doc_id"].to_pylist()], [words.counts], [len(words)], [
                _compress_array(vocabulary[frequency_order])
            ], [encoded_text]

    schema = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, text binary"
    return map_batches(docs.select("doc_id", "text"), schema, encode_chunks)


def _ngram_keys(chunk: dict) -> Iterator[np.ndarray]:
    """For n = 1, 2, ..., yield the hashes of the n-grams ending at each word or start token in a chunk."""
    word_hashes = keys = _decompress_array(chunk["vocabulary"], np.uint64)[
        _decompress_array(chunk["text"], np.uint32)
    ]
    doc_starts = sizes_to_offsets(np.add(chunk["lengths"], 1))[:-1]
    while True:
        yield keys
        keys = mix64(np.roll(keys, 1) * ODD_MULTIPLIER + word_hashes)
        keys[doc_starts] = _START_TOKEN


def _explode_ngrams(
    chunks: DataFrame, ngram_size: int, num_partitions: int
) -> DataFrame:
    """Return each chunk's distinct n-grams and counts by hash partition. Counts are 0 for score-only chunks."""

    def explode(batches: Batches) -> Iterator[Columns]:
        for chunk in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            keys = np.sort(next(islice(_ngram_keys(chunk), ngram_size - 1, None)))
            bounds = run_bounds(keys)
            yield _partition_by_hash(
                chunk["chunk"],
                keys[bounds[:-1]],
                np.diff(bounds) * chunk["counted"],
                num_partitions,
            )

    return map_batches(chunks.drop("doc_ids"), _NGRAMS_SCHEMA, explode)


def _partition_by_hash(
    chunk_id: int, sorted_keys: np.ndarray, counts: np.ndarray, num_partitions: int
) -> Columns:
    """Partition entries by their high hash bits, so that multiplying the partition count subdivides each partition."""
    partition_ids = ((sorted_keys >> 32) * np.uint64(num_partitions) >> 32).astype(
        np.int64
    )
    bounds = run_bounds(partition_ids)
    entries = [
        _pack_entries(sorted_keys[start:stop], counts[start:stop])
        for start, stop in pairwise(bounds)
    ]
    return partition_ids[bounds[:-1]], [chunk_id] * len(entries), *zip(*entries)


def _count_in_other_chunks(
    ngrams: DataFrame, chunks: int, num_partitions: int, fan_in: int, staging: Staging
) -> DataFrame:
    """Count the occurrences of each row's n-grams across all other chunks."""
    num_groups = max(-(-chunks // fan_in), 1)
    partitioned_df = ngrams.withColumn(
        "group", F.expr(f"pmod(xxhash64(chunk), {num_groups})")
    ).repartition("group", "part")
    table = partitioned_df.groupBy("group", "part").applyInArrow(
        lambda rows: _aggregate_counts(rows, num_groups == 1), _COUNT_TABLE_SCHEMA
    )
    if num_groups > 1:
        table = _merge_group_counts(
            staging.table(table), num_groups, num_partitions, fan_in, staging
        )
    cogrouped = table.groupBy("group", "part").cogroup(
        partitioned_df.groupBy("group", "part")
    )
    return staging.table(
        cogrouped.applyInArrow(_join_counts, "chunk long, part long, counts binary")
    )


def _merge_group_counts(
    table: DataFrame,
    num_groups: int,
    num_partitions: int,
    fan_in: int,
    staging: Staging,
) -> DataFrame:
    """Add the counts from all other groups to each group's count table, treating every group as one chunk."""
    split_factor = min(num_groups, fan_in)

    def split_partitions(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for group_id, entries in zip(batch["group"].to_pylist(), _entries(batch)):
                yield _partition_by_hash(
                    group_id, *entries, num_partitions * split_factor
                )

    def add_counts(group_rows: pa.Table, other_rows: pa.Table) -> pa.Table:
        return group_rows.drop_columns("counts").append_column(
            "counts",
            [
                [
                    _compress_array(
                        _get_counts_in_hash_order(group_rows)
                        + _get_counts_in_hash_order(other_rows)
                    )
                ]
            ],
        )

    other_counts = _count_in_other_chunks(
        map_batches(table, _NGRAMS_SCHEMA, split_partitions),
        num_groups,
        num_partitions * split_factor,
        fan_in,
        staging,
    )
    coarse_groups = other_counts.selectExpr(
        "*", f"part DIV {split_factor} AS coarse_part"
    ).groupBy("chunk", "coarse_part")
    return (
        table.groupBy("group", "part")
        .cogroup(coarse_groups)
        .applyInArrow(add_counts, _COUNT_TABLE_SCHEMA)
    )


def _aggregate_counts(rows: pa.Table, shared_only: bool) -> pa.Table:
    """Build one partition of a count table. The global table can omit n-grams that occur in only one chunk."""
    keys, counts = map(np.concatenate, zip(*_entries(rows)))
    sort_indices = np.argsort(keys)
    bounds = run_bounds(keys[sort_indices])
    totals = np.add.reduceat(counts[sort_indices], bounds[:-1])
    keep_mask = np.diff(bounds) > shared_only
    keys, totals = _pack_entries(
        keys[sort_indices[bounds[:-1][keep_mask]]], totals[keep_mask]
    )
    return pa.table(
        {
            "group": rows["group"][:1],
            "part": rows["part"][:1],
            "keys": [keys],
            "counts": [totals],
        }
    )


def _join_counts(table: pa.Table, ngrams: pa.Table) -> pa.Table:
    """Left join one partition's n-grams to its count table, and subtract each row's own counts."""
    ((table_keys, totals),) = _entries(table)
    padded_keys = np.append(table_keys, np.uint64(0))
    totals = np.append(totals, 0)
    other_counts = []
    for keys, chunk_counts in _entries(ngrams):
        indices = np.searchsorted(table_keys, keys)
        other_counts.append(
            _compress_array(
                np.maximum(
                    totals[indices] * (padded_keys[indices] == keys) - chunk_counts, 0
                )
            )
        )
    return ngrams.select(["chunk", "part"]).append_column(
        "counts", pa.array(other_counts, pa.binary())
    )


def _score_chunk(
    chunks: pa.Table,
    answers: pa.Table,
    *,
    order: int,
    discount: float,
    total: int,
    leave_out: bool,
) -> pa.Table:
    """Score every word in a chunk from its n-gram counts, and sum the log scores per document."""
    (chunk,) = chunks.to_pylist()
    lengths = np.array(chunk["lengths"])
    doc_indices = np.repeat(np.arange(len(lengths)), lengths + 1)
    doc_starts = sizes_to_offsets(lengths + 1)[:-1]

    def get_ngram_counts(ngram_size: int, keys: np.ndarray) -> np.ndarray:
        other_counts = _get_counts_in_hash_order(
            answers.filter(answers["size"].to_numpy() == ngram_size)
        )
        _, ngram_ids, chunk_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        if not leave_out:
            return other_counts[ngram_ids]
        _, doc_ngram_ids, doc_counts = np.unique(
            doc_indices * len(chunk_counts) + ngram_ids,
            return_inverse=True,
            return_counts=True,
        )
        return (other_counts + chunk_counts)[ngram_ids] - doc_counts[doc_ngram_ids]

    counts = list(map(get_ngram_counts, range(1, order + 1), _ngram_keys(chunk)))
    scores = np.maximum(counts[0], 1) / (total - leave_out * lengths + 1)[doc_indices]
    for context_counts, ngram_counts in pairwise(counts):
        scores = np.where(
            ngram_counts > 0,
            ngram_counts / np.maximum(np.roll(context_counts, 1), 1),
            discount * scores,
        )
    is_unknown = (counts[0] == 0).astype(np.int64)
    scores[doc_starts], is_unknown[doc_starts] = 1, 0
    doc_totals = (
        lengths,
        np.add.reduceat(is_unknown, doc_starts),
        np.add.reduceat(np.log10(scores), doc_starts),
    )
    return pa.table(
        [pa.array(chunk["doc_ids"], pa.int64()), *doc_totals],
        ["doc_id", "n_words", "n_unknown", "log10_score"],
    )


def _get_counts_in_hash_order(rows: pa.Table) -> np.ndarray:
    """Concatenate the counts from one chunk's rows, ordered by n-gram hash."""
    return np.concatenate(
        [
            _decompress_array(counts, np.int64)
            for counts in rows.sort_by("part")["counts"].to_pylist()
        ]
    )


def _pack_entries(sorted_keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    return _compress_array(np.diff(sorted_keys, prepend=np.uint64(0))), _compress_array(
        counts
    )


def _entries(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, counts in zip(rows["keys"], rows["counts"]):
        yield np.cumsum(_decompress_array(keys.as_py(), np.uint64)), _decompress_array(
            counts.as_py(), np.int64
        )


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array, so that the zero high bytes of small values take almost no space."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_array(data: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()
