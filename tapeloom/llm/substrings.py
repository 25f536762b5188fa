"""Exact substring deduplication using sharded Aho-Corasick automata.

A single automaton of all duplicate passages would grow with the corpus, and scanning every document in every shard
would be quadratic. Instead, text is partitioned so that potential duplicates land in the same shard:

1. Each word window has an *anchor*, its lowest-hash n-gram (a minimizer). Identical windows have the same anchor, and
   adjacent windows usually share one, which splits each document into *segments*.
2. Segments whose anchor is unique in the corpus cannot contain duplicates. The rest are grouped by anchor into *cells*.
3. Each shard, a small group of cells, finds its duplicate windows, compiles them into an automaton, and scans its
   segments to locate every occurrence. All occurrences except the earliest are marked as repeats.
4. Frequent anchors are salted across multiple cells. The earliest occurrences from each cell are then regrouped by
   window text, until all remaining occurrences of each window have been compared in a single cell.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.batches import (
    Batches,
    Columns,
    add_batch_columns,
    map_batches,
    run_bounds,
    split_batches_by_size,
    split_batches_by_group,
)
from tapeloom.llm.documents import alias_passthrough_columns
from tapeloom.llm.staging import Staging
from tapeloom.llm.words import EXACT_TRANSLATION, Spans, Words, ngram_hashes, mix64
from tapeloom.sources.scratch import materialize

_ANCHOR_WORDS = 6
# The automaton scans a node's children linearly, so many small automata are faster than one large one.
_SHARD_SEGMENTS = 128
_FIRST_SYMBOL = 0x10000
_SPAN_SCHEMA = "doc_id long, version int, start int, stop int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, cell_segments: int = 512
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at an earlier position in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Corpus order is by document id, then by
    position in the document. Duplicates are detected on the original input, before any removal. ``cell_segments`` is
    the segment count above which an anchor is salted; it does not affect the result.

    Returns the rows with repeats removed from ``text``, plus ``n_words``, ``n_removed`` and ``removed_spans`` (word
    ranges in the input). Whitespace between retained words is preserved. Null, empty and short texts are unchanged, as
    are rows with a null id, which cannot be ordered. Long texts are never truncated. Duplicate rows are treated as one
    document and all receive the same result; different texts with the same id are ordered by hash. Other columns pass
    through unless their names collide with an output column.
    """
    if window < 1 or cell_segments < 2:
        raise ValueError("window must be at least 1 and cell_segments at least 2")
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS version", "text"
    )
    with Staging(docs.sparkSession, "passages") as staging:
        candidates = staging.table(
            _find_candidate_segments(texts, window, cell_segments, staging)
        )
        segments = map_batches(
            texts.join(candidates.hint("shuffle_hash"), ["doc_id", "version"]),
            f"{_SPAN_SCHEMA}, anchor long, salts long, words binary",
            partial(_extract_segments, window=window),
        )
        repeats = _locate_repeats(segments, window, cell_segments, staging)
        spans = materialize(
            repeats.groupBy("doc_id", "version").agg(
                F.collect_set(F.struct("start", "stop"))
            )
        )
    rows = docs.drop("removed_spans").alias("rows")
    spans = spans.toDF("id", "version", "removed_spans").alias("spans")
    join_condition = F.expr(
        "bigint(rows.doc_id) = spans.id AND hash(rows.text) = spans.version"
    )
    docs_with_spans = rows.join(
        spans.hint("shuffle_hash"), join_condition, "left"
    ).select("rows.*", "spans.removed_spans")
    added_schema = (
        f"text string, n_words long, n_removed long, removed_spans {Spans.SCHEMA}"
    )
    return add_batch_columns(docs_with_spans, "text", added_schema, lambda: _cut)


def deduplicate_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words. Preserves the columns of ``docs``."""
    aliased = alias_passthrough_columns(docs)
    deduplicated = remove_repeated_passages(aliased, window).filter(
        "n_removed < n_words OR n_words = 0"
    )
    return deduplicated.select(*aliased.columns).toDF(*docs.columns)


def _find_candidate_segments(
    texts: DataFrame, window: int, cell_segments: int, staging: Staging
) -> DataFrame:
    """Collect each document's segments that have a non-unique anchor, along with the anchor's salt bucket count."""
    segments = staging.table(
        map_batches(
            texts,
            f"{_SPAN_SCHEMA}, anchor long",
            partial(_find_segments, window=window),
        )
    )
    duplicate_anchors = segments.groupBy("anchor").count().filter("count > 1")
    # Stage the aggregate first: Spark only splits a skewed join if both sides are shuffled for it, and the aggregate
    # is already partitioned by the join key.
    salt_counts = staging.table(
        duplicate_anchors.select(
            "anchor", _required_cell_count("count", cell_segments).alias("salts")
        )
    )
    segments_agg = F.collect_set(F.struct("start", "stop", "salts")).alias("segments")
    return (
        segments.join(salt_counts.hint("shuffle_hash"), "anchor")
        .groupBy("doc_id", "version")
        .agg(segments_agg)
    )


def _locate_repeats(
    segments: DataFrame, window: int, cell_segments: int, staging: Staging
) -> DataFrame:
    """Return the word ranges that repeat earlier text. Each pass divides the salt count by ``cell_segments``."""
    repeats = []
    while True:
        cell_key = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id", "version", "start"), "salts")
        )
        partitioned = (
            segments.withColumn("cell", cell_key)
            .drop("anchor")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        match_results = staging.table(
            map_batches(
                partitioned,
                f"{_SPAN_SCHEMA}, salts long, words binary",
                partial(_match_windows, window=window),
            )
        )
        repeats.append(match_results.filter("salts IS NULL").drop("salts", "words"))
        unresolved = match_results.filter("salts IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, repeats)
        segments = unresolved.withColumns(
            {
                "anchor": F.xxhash64("words"),
                "salts": _required_cell_count("salts", cell_segments),
            }
        )


def _required_cell_count(count_col: str, cell_segments: int) -> Column:
    return F.ceil(F.col(count_col) / cell_segments)


def _compute_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word position and the position of each window's lowest-hash n-gram."""
    ngram_size = min(_ANCHOR_WORDS, window)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width, target_width = 1, window - ngram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    return hashes, min_keys.astype(np.uint32)


def _find_segments(batches: Batches, window: int) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "text"):
        words = Words(batch["text"], EXACT_TRANSLATION)
        (flat_starts, row_indices), (hashes, anchor_positions) = words.windows(
            window
        ), _compute_anchors(words, window)
        bounds = run_bounds(anchor_positions[flat_starts])
        flat_starts = flat_starts[bounds[:-1]]
        row_indices = row_indices[bounds[:-1]]
        starts = flat_starts - words.offsets[row_indices]
        stops = starts + np.diff(bounds) + window - 1
        yield *_take_doc_keys(batch, row_indices), starts, stops, hashes[
            anchor_positions[flat_starts]
        ].view("i8")


def _extract_segments(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the candidate segments with their text, deduplicating documents by id and version within each task."""
    seen_keys = set()
    for batch in split_batches_by_size(batches, "text"):
        row_by_key = {
            key: row
            for row, key in enumerate(
                zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist())
            )
        }
        batch = batch.take(
            np.array(
                [row for key, row in row_by_key.items() if key not in seen_keys],
                np.int64,
            )
        )
        seen_keys.update(row_by_key)
        words = Words(batch["text"], EXACT_TRANSLATION)
        segments = batch["segments"]
        (flat_starts, flat_stops), (hashes, anchor_positions) = Spans.read(
            words, segments
        ), _compute_anchors(words, window)
        starts, stops, salt_counts = segments.flatten().flatten()
        row_indices = segments.value_parent_indices()
        anchors = hashes[anchor_positions[flat_starts]].view("i8")
        yield *_take_doc_keys(
            batch, row_indices
        ), starts, stops, anchors, salt_counts, words.passages(flat_starts, flat_stops)


def _match_windows(batches: Batches, window: int) -> Iterator[Columns]:
    """Yield the repeated ranges (with null ``salts``) and the windows from salted cells that need another pass."""
    for batch in split_batches_by_group(batches, "cell", "words"):
        words = Words(batch["words"], EXACT_TRANSLATION)
        flat_starts, row_indices = words.windows(window)
        starts = (
            batch["start"].to_numpy()[row_indices]
            + flat_starts
            - words.offsets[row_indices]
        )
        passage_ids = _find_passages(
            words, flat_starts, _shard_bounds(batch["cell"].to_numpy()), window
        )
        is_repeat = _is_repeat_occurrence(
            passage_ids, _rank_by_corpus_order(batch)[row_indices]
        )

        repeat_indices = np.flatnonzero(is_repeat)
        bounds = run_bounds(
            repeat_indices
            + row_indices[repeat_indices]
            - np.arange(len(repeat_indices))
        )
        run_starts = repeat_indices[bounds[:-1]]
        run_ends = repeat_indices[bounds[1:] - 1]
        nulls = pa.nulls(len(bounds) - 1)
        yield *_take_doc_keys(batch, row_indices[run_starts]), starts[
            run_starts
        ], starts[run_ends] + window, nulls, nulls

        salt_counts = batch["salts"].to_numpy()[row_indices]
        unresolved = np.flatnonzero(~is_repeat & (salt_counts > 1))
        texts = [
            b" ".join(text.split())
            for text in words.passages(
                flat_starts[unresolved], flat_starts[unresolved] + window
            )
        ]
        yield *_take_doc_keys(batch, row_indices[unresolved]), starts[
            unresolved
        ], starts[unresolved] + window, salt_counts[unresolved], texts


def _shard_bounds(cell_keys: np.ndarray) -> np.ndarray:
    """Return each shard's first segment index, followed by the total segment count. Cells never span shards."""
    bounds = run_bounds(cell_keys)
    return bounds[run_bounds(bounds[:-1] // _SHARD_SEGMENTS)]


def _find_passages(
    words: Words, flat_starts: np.ndarray, shard_bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return the id of the duplicate passage that each window matches in its shard's automaton, or -1 if none.

    Each distinct word is encoded as one character, so matches are exact rather than hash-based.
    """
    symbols = words.values().dictionary_encode().indices.to_numpy() + _FIRST_SYMBOL
    encoded_text = symbols.astype("<u4").tobytes().decode("utf-32-le")
    word_bounds = words.offsets[shard_bounds]
    shard_ids = np.searchsorted(word_bounds, flat_starts, side="right").astype(
        np.uint64
    )
    keys = (
        ngram_hashes(mix64(symbols.astype(np.uint64)), window)[flat_starts] + shard_ids
    )
    order = np.argsort(keys)
    key_bounds = run_bounds(keys[order])
    duplicate_starts = np.sort(
        flat_starts[order[key_bounds[:-1][np.diff(key_bounds) > 1]]]
    )

    passage_ids = np.full(len(words), -1)
    starts_by_shard = np.split(
        duplicate_starts, np.searchsorted(duplicate_starts, word_bounds[1:-1])
    )
    for (shard_start, shard_stop), passage_starts in zip(
        pairwise(word_bounds), starts_by_shard
    ):
        if len(passage_starts):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for start in passage_starts.tolist():
                automaton.add_word(encoded_text[start : start + window], start)
            automaton.make_automaton()
            matches = np.fromiter(
                chain.from_iterable(
                    automaton.iter(encoded_text[shard_start:shard_stop])
                ),
                np.int64,
            )
            passage_ids[matches[0::2] + (shard_start - window + 1)] = matches[1::2]
    return passage_ids[flat_starts]


def _rank_by_corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Return each segment's dense rank in corpus order. Copies from duplicate rows share a rank.

    This also orders identical windows: a window cannot occur twice in a segment, as its anchor position would differ.
    """
    sort_keys = np.stack(
        [batch[name].to_numpy() for name in ("start", "version", "doc_id")]
    )
    order = np.lexsort(sort_keys)
    ranks = np.zeros(len(batch), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(sort_keys[:, order]).any(axis=0))
    return ranks


def _is_repeat_occurrence(passage_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(passage_ids.max() + 2, len(ranks))
    np.minimum.at(min_ranks, passage_ids, ranks)
    return (passage_ids >= 0) & (ranks > min_ranks[passage_ids])


def _take_doc_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    return batch["doc_id"].take(row_indices), batch["version"].take(row_indices)


def _cut(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], EXACT_TRANSLATION)
    spans = words.merge_spans(*Spans.read(words, batch["removed_spans"]))
    return words.texts_without(spans), words.counts, spans.covered(), spans.column()
