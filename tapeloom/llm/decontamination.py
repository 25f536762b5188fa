"""Detect and remove test set passages in training documents using a generalised suffix automaton."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.batches import Columns, add_batch_columns, run_bounds
from tapeloom.llm.documents import alias_passthrough_columns
from tapeloom.llm.staging import Staging
from tapeloom.llm.suffix_automaton import WindowAutomaton
from tapeloom.llm.words import ALPHANUMERIC_TRANSLATION, Spans, Words
from tapeloom.operators.joins import lookup_join
from tapeloom.sources.scratch import materialize

_MATCHES_SCHEMA = f"hit_spans {Spans.SCHEMA}, item_ids array<string>"
_RESULT_SCHEMA = "n_words long, n_hit long, contaminated boolean, text string"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging contaminated documents and removing matched spans.

    A match is ``window`` consecutive words shared with a test item. A document is contaminated if the fraction of its
    words that match is at least ``coverage``. A matched span is removed if it has at least ``span_words`` words, or if
    its document is contaminated.
    """

    window: int = 13
    coverage: float = 0.05
    span_words: int = 13


def remove_test_passages(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = 2**21,
) -> DataFrame:
    """Match documents against test items (``item_id``, ``text``) and remove the spans that meet ``limits``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than the window
    size is treated as a single window. Returns the rows with the cleaned ``text`` plus ``hit_spans`` (word ranges in
    the input text), ``item_ids`` (sorted as strings), ``n_words``, ``n_hit`` and ``contaminated``.

    The items are broadcast in shards of about ``shard_bytes``, and the documents are scanned once per shard. With a
    single shard the documents are never shuffled. With multiple shards, only the matches are staged between passes,
    then joined back once before the final pass.

    Null and empty texts in either table have no words, and such documents are returned unchanged. Texts are never
    truncated. Each document row is evaluated independently, even if its id is null. Duplicate item ids are listed once,
    and items with a null id match but are not listed. Other columns pass through unless their names collide with an
    output column.
    """
    items = (
        items.filter("text IS NOT NULL")
        .selectExpr("string(item_id) AS item_id", "text")
        .distinct()
    )
    total_bytes = items.selectExpr(
        "coalesce(sum(octet_length(concat_ws(' ', item_id, text))), 0)"
    ).first()[0]
    num_shards = total_bytes // shard_bytes + 1
    *earlier_shards, last_shard = (
        items.filter(f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}")
        for shard in range(num_shards)
    )
    docs_with_matches = _add_matches(
        docs.drop("hit_spans", "item_ids"), earlier_shards, limits
    )
    return add_batch_columns(
        docs_with_matches,
        "text",
        f"{_MATCHES_SCHEMA}, {_RESULT_SCHEMA}",
        partial(_start, _ShardScanner.verdict, _share(last_shard), limits),
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop contaminated documents and remove long test passages from the rest, using ``remove_test_passages``.

    The result has exactly the columns of ``docs``, and documents without a match are unchanged.
    """
    aliased_df = alias_passthrough_columns(docs)
    clean_df = remove_test_passages(aliased_df, items, limits).filter(
        "NOT contaminated"
    )
    return clean_df.select(*aliased_df.columns).toDF(*docs.columns)


def _add_matches(
    docs: DataFrame, shards: list[DataFrame], limits: ContaminationThresholds
) -> DataFrame:
    """Add the ``hit_spans`` and ``item_ids`` matched by the given item shards, or nulls for rows with no match."""
    null_match_columns = {
        "hit_spans": F.lit(None).cast(Spans.SCHEMA),
        "item_ids": F.lit(None).cast("array<string>"),
    }
    if not shards:
        return docs.withColumns(null_match_columns)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    texts_df = docs.select(digest, "text").withColumns(null_match_columns)
    match_dfs = []
    with Staging(docs.sparkSession, "benchmark-hits") as staging:
        for broadcast_shard in map(_share, shards):
            scanned_df = add_batch_columns(
                texts_df,
                "text",
                _MATCHES_SCHEMA,
                partial(_start, _ShardScanner.findings, broadcast_shard, limits),
                ["text"],
            )
            match_dfs.append(
                staging.table(scanned_df.filter("size(hit_spans) > 0").distinct())
            )
            broadcast_shard.destroy()
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name) for name in null_match_columns
        ]
        matches_df = materialize(
            reduce(DataFrame.union, match_dfs).groupBy("digest").agg(*agg_exprs)
        )
    return lookup_join(
        docs.select(digest, F.struct("*").alias("row")), matches_df, "digest"
    ).select("row.*", *null_match_columns)


def _share(shard: DataFrame) -> Broadcast:
    return shard.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in shard.collect()]
    )


class _ShardScanner:
    """Scans batches with one shard's automaton and merges the matches with those from earlier shards."""

    def __init__(
        self, items: list[tuple[str | None, str]], limits: ContaminationThresholds
    ) -> None:
        words = Words(
            pa.array([text for _, text in items], pa.large_string()),
            ALPHANUMERIC_TRANSLATION,
        )
        encoded_words = words.values().dictionary_encode()
        sequences = np.split(encoded_words.indices.to_numpy(), words.offsets[1:-1])
        self._limits = limits
        self._vocabulary = encoded_words.dictionary
        self._automaton = WindowAutomaton(
            [(item[0], sequence.tolist()) for item, sequence in zip(items, sequences)],
            limits.window,
        )

    def findings(self, batch: pa.RecordBatch) -> Columns:
        _, spans, item_ids = self._scan(batch)
        return spans.column(), item_ids

    def verdict(self, batch: pa.RecordBatch) -> Columns:
        words, spans, item_ids = self._scan(batch)
        hit_counts = spans.covered()
        min_coverage = Fraction(self._limits.coverage).limit_denominator(10**6)
        contaminated = (hit_counts > 0) & (
            hit_counts * min_coverage.denominator
            >= words.counts * min_coverage.numerator
        )
        spans_to_remove = spans.only(
            contaminated[spans.owners]
            | (spans.stops - spans.firsts >= self._limits.span_words)
        )
        return (
            spans.column(),
            item_ids,
            words.counts,
            hit_counts,
            contaminated,
            words.texts_without(spans_to_remove),
        )

    def _scan(self, batch: pa.RecordBatch) -> tuple[Words, Spans, list[list[str]]]:
        words = Words(batch["text"], ALPHANUMERIC_TRANSLATION)
        token_ids = (
            pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
        )
        starts, stops = (
            offsets.tolist() for offsets in Spans.read(words, batch["hit_spans"])
        )
        matched_windows = set()
        for doc_index, run_start, run_stop in self._known_stretches(words, token_ids):
            for start, stop, window in self._automaton.occurrences(
                token_ids[run_start:run_stop].tolist()
            ):
                starts.append(run_start + start)
                stops.append(run_start + stop)
                matched_windows.add((doc_index, window))
        item_ids = [
            set(previous_ids or ()) for previous_ids in batch["item_ids"].to_pylist()
        ]
        for doc_index, window in matched_windows:
            item_ids[doc_index] |= self._automaton.items_of[window]
        spans = words.merge_spans(np.array(starts, np.int64), np.array(stops, np.int64))
        return words, spans, [sorted(ids - {None}) for ids in item_ids]

    def _known_stretches(self, words: Words, token_ids: np.ndarray) -> list[list[int]]:
        """Return ``[doc_index, start, stop]`` for each run of in-vocabulary words that is long enough to match.

        An out-of-vocabulary word resets the automaton, so no match can span one.
        """
        doc_indices = np.where(
            token_ids < 0, -1, np.repeat(np.arange(len(words.counts)), words.counts)
        )
        bounds = run_bounds(doc_indices)
        runs = np.column_stack([doc_indices[bounds[:-1]], bounds[:-1], bounds[1:]])
        return runs[
            (runs[:, 0] >= 0) & (np.diff(bounds) >= self._automaton.shortest_window)
        ].tolist()


def _start(method, items: Broadcast, limits: ContaminationThresholds):
    return partial(method, _ShardScanner(items.value, limits))
