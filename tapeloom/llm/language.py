"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and are stored slot by
slot, one bit per language, so a few lookups and a bitwise AND give all languages that contain an n-gram. A text's
n-gram matches are counted per language and corrected for each filter's false positive rate, and the highest-scoring
language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.batches import (
    Batches,
    Columns,
    add_batch_columns,
    map_batches,
    sizes_to_offsets,
    run_bounds,
    split_batches_by_size,
)
from tapeloom.llm.documents import alias_passthrough_columns
from tapeloom.llm.words import ODD_MULTIPLIER
from tapeloom.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS = (1, 2, 3, 5)
_PROBES = 2
_BATCH_BYTES = 2**17
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Trained Bloom filters. Bit ``i % 8`` of ``masks[i // 8, slot]`` corresponds to ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and its n-gram match rate, corrected for false positives."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        histograms = np.zeros((len(self.masks), len(texts) * 256), np.int64)
        for doc_indices, ngram_hashes in _hash_char_ngrams(texts):
            slots = _hash_to_slots(ngram_hashes, self.masks.shape[1].bit_length() - 1)
            for histogram, masks in zip(histograms, self.masks):
                membership_bits = np.bitwise_and.reduce(
                    [masks.take(slot) for slot in slots]
                )
                histogram += np.bincount(
                    doc_indices * 256 + membership_bits, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.masks), len(texts), 256)
        totals = histograms[0].sum(axis=1)
        popcounts = np.hstack(histograms @ _BITS_OF_BYTE)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        scores = (popcounts / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        predictions = [
            self.languages[best_index] if total else UNDETERMINED
            for best_index, total in zip(scores.argmax(axis=1), totals)
        ]
        return predictions, scores.max(axis=1).clip(0, 1)


def learn_language_filters(
    labelled_docs: DataFrame,
    sample_documents: int = 5000,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.2,
    slot_bits: int = 22,
) -> LanguageFilters:
    """Train one Bloom filter per ``lang`` value on the full ``text`` of about ``sample_documents`` rows each.

    Rows are sampled by a hash of ``doc_id`` and ``text``, so null or duplicate ids do not skew the sample size. An
    n-gram is added to a language's filter if its frequency in that language is at least ``min_rate``, which bounds the
    filter's fill ratio, and at least ``min_relative_rate`` times its highest frequency in any language, which filters
    out quotations and mislabelled rows. The model uses ``2 ** slot_bits`` bits per language and supports up to
    ``MAX_LANGUAGES``. Rows with no label or no letters contribute no n-grams. Rows are not deduplicated.
    """
    training_df = labelled_docs.filter("lang IS NOT NULL")
    doc_counts = dict(
        training_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    filters = {}
    if doc_counts:
        doc_count_col = F.map_from_arrays(
            F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
        )[F.col("lang")]
        sample_df = training_df.filter(
            F.pmod(F.xxhash64("doc_id", "text"), doc_count_col) < sample_documents
        ).select("lang", "text")
        ngrams_df = _select_frequent_ngrams(sample_df, min_rate, min_relative_rate)

        def build_bloom_filter(group: pa.Table) -> pa.Table:
            bits = np.zeros(2**slot_bits, bool)
            bits[
                np.concatenate(
                    _hash_to_slots(group["gram"].to_numpy().view(np.uint64), slot_bits)
                )
            ] = True
            return pa.table(
                {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
            )

        filters = dict(
            ngrams_df.groupBy("lang")
            .applyInArrow(build_bloom_filter, "lang string, bits binary")
            .collect()
        )
    return _build_bit_sliced_filters(filters, slot_bits)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties go to the first language in alphabetical order. Each row, including duplicates, is scored independently without
    a shuffle. Other columns pass through unless their names collide with an output column.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))

    def predict(batch: pa.RecordBatch) -> Columns:
        return LanguageFilters(**broadcast_filters.value).predict(batch["text"])

    return add_batch_columns(
        docs,
        "text",
        "lang_pred string, score double",
        lambda: predict,
        batch_bytes=_BATCH_BYTES,
    )


def filter_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Drop rows that have no letters or match none of the model's languages, leaving the other rows unchanged.

    A model with no languages cannot classify any text, so in that case only rows without letters are dropped.
    """
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    aliased_df = alias_passthrough_columns(docs)
    identified_df = identify_languages(aliased_df, filters).filter(
        (F.col("score") >= min_score) & (F.col("score") > 0)
    )
    return identified_df.drop("lang_pred", "score").toDF(*docs.columns)


def _select_frequent_ngrams(
    sample_df: DataFrame, min_rate: float, min_relative_rate: float
) -> DataFrame:
    partial_counts_df = map_batches(
        sample_df, "lang string, gram long, count long", _count_ngrams
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    rates_df = counts_df.join(F.broadcast(totals_df), "lang").withColumn(
        "rate", F.expr("count / total")
    )
    frequent_df = rates_df.filter(F.col("rate") >= min_rate).withColumn(
        "top", F.max("rate").over(Window.partitionBy("gram"))
    )
    return frequent_df.filter(F.col("rate") >= min_relative_rate * F.col("top")).select(
        "lang", "gram"
    )


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "text"):
        labels = batch["lang"].dictionary_encode()
        for index, language in enumerate(labels.dictionary):
            for _, ngram_hashes in _hash_char_ngrams(
                batch["text"].filter(labels.indices.to_numpy() == index)
            ):
                ngram_hashes.sort()
                bounds = run_bounds(ngram_hashes)
                yield pa.repeat(language, len(bounds) - 1), ngram_hashes[
                    bounds[:-1]
                ].view(np.int64), np.diff(bounds)


def _build_bit_sliced_filters(
    filters: dict[str, bytes], slot_bits: int
) -> LanguageFilters:
    languages = tuple(sorted(filters))
    masks = np.zeros(((len(languages) + 7) // 8, 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for index, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters[language], np.uint8))
        masks[index // 8] |= bits << index % 8
        fill_ratios[index] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios**_PROBES)


def _hash_to_slots(ngram_hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        (ngram_hashes << probe * slot_bits >> 64 - slot_bits).view(np.int64)
        for probe in range(_PROBES)
    ]


def _hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the document index and the hash of every character n-gram."""
    letters, doc_indices = _normalize_letters(texts)
    ngram_hashes = np.zeros(len(letters) + 1, np.uint64)
    for order in range(1, max(_ORDERS) + 1):
        ngram_hashes = (ngram_hashes[:-1] + letters[order - 1 :]) * ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 32
        if order in _ORDERS:
            start_doc_indices = doc_indices[: len(ngram_hashes)]
            valid_mask = (
                letters != ord(" ")
                if order == 1
                else start_doc_indices == doc_indices[order - 1 :]
            )
            yield start_doc_indices[valid_mask], ngram_hashes[
                valid_mask
            ] * ODD_MULTIPLIER


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with single spaces around words, and the document index of each character."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    translation_table = np.bincount(code_points).astype(np.uint64)
    distinct_code_points = np.flatnonzero(translation_table)
    translation_table[distinct_code_points] = [
        ord(char.lower()[0] if char.isalpha() else " ")
        for char in map(chr, distinct_code_points.tolist())
    ]
    letters = translation_table[code_points]
    sizes = [len(text) for text in padded]
    keep_mask = letters != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[sizes_to_offsets(sizes)[:-1]] = True
    return letters[keep_mask], np.repeat(np.arange(len(padded)), sizes)[keep_mask]
