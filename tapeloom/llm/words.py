"""Vectorized word tokenization and hashing for text batches, avoiding one Python object per word."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tapeloom.llm.batches import sizes_to_offsets, concat_ranges, run_bounds

_WHITE_SPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# A tokenization rule is a translation table: separators map to a space, and other bytes are kept or lowercased.
EXACT_TRANSLATION = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE_TRANSLATION = EXACT_TRANSLATION.lower()
ALPHANUMERIC_TRANSLATION = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 32


class Words:
    """A tokenized batch of texts with a flat word index; text ``i`` covers words ``offsets[i]:offsets[i + 1]``.

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, rule: bytes) -> None:
        self._texts = texts.cast(pa.large_binary()).to_pylist()
        non_null_texts = [text or b"" for text in self._texts]
        # The padding lets ``hashes`` read eight bytes at the start of any word.
        self._data = b" ".join([b"", *non_null_texts, b" " * 8]).translate(rule)
        self._text_starts = (
            sizes_to_offsets([len(text) + 1 for text in non_null_texts]) + 1
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[0::2] + 1
        self._ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = sizes_to_offsets(self._ends - self._starts)
        word_bytes = self._data.translate(None, b" ")
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._starts
        sizes = self._ends - self._starts
        hashes = mix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * ODD_MULTIPLIER
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            pending = pending[bytes_left > 8]
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.passages(pending, pending + 1)
        ]
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of every n-gram of ``size`` words within a single text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the space-separated words in each ``[start, stop)`` range."""
        bounds = zip(self._starts[starts].tolist(), self._ends[stops - 1].tolist())
        return [self._data[start:end] for start, end in bounds]

    def merge_spans(self, starts: np.ndarray, stops: np.ndarray) -> "Spans":
        """Sort word ranges and merge adjacent or overlapping ranges within each text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return Spans(
            self,
            text_indices[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            max_stops[is_boundary[1:]],
        )

    def texts_without(self, spans: "Spans") -> pa.Array:
        """Return the original texts with the words in ``spans`` and their trailing separators removed."""
        texts = list(self._texts)
        for low, high in pairwise(run_bounds(spans.owners)):
            text_index = spans.owners[low]
            text, text_start, stops = (
                texts[text_index],
                self._text_starts[text_index],
                spans.stops[low:high],
            )
            cut_ends = (
                self._starts[stops[stops < self.offsets[text_index + 1]]] - text_start
            )
            cut_starts = self._starts[spans.firsts[low:high]] - text_start
            texts[text_index] = b"".join(
                text[start:end]
                for start, end in zip([0, *cut_ends], [*cut_starts, len(text)])
            )
        return pa.array(texts, pa.binary()).view(pa.string())


class Spans:
    """Sorted, disjoint word ranges in a batch. ``owners`` holds the text index of each range."""

    SCHEMA = "array<struct<start: long, stop: long>>"

    def __init__(
        self,
        words: Words,
        text_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        self._words = words
        self.owners = text_indices
        self.firsts = starts
        self.stops = stops

    @staticmethod
    def read(words: Words, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert a column of text-relative spans to batch-level start and stop word indices."""
        flat_spans = column.flatten()
        text_offsets = np.repeat(
            words.offsets[:-1], column.value_lengths().fill_null(0)
        )
        return (
            text_offsets + flat_spans.field("start").to_numpy(),
            text_offsets + flat_spans.field("stop").to_numpy(),
        )

    def column(self) -> pa.Array:
        """Return a list of spans per text, with word indices relative to the start of that text."""
        text_offsets = self._words.offsets[self.owners]
        spans = pa.StructArray.from_arrays(
            [self.firsts - text_offsets, self.stops - text_offsets], ["start", "stop"]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self.owners, np.arange(len(self._words.offsets))), spans
        )

    def covered(self) -> np.ndarray:
        """Count the words covered by spans in each text."""
        return np.bincount(
            self.owners, self.stops - self.firsts, len(self._words.counts)
        ).astype(np.int64)

    def only(self, mask: np.ndarray) -> "Spans":
        """Filter the spans with a boolean mask."""
        return Spans(
            self._words, self.owners[mask], self.firsts[mask], self.stops[mask]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, indexed by its first word. N-grams may cross text boundaries."""
    ngram_count = max(len(word_hashes) - size + 1, 0)
    combined = word_hashes[:ngram_count].copy()
    for offset in range(1, size):
        combined *= ODD_MULTIPLIER
        combined += word_hashes[offset : offset + ngram_count]
    return mix64(combined)
