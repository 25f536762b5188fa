"""Encode documents as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tapeloom.llm.batches import sizes_to_offsets, concat_ranges
from tapeloom.llm.words import EXACT_TRANSLATION, Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TEXT_BATCH_BYTES = 2**22

# Preprocessing config of word-level BPE tokenizers. These steps drop whitespace, lowercase, and split letters from
# punctuation, so a text's token ids are the concatenation of its words' token ids.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_MARKS = (".", ",")
_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 64


def get_default_vocabulary_path() -> str:
    """Return the path of the word-level BPE file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def make_encoder_factory(
    spark: SparkSession, vocabulary: str | None, end_id: int
) -> Callable[[], "Encoder"]:
    """Broadcast a vocabulary file and return a factory that each task calls to create its encoder."""
    tokenizer_json = Path(vocabulary or get_default_vocabulary_path()).read_text(
        encoding="utf-8"
    )
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    by_word = is_word_level(tokenizer_json)
    return lambda: Encoder(broadcast_json.value, end_id, by_word)


def is_word_level(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is known to encode each word independently of its context."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    added_tokens = config["added_tokens"]
    suffix = model.get("end_of_word_suffix")
    return (
        bool(suffix)
        and all(
            config[step] == expected for step, expected in _WORD_LEVEL_STEPS.items()
        )
        and not model.get("dropout")
        and all(
            char + suffix in model["vocab"]
            for char in pre_tokenizers.ByteLevel.alphabet()
        )
        and all(
            token["content"].startswith("<") and len(token["content"].split()) == 1
            for token in added_tokens
        )
    )


class Encoder:
    """Encodes batches of texts without special tokens, appending ``end_id`` to each. Null texts are treated as empty.

    With ``by_word``, each distinct word is tokenized once and its token ids are stored in a bounded cache. This does
    not change the output.
    """

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache(self._tokenizer) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat little-endian uint32 array of token ids and the token count of each text."""
        if self._cache is None:
            ids, sizes = _encode_each(self._tokenizer, texts.fill_null("").to_pylist())
            offsets = sizes_to_offsets(sizes)
        else:
            words = Words(texts, EXACT_TRANSLATION)
            dict_encoded = words.values().dictionary_encode()
            ids_per_word = self._cache.ids_of(
                dict_encoded.dictionary.cast(pa.large_string())
            ).take(dict_encoded.indices)
            ids = ids_per_word.values.to_numpy()
            offsets = ids_per_word.offsets.to_numpy()[words.offsets]
        return (
            np.insert(ids.astype("<u4", copy=False), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )


class _WordCache:
    """Bounded cache that maps words to their token ids.

    A plain word (Latin letters with an optional trailing full stop or comma) is cached in lowercase without the
    punctuation. It goes directly to the BPE model, skipping normalisation and splitting, which dominate tokenizer cost.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._whole = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = {
            code_point: byte_level.pre_tokenize_str(chr(code_point))[0][0]
            for code_point in range(ord("a"), 256)
        }
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._mark_ids = [vocabulary[punct + suffix] for punct in _MARKS]
        self._forget()

    def ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """Return the list of token ids for each word."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        cache_keys = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, "".join(_MARKS))), words
        ).dictionary_encode()
        is_plain, key_indices = (
            is_plain.to_numpy(zero_copy_only=False),
            cache_keys.indices.to_numpy(),
        )
        is_plain_key = np.zeros(len(cache_keys.dictionary), bool)
        is_plain_key[key_indices] = is_plain
        entries = self._entries_of(
            cache_keys.dictionary.to_numpy(zero_copy_only=False), is_plain_key
        )[key_indices]

        punct_masks = [
            is_plain & pc.ends_with(words, punct).to_numpy(zero_copy_only=False)
            for punct in _MARKS
        ]
        sizes = self._offsets[entries + 1] - self._offsets[entries] + sum(punct_masks)
        ids = self._ids.take(concat_ranges(self._offsets[entries], sizes), mode="clip")
        offsets = sizes_to_offsets(sizes)
        for punct_id, has_punct in zip(self._mark_ids, punct_masks):
            ids[offsets[1:][has_punct] - 1] = punct_id
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _entries_of(self, cache_keys: np.ndarray, is_plain: np.ndarray) -> np.ndarray:
        if len(self._entries) > _CACHED_WORDS:
            self._forget()
        entries = np.fromiter(
            map(self._entries.get, cache_keys, [-1] * len(cache_keys)),
            np.int64,
            len(cache_keys),
        )
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, lambda texts: _encode_each(self._whole, texts)),
        ):
            misses = np.flatnonzero(mask & (entries < 0))
            new_keys = cache_keys[misses].tolist()
            new_entries = range(len(self._entries), len(self._entries) + len(misses))
            ids, sizes = encode(new_keys)
            entries[misses] = np.arange(new_entries.start, new_entries.stop)
            self._entries.update(zip(new_keys, new_entries))
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + sizes_to_offsets(sizes)[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return entries

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = _encode_each(
            self._bare, [" ".join(chunk).translate(self._spelling) for chunk in chunks]
        )
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _forget(self) -> None:
        self._entries: dict[str, int] = {}
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _encode_each(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, list[int]]:
    """Encode texts one at a time so that ``tokenizers`` does not spawn threads that compete with Spark's."""
    ids, sizes = [], []
    for text in texts:
        text_token_ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
        ids += text_token_ids
        sizes.append(len(text_token_ids))
    return np.array(ids, np.uint32), sizes
