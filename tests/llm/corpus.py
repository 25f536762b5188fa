"""Synthetic documents and pure Python reference implementations of the corpus operators."""

import math
import random
import re
import string
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "aa": "th er on an in ble ing",
    "bb": "sch ung keit ä ü tz ge",
    "cc": "eau é oi ment que è ç",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a b   c\x1cd",
    "İstanbul ÉCOLE 😀 中文 é",
    "nul\x00byte " * 30,
    "x" * 50_000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from texts or ``(doc_id, text)`` pairs, with rows shuffled across partitions."""
    rows = [
        item if isinstance(item, tuple) else (index, item)
        for index, item in enumerate(texts)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string")


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def ngrams(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def deduplicate_word_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = tokenize_whitespace(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated


def shingles(text: str | None, size: int) -> set[tuple]:
    words = tokenize_whitespace((text or "").translate(_LOWER))
    return set(ngrams(words, min(size, len(words)))) if words else set()


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def find_near_duplicate_components(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: hashes
        for doc_id, text in texts.items()
        if (hashes := set(map(hash, shingles(text, shingle_size))))
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0.79 < len(shingle_sets[a]) / len(shingle_sets[b]) < 1.26
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    )
    return find_connected_components(texts, edges)


def benchmark_hits(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if item_words := tokenize_alphanumeric(item_text):
            size = min(window, len(item_words))
            item_ngrams = set(ngrams(item_words, size))
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


def backoff_score(
    text: str | None, corpus: list[str | None], order: int, discount: float = 0.4
) -> float:
    def tokenize_and_pad(doc_text: str | None) -> list:
        return [None] * order + tokenize_alphanumeric(doc_text)

    counts = Counter(
        ngram[-size:]
        for doc_text in corpus
        for ngram in ngrams(tokenize_and_pad(doc_text), order)
        for size in range(1, order + 1)
    )
    total_words = sum(len(tokenize_alphanumeric(doc_text)) for doc_text in corpus)

    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(counts[ngram], 1) / (total_words + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else discount * score(ngram[1:])
        )

    return sum(
        math.log10(score(ngram)) for ngram in ngrams(tokenize_and_pad(text), order)[1:]
    )
