"""Tests that encoding, sequence packing and token files all reproduce the reference tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapeloom.llm import queries, range_coder, tokens
from tapeloom.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from tapeloom.llm.token_files import (
    Block,
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *"aAZéÉßÿ×İΣς1. ,\n\t ́̌\x1c😀J",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def definition():
    return Path(tokens.get_default_vocabulary_path()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoder(definition):
    assert tokens.is_word_level(definition)
    return tokens.Encoder(definition, 7, by_word=True)


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous_packing(placements, capacity) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for spans in map(sorted, sequences.values()):
        *offsets, total = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == offsets and total <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, sizes = encoder.encode(pa.array(texts, pa.string()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
    ] == [ids_of(text, 7) for text in texts]


def test_encoding_is_correct_after_word_cache_eviction(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 10)
    for text in (generate_text(seed, 50, "cc") for seed in (1, 2, 1)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text, 7)


def test_non_word_level_tokenizer_encodes_full_text():
    bpe_definition = (
        Path(tokens.get_default_vocabulary_path())
        .with_name("byte_bpe_50k.json")
        .read_text(encoding="utf-8")
    )
    ids, _ = tokens.Encoder(
        bpe_definition, 7, tokens.is_word_level(bpe_definition)
    ).encode(pa.array(["Two  words\n"]))
    assert ids.tolist() == [
        *Tokenizer.from_str(bpe_definition).encode("Two  words\n").ids,
        7,
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_sequence_count_matches_reference_bin_packing(lengths):
    large_lengths = sorted(length for length in lengths if length > 10)
    free_space = []
    while large_lengths:
        free_space.append(30 - large_lengths.pop())
        if candidates := [
            length for length in large_lengths if length <= free_space[-1]
        ]:
            large_lengths.remove(candidates[-1])
            free_space[-1] -= candidates[-1]
    for length in sorted((length for length in lengths if length <= 10), reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(30)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    placements = [
        (
            run.first_sequence + n // run.per_sequence,
            run.first_offset + n % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_packing(Counter(lengths), 30)
        for n in range(run.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert assert_contiguous_packing(placements, 30) == len(free_space)


def test_packed_sequences_contain_each_token_exactly_once(spark, ids_of):
    rows = list(
        enumerate(
            [
                *(generate_text(seed, seed % 40) for seed in range(100)),
                *["same text"] * 60,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [(None, "no id"), rows[5]]
    pieces = tokenize_and_split(
        documents(spark, rows).withColumn("length", F.lit(-1)), capacity=64
    )
    packed = pack_pieces(
        pieces.withColumns({"offset": F.lit("replaced"), "rank": F.lit("mine")}),
        capacity=64,
    )
    result = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    encoded = [(doc_id, ids_of(text, 0)) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, row.piece, row.start, bytes(row.ids), row.rank) for row in result
    ) == Counter(
        (doc_id, start // 64, start, as_bytes(ids[start : start + 64]), "mine")
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in result
    )
    sequence_count = assert_contiguous_packing(
        [(row.sequence_id, row.offset, row.length) for row in result], 64
    )
    assert sequence_count <= 1.01 * sum(row.length for row in result) / 64 + 1


def test_packing_skips_null_or_zero_lengths_and_rejects_oversized_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, None), (2, 0, 0), (3, 0, 5)], "doc_id long, piece int, length long"
    )
    assert [
        row.offset for row in pack_pieces(pieces, 5).orderBy("doc_id").collect()
    ] == [None, None, 0]
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(pieces, 4)


@settings(deadline=None, max_examples=25)
@given(
    st.integers(1, 3000),
    st.sampled_from([1, 2, 50, 70_000]),
    st.integers(1, 300),
    st.integers(0, 99),
)
def test_range_coder_round_trip(count, alphabet_size, period, seed):
    symbols = np.resize(
        np.random.default_rng(seed).integers(0, alphabet_size, period), count
    )
    assert np.array_equal(
        range_coder.decode(
            *range_coder.encode(symbols, alphabet_size), count, alphabet_size
        ),
        symbols,
    )


def test_each_context_model_order_improves_compression():
    def measure_bits_per_symbol(symbols):
        words, lanes = range_coder.encode(symbols, 256)
        assert np.array_equal(
            range_coder.decode(words, lanes, len(symbols), 256), symbols
        )
        return 32 * len(words) / len(symbols)

    rng, count = np.random.default_rng(0), 200_000
    all_pairs = np.array(
        [
            symbol
            for low in range(16)
            for high in range(16, 32)
            for symbol in (low, high, 99)
        ]
    )
    assert 8 < measure_bits_per_symbol(rng.integers(0, 256, count)) < 8.4
    assert measure_bits_per_symbol(rng.integers(0, 4, count)) < 2.4
    assert measure_bits_per_symbol(np.resize(rng.permutation(251), count)) < 0.6
    assert (
        measure_bits_per_symbol(
            np.resize((np.arange(31 * 31) // 31 * np.arange(31 * 31)) % 31, count)
        )
        < 2
    )
    assert measure_bits_per_symbol(np.resize(all_pairs, count)) < 4.5


def test_rejects_corrupt_blocks():
    data = pack_block(
        Block(
            pa.array([-(2**63), 2**63 - 1]),
            np.array([2, 1]),
            np.array([9, 1, 1], "<u4"),
        )
    )
    assert unpack_block(data).doc_ids.to_pylist() == [-(2**63), 2**63 - 1]
    # Deliberately corrupted for the test.
    for corrupt_data in (b"", data[:-3], data[:40] + bytes([data[40] ^ 1]) + data[41:]):
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupt_data)


def test_token_files_round_trip_in_order(spark, ids_of, tmp_path):
    rows = [
        (7 * n - 50, text)
        for n, text in enumerate(
            [*(generate_text(seed, seed * 3) for seed in range(40)), *EDGE_CASE_TEXTS]
        )
    ]
    rows = [(None, "no id"), rows[0], *rows]
    path = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows).withColumn("ids", F.lit(1)),
        path,
        shards=3,
        block_bytes=4000,
    )
    expected = [ids_of(text, 1) for _, text in rows]
    assert [
        (*row[:3], bytes(row.ids))
        for row in read_token_files(spark, path).orderBy("start").collect()
    ] == [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, _), start, ids in zip(
            rows, accumulate(map(len, expected), initial=0), expected
        )
    ]
    assert len(list(Path(path).glob("shards/*.tlrc"))) == 3
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path)


def test_rows_with_same_doc_id_are_distributed_across_shards(spark, ids_of, tmp_path):
    texts = [generate_text(seed, 5) for seed in range(90)]
    write_token_files(
        documents(spark, [(1, text) for text in texts]), str(tmp_path), shards=3
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert len(list(tmp_path.glob("shards/*.tlrc"))) == 3
    assert sorted(bytes(row.ids) for row in stored_rows) == sorted(
        as_bytes(ids_of(text, 1)) for text in texts
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert queries.sequence_layout(documents(spark, [])).collect() == []


def test_jobs_match_reference_tokenizer_on_sample_data(spark, samples, ids_of):
    input_dir = str(samples / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    checksums = {
        row.doc_id: row.ids_crc32
        for row in queries.stored_tokens(spark, input_dir).collect()
    }
    assert checksums == {
        doc_id: zlib.crc32(as_bytes(ids_of(text, 1))) for doc_id, text in texts.items()
    }
    for row in queries.packed_sequences(spark, input_dir).collect():
        assert row.ids_crc32 == zlib.crc32(
            as_bytes(ids_of(texts[row.doc_id], 0)[row.start : row.start + 2048])
        )
