"""Read and write compressed token id files, sorted by ascending ``doc_id``.

A corpus is a directory containing ``shards/*.tlrc`` and a Parquet ``index`` of their blocks. Each block holds complete
documents and resets the coder, so it can be decoded independently. The block layout is little-endian:

========== ======================================================================================================
header     ``TLR1``, then seven uint32 values: document count, null doc id count, distinct token id count, lane count,
           directory size in bytes, encoded word count, and the CRC-32 of the token ids
directory  zlib-compressed int64 values: delta-encoded doc ids, document lengths, delta-encoded distinct token ids,
           and the word count of each lane
words      the ``range_coder`` output for each token id's rank among the distinct token ids
trailer    the CRC-32 of all the above
========== ======================================================================================================

Each task attempt writes a uniquely named file, and Spark commits the index. At worst, a lost executor leaves an
orphaned file that the index does not reference.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import range_coder
from tapeloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_batches,
    sizes_to_offsets,
    split_batches_by_size,
)
from tapeloom.llm.tokens import TEXT_BATCH_BYTES, Encoder, make_encoder_factory
from tapeloom.sources.files import Folder

_MAGIC = b"TLR1"
_HEADER, _TRAILER = "<4s7I", "<I"
_INDEX_SCHEMA = "shard int, file string, offset long, size long, ids_before long, n_ids long, first_doc long, last_doc long"


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


class Block(NamedTuple):
    """A batch of documents with their token ids in one flat array. Documents with a null ``doc_id`` come first."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str | None = None,
    end_id: int = 1,
    shards: int | None = None,
    block_bytes: int = TEXT_BATCH_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new directory on shared storage.

    Writes ``shards`` files, defaulting to the larger of the input partition count and the default parallelism. Each
    block covers about ``block_bytes`` of text, although a very long text produces a larger block. Null and empty texts
    encode to just ``end_id``. Duplicate rows are all written. Null doc ids sort first, and ties are broken by text
    hash. Empty input produces an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("index"):
        raise FileExistsError(f"{folder.path} holds token files already")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sort_keys = ["doc_id", F.hash("text")]
    shards = shards or max(
        texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    sorted_texts = texts.repartitionByRange(shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_partition = partial(
        _write_shard,
        folder.path,
        make_encoder_factory(spark, vocabulary, end_id),
        block_bytes,
    )
    map_batches(sorted_texts, _INDEX_SCHEMA, write_partition).write.parquet(
        folder.path_of("index")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify all blocks, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian uint32 token ids. A corrupt
    block fails the read.
    """
    folder = Folder(spark, path).path
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    tokens_per_shard = dict(sorted(index.groupBy("shard").sum("n_ids").collect()))
    shard_offsets = spark.sparkContext.broadcast(
        dict(zip(tokens_per_shard, accumulate(tokens_per_shard.values(), initial=0)))
    )

    def read_blocks(batches: Batches) -> Iterator[Columns]:
        fs, root = _resolve_file_system(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                block = unpack_block(file.read_at(entry["size"], entry["offset"]))
            offsets = sizes_to_offsets(block.lengths)
            start = shard_offsets.value[entry["shard"]] + entry["ids_before"]
            yield block.doc_ids, start + offsets[:-1], block.lengths, to_binary_array(
                block.ids, offsets
            )

    repartitioned_index = index.repartition(
        max(len(tokens_per_shard), spark.sparkContext.defaultParallelism)
    )
    return map_batches(
        repartitioned_index,
        "doc_id long, start long, n_tokens long, ids binary",
        read_blocks,
    )


def pack_block(block: Block) -> bytes:
    """Serialise a block to compressed bytes."""
    is_present = np.zeros(int(block.ids.max()) + 1, bool)
    is_present[block.ids] = True
    alphabet = np.flatnonzero(is_present)
    ranks = np.cumsum(is_present, dtype=np.int32) - 1
    encoded_words, lane_sizes = range_coder.encode(ranks.take(block.ids), len(alphabet))
    doc_ids = block.doc_ids.fill_null(0).to_numpy()
    directory_values = np.concatenate(
        [
            np.diff(doc_ids, prepend=0),
            block.lengths,
            np.diff(alphabet, prepend=0),
            lane_sizes,
        ]
    )
    directory = zlib.compress(directory_values.astype("<i8").tobytes(), 1)
    counts = (
        len(doc_ids),
        block.doc_ids.null_count,
        len(alphabet),
        len(lane_sizes),
        len(directory),
        len(encoded_words),
    )
    body = (
        struct.pack(_HEADER, _MAGIC, *counts, zlib.crc32(block.ids))
        + directory
        + encoded_words.tobytes()
    )
    return body + struct.pack(_TRAILER, zlib.crc32(body))


def unpack_block(data: bytes) -> Block:
    """Deserialise a block, verifying its checksums before and after decoding."""
    header_size = struct.calcsize(_HEADER)
    body = data[: -struct.calcsize(_TRAILER)]
    if not body.startswith(_MAGIC) or data[len(body) :] != struct.pack(
        _TRAILER, zlib.crc32(body)
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_docs, n_null_doc_ids, alphabet_size, _, directory_size, n_words, checksum = (
        struct.unpack_from(_HEADER, body)
    )
    directory_values = np.frombuffer(
        zlib.decompress(body[header_size : header_size + directory_size]), "<i8"
    )
    doc_id_deltas, lengths, alphabet_deltas, lane_sizes = np.split(
        directory_values, np.cumsum([n_docs, n_docs, alphabet_size])
    )
    encoded_words = np.frombuffer(body[header_size + directory_size :], "<u4", n_words)
    ids = (
        np.cumsum(alphabet_deltas)
        .astype("<u4")
        .take(
            range_coder.decode(encoded_words, lane_sizes, lengths.sum(), alphabet_size)
        )
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return Block(
        pa.array(np.cumsum(doc_id_deltas), mask=np.arange(n_docs) < n_null_doc_ids),
        lengths,
        ids,
    )


def _write_shard(
    folder: str, make_encoder: Callable[[], Encoder], block_bytes: int, batches: Batches
) -> Iterator[Columns]:
    block_batches = split_batches_by_size(batches, "text", block_bytes)
    if (batch := next(block_batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encoder = make_encoder()
    token_offset = 0
    (fs, root), shard_path = (
        _resolve_file_system(folder),
        f"shards/{shard_id:06d}-{uuid.uuid4().hex}.tlrc",
    )
    fs.create_dir(f"{root}/shards")
    index_entries = []
    with fs.open_output_stream(f"{root}/{shard_path}") as file:
        while batch is not None:
            ids, lengths = encoder.encode(batch["text"])
            doc_ids, byte_offset = batch["doc_id"], file.tell()
            size = file.write(pack_block(Block(doc_ids, lengths, ids)))
            index_entries.append(
                (
                    shard_id,
                    shard_path,
                    byte_offset,
                    size,
                    token_offset,
                    len(ids),
                    doc_ids[0].as_py(),
                    doc_ids[-1].as_py(),
                )
            )
            batch, token_offset = next(block_batches, None), token_offset + len(ids)
    yield list(zip(*index_entries))


def _resolve_file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = folder.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
