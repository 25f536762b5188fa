"""Near-duplicate detection with circulant MinHash (Li and Li, "C-MinHash", 2021), LSH banding and exact verification.

Documents with identical shingle sets are linked up front and reduced to one representative. Representatives whose
signatures match on a band share an LSH *bucket*. Buckets are never expanded into all candidate pairs:

1. Each member is verified against only the bucket's first document, which resolves most near-duplicate groups.
2. If a bucket still spans several components, the members outside the largest one (counted in the ``strays`` column)
   are verified against all members, in bounded-size tiles that emit only a spanning forest.
3. A bucket with more such members than fit in a tile, e.g. due to a common passage, is first split by its members'
   rarest shingles. This prefix filter is exact: sets that meet the threshold always share one of those shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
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
from tapeloom.llm.components import connected_components, map_to_roots
from tapeloom.llm.staging import Staging
from tapeloom.llm.words import LOWER_CASE_TRANSLATION, Words, ngram_hashes, mix64
from tapeloom.operators.joins import lookup_join
from tapeloom.sources.scratch import materialize

_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHashOptions:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``: by default one in
    eight million at 0.8, and one in 10 ** 15 at 0.9. ``tile_documents`` bounds task memory without affecting recall.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 40
    band_size: int = 5
    universe_bits: int = 20
    seed: int = 0
    tile_documents: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.tile_documents)
            < 1
        ):
            raise ValueError(
                "similarity must lie in (0, 1] and all sizes must be positive"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as a fraction, to avoid rounding errors at the boundary."""
        return Fraction(self.similarity).limit_denominator(10**6)


class CirculantMinHash:
    """MinHash with two permutations: one permutes the shingles, the other is circularly shifted once per hash."""

    def __init__(self, num_hashes: int, universe_bits: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._unused_bits = 64 - universe_bits
        self._scatter = rng.permutation(2**universe_bits).astype(np.int32)
        ranks = rng.permutation(2**universe_bits).astype(np.int32)
        self._shifted_ranks = sliding_window_view(
            np.resize(ranks, len(ranks) + num_hashes - 1), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum rank of the hashed shingles under each shift."""
        positions = self._scatter[shingles >> self._unused_bits]
        min_ranks = np.full(self._shifted_ranks.shape[1], len(self._scatter), np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                self._shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks


def near_duplicate_components(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs whose shingle sets meet the Jaccard threshold.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle uses its whole word
    sequence as its only shingle. Shingles are compared by 64-bit hash, and every edge is verified on the full sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether that is the row's own id). Rows with null or empty text or a null id are never linked and are
    kept. Texts are never truncated. Rows with the same id share a component. Other columns are ignored.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with Staging(docs.sparkSession, "minhash") as staging:
        schema = "n_shingles long, set_hash binary, buckets array<long>"
        signatures = staging.table(
            add_batch_columns(
                texts,
                "text",
                schema,
                partial(_make_signature_kernel, options),
                drop=["text"],
            )
        )
        valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_doc_id = F.min("doc_id").alias("first")
        representatives = staging.table(
            valid_docs.groupBy("set_hash").agg(
                first_doc_id, F.first("buckets").alias("buckets")
            )
        )
        exact_edges = valid_docs.join(representatives, "set_hash").select(
            "doc_id", "first"
        )

        doc_buckets = representatives.selectExpr(
            "first AS doc_id", "explode(buckets) AS bucket"
        )
        # Stage the aggregate: Spark splits a skewed join only if both sides are shuffled for it, and a fresh aggregate is not.
        shared_buckets = staging.table(
            doc_buckets.groupBy("bucket")
            .agg(first_doc_id, F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = staging.table(
            doc_buckets.join(shared_buckets.hint("shuffle_hash"), "bucket").filter(
                "doc_id != first"
            )
        )
        shingle_sets = staging.table(
            _build_candidate_shingle_sets(texts, members, options.shingle_words)
        )
        roots = connected_components(
            exact_edges.union(
                _find_edges_to_first_doc(members, shingle_sets, options.threshold)
            ),
            staging,
        )
        remaining_edges = _find_remaining_edges(
            members.filter("size > 2"), roots, shingle_sets, options
        )
        roots = connected_components(remaining_edges, staging, known=roots)

        labelled = map_to_roots(
            signatures.selectExpr("doc_id", "n_shingles", "doc_id AS component_id"),
            "component_id",
            roots,
        )
        return materialize(
            labelled.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, options: MinHashOptions = MinHashOptions()
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks as kept, with all columns unchanged."""
    duplicate_ids = (
        near_duplicate_components(docs, options).filter("NOT kept").select("doc_id")
    )
    return lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicate_ids,
        "doc_id",
        "left_anti",
    ).select("row.*")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(texts, LOWER_CASE_TRANSLATION)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_words:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            shingle_sets.append(doc_shingles[run_bounds(doc_shingles)[:-1]])
        else:
            shingle_sets.append(ngram_hashes(hashes[start:stop], max(stop - start, 1)))
    return shingle_sets


def _make_signature_kernel(options: MinHashOptions):
    minhash = CirculantMinHash(
        options.bands * options.band_size, options.universe_bits, options.seed
    )

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["text"], options.shingle_words)
        signatures = np.array(
            [minhash.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        buckets = mix64(np.arange(options.bands, dtype=np.uint64))
        for band_row in range(options.band_size):
            buckets = mix64(buckets + signatures[:, band_row :: options.band_size])
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel().view(np.int64), options.bands
        )
        return (
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            bucket_lists,
        )

    return compute_signatures


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Build full shingle sets only for documents that share a bucket."""
    candidate_ids = materialize(
        members.selectExpr("explode(array(doc_id, first)) AS doc_id").distinct()
    )

    def encode_shingle_sets(batch: pa.RecordBatch) -> Columns:
        return [
            [
                shingles.tobytes()
                for shingles in build_shingle_sets(batch["text"], shingle_words)
            ]
        ]

    candidates = lookup_join(texts, candidate_ids, "doc_id", "left_semi")
    return add_batch_columns(
        candidates,
        "text",
        "shingles binary",
        lambda: encode_shingle_sets,
        drop=["text"],
    )


def _find_edges_to_first_doc(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return _meets_jaccard_threshold(
            intersection_size, len(left) + len(right) - intersection_size, threshold
        )

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, "shingles"):
            is_match = np.array(
                list(
                    map(
                        is_similar,
                        _decode_shingle_sets(batch["shingles"]),
                        _decode_shingle_sets(batch["first_shingles"]),
                    )
                )
            )
            yield batch["doc_id"].filter(is_match), batch["first"].filter(is_match)

    first_doc_ids = members.groupBy("doc_id").agg(
        F.collect_set("first").alias("firsts")
    )
    pairs = shingle_sets.join(first_doc_ids, "doc_id").selectExpr(
        "doc_id", "shingles", "explode(firsts) AS first"
    )
    return map_batches(
        pairs.join(shingle_sets.toDF("first", "first_shingles"), "first"),
        "doc_id long, first long",
        verify_pairs,
    )


def _find_remaining_edges(
    members: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    options: MinHashOptions,
) -> DataFrame:
    """Find the cross-component edges missed by comparing only against each bucket's first document."""
    labelled = map_to_roots(
        members.selectExpr("bucket", "doc_id", "doc_id AS component"),
        "component",
        roots,
    )
    unresolved = materialize(_filter_multi_component_buckets(labelled))
    is_oversized = F.col("strays") > options.tile_documents
    if not unresolved.filter(is_oversized).isEmpty():
        documents = (
            unresolved.filter(is_oversized)
            .select("doc_id", "component")
            .distinct()
            .join(shingle_sets, "doc_id")
        )
        prefix_members = _filter_multi_component_buckets(
            materialize(_build_prefix_filter_buckets(documents, options.threshold))
        )
        unresolved = unresolved.filter(~is_oversized).unionByName(prefix_members)
    tiles = (
        _split_into_tiles(
            unresolved.join(shingle_sets, "doc_id"), options.tile_documents
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tiles, "a long, b long", partial(_verify_tiles, threshold=options.threshold)
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, deduplicating buckets with identical members."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.expr("count(*) AS size"), F.expr("bit_xor(xxhash64(doc_id)) AS roster")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("max(struct(size, component)).component AS largest"),
        F.expr("sum(size) AS size"),
        F.expr("sum(size) - max(size) AS strays"),
        F.expr("bit_xor(roster) AS roster"),
    )
    by_membership = bucket_stats.filter("strays > 0").groupBy(
        "roster", "largest", "size", "strays"
    )
    return members.join(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster"), "bucket"
    )


def _build_prefix_filter_buckets(
    documents: DataFrame, threshold: Fraction
) -> DataFrame:
    """Re-bucket each document by its rarest shingles, using a prefix long enough to overlap every similar set."""

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, "shingles"):
            shingle_sets = _decode_shingle_sets(batch["shingles"])
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            max_misses = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            doc_rows = batch.select(["doc_id", "component"]).take(row_indices)
            yield np.concatenate(shingle_sets).view(
                "i8"
            ), *doc_rows.columns, max_misses[row_indices]

    postings = map_batches(
        documents,
        "bucket long, doc_id long, component long, may_miss int",
        explode_shingles,
    )
    doc_frequencies = materialize(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_first("count"), "bucket")
    )
    ranked = postings.join(doc_frequencies, "bucket", "left").withColumn("rank", rank)
    return ranked.filter("rank <= may_miss + 1 AND count > 1").select(
        "bucket", "doc_id", "component"
    )


def _split_into_tiles(members: DataFrame, tile_documents: int) -> DataFrame:
    """Split each bucket into tiles that pair one shard of its probes with one shard of all its members.

    Probes are the members outside the bucket's largest component, flagged in the ``probe`` column.
    """
    sharded = members.selectExpr(
        "*",
        f"ceil(strays / {tile_documents}) AS stray_shares",
        f"ceil(size / {tile_documents}) AS shares",
        "IF(component != largest, pmod(xxhash64(doc_id, 1), stray_shares), NULL) AS stray_share",
        "pmod(xxhash64(doc_id, 2), shares) AS share",
    )
    member_tiles = "transform(sequence(0, stray_shares - 1), i -> i * shares + share)"
    probe_tiles = "IF(stray_share IS NULL, array(), sequence(stray_share * shares, (stray_share + 1) * shares - 1))"
    replicated = sharded.selectExpr(
        "*", f"explode(array_union({member_tiles}, {probe_tiles})) AS place"
    )
    return replicated.selectExpr(
        "xxhash64(bucket, place) AS tile",
        "place DIV shares <=> stray_share AS probe",
        "component",
        "shingles",
    )


def _verify_tiles(batches: Batches, threshold: Fraction) -> Iterator[Columns]:
    for batch in split_batches_by_group(batches, "tile", "shingles"):
        shingle_sets = _decode_shingle_sets(batch["shingles"])
        components = batch["component"].to_numpy()
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        edges = []
        for start, stop in pairwise(run_bounds(batch["tile"].to_numpy())):
            edges += _find_spanning_edges(
                shingle_sets[start:stop],
                components[start:stop],
                np.flatnonzero(is_probe[start:stop]),
                threshold,
            )
        yield [src for src, _ in edges], [dst for _, dst in edges]


def _find_spanning_edges(
    shingle_sets: list[np.ndarray],
    components: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest that connects each probe's component to the components of its similar sets."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_sizes = _count_intersections(shingle_sets, probes)
    is_similar = _meets_jaccard_threshold(
        intersection_sizes, sizes[probes, None] + sizes - intersection_sizes, threshold
    )
    for probe, is_match in zip(probes, is_similar):
        src = components[probe]
        for dst in set(components[is_match].tolist()) - {src}:
            components = np.where(components == dst, src, components)
            yield src, dst


def _count_intersections(
    shingle_sets: list[np.ndarray], probes: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other set by multiplying 0/1 incidence matrices."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_frequencies = np.diff(run_bounds(shingles[order]))
    rows = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32), list(map(len, shingle_sets))
    )
    rows = rows[order[np.repeat(doc_frequencies > 1, doc_frequencies)]]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_frequencies > 1)),
        doc_frequencies[doc_frequencies > 1],
    )
    intersection_sizes = np.zeros((len(probes), len(shingle_sets)), np.int64)
    for start, stop in pairwise(run_bounds(columns // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros(
            (len(shingle_sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersection_sizes += (incidence[probes] @ incidence.T).astype(np.int64)
    return intersection_sizes


def _meets_jaccard_threshold(intersection_size, union_size, threshold: Fraction):
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in column]
