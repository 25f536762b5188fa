"""Exact top-k search by inner product, with columnar branch and bound (de Vries et al., "BOND", 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched in one task, with the
candidates stored column-wise. A query accumulates its scores one block of dimensions at a time, largest norm first. By
Cauchy-Schwarz the remaining dimensions can add at most the product of the two remaining norms, so candidates that can
no longer reach the k-th best score are pruned from the rest of the scan.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

_DIMENSIONS_PER_BLOCK = 16
# Squared norm limits below which scores are exact in doubles and longs, respectively. Larger vectors use Python ints.
_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**61
_SCORE_BITS = 160
_MATCHES_SCHEMA = "query_id long, vec_id long, score long, sortable_score binary"


def quantize(vector: Column, scale: float = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is not finite or overflows a long."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A candidate with the query's own id is skipped, and ties go
    to the smaller id. Nothing is broadcast; a task holds about ``query_block`` and ``candidate_block`` vectors.

    Rows with a null id, null vector or null component are excluded. Ranks are exact for vectors of any magnitude; a
    score that overflows a long is returned as null. Shorter and empty vectors are zero-padded. Duplicate candidates are
    ranked separately; queries are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_query_blocks = queries.count() // query_block + 1
    num_candidate_blocks = candidates.count() // candidate_block + 1
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    left = _replicate_to_tiles(
        unique_queries,
        ("query_block", num_query_blocks),
        ("candidate_block", num_candidate_blocks),
    )
    valid_candidates = _limit_duplicates(_filter_valid_vectors(candidates), k)
    right = _replicate_to_tiles(
        valid_candidates,
        ("candidate_block", num_candidate_blocks),
        ("query_block", num_query_blocks),
    )
    search = partial(
        _search_tile, k=k, layout=to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))
    )
    matches = left.cogroup(right).applyInArrow(search, _MATCHES_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("sortable_score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class VerticalBlock:
    """Candidates stored as ``columns[block of dimensions, dimension, candidate]``, with per-block squared norms."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T).reshape(
            -1, _DIMENSIONS_PER_BLOCK, len(ids)
        )
        self.masses = np.square(self.columns).sum(axis=1)
        self.total_masses = self.masses.sum(axis=0)

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates."""
        *_, (active, scores) = self.narrow(query_id, query, k)
        top_k = np.lexsort((self.ids[active], -scores))[:k]
        return self.ids[active[top_k]], scores[top_k]

    def narrow(
        self, query_id: int, query: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and partial scores of the unpruned candidates after each block of dimensions."""
        subvectors = query.reshape(-1, _DIMENSIONS_PER_BLOCK)
        query_sq_norms = np.square(subvectors).sum(axis=1)
        active = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(active), query.dtype)
        tail_sq_norms = self.total_masses[active]
        query_tail_sq_norm = query_sq_norms.sum()
        for block in np.argsort(-query_sq_norms):
            # While many candidates are active, scanning whole columns is cheaper than gathering by index.
            columns = self.columns[block]
            is_dense = 8 * len(active) > len(self.ids)
            scores = scores + (
                (subvectors[block] @ columns)[active]
                if is_dense
                else subvectors[block] @ columns[:, active]
            )
            tail_sq_norms = tail_sq_norms - self.masses[block][active]
            query_tail_sq_norm = query_tail_sq_norm - query_sq_norms[block]
            if len(active) > k:
                top_k = active[np.argpartition(scores, -k)[-k:]]
                lower_bound = (query @ self.columns[:, :, top_k].reshape(-1, k)).min()
                max_gain = np.ceil(
                    np.sqrt(
                        np.asarray(tail_sq_norms, np.float64)
                        * (query_tail_sq_norm * (1 + 1e-12))
                    )
                )
                unpruned = np.flatnonzero(max_gain >= lower_bound - scores)
                active = active[unpruned]
                scores = scores[unpruned]
                tail_sq_norms = tail_sq_norms[unpruned]
            yield active, scores


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` rows per id and vector, since duplicates hash to one block and only ``k`` can be ranked."""
    counts = candidates.groupBy("vec_id", "vector").count()
    return counts.selectExpr(
        f"explode(array_repeat(vec_id, int(least(count, {k})))) AS vec_id", "vector"
    )


def _replicate_to_tiles(
    rows: DataFrame, this_side: tuple[str, int], other_side: tuple[str, int]
):
    """Hash each row to one block on its own side, and replicate it across all blocks of the other side."""
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(this_side[1])).cast("int")
    replicated = rows.withColumn(this_side[0], block).withColumn(
        other_side[0], F.explode(F.sequence(F.lit(0), F.lit(other_side[1] - 1)))
    )
    return replicated.groupBy("query_block", "candidate_block")


def _search_tile(
    queries: pa.Table, candidates: pa.Table, *, k: int, layout: pa.Schema
) -> pa.Table:
    matches = (
        list(_find_top_k_in_tile(queries, candidates, k))
        if len(queries) and len(candidates)
        else []
    )
    query_ids, ids, scores = zip(*matches) if matches else ((), (), ())
    long_scores = [score if -(2**63) <= score < 2**63 else None for score in scores]
    sortable_scores = [
        (score + 2 ** (_SCORE_BITS - 1)).to_bytes(_SCORE_BITS // 8, "big")
        for score in scores
    ]
    return pa.table([query_ids, ids, long_scores, sortable_scores], schema=layout)


def _find_top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query_id, vec_id, score)`` for the top matches.

    Large-norm vectors are searched separately so that they do not slow down the rest.
    """
    precision_groups = map(
        _group_by_precision,
        (queries, candidates),
        _to_padded_matrices(queries, candidates),
    )
    for (query_level, query_ids, query_vectors), (
        level,
        ids,
        candidate_vectors,
    ) in product(*precision_groups):
        dtype = (np.float64, np.int64, object)[max(query_level, level)]
        block = VerticalBlock(ids, candidate_vectors.astype(dtype))
        for query_id, query in zip(query_ids.tolist(), query_vectors.astype(dtype)):
            yield from (
                (query_id, int(vec_id), int(score))
                for vec_id, score in zip(*block.top(query_id, query, k))
            )


def _group_by_precision(
    rows: pa.Table, matrix: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group ids and vectors by required precision: doubles (level 0), longs (1) or arbitrary-precision integers (2)."""
    levels = np.digitize(
        np.square(matrix, dtype=np.float64).sum(axis=1),
        [_EXACT_IN_DOUBLES, _EXACT_IN_LONGS],
    )
    for level in np.unique(levels):
        yield level, rows["vec_id"].to_numpy()[levels == level], matrix[levels == level]


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to matrix rows, zero-padded to a whole number of dimension blocks."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths_by_table = [column.value_lengths().to_numpy() for column in vectors]
    max_length = max(1, *(lengths.max() for lengths in lengths_by_table))
    dimensions = np.arange(max_length + -max_length % _DIMENSIONS_PER_BLOCK)
    matrices = [
        np.zeros((len(lengths), len(dimensions)), np.int64)
        for lengths in lengths_by_table
    ]
    for matrix, column, lengths in zip(matrices, vectors, lengths_by_table):
        matrix[dimensions < lengths[:, None]] = column.flatten().to_numpy()
    return matrices
