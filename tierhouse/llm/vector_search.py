"""Exact top-k inner product search over a vector-approximation file (VA-file).

The file is a table of pages. Each page stores a few thousand vectors in two forms: exact values and quantized grid
cells. A search first scans the cells to get lower and upper bounds on every score, then scores exact vectors in
descending order of upper bound until no remaining vector can change the top k.

Pages are grouped into shards (the `shelf` column), and each query block is cogrouped with each shard, so neither side
is broadcast or collected on one machine. Each query keeps a running top k across a shard's pages, which prunes most
exact scoring on later pages, and emits at most k rows per shard. Both sides are shuffled as matrices of the narrowest
integer type that fits.
"""

import io
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tierhouse.session import materialize, shuffle_partitions

_PAGE_SCHEMA = "page long, ids binary, vectors binary, marks binary, cells binary"
_BLOCK_SCHEMA = "block long, ids binary, vectors binary"
_SCORES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)
_QUERIES_AT_ONCE, _SHELF_PAGES = 128, 16


class _TopCandidates(NamedTuple):
    """A query's running top-k candidates, sorted by descending score."""

    ids: np.ndarray
    scores: np.ndarray


class _ScoreBounds(NamedTuple):
    """Lower and upper score bounds for a page's `rows`, derived from their grid cells."""

    rows: np.ndarray
    at_least: np.ndarray
    at_most: np.ndarray


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Duplicate ids are resolved
    by keeping the lexicographically smallest vector.
    """
    embedding = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = transform(embedding, lambda x: floor(x * scale))
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("vector"))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    bits: int = 6,
    block_rows: int = 8192
) -> DataFrame:
    """Return up to `k` top candidates per query, excluding self-matches: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs must be in the format returned by `quantize_embeddings`. Ties go to the smaller id, and shorter vectors
    are zero-padded. The grid uses `bits` per dimension, from 1 to 8; pages and query blocks hold about `block_rows`
    vectors. Neither setting affects the result. Raises an error if scores could overflow 64 bits.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be at least 1, and bits from 1 to 8.")
    # Identical vectors tie, so only the k + 1 with the smallest ids can appear in a result. Spark also applies this
    # limit before the shuffle, which prevents skew from a heavily duplicated vector.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        candidates.select("vec_id", "vector", duplicate_rank.alias("copy"))
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    paged_candidates, num_pages = _assign_blocks(eligible, "page", block_rows)
    blocked_queries, num_blocks = _assign_blocks(
        queries.select("vec_id", "vector"), "block", block_rows
    )
    # Use smaller shards when there would otherwise be fewer (shard, block) pairs than shuffle partitions.
    num_shards = max(
        math.ceil(num_pages / _SHELF_PAGES),
        min(num_pages, shuffle_partitions(queries.sparkSession) // num_blocks),
    )

    def build_page(rows: pa.Table) -> pa.Table:
        return _build_page(rows, bits)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_pages(shard, block, k)
            if len(shard) and len(block)
            else _SCORES_SCHEMA.empty_table()
        )

    pages = paged_candidates.groupBy("page").applyInArrow(build_page, _PAGE_SCHEMA)
    sharded_pages = pages.withColumn("shelf", col("page") % num_shards).withColumn(
        "block", _explode_range(num_blocks)
    )
    query_blocks = (
        blocked_queries.groupBy("block")
        .applyInArrow(_build_block, _BLOCK_SCHEMA)
        .withColumn("shelf", _explode_range(num_shards))
    )
    cogrouped = sharded_pages.groupBy("shelf", "block").cogroup(
        query_blocks.groupBy("shelf", "block")
    )
    scores = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    materialized = materialize(vectors, "vectors")
    num_blocks = max(1, math.ceil(materialized.count() / block_rows))
    return (
        materialized.withColumn(block_col, pmod(xxhash64("vec_id"), lit(num_blocks))),
        num_blocks,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    """Serialize each array to a single-row binary column, using the narrowest integer type that fits."""
    columns = {}
    for name, values in arrays.items():
        type_limits = map(np.iinfo, (np.uint8, np.int8, np.int16, np.int32, np.int64))
        dtype = next(
            limits.dtype
            for limits in type_limits
            if limits.min <= values.min() and values.max() <= limits.max
        )
        buffer = io.BytesIO()
        np.save(buffer, values.astype(dtype))
        columns[name] = [buffer.getvalue()]
    return columns


def _deserialize_arrays(row: Mapping[str, bytes], *names: str) -> list[np.ndarray]:
    return [np.load(io.BytesIO(row[name])).astype(np.int64) for name in names]


def _build_block(rows: pa.Table) -> pa.Table:
    serialized = _serialize_arrays(
        ids=rows["vec_id"].to_numpy(), vectors=_to_matrix(rows["vector"])
    )
    return pa.table({"block": rows["block"][:1], **serialized})


def _build_page(rows: pa.Table, bits: int) -> pa.Table:
    """Build a page by quantizing each dimension into equal-frequency bins, whose edges are stored as `marks`."""
    vectors = _to_matrix(rows["vector"])
    bin_edges = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(int)
    ]
    cells = np.column_stack(
        [
            np.searchsorted(inner_edges, values)
            for inner_edges, values in zip(bin_edges[1:-1].T, vectors.T)
        ]
    )
    serialized = _serialize_arrays(
        ids=rows["vec_id"].to_numpy(), vectors=vectors, marks=bin_edges, cells=cells
    )
    return pa.table({"page": rows["page"][:1], **serialized})


def _search_pages(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_ids, query_vectors = _deserialize_arrays(
        block.to_pylist()[0], "ids", "vectors"
    )
    results = [_TopCandidates(np.empty(0, np.int64), np.empty(0, np.int64))] * len(
        query_ids
    )
    for page in shard.to_pylist():
        ids, vectors, bin_edges, cells = _deserialize_arrays(
            page, "ids", "vectors", "marks", "cells"
        )
        num_dims = cells.shape[1]
        queries = np.pad(
            query_vectors[:, :num_dims],
            [(0, 0), (0, max(0, num_dims - query_vectors.shape[1]))],
        )
        for i, (lower_bounds, upper_bounds) in enumerate(
            _compute_score_bounds(queries, bin_edges, cells)
        ):
            other_rows = np.flatnonzero(ids != query_ids[i])
            bounds = _ScoreBounds(
                other_rows, lower_bounds[other_rows], upper_bounds[other_rows]
            )
            results[i] = _refine_top_k(results[i], queries[i], vectors, ids, bounds, k)
    result_query_ids = np.repeat(query_ids, [len(top_k.ids) for top_k in results])
    return pa.table(
        [result_query_ids, *map(np.concatenate, zip(*results))], schema=_SCORES_SCHEMA
    )


def _compute_score_bounds(
    queries: np.ndarray, bin_edges: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield lower and upper bounds on the score of a vector in each of the `cells`."""
    low, high = (
        np.take_along_axis(edges.astype(float), cells, axis=0)
        for edges in (bin_edges[:-1], bin_edges[1:])
    )
    # Pad the cells by more than the floating-point rounding error, so the bounds hold for integers of any size.
    centres = (low + high) / 2
    radii = (high - low) / 2 + (abs(low) + abs(high)) * cells.shape[1] * 2.0**-48
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = queries[start : start + _QUERIES_AT_ONCE].astype(float)
        for estimate, error in zip(batch @ centres.T, abs(batch) @ radii.T):
            yield estimate - error, estimate + error


def _refine_top_k(
    top_k: _TopCandidates,
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    bounds: _ScoreBounds,
    k: int,
) -> _TopCandidates:
    """Score exact `vectors` in descending order of upper bound until no remaining one can enter the top `k`."""
    rows, lower_bounds, upper_bounds = bounds
    if max(upper_bounds.max(initial=0), -lower_bounds.min(initial=0)) >= 2.0**63:
        raise OverflowError("The scores of these vectors may not fit 64 bits.")
    if len(top_k.ids) == k:
        threshold = top_k.scores[-1]
    else:
        threshold = np.partition(lower_bounds, -k)[-k] if len(rows) > k else -np.inf
    candidates = np.flatnonzero(upper_bounds >= threshold)
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    num_scored = 0
    while num_scored < len(candidates) and (
        len(top_k.ids) < k or upper_bounds[candidates[num_scored]] >= top_k.scores[-1]
    ):
        batch = rows[candidates[num_scored : num_scored + max(k, num_scored // 2)]]
        scored_ids = np.append(top_k.ids, ids[batch])
        scores = np.append(top_k.scores, vectors[batch] @ query)
        order = np.lexsort((scored_ids, -scores))[:k]
        top_k = _TopCandidates(scored_ids[order], scores[order])
        num_scored = num_scored + len(batch)
    return top_k
