"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

Queries and data are partitioned into cells by nearest pivot. Each query cell is summarized by its
radius, and each data cell by the vectors closest to its pivot. A query within ``radius`` of pivot
``p`` scores within ``radius * |x|`` of ``p.x`` against a vector ``x``. The summaries therefore give
a lower bound on the k-th score of every query in a cell, and only vectors that could reach that
bound are replicated to the cell's group. Each group is scored against its data block by block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.llm.corpus import bounded_sample, checkpoint
from gridhouse.llm.words import lengths_to_bounds
from gridhouse.llm.workers import Columns, map_partitions
from gridhouse.operators.frames import create_small_dataframe

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_VECTOR_SCHEMA = "row long, vec_id long, vector array<long>"

_MAX_SQUARED_NORM = 2.0**62
_FLOAT64_EXACT_LIMIT = 2.0**52
_QUERY_BATCH_SIZE = 32
_NO_SCORE = np.iinfo(np.int64).min
# Bounds are computed in doubles, and widened by far more than their rounding error.
_EPSILON = 1e-9


def quantize(embedding: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null for non-finite components."""

    def quantize_component(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(value.cast("double") * scale))

    return F.transform(embedding, quantize_component)


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    n_pivots: int = 256,
    group_size: int = 1024,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the exact inner product, with shorter vectors zero-padded, and ties go to the smaller id. A
    query never matches its own id. Duplicate rows are treated as separate queries and matches. A
    row is dropped if its id, its vector or any component is null, or if its norm is 2**31 or more,
    which risks overflowing a 64-bit score. If either input is empty, the result is empty.

    Only the pivots and ``k + 1`` vectors per pivot are collected to the driver. A task holds about
    ``group_size`` queries and ``block_size`` vectors at a time, regardless of cell skew.
    """
    spark = data.sparkSession
    queries, data = checkpoint(_filter_valid_vectors(queries)), checkpoint(
        _filter_valid_vectors(data)
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, data)
    ]
    (n_queries, query_dim), (n_data, data_dim) = shapes
    if not n_queries or not n_data:
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    dim = max(query_dim, data_dim)

    sample = bounded_sample(
        data, F.xxhash64("vec_id", "vector"), n_pivots, n_data
    ).toArrow()
    origin = np.zeros((1, dim))
    pivots = _order_by_nearest_neighbor(
        np.unique(np.vstack([origin, _to_matrix(sample["vector"], dim)]), axis=0)
    )
    broadcast_pivots = spark.sparkContext.broadcast(pivots)
    queries, data = (
        checkpoint(_assign_cells(df, broadcast_pivots)) for df in (queries, data)
    )
    bounds = _compute_cell_bounds(queries, data, pivots, k)

    grouped_queries = queries.withColumn(
        "group", _assign_query_group(bounds.query_counts, group_size)
    )
    n_blocks = math.ceil(n_data / block_size)
    replicated = _replicate_to_groups(
        data, spark.sparkContext.broadcast(bounds), group_size
    )
    replicated = checkpoint(
        replicated.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)))
    )
    replicated = replicated.select(
        "vec_id", "vector", "block", F.explode("groups").alias("group")
    )
    group_block_pairs = replicated.select("group", "block").distinct()

    def search_block(query_group: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_top_k_matches(query_group, candidates, k, dim)

    partial_matches = (
        grouped_queries.select("row", "vec_id", "vector", "group")
        .join(checkpoint(group_block_pairs), "group")
        .groupBy("group", "block")
        .cogroup(replicated.groupBy("group", "block"))
        .applyInArrow(search_block, "row long, query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = partial_matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class CellBounds:
    """Per-pivot query count, query radius, and lower bound on the queries' k-th score."""

    pivots: np.ndarray
    query_counts: np.ndarray
    radii: np.ndarray
    floors: np.ndarray

    def needed(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of whether each vector could be in the top k for a query in each cell."""
        upper_bounds = vectors @ self.pivots.T + np.outer(
            np.linalg.norm(vectors, axis=1), self.radii
        )
        return (upper_bounds >= self.floors) & (self.query_counts > 0)


def score_lower_bounds(
    pivots: np.ndarray, radii: np.ndarray, representatives: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on the k-th score of each cell's queries.

    The bound is reached by ``k + 1`` representatives, since one may be the query itself.
    """
    if len(representatives) <= k:
        return np.full(len(pivots), -np.inf)
    lower_bounds = representatives @ pivots.T - np.outer(
        np.linalg.norm(representatives, axis=1), radii
    )
    return np.partition(lower_bounds, -k - 1, axis=0)[-k - 1]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.withColumn("row", F.monotonically_increasing_id())


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _order_by_nearest_neighbor(pivots: np.ndarray) -> np.ndarray:
    """Reorder the pivots in place so that each is followed by its nearest remaining neighbour."""
    for i in range(1, len(pivots)):
        nearest = i + np.linalg.norm(pivots[i:] - pivots[i - 1], axis=1).argmin()
        pivots[[i, nearest]] = pivots[[nearest, i]]
    return pivots


def _assign_cells(df: DataFrame, broadcast_pivots: Broadcast) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> Columns:
        pivots = broadcast_pivots.value
        vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        cells = ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
        distances = np.linalg.norm(vectors - pivots[cells], axis=1)
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "cell": cells,
            "gap": distances,
        }

    schema = f"{_VECTOR_SCHEMA}, cell int, gap double"
    return map_partitions(df, lambda batches: map(assign_batch, batches), schema)


def _compute_cell_bounds(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int
) -> CellBounds:
    counts = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    for cell, count, radius in (
        queries.groupBy("cell").agg(F.count("*"), F.max("gap")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    radii += _EPSILON * (radii + np.linalg.norm(pivots, axis=1))

    # Spark applies this limit in every task before the shuffle, so a large cell is not a hot key.
    distance_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy("gap", "vec_id")
    )
    closest = (
        data.withColumn("place", distance_rank)
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    unique_indices = np.unique(closest["vec_id"].to_numpy(), return_index=True)[1]
    representatives = _to_matrix(closest["vector"], pivots.shape[1])[
        unique_indices
    ].astype(float)
    return CellBounds(
        pivots, counts, radii, score_lower_bounds(pivots, radii, representatives, k)
    )


def _assign_query_group(counts: np.ndarray, group_size: int) -> Column:
    """Bucket queries evenly in cell order, merging small cells and splitting large ones."""
    cell_offset, cell_size = (
        F.lit(values.tolist())[F.col("cell")]
        for values in (lengths_to_bounds(counts), counts)
    )
    return F.floor((cell_offset + F.pmod(F.xxhash64("row"), cell_size)) / group_size)


def _replicate_to_groups(
    data: DataFrame, broadcast_bounds: Broadcast, group_size: int
) -> DataFrame:
    """Return the data with the query ``groups`` for which each vector is a candidate."""

    def assign_groups(batch: pa.RecordBatch) -> Columns:
        bounds = broadcast_bounds.value
        cell_mask = bounds.needed(
            _to_matrix(batch["vector"], bounds.pivots.shape[1]).astype(float)
        )
        cell_offsets = lengths_to_bounds(bounds.query_counts)
        group_mask = np.zeros(
            (len(batch), math.ceil(cell_offsets[-1] / group_size)), bool
        )
        for cell in np.flatnonzero(bounds.query_counts):
            first = cell_offsets[cell] // group_size
            last = (cell_offsets[cell + 1] - 1) // group_size
            group_mask[:, first : last + 1] |= cell_mask[:, cell, None]
        groups = pa.ListArray.from_arrays(
            lengths_to_bounds(group_mask.sum(axis=1)), np.nonzero(group_mask)[1]
        )
        return {**dict(zip(batch.column_names, batch.columns)), "groups": groups}

    schema = f"{_VECTOR_SCHEMA}, groups array<long>"
    return map_partitions(data, lambda batches: map(assign_groups, batches), schema)


def _find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, k: int, dim: int
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left, right = _cast_for_matmul(
        _to_matrix(queries["vector"], dim), _to_matrix(candidates["vector"], dim)
    )
    batch_results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(left), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        scores = (left[batch_slice] @ right.T).astype(np.int64)
        scores[query_ids[batch_slice, None] == candidate_ids] = _NO_SCORE
        rows, columns = _top_k_indices(scores, k)
        batch_results.append(np.stack([start + rows, columns, scores[rows, columns]]))
    rows, columns, scores = np.hstack(batch_results)
    matches = [
        queries["row"].take(rows),
        query_ids[rows],
        candidate_ids[columns],
        scores,
    ]
    return pa.table(matches, ["row", "query_id", "vec_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores. Ties go to the earlier column."""
    effective_k = min(k, scores.shape[1])
    kth_scores = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
    rows, columns = np.nonzero(scores >= np.maximum(kth_scores, _NO_SCORE + 1))
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k]


def _cast_for_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both to float64, which multiplies much faster, if all sums stay exact; else int64."""
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    ]
    dtype = float if max_norms[0] * max_norms[1] < _FLOAT64_EXACT_LIMIT else np.int64
    return left.astype(dtype), right.astype(dtype)
