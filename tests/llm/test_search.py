"""Tests for the exact top-k similarity join."""

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gridhouse.llm import queries, search
from gridhouse.operators.frames import create_small_dataframe
from tests.comparing import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(
    query_rows: list[tuple], data_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        candidates = [
            (-sum(map(math.prod, zip(query, x))), n)
            for n, x in data_rows
            if n != query_id
        ]
        top_k = enumerate(sorted(candidates)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


def make_clustered_vectors(count: int, scale: int = 1) -> list[tuple]:
    rng = random.Random(10)
    centroids = [[rng.choice((-90, 90)) for _ in range(6)] for _ in range(8)]
    return [
        (n, [x * scale + rng.randint(-3, 3) for x in centroids[n % 8]])
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "scale, group_size", [(1, 1), (2**22, 10)], ids=["small", "huge"]
)
def test_top_k_join_matches_brute_force_across_groups_and_blocks(
    spark, scale, group_size
):
    rows = make_clustered_vectors(500, scale)
    rows += [(n, rows[0][1]) for n in range(500, 750)] + [
        rows[7],
        (756, []),
        (763, [5, -5]),
    ]
    vectors_df = create_small_dataframe(spark, rows, VECTORS_SCHEMA).withColumns(
        {"cell": F.lit(1), "row": F.lit(1)}
    )
    result_df = search.top_k_join(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, 24, group_size, 200
    )
    query_rows = [row for row in rows if row[0] % 7 == 0]
    assert_same_rows(result_df.collect(), brute_force_search(query_rows, rows, 5))


def test_cell_bounds_prune_most_cells_for_clustered_vectors():
    vectors = np.array([vector for _, vector in make_clustered_vectors(400)], float)
    pivots, radii = vectors[:8], np.full(8, 15.0)
    lower_bounds = search.score_lower_bounds(pivots, radii, vectors[:48], 5)
    assert (
        search.CellBounds(pivots, np.ones(8), radii, lower_bounds)
        .needed(vectors)
        .mean()
        < 0.2
    )


def test_skips_invalid_vectors_and_returns_all_matches_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 1.0],
    ]
    rows = [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    rows += [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (None, [1.0, 1.0])]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = queries.nearest_embeddings(spark, str(tmp_path)).collect()
    assert_same_rows(actual, [(0, 1, 1, 31 * 64), (0, 2, 2, 31 * 64)])


def test_top_k_join_is_empty_when_either_side_is_empty(spark):
    vectors_df = create_small_dataframe(
        spark, make_clustered_vectors(3), VECTORS_SCHEMA
    )
    assert search.top_k_join(vectors_df.limit(0), vectors_df).isEmpty()
    assert search.top_k_join(vectors_df, vectors_df.limit(0)).isEmpty()


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
    )
    expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir).collect(), expected)
