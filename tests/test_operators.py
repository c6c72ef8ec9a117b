"""Tests for the distributed operators against plain Python references on skewed data."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridhouse.operators.correlation import (
    pearson_pairs,
    spearman,
    spearman_with_unique_order,
)
from gridhouse.operators.frames import compare_dataframes, create_small_dataframe
from gridhouse.operators.running import add_running_totals
from gridhouse.operators.selection import first_per_key, sample, top_n
from tests.comparing import assert_same_rows


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture
def groups(chance):
    return chance.choices(["hot"] * 20 + list("abcdefgh"), k=600)


@pytest.fixture
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def group_rows(rows) -> dict:
    grouped = defaultdict(list)
    for group, *values in rows:
        grouped[group].append(values)
    return grouped


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [(1, 9, "late", 1), (1, 2, None, 2), (2, 5, "only", None)]
    df = create_small_dataframe(spark, rows, "id int, line int, a string, b int")
    assert_same_rows(first_per_key(df, ["id"], "line").collect(), rows[1:])


def test_top_n_ranks_rows_and_breaks_ties_by_code_point(spark):
    wins = [("😀", 2), ("Ａ", 2), ("a", 1), ("z", 3)]
    df = create_small_dataframe(spark, wins, "name string, wins int")
    top_df = top_n(df, 3, "-wins", "name")
    assert_same_rows(top_df.collect(), [("z", 3, 1), ("Ａ", 2, 2), ("😀", 2, 3)])


def test_running_totals_accumulate_across_partitions(
    spark, groups, chance, many_slices
):
    rows = [(group, step, chance.randrange(-5, 9)) for step, group in enumerate(groups)]
    df = create_small_dataframe(
        spark, chance.sample(rows, len(rows)), "g string, step int, x int"
    )
    expected = [
        (group, step, x, n, sum(value for _, value in values[:n]))
        for group, values in group_rows(rows).items()
        for n, (step, x) in enumerate(values, 1)
    ]
    assert_same_rows(
        add_running_totals(df, ["g"], ["step"], n="1", total="x").collect(), expected
    )


def test_running_totals_assign_consecutive_keys_to_sparse_ids(
    spark, chance, many_slices
):
    ids = sorted({chance.randrange(-(2**63), 2**63) for _ in range(300)})
    df = create_small_dataframe(spark, [(n,) for n in reversed(ids)], "id bigint")
    numbered_df = add_running_totals(df, [], ["id"], key="1")
    assert_same_rows(numbered_df.collect(), [(n, key) for key, n in enumerate(ids, 1)])


def test_pearson_uses_pairwise_complete_rows_and_is_null_for_constants(spark, chance):
    rows = [
        (
            chance.choice([None, n, n]),
            n + chance.gauss(0, 30),
            0.1,
            chance.randrange(1, 4),
        )
        for n in range(200)
    ]
    df = create_small_dataframe(spark, rows, "x int, y double, flat double, w int")
    complete_pairs = np.array(
        [(x, y) for x, y, _, w in rows if x is not None for _ in range(w)]
    )
    assert_same_rows(
        pearson_pairs(df, [], ["x", "y", "flat"], weight="w").collect(),
        [
            ("x", "y", len(complete_pairs), float(np.corrcoef(complete_pairs.T)[0, 1])),
            ("x", "flat", len(complete_pairs), None),
            ("y", "flat", sum(row[-1] for row in rows), None),
        ],
    )


def reference_spearman(rows) -> list[tuple]:
    def compute_mean_ranks(values):
        return [
            sum(v < value for v in values) + values.count(value) / 2 for value in values
        ]

    return [
        (
            group,
            len(pairs),
            statistics.correlation(*map(compute_mean_ranks, zip(*pairs))),
        )
        for group, pairs in group_rows(rows).items()
    ]


def test_spearman_uses_mean_rank_for_ties(spark, groups, chance):
    rows = [(group, chance.randrange(6), chance.randrange(9), 2) for group in groups]
    constant_rows = [("flat", 1, 1, 1), ("flat", 1, 2, 1)]
    df = create_small_dataframe(
        spark, rows + constant_rows, "g string, x int, y int, w int"
    )
    expected = reference_spearman([row[:3] for row in rows] * 2) + [("flat", 2, None)]
    assert_same_rows(spearman(df, ["g"], "x", "y", weight="w").collect(), expected)


def test_spearman_with_unique_order_handles_gaps(spark, groups, chance, many_slices):
    rows = [
        (group, 3 * n, n // 90 + chance.randrange(4)) for n, group in enumerate(groups)
    ]
    df = create_small_dataframe(spark, rows, "g string, x int, y int")
    assert_same_rows(
        spearman_with_unique_order(df, ["g"], "x", "y").collect(),
        reference_spearman(rows),
    )


def count_sampled_ids(df, size: int, seed: int = 1) -> Counter:
    return Counter(
        row.id for row in sample(df, size, key="id", copies="n", seed=seed).collect()
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(2000).selectExpr("id", "1 + id % 3 AS n")
    baseline = count_sampled_ids(df, 300)
    assert baseline.total() == 300 and all(
        count <= 1 + key % 3 for key, count in baseline.items()
    )
    assert (
        count_sampled_ids(df.repartition(5), 300)
        == baseline
        != count_sampled_ids(df, 300, seed=2)
    )


def test_sample_returns_all_rows_when_size_exceeds_population(spark):
    assert count_sampled_ids(spark.range(1, 4).selectExpr("id", "id AS n"), 10) == {
        1: 1,
        2: 2,
        3: 3,
    }


def test_sample_applies_frequency_weights_without_expanding_all_rows(spark):
    df = spark.range(10_001).selectExpr("id", "if(id = 0, 5e12, 1e9)::bigint AS n")
    assert count_sampled_ids(df, 3000)[0] == pytest.approx(1000, abs=100)


def test_compare_counts_duplicates_and_treats_nulls_as_equal(spark):
    left_df = create_small_dataframe(
        spark, [(1, None), (1, None), (2, "")], "id int, text string"
    )
    right_df = create_small_dataframe(
        spark, [(1, None), (2, None)], "id int, text string"
    )
    assert tuple(compare_dataframes(left_df, right_df).first()) == (3, 2, 3)
    assert tuple(compare_dataframes(left_df, left_df).first()) == (3, 3, 0)
