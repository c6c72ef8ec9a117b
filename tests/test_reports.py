"""Tests for reports with no exact SQL equivalent: samples, estimates and written output."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from gridhouse.dashboard.seasons import filtered_results
from gridhouse.plans.star import open_star
from gridhouse.reports.estimates import (
    approx_overview_counts,
    approx_pit_duration_quantiles,
)
from gridhouse.reports.exploration import CHARTS, explore_warehouse
from gridhouse.runtime.threads import parallel_map
from tests.comparing import assert_same_rows, expected_rows

CLASSIFIED_RESULTS_SQL = (
    "FROM race_analysis WHERE grid_position IS NOT NULL AND finished_race"
)


@pytest.fixture
def medium_dir(data_dir):
    return str(data_dir / "sf0.01")


def assert_representative_sample(
    sample: list, population: list, size: int, tolerance: float
) -> None:
    assert len(sample) == min(size, len(population))
    assert Counter(map(tuple, sample)) <= Counter(population)
    for sample_col, population_col in zip(zip(*sample), zip(*population)):
        cdfs = [
            np.searchsorted(sorted(v), population_col, "right") / len(v)
            for v in (sample_col, population_col)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    raw_dir = str(data_dir / "sf0.1")
    sql = """
        SELECT coalesce(decade::VARCHAR, 'all'), count(*), count(DISTINCT race_id),
               count(DISTINCT driver_id), count(DISTINCT constructor_id)
        FROM (SELECT *, year // 10 * 10 AS decade FROM valid_results) GROUP BY ROLLUP (decade)"""
    actual = approx_overview_counts(spark, raw_dir).collect()
    expected = expected_rows(raw_dir, sql)
    for estimates, counts in zip(sorted(actual), sorted(expected), strict=True):
        assert estimates[:2] == counts[:2]
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_estimates_handle_empty_archive(spark, empty_dir):
    assert_same_rows(
        approx_overview_counts(spark, empty_dir).collect(), [("all", 0, 0, 0, 0)]
    )
    assert approx_pit_duration_quantiles(spark, empty_dir).isEmpty()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    raw_dir = str(data_dir / "sf0.1")
    sql = """SELECT year, list(pit_duration_s::DOUBLE ORDER BY pit_duration_s)
             FROM valid_pit_stops WHERE pit_duration_s IS NOT NULL GROUP BY year"""
    durations_by_year = dict(expected_rows(raw_dir, sql))
    actual = approx_pit_duration_quantiles(spark, raw_dir).collect()
    assert {row.year: row.stops for row in actual} == {
        year: len(d) for year, d in durations_by_year.items()
    }
    for year, stops, *quantiles in actual:
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            ranks = np.flatnonzero(np.array(durations_by_year[year]) == value) + 1
            assert np.abs(ranks - probability * stops).min() <= 0.01 * stops + 1


def test_all_dashboard_filter_combinations(spark, odd_warehouse):
    star = open_star(spark, odd_warehouse.location)
    all_rows = filtered_results(spark, star).collect()
    columns = ("year", "driver_name", "constructor_name")
    ((most_common, _),) = Counter(
        tuple(row[c] for c in columns) for row in all_rows
    ).most_common(1)

    def assert_filtered(values: tuple) -> None:
        filters = {
            column: value for column, value in zip(columns, values) if value is not None
        }
        expected = [row for row in all_rows if filters.items() <= row.asDict().items()]
        assert_same_rows(filtered_results(spark, star, **filters).collect(), expected)

    parallel_map(
        spark, assert_filtered, product(*((None, value) for value in most_common))
    )
