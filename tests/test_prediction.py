"""Tests for the prediction models against brute-force reference implementations."""

import statistics

import numpy as np
import pandas as pd
import pytest

from gridhouse.dashboard.podiums import predicted_vs_actual_podium
from gridhouse.operators.frames import create_small_dataframe
from gridhouse.prediction.effects import driver_constructor_effects, fit_effects
from tests.comparing import expected_rows

TEST_RESULTS_SQL = "FROM valid_results WHERE year BETWEEN 2022 AND 2024"


def assert_solves_the_ridge_problem(effects_df, results: list[tuple]) -> None:
    pdf = pd.DataFrame(results, columns=["driver", "constructor", "finish"])
    design_matrix = pd.get_dummies(
        pdf[["driver", "constructor"]].astype(str), dtype=float
    )
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    expected = np.linalg.solve(
        normal_matrix, design_matrix.T @ (pdf.finish - pdf.finish.mean())
    )
    actual = {f"{row.kind}_{row.id}": row for row in effects_df.collect()}
    assert {
        name: row.results for name, row in actual.items()
    } == design_matrix.sum().to_dict()
    assert [actual[name].effect for name in design_matrix] == pytest.approx(
        expected, abs=0.005
    )


@pytest.mark.parametrize("source", ["odd_dir", "sample_dir"])
def test_effects_match_dense_ridge_solution(spark, request, source):
    raw_dir = request.getfixturevalue(source)
    sql = "SELECT driver_id, constructor_id, finish_position FROM valid_results WHERE finished_race"
    effects_df = driver_constructor_effects(spark, raw_dir)
    assert_solves_the_ridge_problem(effects_df, expected_rows(raw_dir, sql))


def test_effects_converge_when_drivers_rarely_change_teams(spark):
    same_team_results = [(n, n, 1 + 3 * n) for n in range(6)] * 4000
    results = same_team_results + [(n, n + 1, 20) for n in range(5)] * 30
    df = create_small_dataframe(
        spark, results, "driver_id long, constructor_id long, finish_position int"
    )
    assert_solves_the_ridge_problem(fit_effects(df), results)


def test_effects_are_empty_for_empty_input(spark, empty_dir):
    assert driver_constructor_effects(spark, empty_dir).isEmpty()
