"""Driver and constructor effects, fitted jointly on finish positions by ridge regression.

Given the team effects, each optimal driver effect is a shrunken mean. Substituting it leaves a
linear system in the team effects, solved by preconditioned conjugate gradient in a few passes over
the driver-team aggregates. All vectors are DataFrames; only scalar aggregates are collected.
"""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.operators.frames import aggregate
from gridhouse.plans.star import Source, open_star
from gridhouse.runtime.scratch import Materializer, materialize, workspace

_MAX_ITERATIONS = 500


def fit_effects(
    results_df: DataFrame, penalty: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Return ``kind``, ``id``, ``results`` and ``effect`` for each driver and constructor.

    Models ``finish_position`` as mean + driver + constructor, minimising the squared error plus
    an L2 term weighted by ``penalty``. Each effect is guaranteed to be within ``tolerance`` of
    the exact solution. A negative effect means better than average.
    """
    pair_cols = ["driver_id", "constructor_id"]
    totals_df = materialize(
        aggregate(results_df, pair_cols, n="count(*)", total="sum(finish_position)")
    )
    mean = totals_df.selectExpr("coalesce(try_divide(sum(total), sum(n)), 0)").first()[
        0
    ]
    pairs_df = totals_df.selectExpr("*", f"total - n * {mean!r}D AS excess")
    with workspace(results_df.sparkSession) as materializer:
        teams_df = materialize(
            _solve_team_effects(pairs_df, penalty, tolerance, materializer)
        )
    drivers_df = aggregate(
        pairs_df.join(teams_df.select("constructor_id", "effect"), "constructor_id"),
        ["driver_id AS id"],
        results="sum(n)",
        effect=f"sum(excess - n * effect) / (sum(n) + {penalty}D)",
    )
    return drivers_df.selectExpr("'driver' AS kind", "*").union(
        teams_df.selectExpr("'constructor'", "constructor_id", "results", "effect")
    )


def driver_constructor_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Fit driver and constructor effects on all classified results."""
    return fit_effects(
        open_star(spark, source).entries().filter("finish_position IS NOT NULL")
    )


def _solve_team_effects(
    pairs_df: DataFrame, penalty: float, tolerance: float, materializer: Materializer
) -> DataFrame:
    driver_totals_df = aggregate(
        pairs_df,
        ["driver_id"],
        weight=f"sum(n) + {penalty}D",
        career_excess="sum(excess)",
    )
    # ``margin`` is a team's row sum in the system matrix. The inverse matrix has no negative
    # entries, so max(|residual| / margin) bounds the error of every effect.
    state_df = aggregate(
        pairs_df.join(driver_totals_df, "driver_id"),
        ["constructor_id"],
        results="sum(n)",
        diagonal=f"{penalty}D + sum(n * (1 - n / weight))",
        margin=f"{penalty}D * (1 + sum(n / weight))",
        residual="sum(excess - n * career_excess / weight)",
    ).selectExpr("*", "0D AS effect", "residual / diagonal AS direction")
    for _ in range(_MAX_ITERATIONS):
        state_df = materializer(_add_matrix_vector_product(state_df, pairs_df, penalty))
        stats = aggregate(
            state_df,
            error="coalesce(max(abs(residual) / margin), 0)",
            curvature="sum(direction * image)",
            residual="sum(residual * residual / diagonal)",
            mixed="sum(residual * image / diagonal)",
            image="sum(image * image / diagonal)",
        ).first()
        if stats.error <= tolerance:
            return state_df.select("constructor_id", "results", "effect")
        alpha = stats.residual / stats.curvature
        beta = 1 + alpha * (alpha * stats.image - 2 * stats.mixed) / stats.residual
        residual = f"(residual - {alpha!r}D * image)"
        state_df = state_df.selectExpr(
            "* EXCEPT (effect, residual, direction, image)",
            f"effect + {alpha!r}D * direction AS effect",
            f"{residual} AS residual",
            f"{residual} / diagonal + {beta!r}D * direction AS direction",
        )
    raise ArithmeticError(
        f"The effects did not settle within {_MAX_ITERATIONS} iterations."
    )


def _add_matrix_vector_product(
    state_df: DataFrame, pairs_df: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search ``direction``."""
    driver_terms_df = aggregate(
        pairs_df.join(state_df.select("constructor_id", "direction"), "constructor_id"),
        ["driver_id"],
        share=f"sum(n * direction) / (sum(n) + {penalty}D)",
    )
    team_corrections_df = aggregate(
        pairs_df.join(driver_terms_df, "driver_id"),
        ["constructor_id"],
        returned="sum(n * share)",
    )
    return state_df.join(team_corrections_df, "constructor_id").selectExpr(
        "* EXCEPT (returned)", f"(results + {penalty}D) * direction - returned AS image"
    )
