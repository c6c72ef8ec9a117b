"""Comparison of the predicted and actual podium for each race in the test set."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.model import DIM_DRIVER, DIM_RACE
from gridhouse.plans.star import Source, Star, open_star
from gridhouse.prediction.features import build_features
from gridhouse.prediction.models import train_and_predict
from gridhouse.runtime.scratch import materialize
from gridhouse.sources.tables import publish

_PODIUM_COMPARISON_SQL = """
    WITH places AS (
        SELECT race_id, explode(array(1, 2, 3)) AS place
        FROM (SELECT DISTINCT race_id FROM {results})
    ), actual AS (
        SELECT race_id, finish_position AS place, min_by(driver_id, result_id) AS actual_driver_id
        FROM {results} WHERE on_podium GROUP BY ALL
    ), predicted AS (
        SELECT race_id, predicted_rank AS place, driver_id AS predicted_driver_id,
               score AS probability, hit
        FROM {predictions}
        LEFT JOIN (SELECT DISTINCT race_id, driver_id, true AS hit FROM {results} WHERE on_podium)
            USING (race_id, driver_id)
        WHERE predicted_rank <= 3
    )
    SELECT race_id, place, year, race_name, actual_driver_id, a.full_name AS actual_driver_name,
           predicted_driver_id, p.full_name AS predicted_driver_name, probability,
           coalesce(hit, false) AS hit
    FROM places
    JOIN {races} USING (race_id)
    LEFT JOIN actual USING (race_id, place)
    LEFT JOIN predicted USING (race_id, place)
    LEFT JOIN {drivers} a ON a.driver_id = actual_driver_id
    LEFT JOIN {drivers} p ON p.driver_id = predicted_driver_id"""


def compare_podiums(
    star: Star, test_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return the actual and predicted drivers in places 1 to 3 for each race in ``test_df``.

    ``hit`` is true if the predicted driver finished anywhere on that race's podium.
    """
    races_df, drivers_df = star.tables([DIM_RACE, DIM_DRIVER]).values()
    return star.spark.sql(
        _PODIUM_COMPARISON_SQL,
        results=test_df,
        predictions=predictions_df,
        races=races_df,
        drivers=drivers_df,
    )


def predicted_vs_actual_podium(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic model, compare predicted and actual podiums, and write the result."""
    star = open_star(spark, source)
    features_df = materialize(build_features(star))
    predictions_df = train_and_predict(features_df, "logistic")
    comparison_df = compare_podiums(
        star, features_df.filter("split = 'test'"), predictions_df
    )
    return publish(comparison_df, output_dir, "predicted_vs_actual_podium")
