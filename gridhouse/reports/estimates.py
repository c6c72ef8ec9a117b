"""Approximate overviews using fixed-size sketches, for when exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from gridhouse.functions.racing import decade
from gridhouse.operators.frames import aggregate
from gridhouse.plans.star import Source, open_star

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_COUNTED_IDS = {
    "races": "race_id",
    "drivers": "driver_id",
    "constructors": "constructor_id",
}
_QUANTILES = {"p25_s": 0.25, "p50_s": 0.5, "p75_s": 0.75, "p95_s": 0.95}


def approx_overview_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count results and estimate distinct races, drivers and constructors, by decade and overall.

    The results are scanned once; the ``all`` row merges the per-decade sketches.
    """
    decades_df = aggregate(
        open_star(spark, source).entries(),
        [f"{decade('year')} AS decade"],
        results="count(*)",
        **{
            name: f"hll_sketch_agg({key}, {_SKETCH_BITS})"
            for name, key in _COUNTED_IDS.items()
        },
    )
    periods_df = decades_df.selectExpr(
        "explode(array(string(decade), 'all')) AS period", "*"
    )
    zero_total_df = spark.sql("SELECT 'all' AS period, 0L AS results")
    return aggregate(
        periods_df.unionByName(zero_total_df, allowMissingColumns=True),
        ["period"],
        results="sum(results)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
            for name in _COUNTED_IDS
        },
    )


def approx_pit_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles and 95th percentile of pit stop duration for each season."""
    stops_df = open_star(spark, source).sql("""
        SELECT year, double(pit_duration_s) AS seconds
        FROM {fact_pit_stops}
        JOIN {dated_races} USING ({race})
        JOIN {dim_driver} USING (driver_key)""")
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    seasons_df = aggregate(
        stops_df,
        ["year"],
        stops="count(seconds)",
        quantiles=f"percentile_approx(seconds, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return seasons_df.filter("stops > 0").selectExpr("year", "stops", *quantile_exprs)
