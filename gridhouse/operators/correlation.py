"""Pearson and Spearman correlation over weighted rows."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, starmap

from pyspark.sql import DataFrame

from gridhouse.functions.statistics import correlation
from gridhouse.operators.frames import aggregate
from gridhouse.operators.running import over, add_running_totals


@dataclass(frozen=True)
class PooledVariable:
    """A pre-aggregated variable whose column holds the mean of each row's observations.

    The fields name the columns holding the observations' minimum, maximum and
    covariance with each pooled variable, including this one.
    """

    low: str
    high: str
    covariances: Mapping[str, str]


def pearson_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str],
    *,
    weight: str = "1",
    pooled: Mapping[str, PooledVariable] | None = None,
) -> DataFrame:
    """Compute pairwise-complete Pearson correlations for all column pairs in a single pass.

    Returns ``variable_a``, ``variable_b``, ``row_count`` and ``pearson`` per group. Means and
    central moments are computed per weight and null pattern. Each pair then merges the patterns
    where both variables are non-null, adding the between-pattern variation. This is numerically
    stable for a small variance around a large mean. A constant column gives a null correlation.
    """
    patterns_df = _moments_per_pattern(df, group_cols, variables, weight, pooled or {})
    if not group_cols:
        # Keep every pair in the result even when the input is empty.
        placeholder_df = df.sparkSession.sql("SELECT 0L AS _n")
        patterns_df = patterns_df.unionByName(placeholder_df, allowMissingColumns=True)
    pearson = correlation("joint_spread", "spread_a", "spread_b")
    names_sql = _array_sql(f"'{name}'" for name in variables)
    return _moments_per_pair(patterns_df, group_cols, len(variables)).selectExpr(
        *group_cols,
        f"{names_sql}[a] AS variable_a",
        f"{names_sql}[b] AS variable_b",
        "coalesce(n, 0) AS row_count",
        f"CASE WHEN low_a < high_a AND low_b < high_b THEN {pearson} END AS pearson",
    )


def spearman(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str, *, weight: str = "1"
) -> DataFrame:
    """Return ``row_count`` and the ``spearman`` correlation of two position columns per group.

    Ties get their average rank. Rows are pre-aggregated by ``x`` and ``y``, so the window
    processes only the distinct combinations, regardless of group size.
    """
    counts_df = aggregate(
        df, [*group_cols, f"{x} AS _x", f"{y} AS _y"], _size=f"sum({weight})"
    )
    ranked_df = counts_df.selectExpr(
        "*",
        f"{_centred_rank(group_cols, '_x')} AS _u",
        f"{_centred_rank(group_cols, '_y')} AS _v",
    )
    sums = (f"sum({product} * _size)" for product in ("_u * _v", "_u * _u", "_v * _v"))
    return aggregate(
        ranked_df, group_cols, row_count="sum(_size)", spearman=correlation(*sums)
    )


def spearman_with_unique_order(
    df: DataFrame, group_cols: Sequence[str], order_by: str, y: str
) -> DataFrame:
    """Like ``spearman``, for an ``order_by`` column that is unique within each group."""
    ranked_df = add_running_totals(
        df.select(*group_cols, order_by, y), group_cols, [order_by], _rank="1"
    )
    counts_df = aggregate(
        ranked_df, [*group_cols, y], _size="count(*)", _ranks="sum(double(_rank))"
    )
    centred_df = counts_df.selectExpr("*", f"{_centred_rank(group_cols, y)} AS _v")
    untied_sum_of_squares = "(pow(sum(_size), 3) - sum(_size)) / 12"
    return aggregate(
        centred_df,
        group_cols,
        row_count="sum(_size)",
        spearman=correlation(
            "sum(_ranks * _v)", untied_sum_of_squares, "sum(_v * _v * _size)"
        ),
    )


def _moments_per_pattern(
    df: DataFrame,
    group_cols: Sequence[str],
    variables: Sequence[str],
    weight: str,
    pooled: Mapping[str, PooledVariable],
) -> DataFrame:
    """Compute moments per null pattern and weight, as arrays indexed by variable.

    Each row of the covariance matrix is aggregated as a separate group. In a single group, the
    matrix would need more aggregation buffers than Spark's code generation supports.
    """
    pooled_names = [name for name in variables if name in pooled]

    def build_variable_struct(index: int, name: str) -> str:
        variable = pooled.get(
            name, PooledVariable(name, name, dict.fromkeys(pooled_names, "0"))
        )
        stats = {"_value": name, "_least": variable.low, "_most": variable.high}
        stats |= {
            f"_within_{other}": variable.covariances[other] for other in pooled_names
        }
        fields = ", ".join(
            f"double({expr}) AS {alias}" for alias, expr in stats.items()
        )
        return f"struct({index} AS _variable, {fields})"

    def build_covariance_sql(other: str) -> str:
        within_row_term = f" + avg(_within_{other})" if other in pooled_names else ""
        return f"covar_pop(_value, {other}){within_row_term}"

    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << i}L, 0)" for i, name in enumerate(variables)
    )
    numeric_df = df.selectExpr(
        f"* EXCEPT ({', '.join(variables)})",
        *(f"double({name}) AS {name}" for name in variables),
        f"{null_mask} AS _pattern",
        f"bigint({weight}) AS _weight",
    )
    pattern_cols = [*group_cols, "_pattern", "_weight"]
    per_variable_df = aggregate(
        numeric_df.selectExpr(
            "*",
            f"inline({_array_sql(starmap(build_variable_struct, enumerate(variables)))})",
        ),
        [*pattern_cols, "_variable"],
        _n="sum(_weight)",
        _mean="avg(_value)",
        _low="min(_least)",
        _high="max(_most)",
        _covariance=_array_sql(map(build_covariance_sql, variables)),
    )
    moments = ("_mean", "_low", "_high", "_covariance")
    collect_sql = f"sort_array(collect_list(struct(_variable, {', '.join(moments)})))"
    return aggregate(
        per_variable_df, pattern_cols, _n="max(_n)", _listed=collect_sql
    ).select(*group_cols, "_n", *(f"_listed.{moment}" for moment in moments))


def _moments_per_pair(
    patterns_df: DataFrame, group_cols: Sequence[str], variable_count: int
) -> DataFrame:
    """Merge moments for each variable pair (``a``, ``b``) over patterns where both are non-null."""
    pairs_sql = _array_sql(
        f"({a}, {b})" for a, b in combinations(range(variable_count), 2)
    )
    pair_cols = [*group_cols, "a", "b"]
    weighted_df = patterns_df.selectExpr(
        "*", f"inline({pairs_sql}) AS (a, b)"
    ).selectExpr("*", "if(_covariance[a][b] IS NULL, NULL, _n) AS _size")
    agg_exprs = {
        "n": "sum(_size)",
        "joint_spread": "sum(_size * (_covariance[a][b] + _a * _b))",
    }
    deviations = []
    for side in ("a", "b"):
        overall_mean = f"sum(_size * _mean[{side}]) {over(pair_cols)} / sum(_size) {over(pair_cols)}"
        deviations.append(f"_mean[{side}] - {overall_mean} AS _{side}")
        variance = f"_covariance[{side}][{side}]"
        agg_exprs[f"spread_{side}"] = f"sum(_size * ({variance} + _{side} * _{side}))"
        agg_exprs[f"low_{side}"] = f"min(_low[{side}]) FILTER (WHERE _size > 0)"
        agg_exprs[f"high_{side}"] = f"max(_high[{side}]) FILTER (WHERE _size > 0)"
    return aggregate(weighted_df.selectExpr("*", *deviations), pair_cols, **agg_exprs)


def _array_sql(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"


def _centred_rank(group_cols: Sequence[str], column: str) -> str:
    """Return SQL for the ``_size``-weighted average rank of ``column`` minus the group mean rank."""

    def build_count_sql(start: str, end: str) -> str:
        frame = f"ORDER BY {column} RANGE BETWEEN {start} AND {end}"
        return f"sum(_size) OVER (PARTITION BY {', '.join(group_cols)} {frame})"

    first = "UNBOUNDED PRECEDING"
    current = "CURRENT ROW"
    last = "UNBOUNDED FOLLOWING"
    return f"(2 * {build_count_sql(first, current)} - {build_count_sql(current, current)} - {build_count_sql(first, last)}) / 2"
