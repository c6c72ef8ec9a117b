"""Mix data sources using weights that vary over the course of training.

Each source has a schedule: its weights at evenly spaced training positions from 0 to 1, linearly
interpolated. The integral of the schedule is the source's overall weight in the mix, and the
integral up to a position gives the cumulative demand for its words. A source's documents are
shuffled, and each is placed at the position where that demand reaches its midpoint. Sorting all
documents by position interleaves the sources as scheduled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint, add_shuffled_offsets, word_count
from gridhouse.operators.running import add_running_totals


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    sources_df = docs.select("source").distinct()
    numbered_df = add_running_totals(
        sources_df, [], ["source IS NULL", "source"], number="1"
    )
    schedule_array = F.lit(
        [[float(weight) for weight in weights] for weights in schedules]
    )
    schedule_index = ((F.col("number") - 1) % len(schedules)).cast("int")
    return numbered_df.select("source", schedule_array[schedule_index].alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Plan how often and when to train on each row of ``doc_id``, ``text`` and ``source``.

    ``schedules`` has one row of ``source`` and ``weights`` per source. A total of ``budget`` times
    the corpus word count is allocated to the sources by weight. Each is capped at ``max_epochs``
    times its own word count, and the excess is redistributed. Documents are never split, so a
    source misses its target by at most half a document.

    Returns one row per input row, with ``doc`` (a struct of the ``carried`` columns, which may
    have any names), ``size`` and ``source_size`` in words, the source's ``target``, and
    ``positions``, one per occurrence. The result does not depend on partitioning. Null sources
    form their own group, and null IDs are treated like any other ID. Null or empty texts and
    sources without a schedule are never sampled. Duplicate rows get consecutive offsets within
    their source. Empty input yields an empty plan.
    """
    keyed_df = docs.select(
        F.struct(*carried).alias("doc"),
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
        word_count().alias("size"),
    )
    sizes_df = checkpoint(keyed_df.drop("doc"))
    sources_df = checkpoint(
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(_integrate_schedules(schedules), "origin", "left")
        .fillna({"weight": 0.0})
    )
    targets_df = sources_df.withColumn(
        "target", _compute_target_words(sources_df, budget, max_epochs)
    )
    offsets_df = add_shuffled_offsets(keyed_df, sizes_df, "origin", F.col("size")).join(
        targets_df, "origin"
    )

    midpoint = F.col("before") + F.col("size") / 2
    num_occurrences = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    )
    positions = F.transform(
        F.array_repeat(midpoint, num_occurrences.otherwise(0).cast("int")),
        lambda offset, epoch: _compute_position(
            (offset + epoch * F.col("source_size")) / F.col("target")
        ),
    )
    return offsets_df.select(
        "doc", "size", "source_size", "target", positions.alias("positions")
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into globally sorted rows of ``position``, ``epoch`` and ``doc``."""
    exploded_df = plan.select(
        F.posexplode("positions").alias("epoch", "position"), "doc"
    )
    return exploded_df.select("position", "epoch", "doc").orderBy(
        "position", "doc.source"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights``, cumulative trapezoidal ``areas`` and mean ``weight``."""
    raw_weights = F.col("weights").cast("array<double>")
    is_valid = (F.size(raw_weights) > 0) & F.forall(
        raw_weights, lambda weight: weight.between(0, 1e100)
    )
    valid_weights = F.when(
        is_valid,
        F.when(F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)).otherwise(
            raw_weights
        ),
    )
    error = F.raise_error("A schedule needs at least one weight, and none below zero.")
    weights = F.col("weights")
    areas = F.transform(
        weights,
        lambda weight, index: F.aggregate(
            F.slice(weights, 1, index),
            (weight - weights[0]) / 2,
            lambda acc, x: acc + x,
        ),
    )
    return (
        schedules.select(
            F.struct("source").alias("origin"),
            valid_weights.otherwise(error).alias("weights"),
        )
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / (F.size(weights) - 1))
    )


def _compute_target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by raising the words per unit weight until no more sources are capped."""
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * rate >= max_words)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return F.least(max_words, weight * rate)
        rate = max(rate, (budget * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_position(fraction: Column) -> Column:
    """Return the position where a source's cumulative demand reaches ``fraction`` of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(weights) - 1
    demand = fraction * F.element_at(areas, -1)
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= demand)), num_segments) - 1
    )
    remainder = demand - areas[segment]
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve intercept * x + slope * x**2 / 2 = remainder in a form that also works for zero slope.
    sqrt_discriminant = F.sqrt(
        F.greatest(intercept * intercept + 2 * slope * remainder, F.lit(0.0))
    )
    return (
        segment
        + F.coalesce(
            F.try_divide(2 * remainder, intercept + sqrt_discriminant), F.lit(0.0)
        )
    ) / num_segments
