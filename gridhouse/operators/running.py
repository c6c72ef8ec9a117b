"""Running totals and row numbers for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.operators.frames import aggregate
from gridhouse.runtime.scratch import materialize


def over(partition_by: Sequence[str], order_by: Sequence[str] = ()) -> str:
    """Return the ``OVER`` clause of a window, which is cumulative if ``order_by`` is given."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def add_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add one column per keyword with the per-group running total of a non-null expression.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    into roughly equal partitions, regardless of group boundaries. Totals are computed within
    each partition, then offset by the group's total from earlier partitions. Range boundaries
    are sampled, so the partitioned data is materialized before it is read twice.

    ``order_by`` holds ascending sort expressions, and ``group_cols`` must not contain nulls.
    Pass the expression ``1`` to get row numbers.
    """
    range_keys = [F.expr(key) for key in (*group_cols, *order_by)]
    partitioned_df = materialize(
        rows.repartitionByRange(*range_keys).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    window_keys = [*group_cols, "_slice"]
    local_totals = {
        name: f"sum({expr}) {over(window_keys, order_by)}"
        for name, expr in exprs.items()
    }
    totals_df = partitioned_df.selectExpr(
        "*", *(f"{total} AS {name}" for name, total in local_totals.items())
    )
    if len(partitioned_df.inputFiles()) < 2:
        return totals_df.drop("_slice")

    cumulative_window = over(group_cols, ["_slice"])
    offsets_df = (
        aggregate(
            partitioned_df,
            window_keys,
            **{name: f"sum({expr})" for name, expr in exprs.items()},
        )
        .selectExpr(
            *window_keys,
            f"row_number() {cumulative_window} AS _piece_no",
            *(
                f"sum({name}) {cumulative_window} - {name} AS _before_{name}"
                for name in exprs
            ),
        )
        .filter("_piece_no > 1")
    )
    # Safe to broadcast: at most one group spans each boundary, so offsets are fewer than partitions.
    return totals_df.join(F.broadcast(offsets_df), window_keys, "left").selectExpr(
        *(f"`{name}`" for name in rows.columns),
        *(f"{name} + coalesce(_before_{name}, 0) AS {name}" for name in exprs),
    )
