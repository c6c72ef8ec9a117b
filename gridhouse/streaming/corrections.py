"""Incrementally maintain each team's season totals from out-of-order result corrections.

Totals are initialized from the fact table, which must not change while the stream is in use. Each
correction produces two ledger entries: one retracts the superseded version, which may belong to
another season or team, and one adds the new version. A batch reads current result versions only
from the affected buckets. It overwrites those buckets, the ledger and the small totals table, and
never writes to the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridhouse.model import DIM_CONSTRUCTOR, FACT_RESULTS
from gridhouse.operators.frames import aggregate
from gridhouse.operators.selection import last_per_key
from gridhouse.runtime import files
from gridhouse.runtime.scratch import Materializer
from gridhouse.sources.tables import StoredTable, TableNotReadyError
from gridhouse.sources.warehouse import Warehouse
from gridhouse.streaming.batches import start, get_stream_folder
from gridhouse.streaming.buckets import DEFAULT_BUCKETS, BucketedTable
from gridhouse.warehouse.incremental import VERSION, stored_versions
from gridhouse.warehouse.validation import validate_rows

_STREAM_NAME = "season_totals"
_TEAM_SEASON_KEY = ("year", "constructor_key")
_LEDGER_COLUMNS = (
    "result_id",
    "issued_at",
    "update_id",
    *_TEAM_SEASON_KEY,
    "is_winner",
    "is_podium",
    "points",
)

# SQL for one result version's contribution to the totals of its team and season.
_CONTRIBUTIONS = {
    "entries": "1L",
    "wins": "if(is_winner, 1L, 0)",
    "podiums": "if(is_podium, 1L, 0)",
    "corrected": "if(update_id IS NULL, 0, 1L)",
    "total_points": "coalesce(points, 0BD)",
}


def start_season_totals(
    updates: DataFrame,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Apply a stream of result updates to the season totals. Invalid updates are ignored."""
    spark = warehouse.spark
    folder = get_stream_folder(warehouse, _STREAM_NAME)
    dimensions = warehouse.read_all(FACT_RESULTS.linked)
    versions = BucketedTable(
        StoredTable(spark, files.join(folder, "versions")), ("result_id",), buckets
    )
    ledger = StoredTable(spark, files.join(folder, "ledger"))
    if not versions.table.exists():
        initial_df = warehouse.read(FACT_RESULTS).select(*_LEDGER_COLUMNS)
        initial_deltas_df = _compute_deltas(initial_df.selectExpr("*", "1 AS sign"))
        _get_totals_table(warehouse, 0).replace(
            _sum_deltas(initial_deltas_df), stamp="0"
        )
        versions.fill(initial_df)

    def apply_corrections(
        batch_df: DataFrame, batch_id: int, materialize: Materializer
    ) -> None:
        # Reuse the ledger on replay, as the versions it was built from may have been overwritten.
        if ledger.stamp() != str(batch_id):
            valid_df = validate_rows(
                FACT_RESULTS, batch_df, dimensions, unique_ids=False
            ).accepted()
            incoming_df = materialize(
                _get_latest_versions(valid_df.select(*_LEDGER_COLUMNS))
            )
            current_df = stored_versions(
                versions.read(versions.touched_by(incoming_df)), incoming_df
            )
            ledger.replace(
                _build_ledger_entries(incoming_df, current_df), stamp=str(batch_id)
            )

        ledger_df = ledger.read()
        previous_totals_df = _get_totals_table(warehouse, batch_id).read()
        totals_df = _sum_deltas(
            previous_totals_df.unionByName(_compute_deltas(ledger_df))
        )
        _get_totals_table(warehouse, batch_id + 1).replace(
            totals_df, stamp=str(batch_id + 1)
        )
        versions.upsert(
            ledger_df.filter("sign = 1").drop("sign"), versions.touched_by(ledger_df)
        )

    return start(updates, folder, apply_corrections, every=every)


def current_season_totals(warehouse: Warehouse) -> DataFrame:
    """Return entries, wins, podiums, corrected results and points per season and team."""
    snapshots = [
        table
        for slot in (0, 1)
        if (table := _get_totals_table(warehouse, slot)).exists()
    ]
    if not snapshots:
        raise TableNotReadyError(
            f"There are no season totals in {warehouse.location} yet."
        )
    latest_snapshot = max(snapshots, key=lambda table: int(table.stamp()))
    joined_df = latest_snapshot.read().join(
        warehouse.read(DIM_CONSTRUCTOR), "constructor_key"
    )
    return joined_df.select("year", "constructor_id", *_CONTRIBUTIONS)


def _get_totals_table(warehouse: Warehouse, batch_count: int) -> StoredTable:
    """Return one of two alternating tables, so a replayed batch can still read the prior totals."""
    path = files.join(
        get_stream_folder(warehouse, _STREAM_NAME), "totals", str(batch_count % 2)
    )
    return StoredTable(warehouse.spark, path)


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return last_per_key(versions_df, ["result_id"], VERSION)


def _build_ledger_entries(incoming_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return a +1 entry per new or newer result version and a -1 entry per superseded version."""

    def to_ledger_entries(df: DataFrame, alias: str, sign: int) -> DataFrame:
        entry_expr = f"struct({', '.join(_LEDGER_COLUMNS)}, {sign} AS sign) AS {alias}"
        return df.selectExpr("result_id", entry_expr, f"{VERSION} AS {alias}_version")

    return (
        to_ledger_entries(incoming_df, "new", 1)
        .join(to_ledger_entries(current_df, "old", -1), "result_id", "left")
        .filter("old IS NULL OR new_version > old_version")
        .selectExpr("inline(array_compact(array(new, old)))")
    )


def _compute_deltas(ledger_df: DataFrame) -> DataFrame:
    delta_exprs = (f"sign * {expr} AS {name}" for name, expr in _CONTRIBUTIONS.items())
    return ledger_df.selectExpr(*_TEAM_SEASON_KEY, *delta_exprs)


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    agg_exprs = {name: f"sum({name})" for name in _CONTRIBUTIONS}
    agg_exprs["total_points"] = "CAST(sum(total_points) AS DECIMAL(18, 2))"
    return aggregate(deltas_df, _TEAM_SEASON_KEY, **agg_exprs).filter("entries > 0")
