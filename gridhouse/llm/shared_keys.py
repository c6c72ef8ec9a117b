"""Find keys shared by multiple documents, given roughly one key per word of the corpus.

Most keys occur in only one document, so records are shuffled in packed blocks, partitioned by key,
and only those with shared keys become rows. Each batch sends one representative record per key to
the key's block. Its remaining records are salted across all blocks and joined back afterwards, so
a hot key that occurs in a million documents does not overload any task.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridhouse.llm.corpus import checkpoint
from gridhouse.llm.words import find_equal_runs, pack_by_group, mix64
from gridhouse.llm.workers import Columns, map_slices
from gridhouse.runtime.scratch import Materializer

_BLOCK_RECORDS = 2**16


def find_shared_records(
    df: DataFrame,
    wide_column: str,
    extract_records: Callable[[pa.RecordBatch], Columns],
    schema: str,
    expected_records: int,
    materializer: Materializer,
    source_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the records whose key occurs in more than one document.

    ``expected_records`` estimates the total record count. Records have only integer fields: the
    key, ``doc`` and any others. The output adds the ``count`` of records with the same key and
    their minimum ``doc`` as ``source``. The ``source_fields`` are copied from that document's first
    record as ``source_<name>``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    fields = [(field.name, field.type.to_pandas_dtype()) for field in arrow_schema]
    record_dtype = np.dtype([*fields, ("count", np.int32), ("shared", bool)])
    key_col = arrow_schema.names[0]
    n_blocks = expected_records // _BLOCK_RECORDS + 1
    source_cols = {
        "source": "doc",
        **{f"source_{name}": name for name in source_fields},
    }

    def partition_batch(batch: pa.RecordBatch) -> Columns:
        columns = extract_records(batch)
        records = np.zeros(len(columns[key_col]), record_dtype)
        for name in arrow_schema.names:
            records[name] = columns[name]
        _, _, sizes, first_indices, is_shared = _group_by_key(
            columns[key_col], columns["doc"]
        )
        records["count"][first_indices], records["shared"][first_indices] = (
            sizes,
            is_shared,
        )
        salted_keys = columns[key_col] ^ np.where(
            records["count"], 0, columns["doc"] + np.arange(len(records))
        )
        block_ids, packed = pack_by_group(mix64(salted_keys) % n_blocks, records)
        return {"block": block_ids, "records": packed}

    def merge_block(block: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(block["records"].to_pylist()), record_dtype)
        salted = records[records["count"] == 0]
        representatives = records[records["count"] > 0]
        order, starts, sizes, first_indices, is_shared = _group_by_key(
            representatives[key_col].copy(), representatives["doc"]
        )
        is_shared |= np.logical_or.reduceat(representatives["shared"][order], starts)
        counts = np.add.reduceat(
            representatives["count"][order], starts, dtype=np.int64
        )
        shared_indices = order[np.repeat(is_shared, sizes)]
        groups = np.flatnonzero(is_shared).repeat(sizes[is_shared])
        added_cols = {
            name: representatives[field][first_indices[groups]]
            for name, field in source_cols.items()
        }
        added_cols |= {
            "count": counts[groups],
            "first": shared_indices == first_indices[groups],
        }
        return pa.table(
            {
                name: np.append(representatives[name][shared_indices], salted[name])
                for name in arrow_schema.names
            }
            | {
                name: np.pad(values, (0, len(salted)))
                for name, values in added_cols.items()
            }
        )

    field_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    source_schema = ", ".join(
        f"{name} {field_types[field]}" for name, field in source_cols.items()
    )
    blocks = map_slices(
        df, wide_column, partition_batch, "block long, records binary"
    ).groupBy("block")
    merged = blocks.applyInArrow(
        merge_block, f"{schema}, {source_schema}, count long, first boolean"
    )
    candidates = checkpoint(merged, materializer)
    sources = candidates.where("first").select(key_col, *source_cols, "count")
    joined = (
        candidates.where("count = 0").select(arrow_schema.names).join(sources, key_col)
    )
    return (
        candidates.where("count > 0")
        .drop("first")
        .unionByName(checkpoint(joined, materializer))
    )


def _group_by_key(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the indices that sort the records by key, followed by four per-key arrays.

    These hold each key's start offset in sorted order, its record count, the index of the first
    record of its lowest document id, and whether it occurs in more than one document.
    """
    order = np.argsort(keys)
    (starts, sizes), docs = find_equal_runs(keys[order]), docs[order]
    min_docs = np.minimum.reduceat(docs, starts)
    first_indices = np.minimum.reduceat(
        np.where(docs == min_docs.repeat(sizes), order, len(keys)), starts
    )
    return (
        order,
        starts,
        sizes,
        first_indices,
        min_docs != np.maximum.reduceat(docs, starts),
    )
