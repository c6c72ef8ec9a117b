"""Exact next-byte counts for every context in a corpus.

A slot holds the counts of the 16 nibbles that can follow its context. Its key encodes the
predictor, the full context and, for a low nibble, the preceding high nibble, so keys never
collide. A bounded number of frequent slots is kept in memory. The rest stay in a Spark table
and are joined to the texts that need them, which keeps hot keys out of the join. Each bundle of
texts batches its lookups by block, so one shuffled row carries many slots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint
from gridhouse.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    to_binary_array,
    lengths_to_bounds,
    find_equal_runs,
    pack_by_group,
    concat_ranges,
    raw_bytes,
    mix64,
    count_values,
)
from gridhouse.llm.workers import Columns, map_partitions, iter_batch_slices

CONTEXT_ORDERS = (1, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
UNITS_PER_LOGIT = 12
COUNTED_BYTES = 2**21

_PRIOR_COUNT = 0.3
_CONTEXT_PADDING = b" " * 7
_NORMALIZATION_TABLE = b"".join(
    bytes([byte]).lower().strip() or b" " for byte in range(256)
)
_BYTE_LSB_MASK = 0x0101010101010101

_BLOCK_BYTES = 2**23
_CELLS_AT_ONCE, _GRAMS_AT_ONCE = 2**13, 2**14
_PAIR_BATCH_SIZE = 2**20
# Most slots observe only one nibble value, so only nonzero cells are stored.
_RECORD_DTYPE = np.dtype([("slot", "<i8"), ("cell", "u1"), ("count", "<f4")])
_PAIR_COUNTS_SCHEMA = "predictor int, block long, pairs binary, counts binary"
_OVERFLOW_SENTINEL = 2**16 - 1


class SlotTable(NamedTuple):
    """Lookup table of sorted ``keys``, each with a row of 16 uint16 ``counts``.

    A slot that overflows has ``_OVERFLOW_SENTINEL`` in its row and its counts in ``large_counts``.
    """

    keys: np.ndarray
    counts: np.ndarray
    large_keys: np.ndarray
    large_counts: np.ndarray


@dataclass(frozen=True)
class RareSlots:
    """Spark table of packed slot ``records``, assigned to a ``block`` by context hash."""

    table: DataFrame
    blocks: int


@dataclass(frozen=True)
class Predictions:
    """Predictor outputs for a stream, indexed with five bytes per input byte.

    Each row of ``odds`` packs the log odds of eight bits into one integer per predictor. ``rows``
    maps each byte to its row in ``odds``, and ``depths`` holds its offset within its word.
    """

    odds: np.ndarray
    rows: np.ndarray
    depths: np.ndarray

    def __len__(self) -> int:
        return len(self.depths)

    def __getitem__(self, span: slice) -> "Predictions":
        return Predictions(self.odds, self.rows[span], self.depths[span])


def count_contexts(
    texts: DataFrame, n_bytes: int, limit: int
) -> tuple[SlotTable, RareSlots | None]:
    """Count the contexts in ``text``. Return up to ``limit`` frequent slots and any rare slots."""
    num_blocks = n_bytes // _BLOCK_BYTES + 1

    def partition_by_block(
        predictor: int, pairs: np.ndarray, counts: np.ndarray
    ) -> Columns:
        block_ids, pairs, counts = pack_by_group(
            mix64(pairs >> 8) % num_blocks, pairs, counts
        )
        predictors = np.full(len(block_ids), predictor)
        return {
            "predictor": predictors,
            "block": block_ids,
            "pairs": pairs,
            "counts": counts,
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffers = {}
        for grams in (
            chunk for batch in batches for chunk in _iter_gram_batches(batch["text"])
        ):
            for predictor, batch_counts in enumerate(_count_pairs(grams)):
                merged = _merge_counts([*buffers.pop(predictor, []), batch_counts])
                if len(merged[0]) > _PAIR_BATCH_SIZE:
                    yield partition_by_block(predictor, *merged)
                else:
                    buffers[predictor] = [merged]
        yield from (
            partition_by_block(predictor, *merged)
            for predictor, (merged,) in buffers.items()
        )

    def merge_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (predictor, block), group in groupby(rows, lambda row: row[:2]):
            partials = [
                (np.frombuffer(row[2], "u8"), np.frombuffer(row[3], "i8"))
                for row in group
            ]
            records = _build_records(predictor, *_merge_counts(partials))
            starts, run_lengths = find_equal_runs(records["slot"])
            # Cap the totals: rounding larger sums could rank a slot below a more specific one.
            totals = np.minimum(np.add.reduceat(records["count"], starts), 2**24)
            levels = (4 * np.log2(totals)).astype(np.int32)
            distinct_levels, packed = pack_by_group(
                np.repeat(levels, run_lengths), records
            )
            yield {
                "block": np.full(len(distinct_levels), block),
                "level": distinct_levels,
                "slots": count_values(levels)[1],
                "records": packed,
            }

    keys = ["predictor", "block"]
    by_block = (
        map_partitions(texts, count_partition, _PAIR_COUNTS_SCHEMA)
        .repartition(*keys)
        .sortWithinPartitions(keys)
    )
    schema = "block long, level int, slots long, records binary"
    slots_df = checkpoint(map_partitions(by_block, merge_partial_counts, schema))
    rare = None
    for level, num_slots in sorted(
        slots_df.groupBy("level").sum("slots").collect(), reverse=True
    ):
        limit -= num_slots
        if limit < 0:
            rare_df = slots_df.filter(F.col("level") <= level).select(
                "block", "records"
            )
            slots_df = slots_df.filter(F.col("level") > level)
            rare = RareSlots(rare_df, num_blocks)
            break
    return (
        unpack_slots(slots_df.select("records").toArrow()["records"].combine_chunks()),
        rare,
    )


def attach_rare_slots(
    bundles: DataFrame, texts: Column, frequent: Broadcast, rare: RareSlots | None
) -> DataFrame:
    """Add ``rare``, the rare slots that each bundle's ``texts`` need. ``key`` must be unique."""
    if rare is None:
        return bundles.withColumn("rare", F.lit(None).cast("array<binary>"))
    num_blocks = rare.blocks

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, bundle in (
            row for batch in batches for row in zip(batch["key"], batch["texts"])
        ):
            slots = _find_missing_slots(bundle.values, frequent.value.keys)
            block_ids, packed = pack_by_group(
                mix64(slots >> 5 & 2**56 - 1) % num_blocks, slots
            )
            yield {
                "key": np.full(len(block_ids), key.as_py()),
                "block": block_ids,
                "slots": packed,
            }

    def lookup_records(requests: pa.Table, stored: pa.Table) -> pa.Table:
        records = raw_bytes(stored["records"].combine_chunks())[0].view(_RECORD_DTYPE)
        records = records.take(np.argsort(records["slot"], kind="stable"))
        starts, run_lengths = find_equal_runs(records["slot"])
        requested_slots, bounds = raw_bytes(requests["slots"].combine_chunks())
        indices, found = _find(requested_slots.view(np.int64), records["slot"][starts])
        matches = np.flatnonzero(found)
        indices = indices[found]
        offsets = lengths_to_bounds(run_lengths[indices])[
            np.searchsorted(matches, bounds // 8)
        ]
        packed = to_binary_array(
            records.take(concat_ranges(starts[indices], run_lengths[indices])), offsets
        )
        return pa.table({"key": requests["key"], "records": packed.cast(pa.binary())})

    texts_df = bundles.select("key", texts.alias("texts"))
    requests = map_partitions(
        texts_df, build_requests, "key long, block long, slots binary"
    ).groupBy("block")
    by_block = requests.cogroup(rare.table.groupBy("block"))
    matches_df = by_block.applyInArrow(
        lookup_records, "key long, records binary"
    ).repartition("key")
    rare_df = matches_df.groupBy("key").agg(F.collect_list("records").alias("rare"))
    return bundles.join(rare_df.hint("merge"), "key", "left")


def unpack_slots(records: pa.Array) -> SlotTable:
    """Deserialize slot records into a lookup table. Records may be unsorted or duplicated."""
    decoded = raw_bytes(records)[0].view(_RECORD_DTYPE)
    starts, run_ids = _assign_run_ids(decoded["slot"])
    keys, indices = _factorize_sorted(decoded["slot"][starts].view(np.uint64))
    indices = indices.take(run_ids)
    counts = np.zeros((len(keys), 16), np.uint16)
    counts[indices, decoded["cell"]] = np.minimum(decoded["count"], _OVERFLOW_SENTINEL)
    overflow = np.unique(indices[decoded["count"] >= _OVERFLOW_SENTINEL])
    counts[overflow] = _OVERFLOW_SENTINEL
    mask = np.isin(indices, overflow)
    large_counts = np.zeros((len(overflow), 16), np.float32)
    large_counts[overflow.searchsorted(indices[mask]), decoded["cell"][mask]] = decoded[
        "count"
    ][mask]
    keys = keys.view(np.int64)
    return SlotTable(keys, counts, keys[overflow], large_counts)


def lookup_slot_counts(slots: np.ndarray, tables: list[SlotTable]) -> np.ndarray:
    """Return the 16 counts of each slot, or zeros if it is missing from every table."""
    if not tables:
        return np.zeros((len(slots), 16), np.float32)
    table, *fallbacks = tables
    if not len(table.keys):
        return lookup_slot_counts(slots, fallbacks)
    indices, found = _find(slots, table.keys)
    counts = table.counts.take(indices, axis=0, mode="clip").astype(np.float32)
    overflow = np.flatnonzero(found & (counts[:, 0] == _OVERFLOW_SENTINEL))
    counts[overflow] = table.large_counts[
        table.large_keys.searchsorted(slots[overflow])
    ]
    if len(missing := np.flatnonzero(~found)):
        counts[missing] = lookup_slot_counts(slots[missing], fallbacks)
    return counts


def lookup_predictions(
    streams: list[bytes], tables: list[SlotTable], leave_out: bool = False
) -> Predictions:
    """Return the concatenated predictions for the streams.

    With ``leave_out``, the streams' own contributions are first subtracted from the counts.
    """
    grams = _extract_grams(streams)
    depths = _truncate_consecutive_grams(grams)
    grams, rows = _factorize_by_hash(grams)
    gram_counts = np.bincount(rows).astype(np.float64) if leave_out else None
    log_odds = np.empty((len(grams), NUM_PREDICTORS), np.int64)

    def fill_log_odds(predictor: int, pairs: np.ndarray, codes: np.ndarray) -> None:
        held_out = np.bincount(codes, gram_counts) if leave_out else None
        log_odds[:, predictor] = _pair_log_odds(
            predictor, pairs, held_out, tables
        ).take(codes)

    pairs, codes = grams, None
    for predictor, order in reversed(list(enumerate(CONTEXT_ORDERS))):
        pairs, suffix_codes = _factorize_sorted(
            pairs & _context_mask(order), loose_bits=4
        )
        fill_log_odds(
            predictor,
            pairs,
            codes := suffix_codes if codes is None else suffix_codes.take(codes),
        )
    _truncate_to_word_prefix(grams)
    fill_log_odds(len(CONTEXT_ORDERS), *_factorize_sorted(grams))
    return Predictions(log_odds, rows, depths)


def cell_log_odds(counts: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the quantized log odds of each cell's four bits, conditioned on the preceding bits."""
    nodes = counts.reshape(-1)
    branch_counts = np.empty((2, 4, len(cells)), np.float32)
    for bit in (3, 2, 1, 0):
        nodes.take(cells, out=branch_counts[0, bit], mode="wrap")
        nodes.take(cells ^ 1, out=branch_counts[1, bit], mode="wrap")
        if bit:
            nodes = nodes[::2] + nodes[1::2]
            cells = cells >> 1
    branch_counts += _PRIOR_COUNT
    log_odds, log_sibling_counts = np.log(branch_counts, out=branch_counts)
    log_odds -= log_sibling_counts
    log_odds *= UNITS_PER_LOGIT
    np.rint(log_odds, out=log_odds).clip(-127, 127, out=log_odds)
    return np.stack(log_odds.astype(np.int8), axis=1)


def to_byte_streams(texts: pa.Array) -> list[bytes]:
    """Normalize each text to bytes: lowercase ASCII, trim and collapse whitespace, add a newline."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    lines = b"\n".join(
        [*(text.translate(_NORMALIZATION_TABLE).strip() for text in raw), b""]
    )
    data = np.frombuffer(lines, np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    return data[keep_mask].tobytes().splitlines(keepends=True)


def _find_missing_slots(texts: pa.Array, keys: np.ndarray) -> np.ndarray:
    """Return the slots the texts need that are missing from the sorted frequent ``keys``."""
    missing = []
    for grams in _iter_gram_batches(texts):
        for predictor, (pairs, _) in enumerate(
            _count_pairs(_filter_rare_grams(grams, keys))
        ):
            for slots in _compute_slot_keys(predictor, pairs):
                slots = _deduplicate_sorted(slots)
                missing.append(slots[~_find(slots, keys)[1]])
    return count_values(np.concatenate(missing))[0]


def _filter_rare_grams(grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the n-grams that need a rare slot, with the low nibble cleared. Overwrites ``grams``.

    A slot is at least as frequent as any slot that extends its context. It is therefore enough to
    look up the low-nibble slots of the highest order, and of word prefixes at least that long.
    """
    _truncate_consecutive_grams(grams)
    grams &= ~np.uint64(15)
    grams.sort()
    grams = _deduplicate_sorted(grams)
    num_short = grams.searchsorted(np.uint64(_context_mask(CONTEXT_ORDERS[-1])))
    is_frequent = np.ones(len(grams), bool)
    is_frequent[:num_short] = _find(
        _compute_slot_keys(len(CONTEXT_ORDERS) - 1, grams[:num_short])[1], keys
    )[1]
    long_prefixes = np.flatnonzero(
        _truncate_to_word_prefix(grams.copy()) >= CONTEXT_ORDERS[-1]
    )
    is_frequent[long_prefixes] &= _find(
        _compute_slot_keys(len(CONTEXT_ORDERS), grams[long_prefixes])[1], keys
    )[1]
    return grams[~is_frequent]


def _build_records(predictor: int, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one record per nonzero cell from sorted, distinct pairs, contiguous by slot."""
    (high_keys, low_keys), (starts, _) = _compute_slot_keys(
        predictor, pairs
    ), find_equal_runs(pairs >> 4)
    records = np.empty(len(starts) + len(pairs), _RECORD_DTYPE)
    records["slot"] = np.concatenate([high_keys[starts], low_keys])
    records["cell"] = np.concatenate([pairs[starts] >> 4, pairs]) & 15
    records["count"] = np.concatenate([np.add.reduceat(counts, starts), counts])
    return records


def _pair_log_odds(
    predictor: int,
    pairs: np.ndarray,
    held_out: np.ndarray | None,
    tables: list[SlotTable],
) -> np.ndarray:
    """Compute the log odds of pairs sorted by slot, in chunks that never split a context."""
    log_odds = np.empty((len(pairs), 2), np.int32)
    offsets = pairs.searchsorted(pairs[::_CELLS_AT_ONCE] >> 8 << 8)
    for start, stop in pairwise([*offsets, len(pairs)]):
        chunk = pairs[start:stop]
        chunk_held_out = None if held_out is None else held_out[start:stop]
        starts, run_ids = _assign_run_ids(chunk >> 4)
        first_pairs = chunk.take(starts)
        high_keys, low_keys = _compute_slot_keys(predictor, first_pairs)
        log_odds[start:stop, 1] = _nibble_log_odds(
            lookup_slot_counts(low_keys, tables), run_ids, chunk, chunk_held_out
        )
        chunk_held_out = (
            None if chunk_held_out is None else np.bincount(run_ids, chunk_held_out)
        )
        starts, context_ids = _assign_run_ids(high_keys)
        high_log_odds = _nibble_log_odds(
            lookup_slot_counts(high_keys.take(starts), tables),
            context_ids,
            first_pairs >> 4,
            chunk_held_out,
        )
        log_odds[start:stop, 0] = high_log_odds.take(run_ids)
    return log_odds.reshape(-1).view(np.int64)


def _nibble_log_odds(
    counts: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    held_out: np.ndarray | None,
) -> np.ndarray:
    """Return the log odds of each value's low nibble, using its row of ``counts``."""
    cells = rows << 4 | (values & 15).view(np.int64)
    if held_out is not None:
        np.subtract.at(counts.reshape(-1), cells, held_out.astype(np.float32))
    return cell_log_odds(counts, cells).reshape(-1).view(np.int32)


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(np.flatnonzero(_flag_run_starts(sorted_values)))


def _assign_run_ids(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and the run ID of each value."""
    is_start = _flag_run_starts(values)
    run_ids = is_start.astype(np.int64)
    run_ids[:1] = 0
    return np.flatnonzero(is_start), run_ids.cumsum(out=run_ids)


def _factorize_sorted(
    values: np.ndarray, loose_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values, and each input value's index into them.

    Values that differ only in their lowest ``loose_bits`` bits may stay unsorted and duplicated.
    """
    # LSD radix sort. Packing each digit with its index allows a plain sort, the fastest option.
    index_bits, order = len(values).bit_length(), None
    indices = np.arange(len(values), dtype=np.uint64)
    value_bits = int(values.max(initial=1)).bit_length()
    for shift in range(
        loose_bits if value_bits + index_bits > 64 else 0, value_bits, 64 - index_bits
    ):
        pass_order = values >> shift
        pass_order <<= index_bits
        pass_order |= indices
        pass_order.sort()
        pass_order &= 2**index_bits - 1
        pass_order = pass_order.view(np.int64)
        values = values.take(pass_order)
        order = pass_order if order is None else order.take(pass_order)
    starts, run_ids = _assign_run_ids(values)
    codes = np.empty_like(run_ids)
    codes[order] = run_ids
    return values.take(starts), codes


def _factorize_by_hash(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_factorize_sorted``, but unordered. Only sorts values evicted by hash collisions."""
    hash_bits = max(len(values).bit_length() - 1, 1)
    table = np.empty(2**hash_bits, np.uint64)
    occupied = np.zeros(2**hash_bits, bool)
    codes = np.empty(len(values), np.int32)
    for chunk in _iter_chunks(values):
        buckets = (values[chunk] * GOLDEN_RATIO_64 >> 64 - hash_bits).view(np.int64)
        table[buckets], occupied[buckets], codes[chunk] = values[chunk], True, buckets
    occupied = np.flatnonzero(occupied)
    table = table.take(occupied)
    bucket_codes = np.empty(2**hash_bits, np.int32)
    collisions = np.empty(len(values), bool)
    bucket_codes[occupied] = np.arange(len(occupied), dtype=np.int32)
    for chunk in _iter_chunks(values):
        codes[chunk] = bucket_codes.take(codes[chunk])
        np.not_equal(table.take(codes[chunk]), values[chunk], out=collisions[chunk])
    del bucket_codes, occupied
    collisions = np.flatnonzero(collisions)
    collision_values, collision_codes = _factorize_sorted(values.take(collisions))
    codes[collisions] = collision_codes + len(table)
    return np.concatenate([table, collision_values]), codes


def _iter_chunks(values: np.ndarray) -> Iterator[slice]:
    """Yield slices that split an array into chunks that fit in the CPU cache."""
    return (
        slice(start, start + _GRAMS_AT_ONCE)
        for start in range(0, len(values), _GRAMS_AT_ONCE)
    )


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = map(np.concatenate, zip(*partials))
    # A stable sort merges the presorted inputs instead of sorting from scratch.
    order = np.argsort(pairs, kind="stable")
    starts, _ = find_equal_runs(pairs[order])
    return pairs[order[starts]], np.add.reduceat(counts[order], starts)


def _extract_grams(streams: list[bytes]) -> np.ndarray:
    """Return one uint64 n-gram per byte, with the target in the low byte and its context above."""
    views = [
        np.ndarray(len(s), ">u8", _CONTEXT_PADDING + s, strides=(1,)) for s in streams
    ]
    return np.concatenate([np.zeros(0, np.uint64), *views])


def _iter_gram_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        _extract_grams(to_byte_streams(texts[chunk]))
        for chunk in iter_batch_slices(texts, COUNTED_BYTES)
    )


def _word_prefix_mask(contexts: np.ndarray) -> np.ndarray:
    spaces_zeroed = contexts ^ (ord(" ") * (_BYTE_LSB_MASK >> 8))
    space_flags = (
        (spaces_zeroed - _BYTE_LSB_MASK) & ~spaces_zeroed & (0x80 * _BYTE_LSB_MASK)
    )
    return (space_flags - 1) & ~space_flags


def _context_mask(order: int) -> int:
    """Return the bitmask that truncates an n-gram to a (context, next byte) pair of this order."""
    return 256 ** (order + 1) - 1


def _truncate_consecutive_grams(grams: np.ndarray) -> np.ndarray:
    """Mask consecutive n-grams in place to the bytes the predictors use. Return in-word offsets."""
    depths = (grams.astype(np.uint16) >> 8 != ord(" ")).view(np.uint8)
    for stride in (1, 2, 4):
        depths[stride:] += depths[:-stride] * (depths[stride:] == stride).view(np.uint8)
    depths -= depths >> 3
    # A word's context includes its leading space.
    masks = LOW_BYTE_MASKS.take(np.arange(8) + 2, mode="clip") | _context_mask(
        CONTEXT_ORDERS[-1]
    )
    for chunk in _iter_chunks(grams):
        grams[chunk] &= masks.take(depths[chunk])
    return depths


def _truncate_to_word_prefix(grams: np.ndarray) -> np.ndarray:
    """Truncate each context in place to the current word prefix, and return the prefix lengths."""
    depths = np.empty(len(grams), np.uint8)
    for chunk in _iter_chunks(grams):
        prefix_mask = _word_prefix_mask(grams[chunk] >> 8)
        depths[chunk] = np.bitwise_count(prefix_mask) >> 3
        grams[chunk] &= prefix_mask << 8 | _context_mask(0)
    return depths


def _count_pairs(grams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the distinct pairs and their counts for each predictor. Overwrites ``grams``."""
    pair_counts = [_count_values_in_place(grams & _context_mask(CONTEXT_ORDERS[-1]))]
    for order in reversed(CONTEXT_ORDERS[:-1]):
        higher_order_pairs, counts = pair_counts[0]
        pairs, codes = _factorize_sorted(higher_order_pairs & _context_mask(order))
        pair_counts.insert(0, (pairs, np.bincount(codes, counts).astype(np.int64)))
    _truncate_to_word_prefix(grams)
    return [*pair_counts, _count_values_in_place(grams)]


def _count_values_in_place(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values.sort()
    starts, counts = find_equal_runs(values)
    return values.take(starts), counts


def _compute_slot_keys(
    predictor: int, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot keys for the high and low nibbles of each pair's target byte."""
    context = (pairs >> 8).view(np.int64) << 5 | predictor << 61
    return context, context | 16 | (pairs >> 4 & 15).view(np.int64)


def _find(slots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys``. Return each slot's index and whether it was found."""
    if not len(keys) or not len(slots):
        return np.zeros(len(slots), np.int64), np.zeros(len(slots), bool)
    indices = np.empty(len(slots), np.int64)
    for chunk in _iter_chunks(slots):
        low, high = keys.searchsorted([slots[chunk].min(), slots[chunk].max()])
        np.add(keys[low:high].searchsorted(slots[chunk]), low, out=indices[chunk])
    return indices, keys.take(indices, mode="clip") == slots
