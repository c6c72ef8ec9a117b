"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints.

Distinct fingerprints are sorted by population count (popcount) and split into tiles. Tile pairs
are compared by Hamming distance, skipping pairs whose popcounts differ too much to match. To limit
the number of tile pairs, fingerprints are bucketed first: if the bits are split into ``radius + n``
blocks, any two fingerprints within the radius are identical in at least ``n`` blocks. Bucketing
causes no false negatives for any ``n``, so ``n`` is chosen to minimize the estimated cost.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridhouse.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from gridhouse.llm.corpus import checkpoint, row_as_struct
from gridhouse.llm.words import Words, lengths_to_bounds, concat_ranges, raw_bytes
from gridhouse.llm.workers import Columns, map_partitions, measure_texts

SEED = 42

# Approximate cost, in comparisons, of shuffling one copy of a fingerprint into its tile.
_REPLICATION_COST = 2000

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(spark: SparkSession, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of each full ``text`` value as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased word
    shingles. A text with fewer than ``shingle_words`` words is a single shingle. Null texts and
    texts with no words have fingerprint 0.
    """
    return measure_texts(
        spark, lambda texts: _compute_simhashes(texts, shingle_words), "bits long"
    ).bits


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, **tile_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    ``radius``. Only the text is matched, so null or duplicate ids do not link rows. A group with
    only null ids has a null ``component_id``. Texts with no words form one group. Other columns
    are ignored, and empty input returns no rows. ``tile_options`` is forwarded to
    ``link_similar_fingerprints``.
    """
    fingerprint_col = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    grouped = _add_component_min(
        checkpoint(docs.select("doc_id", fingerprint_col)),
        "doc_id",
        radius,
        tile_options,
    )
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, **tile_options: int
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``group_near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by row hash.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64(F.to_json(row_as_struct())).alias("content"),
    ).alias("identity")
    fingerprint_col = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    grouped = _add_component_min(
        checkpoint(docs.select(row_key, fingerprint_col)),
        "identity",
        radius,
        tile_options,
    )
    keys_to_keep = checkpoint(grouped.filter("identity = least").select("identity"))
    unique_rows = docs.select(row_as_struct(), row_key).dropDuplicates(["identity"])
    return unique_rows.join(keys_to_keep, "identity", "left_semi").select("doc.*")


def link_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = 512,
    shared_blocks: int | None = None,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that connect all pairs within ``radius``.

    Pairs may be connected transitively. Increasing ``shared_blocks`` shrinks the buckets but
    replicates each fingerprint more. At radius 4, a value of 1 gives 5 copies with 13-bit bucket
    keys, 2 gives 15 with 21-bit keys, and 4 gives 70 with 32-bit keys. The connected components
    are the same for any value, and the default minimizes the estimated cost for the row count.
    """
    shared_blocks = shared_blocks or choose_shared_blocks(fingerprints.count(), radius)

    def compare_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tile_pairs = zip(
                _unpack_tiles(batch["left"]), _unpack_tiles(batch["right"])
            )
            matches = [
                edges for pair in tile_pairs if (edges := _compare_tiles(*pair, radius))
            ]
            if matches:
                yield {
                    column: np.concatenate([edges[column] for edges in matches])
                    for column in matches[0]
                }

    return map_partitions(
        build_tile_pairs(fingerprints, radius, tile_size, shared_blocks),
        compare_tile_pairs,
        EDGE_SCHEMA,
    )


def choose_shared_blocks(num_fingerprints: int, radius: int) -> int:
    """Return the number of shared blocks that minimizes replication plus comparison cost.

    Each copy of a fingerprint is assumed to be compared with half of its bucket.
    """

    def estimate_cost(shared_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            64 * shared_blocks / (radius + shared_blocks)
        )
        return math.comb(radius + shared_blocks, shared_blocks) * (
            _REPLICATION_COST + bucket_size / 2
        )

    return min(range(1, 65 - radius), key=estimate_cost, default=1)


def build_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int, shared_blocks: int
) -> DataFrame:
    """Return the candidate tile pairs (``left``, ``right``) whose popcounts allow a match.

    A fingerprint's position in its bucket is the number of fingerprints with a lower popcount plus
    a hash-based offset among those with the same popcount. Only the aggregated counts need sorting,
    and a skewed bucket is spread across many tiles.
    """
    fingerprint_col = F.col("fingerprint")
    buckets = F.array(
        *(
            fingerprint_col.bitwiseAND(mask)
            for mask in _build_block_masks(radius, shared_blocks)
        )
    )
    bucketed = fingerprints.select(
        fingerprint_col,
        F.bit_count(fingerprint_col).alias("ones"),
        F.posexplode(buckets).alias("mask", "bucket"),
    )
    bucket_keys = ["mask", "bucket"]
    count_col = F.col("count")
    popcount_window = Window.partitionBy(bucket_keys).orderBy("ones")
    candidate_end = F.sum(count_col).over(
        popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    )
    histogram = checkpoint(
        bucketed.groupBy(*bucket_keys, "ones")
        .count()
        .withColumns(
            {
                "before": F.sum(count_col).over(popcount_window) - count_col,
                "in_reach": candidate_end,
            }
        )
    )
    tile_id = F.floor(
        (F.col("before") + F.pmod(F.xxhash64(fingerprint_col), count_col)) / tile_size
    )
    tiles = checkpoint(
        bucketed.join(histogram, [*bucket_keys, "ones"])
        .groupBy(*bucket_keys, tile_id.alias("tile"))
        .agg(
            F.collect_list(fingerprint_col).alias("members"),
            F.floor((F.max("in_reach") - 1) / tile_size).alias("last_partner"),
        )
    )
    right_tile_id = F.explode(F.sequence("tile", "last_partner")).alias("tile")
    return tiles.select(
        *bucket_keys, right_tile_id, F.col("members").alias("left")
    ).join(
        tiles.select(*bucket_keys, "tile", F.col("members").alias("right")),
        [*bucket_keys, "tile"],
    )


def _add_component_min(
    df: DataFrame, column: str, radius: int, tile_options: dict[str, int]
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` in the connected component of each row's fingerprint."""
    fingerprints = checkpoint(
        df.groupBy("fingerprint").agg(F.min(column).alias("least"))
    )
    components = connected_components(
        link_similar_fingerprints(fingerprints, radius, **tile_options)
    )
    with_roots = fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    component_mins = checkpoint(
        with_roots.groupBy("root").agg(F.min("least").alias("least"))
    )
    return df.join(
        with_roots.drop("least").join(component_mins, "root").drop("root"),
        "fingerprint",
    )


def _build_block_masks(radius: int, shared_blocks: int) -> list[int]:
    num_blocks = radius + shared_blocks
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _unpack_tiles(tiles: pa.ListArray) -> list[np.ndarray]:
    bounds = lengths_to_bounds(tiles.value_lengths().to_numpy())
    return np.split(tiles.flatten().to_numpy(), bounds[1:-1])


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> Columns | None:
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    left_indices, right_indices = np.nonzero((distances <= radius) & (distances > 0))
    return (
        build_star_edges(left[left_indices], right[right_indices])
        if len(left_indices)
        else None
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)

    word_bytes, bounds = raw_bytes(words.flat)
    joined_bytes = np.insert(word_bytes, bounds[1:], ord(" ")).tobytes()
    offsets = bounds + np.arange(len(bounds))
    spans = zip(
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + widths[text_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined_bytes[start:end], SEED) for start, end in spans], "<u8"
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").reshape(-1)
    }
