"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Best fit depends only on the length of each piece. The packing plan is therefore computed once for
the whole corpus from a length histogram, and each piece is assigned by its rank among pieces of
the same length. The result matches sequential packing regardless of partitioning, and the cost of
planning depends only on the sequence length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint, add_shuffled_offsets, row_as_struct
from gridhouse.llm.tokenizing import shared_encoder
from gridhouse.llm.words import to_binary_array, lengths_to_bounds, concat_ranges
from gridhouse.llm.workers import Columns, map_slices, arrow_safe_text
from gridhouse.operators.frames import create_small_dataframe
from gridhouse.runtime.session import temporary_settings

# Token ids are mostly zero bytes, but rarely contain the long repeats that Snappy relies on.
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_RUN_SCHEMA = "length long, first_rank long, pieces long, first_bin long, per_bin long, first_offset long"


class PlacementRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    pieces: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Bin ranges indexed by remaining capacity, backed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        """Register bins that each have ``free_space`` capacity remaining."""
        if free_space and bins:
            self._bins[free_space].append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop a bin range with the least free space that fits ``length``, in logarithmic time."""
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Assign ``length_counts[length]`` pieces of each length to best-fit bins, longest first.

    A bin that receives a piece remains the best fit for that length until no more fit, and is then
    followed by a bin that had the same free space. Pieces can therefore be placed in runs.
    """
    open_bins = OpenBins(capacity)
    open_bins.add(capacity, range(sum(length_counts.values())))
    for length, count in sorted(length_counts.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, bins = open_bins.take_tightest(length)
            per_bin = min(free_space // length, count - n_placed)
            n_bins = min(len(bins), (count - n_placed) // per_bin)
            yield PlacementRun(
                length,
                n_placed,
                n_bins * per_bin,
                bins.start,
                per_bin,
                capacity - free_space,
            )
            open_bins.add(free_space - per_bin * length, bins[:n_bins])
            open_bins.add(free_space, bins[n_bins:])
            n_placed += n_bins * per_bin


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize full texts, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32). A null or empty text
    produces only the EOS token. Each row is a separate document, even with a null or duplicate id.
    Other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = shared_encoder(tokenizer_json.value).encode(batch["text"])
        n_tokens = np.diff(bounds) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(ids, bounds[1:], eos_id), lengths_to_bounds(lengths)
            ),
        }

    return map_slices(
        docs.select("doc_id", arrow_safe_text().alias("text")),
        "text",
        tokenize_batch,
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length pieces are
    ordered by a row hash, so the result is deterministic. Duplicate rows are placed separately,
    existing columns with either output name are overwritten, and empty input returns no rows.
    """
    with temporary_settings(pieces.sparkSession, _ZSTD_CONF):
        keyed = checkpoint(
            pieces.select(row_as_struct(), "length", F.xxhash64("*").alias("key"))
        )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(keyed.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    # Each length splits at most two bin ranges, and a bin holds fewer than sqrt(2 * capacity)
    # distinct lengths, so there are fewer than 3 * capacity**1.5 runs regardless of corpus size.
    runs = create_small_dataframe(
        pieces.sparkSession,
        list(best_fit_decreasing(length_counts, capacity)),
        _RUN_SCHEMA,
    )
    placements = (
        add_shuffled_offsets(keyed, keyed, "length", F.lit(1))
        .join(F.broadcast(runs), "length")
        .withColumn("nth", F.col("before") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
    )
    packed_row = (
        F.col("doc")
        .withField("sequence_id", F.expr("first_bin + nth div per_bin"))
        .withField("offset", F.expr("first_offset + nth % per_bin * length"))
    )
    return placements.select(packed_row.alias("doc")).select("doc.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and, for attention masks, its ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
