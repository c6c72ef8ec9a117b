"""A bit-level language model based on online logistic context mixing.

Texts are normalized by lowercasing A-Z, joining words with single spaces and appending a newline
as the end marker. Each predictor looks up one context (the last few bytes or the current word
prefix) in corpus-wide counts and outputs log odds for the next bit. A mixer takes their weighted
sum, with weights gated by the byte's offset in its word and the bit's offset in its byte, and an
adaptive map calibrates the result. Both keep learning within each text, using only bytes already
scored, so a score is a valid probability and is independent of the other texts being scored.

Log odds always refer to the observed bit. The mixer and map are odd functions, so this does not
leak the label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.context_counts import (
    COUNTED_BYTES,
    NUM_PREDICTORS,
    UNITS_PER_LOGIT,
    Predictions,
    RareSlots,
    SlotTable,
    to_byte_streams,
    cell_log_odds,
    count_contexts,
    lookup_predictions,
    lookup_slot_counts,
    unpack_slots,
    attach_rare_slots,
)
from gridhouse.llm.corpus import checkpoint, row_as_struct
from gridhouse.llm.words import lengths_to_bounds
from gridhouse.llm.workers import (
    Columns,
    map_partitions,
    measure_texts,
    arrow_safe_text,
    iter_batch_slices,
)
from gridhouse.runtime.scratch import workspace

_NUM_GATES = 8
_KNOTS = (1.5, 4.0)
_MIXER_RATE = 0.003
_MAP_RATE = 0.00005
_LARGEST_STEP = 0.05

_STEP_BYTES, _UNPACKED_BYTES = 256, 2048
_LANES, _WARM_UP_LANES = 16, 8
_SCORED_BYTES, _BUNDLE_BYTES = 2**23, 7 * 2**19
_RUN_BYTES, _LEAST_RUNS = 2**19, 8

_GATE_ROWS = np.eye(_NUM_GATES, dtype=np.float32) / UNITS_PER_LOGIT
_SCORE_SCHEMA = "score double, n_bytes long, bits_per_byte double"


@dataclass(frozen=True)
class ContextMixer:
    """Frequent and rare context counts, plus the initial parameters used for each text.

    ``weights`` are the mixer weights, and ``bends`` are the piecewise-linear map's coefficients.
    """

    frequent: Broadcast
    rare: RareSlots | None
    weights: np.ndarray
    bends: np.ndarray

    @property
    def log_odds(self) -> np.ndarray:
        """The log odds for the frequent contexts, indexed by cell and bit."""
        counts = lookup_slot_counts(self.frequent.value[0], [self.frequent.value])
        return cell_log_odds(counts, np.arange(counts.size))

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add a ``mixed`` struct: ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.

        Texts are scored in full, and null or empty texts as just the end marker. Identical texts
        get identical scores.
        """
        spark = docs.sparkSession
        model = replace(self, rare=None)
        if self.rare is None:
            score_col = measure_texts(
                spark, model.measure, _SCORE_SCHEMA, _SCORED_BYTES
            )
            return docs.select("*", score_col.alias("mixed"))

        @F.arrow_udf(f"array<struct<{_SCORE_SCHEMA}>>")
        def score_bundles(texts: pa.Array, rare: pa.Array) -> pa.Array:
            rare_tables = (
                unpack_slots(rare.slice(row, 1).flatten()) for row in range(len(rare))
            )
            results = (
                model.measure(bundle.values, slots)
                for bundle, slots in zip(texts, rare_tables)
            )
            scores = [pa.record_batch(result).to_struct_array() for result in results]
            bounds = lengths_to_bounds([len(result) for result in scores])
            return pa.ListArray.from_arrays(bounds, pa.concat_arrays(scores))

        num_bundles = max(
            _total_bytes(docs) // _BUNDLE_BYTES + 1,
            spark.sparkContext.defaultParallelism,
        )
        keyed_df = docs.select(
            F.pmod(F.xxhash64("doc_id", "text"), num_bundles).alias("key"),
            row_as_struct(),
        )
        bundles_df = (
            keyed_df.repartition("key")
            .groupBy("key")
            .agg(F.collect_list("doc").alias("doc"))
        )
        texts = F.transform("doc.text", lambda text: arrow_safe_text(text))
        joined_df = attach_rare_slots(bundles_df, texts, self.frequent, self.rare)
        scored_df = joined_df.select("doc", score_bundles(texts, "rare").alias("mixed"))
        return scored_df.select(F.inline(F.arrays_zip("doc", "mixed"))).select(
            "doc.*", "mixed"
        )

    def measure(self, texts: pa.Array, *rare_tables: SlotTable) -> Columns:
        """Score a batch, vectorizing across texts of similar length. Each has its own mixer."""
        tables = self._tables(*rare_tables)
        chunks = iter_batch_slices(texts, COUNTED_BYTES)
        losses = (
            self._costs(to_byte_streams(texts[chunk]), tables) for chunk in chunks
        )
        nats, sizes = map(np.concatenate, zip(*losses))
        bits_per_byte = nats / math.log(2) / sizes
        return {
            "score": -nats / math.log(10),
            "n_bytes": sizes,
            "bits_per_byte": bits_per_byte,
        }

    def read(self, streams: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each stream's log loss in nats, final weights and final map coefficients.

        ``streams`` must be sorted longest first.
        """
        return self._mix(_predict_streams(streams, self._tables()))

    def warmed_up(self, texts: DataFrame) -> "ContextMixer":
        """Fit the initial weights and map coefficients on texts that are included in the counts.

        The texts of each ``key`` form one training run, ordered by ``lot``, with their own counts
        held out. The final parameters of all runs are averaged, weighted by size in bytes.
        """
        model = replace(self, rare=None)

        def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (
                row for batch in batches for row in zip(batch["texts"], batch["rare"])
            )
            runs = (
                model._left_out(bundle.values, rare.values) for bundle, rare in rows
            )
            while lanes := sorted(islice(runs, _WARM_UP_LANES), key=len, reverse=True):
                sizes, (_, weights, bends) = list(map(len, lanes)), model._mix(
                    lanes, priced=False
                )
                lanes.clear()
                final_params = np.hstack(
                    [weights.swapaxes(0, 1).reshape(len(sizes), -1), bends.T]
                )
                yield {"size": sizes, "ends": final_params.tolist()}

        sorted_texts = F.sort_array(F.collect_list(F.struct("lot", "text"))).text
        bundles_df = (
            texts.repartition("key").groupBy("key").agg(sorted_texts.alias("texts"))
        )
        bundles_df = attach_rare_slots(
            bundles_df, F.col("texts"), self.frequent, self.rare
        )
        with workspace(texts.sparkSession) as materializer:
            fitted_df = checkpoint(
                map_partitions(
                    bundles_df, fit_partition, "size long, ends array<double>"
                ),
                materializer,
            )
            # Sum as decimals so the result does not depend on row order.
            weighted_sum = F.sum(
                (F.col("col") * F.col("size")).cast("decimal(28, 8)")
            ).cast("double")
            by_param = fitted_df.select("size", F.posexplode("ends")).groupBy("pos")
            means = sorted(by_param.agg(weighted_sum / F.sum("size")).collect())
        if not means:
            return self
        weights, bends = np.split(
            np.float32([mean for _, mean in means]), [self.weights.size]
        )
        return replace(self, weights=weights.reshape(self.weights.shape), bends=bends)

    def _tables(self, *rare_tables: SlotTable) -> list[SlotTable]:
        if self.rare is not None:
            raise ValueError(
                "This model's rare contexts are in a Spark table. Use with_scores."
            )
        return [self.frequent.value, *rare_tables]

    def _costs(
        self, streams: list[bytes], tables: list[SlotTable]
    ) -> tuple[np.ndarray, np.ndarray]:
        predictions = _predict_streams(streams, tables)
        sizes = np.array(list(map(len, streams)), np.int64)
        longest_first = np.argsort(-sizes)
        nats = np.zeros(len(streams))
        for start in range(0, len(streams), _LANES):
            lanes = longest_first[start : start + _LANES]
            nats[lanes] = self._mix([predictions[lane] for lane in lanes])[0]
        return nats, sizes

    def _left_out(self, texts: pa.Array, rare: pa.Array | None) -> Predictions:
        tables = self._tables() if rare is None else self._tables(unpack_slots(rare))
        streams = [
            stream
            for chunk in iter_batch_slices(texts)
            for stream in to_byte_streams(texts[chunk])
        ]
        return lookup_predictions(streams, tables, leave_out=True)

    def _mix(
        self, streams: list[Predictions], priced: bool = True
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = np.repeat(self.weights[:, None], len(streams), axis=1)
        bends = np.repeat(self.bends[:, None], len(streams), axis=1)
        sizes = np.array([len(stream) for stream in streams])
        nats = np.zeros(len(streams))
        scratch = _allocate_aligned(
            NUM_PREDICTORS + len(_KNOTS) + 2, len(streams), _STEP_BYTES, 8
        )
        valid_mask = np.ones((len(streams), 1, _STEP_BYTES), np.float32)
        num_active = len(streams)
        for start, (log_odds, depths) in zip(
            range(0, sizes[0], _STEP_BYTES), _iter_step_batches(streams)
        ):
            if sizes[num_active - 1] < start + _STEP_BYTES:
                num_active = np.count_nonzero(sizes > start)
                valid_mask[:] = (
                    np.arange(start, start + _STEP_BYTES) < sizes[:, None, None]
                )
            inverse_probs = _gradient_step(
                log_odds[:, :num_active],
                depths[:num_active],
                weights[:, :num_active],
                bends[:, :num_active],
                scratch[:, :num_active],
            )
            if priced:
                nats[:num_active] += (
                    valid_mask[:num_active] @ np.log(inverse_probs, out=inverse_probs)
                ).sum(axis=(1, 2))
        return nats, weights, bends


def train_context_mixer(docs: DataFrame, slot_bits: int = 18) -> ContextMixer:
    """Count the contexts of every byte in ``text``, and fit the mixer's initial parameters.

    At most ``2**slot_bits`` slots per predictor, on average, are broadcast and the rest are joined.
    This split does not affect scores. The initial weights are fitted on all texts, in runs of about
    512 KiB, each with its own counts held out so that the mixer does not overfit to long contexts.
    Duplicate rows are counted separately. Empty input yields a uniform model.
    """
    texts_df = docs.select("doc_id", arrow_safe_text().alias("text"))
    n_bytes = _total_bytes(docs)
    frequent, rare = count_contexts(
        texts_df.select("text"), n_bytes, NUM_PREDICTORS << slot_bits
    )
    model = ContextMixer(
        docs.sparkSession.sparkContext.broadcast(frequent),
        rare,
        np.full((NUM_PREDICTORS, _NUM_GATES, 8), 1 / NUM_PREDICTORS, np.float32),
        np.zeros(len(_KNOTS), np.float32),
    )
    num_runs = max(n_bytes // _RUN_BYTES, _LEAST_RUNS)
    doc_hash = F.xxhash64("doc_id", "text")
    return model.warmed_up(
        texts_df.select(
            F.pmod(doc_hash, num_runs).alias("key"), doc_hash.alias("lot"), "text"
        )
    )


def _total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(arrow_safe_text()) + 1)).first()[0] or 0


def _predict_streams(
    streams: list[bytes], tables: list[SlotTable]
) -> list[Predictions]:
    predictions = lookup_predictions(streams, tables)
    bounds = lengths_to_bounds([len(stream) for stream in streams])
    return [predictions[start:stop] for start, stop in pairwise(bounds.tolist())]


def _iter_step_batches(
    streams: list[Predictions],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield zero-padded mini-batches of log odds and depths from streams sorted longest first."""
    for offset in range(0, len(streams[0]), _UNPACKED_BYTES):
        chunk = slice(offset, offset + _UNPACKED_BYTES)
        active = [stream for stream in streams if len(stream) > offset]
        shape = (
            len(active),
            math.ceil(len(active[0].rows[chunk]) / _STEP_BYTES) * _STEP_BYTES,
        )
        packed = np.empty((NUM_PREDICTORS, *shape), np.int64)
        depths = np.zeros(shape, np.int64)
        for lane, stream in enumerate(active):
            values = stream.odds.take(stream.rows[chunk], axis=0)
            packed[:, lane, : len(values)], packed[:, lane, len(values) :] = values.T, 0
            depths[lane, : len(values)] = stream.depths[chunk]
        log_odds = packed[..., None].view(np.int8)
        for start in range(0, shape[1], _STEP_BYTES):
            yield log_odds[:, :, start : start + _STEP_BYTES], depths[
                :, start : start + _STEP_BYTES
            ]


def _gradient_step(
    log_odds: np.ndarray,
    depths: np.ndarray,
    weights: np.ndarray,
    bends: np.ndarray,
    scratch: np.ndarray,
) -> np.ndarray:
    """Apply one gradient descent step to ``weights`` and ``bends`` in place.

    Returns 1 / probability by lane, byte and bit, computed before the update. Every step reuses
    the ``scratch`` buffer so that it stays in the CPU cache.
    """
    inputs = scratch[:NUM_PREDICTORS]
    ramps = scratch[NUM_PREDICTORS:-2]
    mixed = scratch[-2]
    term = scratch[-1]
    inputs[:] = log_odds
    scaled_weights = (weights * _GATE_ROWS[0, 0]).reshape(NUM_PREDICTORS, -1, 8)
    gate_indices = depths + np.arange(0, scaled_weights.shape[1], _NUM_GATES)[:, None]
    scaled_weights[0].take(gate_indices, axis=0, out=mixed, mode="wrap")
    mixed *= inputs[0]
    for predictor in range(1, NUM_PREDICTORS):
        scaled_weights[predictor].take(gate_indices, axis=0, out=term, mode="wrap")
        term *= inputs[predictor]
        mixed += term
    for knot, ramp in zip(_KNOTS, ramps):
        mixed.clip(-knot, knot, out=ramp)
    for coefficient, ramp in zip(bends[..., None, None], ramps):
        mixed += np.multiply(coefficient, ramp, out=term)
    error = np.exp(np.negative(mixed, out=mixed).clip(-30, 30, out=mixed), out=mixed)
    inverse_probs = np.add(error, 1, out=term)
    error /= inverse_probs

    bends += _clip_step(_MAP_RATE * np.einsum("lbi,klbi->kl", error, ramps))
    inputs *= error
    gates = _GATE_ROWS.take(depths, axis=0, out=mixed, mode="wrap")
    weights += _clip_step(_MIXER_RATE * (gates.transpose(0, 2, 1) @ inputs))
    return inverse_probs


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialized array, aligned to a cache line for faster SIMD operations."""
    buffer = np.empty(math.prod(shape) + 16, np.float32)
    return np.ndarray(shape, np.float32, buffer, -buffer.ctypes.data % 64)


def _clip_step(step: np.ndarray) -> np.ndarray:
    return step.clip(-_LARGEST_STEP, _LARGEST_STEP)
