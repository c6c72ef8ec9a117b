"""Remove passages that are exact or near duplicates of a passage in another document.

1. Build compact windows for each document, using several hash functions.
2. As a fast path, join each window to the first document with the same signature, so a passage in
   a million documents produces a million rows. Documents are ordered by a hash.
3. Use an interval join to find passages that share enough min-hashes with a single passage of that
   source, then verify their Jaccard similarity.
4. The first document with a signature may be a false positive, so check for exact duplicates among
   the remaining passages that share all their min-hashes with some document.
5. Search for the remaining passages that share enough min-hashes with any documents among all such
   passages in earlier documents. Exact copies are represented by their originals, and a prefix
   filter prunes only pairs that cannot be similar. Each search stops at the first matching source.

At most one document keeps an exactly duplicated passage. A near duplicate is missed only if it
shares too few min-hashes with its source, regardless of other documents. All matches are verified.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.llm.compact_windows import build_compact_windows, sliding_jaccard
from gridhouse.llm.corpus import checkpoint
from gridhouse.llm.prefix_filter import (
    TokenSpans,
    find_first_matches,
    select_rarest_tokens,
    min_set_sizes,
)
from gridhouse.llm.shared_keys import find_shared_records
from gridhouse.llm.words import (
    Words,
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    raw_bytes,
    find_true_runs,
    window_hashes,
    word_hashes,
    word_starts,
)
from gridhouse.llm.workers import (
    Columns,
    map_partitions,
    map_slices,
    measure_texts,
    arrow_safe_text,
    iter_batch_slices,
)
from gridhouse.runtime.scratch import Materializer, workspace

_HASH_BYTES, _USUAL_WORD_BYTES = 8, 6
_WINDOW_SCHEMA = "signature long, doc long, anchor int, start int, stop int"
_PAIR_COLUMNS = ["doc", "doc_id", "source", "source_id"]
_MATCH_SCHEMA = """doc long, doc_id long, source long, source_id long, shift int, start int, stop int,
            similarity double"""
_SHINGLE_SCHEMA = "shingle long, doc long, at int, smallest int"
_PROBE_SCHEMA = (
    "doc long, block int, shingle long, small boolean, size int, starts array<int>"
)
_PROBE_JOIN_KEYS = ["shingle", "small"]

_TILE_ROWS, _GROWTH = 512, 16


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching thresholds and MinHash settings for passage deduplication.

    Two passages of ``passage_words`` words are duplicates if their shingle sets, after ASCII
    lowercasing, reach the Jaccard ``similarity`` threshold. They are compared if at least ``votes``
    of the ``hashes`` match, which for duplicates has a probability of 0.998 or more by default.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    votes: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def find_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return the spans of each ``text`` that are shared with another document.

    A span is a run of overlapping passages covering the words ``[start, stop)`` of ``doc_id``, and
    ``similarity`` is their minimum. ``doc`` is the document key, a hash of id and text. ``source``
    and ``source_id`` identify the document containing the original, which is the document itself
    if the span is the original. When an entire duplicate aligns with a single source span, that
    span begins at ``start + shift``.
    """
    spark = docs.sparkSession
    texts = docs.select(_document_key(), "doc_id", arrow_safe_text().alias("text"))
    with workspace(spark) as store:
        candidate_pairs, near_candidates, exact_candidates = _find_minhash_candidates(
            texts, config, store
        )
        candidate_keys = near_candidates.select("doc").distinct()
        hashes_col = measure_texts(spark, _hash_words, "words binary").words.alias(
            "words"
        )
        candidate_docs = texts.join(candidate_keys, "doc", "left_semi").dropDuplicates(
            ["doc"]
        )
        words = checkpoint(candidate_docs.select("doc", "doc_id", hashes_col), store)

        with workspace(spark) as temp_store:
            verified = checkpoint(
                _verify_candidates(candidate_pairs, words, config, temp_store), store
            )
        fast_matches = verified.filter("NOT copy").drop("copy")
        with workspace(spark) as temp_store:
            exact_matches = checkpoint(
                _match_exact_duplicates(
                    _subtract_ranges(exact_candidates, fast_matches),
                    words,
                    config,
                    temp_store,
                ),
                store,
            )
        exact_duplicates = exact_matches.filter("doc != source")
        unmatched = _subtract_ranges(near_candidates, fast_matches, exact_duplicates)
        deduplicated = checkpoint(
            _subtract_ranges(
                near_candidates, verified.filter("copy"), exact_duplicates
            ),
            store,
        )
        near_matches = fast_matches.unionByName(
            _search_similar_passages(unmatched, deduplicated, words, config, store)
        )
        source_bounds = {
            bound: F.col(bound) + F.col("shift") for bound in ("start", "stop")
        }
        originals = near_matches.withColumns(
            {
                "doc": F.col("source"),
                "doc_id": F.col("source_id"),
                "shift": F.lit(0),
                **source_bounds,
            }
        )
        matches = near_matches.unionByName(originals).unionByName(
            exact_matches, allowMissingColumns=True
        )
        return checkpoint(
            matches.withColumn("stop", F.col("stop") + (config.passage_words - 1))
        )


def remove_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``text`` with duplicate passages removed.

    ``repeated_words`` counts the words shared with another document, as either source or duplicate,
    and ``removed_words`` counts those removed. ``source_ids`` lists the source documents, and
    ``passages`` lists the duplicate spans as returned by ``find_passages``.

    Full texts are searched. Null, empty and short texts are unchanged, as are duplicates within a
    single text. Rows with the same id and text count as one document and get the same result. All
    other rows are separate documents, even with null or duplicate ids. Other columns are ignored,
    and empty input returns no rows.
    """
    matches = find_passages(docs, config)
    span = F.struct("start", "stop", "source_id", "shift", "similarity")
    duplicates = matches.filter("doc != source")
    spans_by_doc = duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_list(span)).alias("passages")
    )
    merged_spans = find_overlaps(matches, ["doc"])
    word_counts = merged_spans.groupBy("doc").agg(
        F.sum(F.col("stop") - F.col("start")).alias("repeated")
    )
    annotated_docs = (
        docs.select(_document_key(), "doc_id", F.make_valid_utf8("text").alias("text"))
        .join(word_counts.join(spans_by_doc, "doc", "left"), "doc", "left")
        .withColumn("passages", F.coalesce("passages", F.array()))
    )
    strip_udf = F.arrow_udf(_strip_passages, "removed_words long, text string")
    return annotated_docs.withColumn("cut", strip_udf("text", "passages")).select(
        "doc_id",
        F.zeroifnull("repeated").alias("repeated_words"),
        "cut.removed_words",
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_ids"),
        "passages",
        "cut.text",
    )


def find_overlaps(
    intervals: DataFrame, keys: list[str], min_depth: int = 1, weight: str = "1"
) -> DataFrame:
    """Return the maximal ranges per key where the total interval weight is at least ``min_depth``.

    Intervals are half-open, ``[start, stop)``. Endpoints are aggregated first, so the sweep line
    processes at most one row per position regardless of the number of intervals.
    """
    return _sweep_events(_build_sweep_events(intervals, keys, weight), keys, min_depth)


def _build_sweep_events(
    intervals: DataFrame, keys: list[str], weight: str = "1"
) -> DataFrame:
    return (
        intervals.filter("start < stop")
        .selectExpr(*keys, f"stack(2, start, {weight}, stop, -{weight}) AS (at, step)")
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )


def _sweep_events(steps: DataFrame, keys: list[str], min_depth: int) -> DataFrame:
    sweep_window = Window.partitionBy(keys).orderBy("at")
    return (
        steps.withColumn("level", F.sum("step").over(sweep_window))
        .filter(f"(level >= {min_depth}) != (level - step >= {min_depth})")
        .withColumn("stop", F.lead("at").over(sweep_window))
        .filter(F.col("level") >= min_depth)
        .select(*keys, F.col("at").alias("start"), "stop")
    )


def _subtract_ranges(passages: DataFrame, *exclusions: DataFrame) -> DataFrame:
    """Subtract the ranges in ``exclusions`` from each document's disjoint ranges."""
    weighted = passages.selectExpr("doc", "start", "stop", "1 AS weight")
    for excluded in exclusions:
        weighted = weighted.union(
            excluded.selectExpr("doc", "start", "stop", "-1 AS weight")
        )
    return find_overlaps(weighted, ["doc"], weight="weight")


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("doc")


def _find_minhash_candidates(
    texts: DataFrame, config: PassageSearchConfig, store: Materializer
) -> list[DataFrame]:
    """Return candidate pairs, near-duplicate candidates and exact-duplicate candidates.

    These share, respectively, enough min-hashes with a single source, enough min-hashes with any
    documents, and all their min-hashes with any documents.
    """
    with workspace(texts.sparkSession) as temp_store:
        shared_windows = _find_shared_windows(texts, config, temp_store)
        aligned = shared_windows.filter("doc != source").selectExpr(
            "doc",
            "source",
            "shift",
            "greatest(start, source_start - shift) AS start",
            "least(stop, source_stop - shift) AS stop",
        )
        events = checkpoint(_build_sweep_events(shared_windows, ["doc"]), temp_store)
        candidate_pairs = find_overlaps(
            aligned, ["doc", "source", "shift"], config.votes
        )
        candidate_ranges = (
            _sweep_events(events, ["doc"], min_depth)
            for min_depth in (config.votes, config.hashes)
        )
        return [
            checkpoint(passages, store)
            for passages in (candidate_pairs, *candidate_ranges)
        ]


def _find_shared_windows(
    texts: DataFrame, config: PassageSearchConfig, store: Materializer
) -> DataFrame:
    """Return windows whose signature occurs in multiple documents, each with its source window."""

    def build_windows(batch: pa.RecordBatch) -> Columns:
        window_params = config.passage_words, config.shingle_words, config.hashes
        windows = build_compact_windows(batch["text"], *window_params)
        return {**windows, "doc": batch["doc"].to_numpy()[windows["text"]]}

    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _USUAL_WORD_BYTES
    estimated_rows = 2 * config.hashes * n_words // (config.width + 1)
    docs = texts.select("doc", "text")
    source_cols = ("anchor", "start", "stop")
    shared = find_shared_records(
        docs, "text", build_windows, _WINDOW_SCHEMA, estimated_rows, store, source_cols
    )
    return shared.withColumn("shift", F.col("source_anchor") - F.col("anchor"))


def _hash_words(texts: pa.Array) -> Columns:
    words = Words(pc.ascii_lower(texts))
    return {"words": to_binary_array(word_hashes(words.flat), words.bounds)}


def _slice_word_hashes(first_word: Column, config: PassageSearchConfig) -> Column:
    """Return the word hashes covering ``stop - start`` consecutive passages from ``first_word``."""
    n_words = F.col("stop") - F.col("start") + config.passage_words - 1
    return F.substring("words", first_word * _HASH_BYTES + 1, n_words * _HASH_BYTES)


def _unpack_word_hashes(excerpts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = raw_bytes(excerpts)
    return data.view(np.uint64), bounds // _HASH_BYTES


def _verify_candidates(
    candidates: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Return the candidate subranges in which every passage meets the similarity threshold.

    Subranges with the same shingle sets as their source are emitted again with ``copy`` set.
    """

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        (own_hashes, bounds), (other_hashes, _) = _unpack_word_hashes(
            batch["own"]
        ), _unpack_word_hashes(batch["other"])
        shingles = (
            window_hashes(hashes, config.shingle_words)
            for hashes in (own_hashes, other_hashes)
        )
        similarity = sliding_jaccard(*shingles, config.width)
        passage_starts = concat_ranges(
            bounds[:-1], np.diff(bounds) - config.passage_words + 1
        )
        is_match = np.zeros(len(similarity), bool)
        is_match[passage_starts] = similarity[passage_starts] >= config.similarity
        match_runs = find_true_runs(is_match)
        copy_runs = find_true_runs(is_match & (similarity == 1))
        min_similarity = np.minimum.reduceat(
            np.where(is_match, similarity, 1.0), match_runs[0]
        )
        starts, stops = np.concatenate([match_runs, copy_runs], axis=1)
        rows = np.searchsorted(bounds, starts, "right") - 1
        offsets = batch["start"].to_numpy()[rows] - bounds[rows]
        return {
            **{name: batch[name].take(rows) for name in (*_PAIR_COLUMNS, "shift")},
            "start": starts + offsets,
            "stop": stops + offsets,
            "similarity": np.append(min_similarity, np.ones(len(copy_runs[0]))),
            "copy": np.arange(len(starts)) >= len(min_similarity),
        }

    own_words = _slice_word_hashes(F.col("start"), config)
    other_words = _slice_word_hashes(F.expr("start + shift"), config)
    excerpts = candidates.join(words, "doc").select(
        *candidates.columns, "doc_id", own_words.alias("own")
    )
    pairs = (
        checkpoint(excerpts, store)
        .join(words.toDF("source", "source_id", "words"), "source")
        .select(*_PAIR_COLUMNS, "shift", "start", "own", other_words.alias("other"))
    )
    return map_slices(pairs, "own", verify_batch, f"{_MATCH_SCHEMA}, copy boolean")


def _match_exact_duplicates(
    unmatched: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Match each remaining passage to the first passage with identical words."""

    def hash_passages(batch: pa.RecordBatch) -> Columns:
        hashes, bounds = _unpack_word_hashes(batch["own"])
        counts = np.diff(bounds) - config.passage_words + 1
        rows = np.repeat(np.arange(len(batch)), counts)
        digests = window_hashes(hashes, config.passage_words).view(np.int64)
        return {
            "doc": batch["doc"].take(rows),
            "doc_id": batch["doc_id"].take(rows),
            "start": concat_ranges(batch["start"].to_numpy(), counts),
            "digest": digests[concat_ranges(bounds[:-1], counts)],
        }

    own_words = _slice_word_hashes(F.col("start"), config).alias("own")
    excerpts = unmatched.join(words, "doc").select("doc", "doc_id", "start", own_words)
    schema = "doc long, doc_id long, start int, digest long"
    passages = checkpoint(map_slices(excerpts, "own", hash_passages, schema), store)
    sources = (
        passages.groupBy("digest")
        .agg(F.min("doc"), F.min_by("doc_id", "doc"), F.max("doc"))
        .toDF("digest", "source", "source_id", "last")
        .filter("source != last")
    )
    matched = passages.join(checkpoint(sources, store), "digest")
    unit_intervals = matched.withColumn("stop", F.col("start") + 1)
    return find_overlaps(unit_intervals, _PAIR_COLUMNS).withColumn(
        "similarity", F.lit(1.0)
    )


def _search_similar_passages(
    queries: DataFrame,
    corpus: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Match each query passage to the first document with a similar passage in ``corpus``.

    All documents are scanned in key ranges of increasing size, and a query is dropped after its
    first match. This avoids an all-pairs comparison within large clusters of near duplicates.
    """
    with workspace(words.sparkSession) as temp_store:
        postings = _find_shared_shingles(corpus, words, config, temp_store)
        probes = checkpoint(_build_probes(queries, postings, words, config), temp_store)
        candidates = checkpoint(
            _find_probe_candidates(postings, probes, config), temp_store
        )
        max_candidates = (
            candidates.groupBy(_PROBE_JOIN_KEYS).count().agg(F.max("count")).first()[0]
        )

        matches = None
        for key_filter in _iter_key_ranges(max_candidates or 0):
            pending_probes = (
                probes
                if matches is None
                else checkpoint(_open(probes, matches, config), temp_store)
            )
            tiles = _tiles(
                pending_probes, candidates.filter(key_filter), words, config, temp_store
            )
            new_matches = checkpoint(_find_first_matches(tiles, config), temp_store)
            matches = new_matches if matches is None else matches.union(new_matches)

        alignment_window = Window.partitionBy("doc", "source", "shift").orderBy("start")
        spans = (
            matches.withColumn(
                "run", F.col("start") - F.row_number().over(alignment_window)
            )
            .groupBy(*_PAIR_COLUMNS, "shift", "run")
            .agg(
                *(F.min(name).alias(name) for name in ("start", "similarity")),
                F.max("stop").alias("stop"),
            )
        )
        return checkpoint(spans.drop("run"), store)


def _iter_key_ranges(max_candidates: int) -> Iterator[Column]:
    """Yield filters that split the document key space into ascending ranges of increasing size.

    The first range is sized for at most one tile of candidates for the most frequent shingle.
    """
    boundaries = [2**64]
    while max_candidates * boundaries[0] > _TILE_ROWS * 2**64:
        boundaries.insert(0, boundaries[0] // _GROWTH)
    for low, high in zip([0, *boundaries], boundaries):
        yield F.col("doc").between(low - 2**63, high - 2**63 - 1)


def _find_shared_shingles(
    passages: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Return every occurrence of the shingles that appear in passages of multiple documents."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, bounds = _unpack_word_hashes(batch["own"])
        shingles = window_hashes(hashes, config.shingle_words).view(np.int64)
        counts = np.diff(bounds) - config.shingle_words + 1
        positions, passage_starts = (
            concat_ranges(bounds[:-1], n) for n in (counts, counts - config.width + 1)
        )
        return {
            "doc": np.repeat(batch["doc"].to_numpy(), counts),
            "at": concat_ranges(batch["start"].to_numpy(), counts),
            "shingle": shingles[positions],
            "smallest": min_set_sizes(shingles, passage_starts, config.width)[
                positions
            ],
        }

    own_words = _slice_word_hashes(F.col("start"), config).alias("own")
    excerpts = passages.join(words, "doc").select("doc", "start", own_words)
    n_shingles = F.sum(F.col("stop") - F.col("start") + (config.width - 1))
    estimated_rows = passages.agg(n_shingles).first()[0] or 0
    with workspace(words.sparkSession) as temp_store:
        excerpts = checkpoint(excerpts, temp_store)
        return find_shared_records(
            excerpts, "own", extract_shingles, _SHINGLE_SCHEMA, estimated_rows, store
        )


def _build_probes(
    queries: DataFrame,
    postings: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return each passage's prefix shingles; any earlier similar passage contains at least one.

    Each row lists the ``starts`` of all passages that probe a shingle in one ``block`` of the text,
    and the maximum set ``size`` that can match. ``small`` is set if only a passage with duplicate
    shingles can have a set that small.
    """

    def select_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes, bounds = _unpack_word_hashes(batch["words"])
        shingles = window_hashes(hashes, config.shingle_words).view(np.int64)

        def flatten_fields(name: str) -> list[np.ndarray]:
            doc_offsets = np.repeat(bounds[:-1], batch[name].value_lengths().to_numpy())
            return [
                doc_offsets,
                *(field.to_numpy() for field in batch[name].flatten().flatten()),
            ]

        doc_offsets, shared_positions, shared_counts = flatten_fields("known")
        counts = np.zeros(len(shingles), np.int64)
        counts[doc_offsets + shared_positions] = shared_counts
        doc_offsets, start, stop = flatten_fields("sought")
        passage_starts = concat_ranges(doc_offsets + start, stop - start)
        prefix_batches = list(
            select_rarest_tokens(
                shingles, counts, passage_starts, config.width, config.similarity
            )
        )
        if not prefix_batches:
            return
        starts, positions, max_sizes = map(np.concatenate, zip(*prefix_batches))
        rows = np.searchsorted(bounds, starts, "right") - 1
        blocks = (positions - bounds[rows]) // config.width
        keys = np.stack([shingles[positions], max_sizes < config.width, blocks, rows])
        order = np.lexsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[:, order], prepend=-1).any(axis=0))
        shingle, is_small, block, row = keys[:, order[group_starts]]
        starts = (starts - bounds[rows])[order].astype(np.int32)
        yield {
            "doc": batch["doc"].take(row),
            "block": block,
            "shingle": shingle,
            "small": is_small > 0,
            "size": np.maximum.reduceat(max_sizes[order], group_starts),
            "starts": pa.ListArray.from_arrays(
                np.append(group_starts, len(starts)), starts
            ),
        }

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["words"])
        )
        return (
            columns for batch_slice in slices for columns in select_probes(batch_slice)
        )

    def collect_by_doc(df: DataFrame, name: str, *columns: str) -> DataFrame:
        by_doc = df.repartition("doc").groupBy("doc")
        return by_doc.agg(F.collect_list(F.struct(*columns)).alias(name))

    shingle_counts = collect_by_doc(
        postings.filter("doc > source"), "known", "at", "count"
    )
    query_docs = (
        collect_by_doc(queries, "sought", "start", "stop")
        .join(shingle_counts, "doc")
        .join(words, "doc")
    )
    return map_partitions(query_docs, process_partition, _PROBE_SCHEMA)


def _find_probe_candidates(
    postings: DataFrame, probes: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return all passages that contain a probed shingle and could match a later passage.

    A passage spans the end of one passage-length block and the start of the next, so the first and
    last occurrence in each block are sufficient. Occurrences in passages with duplicate shingles
    are emitted again with ``small`` set, for probes that only such passages can match. ``size`` is
    the minimum shingle set size of the passages.
    """
    probe_limits = probes.groupBy("shingle").agg(
        F.max("doc").alias("last"), F.max("size").alias("size")
    )
    small_flags = F.when(
        F.min("smallest") < config.width, F.lit([False, True])
    ).otherwise(F.lit([False]))
    return (
        postings.join(probe_limits, "shingle")
        .filter("doc < last AND smallest <= size")
        .groupBy("shingle", "doc", F.expr(f"at DIV {config.width}"))
        .agg(
            F.array_distinct(F.array(F.min("at"), F.max("at"))).alias("places"),
            F.min("smallest").alias("size"),
            small_flags.alias("kinds"),
        )
        .withColumn("at", F.explode("places"))
        .selectExpr(
            "doc",
            "shingle",
            "explode(kinds) AS small",
            "size",
            f"greatest(at - {config.width - 1}, 0) AS start",
            "at + 1 AS stop",
        )
    )


def _open(
    probes: DataFrame, matches: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return the probes with already matched passages removed."""
    block_expr = f"int(start DIV {config.width})"
    matched_starts = (
        matches.selectExpr(
            "doc", "start", f"explode(array({block_expr}, {block_expr} + 1)) AS block"
        )
        .groupBy("doc", "block")
        .agg(F.collect_list("start").alias("settled"))
    )
    unmatched_starts = F.array_except("starts", F.coalesce("settled", F.array()))
    pending_probes = probes.join(matched_starts, ["doc", "block"], "left").withColumn(
        "starts", unmatched_starts
    )
    return pending_probes.filter(F.size("starts") > 0).drop("settled")


def _tiles(
    probes: DataFrame,
    candidates: DataFrame,
    words: DataFrame,
    config: PassageSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Group each shingle's probes and candidates into bounded-size tiles, with their word hashes."""

    def compute_key_stats(
        df: DataFrame, side: str, agg_fn: Callable[[str], Column]
    ) -> DataFrame:
        n_tiles = F.ceil(F.count("*") / _TILE_ROWS)
        stats = df.groupBy(_PROBE_JOIN_KEYS).agg(agg_fn("doc"), agg_fn("size"), n_tiles)
        return stats.toDF(
            *_PROBE_JOIN_KEYS, f"{side}_doc", f"{side}_size", f"{side}_tiles"
        )

    def assign_tiles(
        df: DataFrame, side: str, opposite_side: str, predicate: str
    ) -> DataFrame:
        salt_expr = f"pmod(xxhash64(doc, start), {side}_tiles) AS {side}_tile"
        replicate_expr = (
            f"explode(sequence(0, {opposite_side}_tiles - 1)) AS {opposite_side}_tile"
        )
        return (
            df.join(eligible_keys, _PROBE_JOIN_KEYS)
            .filter(predicate)
            .selectExpr(*df.columns, salt_expr, replicate_expr)
        )

    def collect_spans(condition: Column, *extra_cols: str) -> Column:
        span = F.struct("doc", "start", "doc_id", "size", "words", *extra_cols)
        return F.collect_list(F.when(condition, span))

    key_stats = compute_key_stats(probes, "own", F.max).join(
        compute_key_stats(candidates, "other", F.min), _PROBE_JOIN_KEYS
    )
    eligible_keys = checkpoint(
        key_stats.filter("other_doc < own_doc AND other_size <= own_size"), store
    )
    spans = probes.withColumns(
        {"start": F.array_min("starts"), "stop": F.array_max("starts") + 1}
    )
    tiled_probes = assign_tiles(
        spans, "own", "other", "other_doc < doc AND other_size <= size"
    )
    tiled_candidates = assign_tiles(
        candidates, "other", "own", "doc < own_doc AND size <= own_size"
    )
    tile_keys = [*_PROBE_JOIN_KEYS, "own_tile", "other_tile"]
    is_probe = F.col("starts").isNotNull()
    return (
        tiled_probes.unionByName(tiled_candidates, allowMissingColumns=True)
        .join(words, "doc")
        .withColumn("words", _slice_word_hashes(F.col("start"), config))
        .repartition(*tile_keys)
        .groupBy(tile_keys)
        .agg(
            collect_spans(is_probe, "starts").alias("own"),
            F.sort_array(collect_spans(~is_probe)).alias("other"),
        )
        .select("own", "other")
    )


def _find_first_matches(tiles: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Compare each query passage with its candidates in order and keep the first matching source."""

    def unpack_spans(
        span_lists: pa.Array,
    ) -> tuple[TokenSpans, Callable[[str], pa.Array]]:
        get_field = span_lists.flatten().field
        hashes, bounds = _unpack_word_hashes(get_field("words"))
        spans = TokenSpans(
            tokens=window_hashes(hashes, config.shingle_words),
            groups=lengths_to_bounds(span_lists.value_lengths().to_numpy()),
            docs=get_field("doc").to_numpy(),
            origins=bounds[:-1],
            n_runs=np.diff(bounds) - config.passage_words + 1,
            sizes=get_field("size").to_numpy(),
        )
        return spans, get_field

    def match_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        (own, own_field), (other, other_field) = unpack_spans(
            batch["own"]
        ), unpack_spans(batch["other"])
        own_starts = own_field("start").to_numpy()
        other_starts = other_field("start").to_numpy()
        rows = np.repeat(
            np.arange(len(own.docs)), own_field("starts").value_lengths().to_numpy()
        )
        query_mask = np.zeros((len(own.docs), own.n_runs.max(initial=0)), bool)
        query_mask[
            rows, own_field("starts").flatten().to_numpy() - own_starts[rows]
        ] = True
        matches = find_first_matches(
            own, query_mask, other, config.width, config.similarity
        )
        for own_idx, own_offsets, other_idx, other_offsets, similarity in matches:
            starts = own_starts[own_idx] + own_offsets
            yield {
                "doc": own.docs[own_idx],
                "doc_id": own_field("doc_id").take(own_idx),
                "source": other.docs[other_idx],
                "source_id": other_field("doc_id").take(other_idx),
                "shift": other_starts[other_idx] + other_offsets - starts,
                "start": starts,
                "stop": starts + 1,
                "similarity": similarity,
            }

    match = F.struct("source", "source_id", "shift", "similarity")
    return (
        map_partitions(
            tiles,
            lambda batches: chain.from_iterable(map(match_batch, batches)),
            _MATCH_SCHEMA,
        )
        .groupBy("doc", "doc_id", "start", "stop")
        .agg(
            F.min_by(match, F.struct("source", -F.col("similarity"), "shift")).alias(
                "match"
            )
        )
        .select("doc", "doc_id", "start", "stop", "match.*")
    )


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    ranges = zip(
        *(
            passages.flatten().field(bound).to_numpy().tolist()
            for bound in ("start", "stop")
        )
    )
    ranges_per_text = (
        list(islice(ranges, count)) for count in passages.value_lengths().to_pylist()
    )
    results = map(
        _remove_word_ranges, texts.cast(pa.large_binary()).to_pylist(), ranges_per_text
    )
    return pa.array(
        results, pa.struct({"removed_words": pa.int64(), "text": texts.type})
    )


def _remove_word_ranges(
    data: bytes | None, passages: list[tuple[int, int]]
) -> tuple[int, bytes | None]:
    """Remove word ranges and their trailing whitespace; return the removed word count and the text.

    ``passages`` must be sorted by start.
    """
    if not passages:
        return 0, data
    offsets = np.concatenate([[0], word_starts(data)[1:], [len(data)]])
    segments, n_removed, cursor = [], 0, 0
    for start, stop in passages:
        start = max(start, cursor)
        stop = max(stop, cursor)
        segments.append(data[offsets[cursor] : offsets[start]])
        n_removed, cursor = n_removed + stop - start, stop
    return n_removed, b"".join([*segments, data[offsets[cursor] :]])
