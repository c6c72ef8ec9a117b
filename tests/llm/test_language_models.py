"""Tests for unigram and context-mixing language model scoring."""

import math
import random
import string
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridhouse.llm import context_counts, context_mixing, queries
from gridhouse.llm.context_counts import (
    CONTEXT_ORDERS,
    UNITS_PER_LOGIT,
    to_byte_streams,
    lookup_predictions,
)
from gridhouse.llm.context_mixing import train_context_mixer
from gridhouse.llm.unigram import score_by_word_counts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    lower_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)

ROWS = make_document_rows(generate_text(n, 200) for n in range(160))


def reference_scores(rows: list[tuple], training_rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        token for row in training_rows for token in [*lower_words(row[1]), None]
    )
    total, scored = counts.total(), []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        scored.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), total, score)
        )
    return scored


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(make_documents_df(spark, ROWS), slot_bits=14)


def test_score_language_excludes_held_out_fold_from_training(spark, tmp_path):
    rows = ROWS + make_edge_case_rows()
    scored = queries.score_language(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()
    expected = reference_scores(rows, [row for row in rows if not is_held_out(row[0])])
    assert_same_rows([(row.doc_id, *row[2:6]) for row in scored], expected)
    assert all(
        row.held_out == is_held_out(row.doc_id) and -1e6 < row.score < 0
        for row in scored
    )


@pytest.mark.parametrize("training", [ROWS[:100], []], ids=["some", "none"])
def test_rare_word_join_gives_exact_scores(spark, training):
    docs_df = make_documents_df(spark, ROWS)
    training_df = make_documents_df(spark, training)
    scored_df = score_by_word_counts(
        docs_df, training_df, F.col("doc_id"), broadcast_words=100
    )
    assert_same_rows(scored_df.collect(), reference_scores(ROWS, training))


@pytest.mark.parametrize("length", [0, 3, 255, 256, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = b" " + generate_text(999, 200).encode()[:length]
    nats = model.read([prefix + bytes([byte]) for byte in range(256)])[0]
    assert np.exp(model.read([prefix])[0] - nats).sum() == pytest.approx(1, abs=1e-3)


def test_unseen_text_needs_fewer_bits_than_shuffled_text_or_zlib(model):
    text = generate_text(999, 2000)
    shuffled = "".join(random.Random(6).sample(text, len(text)))
    metrics = model.measure(pa.array([text, shuffled, text.upper().replace("É", "é")]))
    assert metrics["bits_per_byte"][0] < 0.75 * 8 * len(
        zlib.compress(text.encode())
    ) / len(text)
    assert metrics["score"][1] < 2 * metrics["score"][0] == 2 * metrics["score"][2]
    assert model.measure(pa.array([text]))["score"][0] == metrics["score"][0]


def test_mixer_adapts_within_a_document(model):
    out_of_domain = b"sabre kiln dove tin bane lone " * 200
    first_half_nats = model.read([out_of_domain[:3000]])[0]
    total_nats = model.read([out_of_domain])[0]
    assert total_nats - first_half_nats < 0.9 * first_half_nats


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_model = train_context_mixer(
        make_documents_df(spark, ROWS).repartition(7), slot_bits=14
    )
    assert np.array_equal(repartitioned_model.log_odds, model.log_odds)
    assert np.array_equal(repartitioned_model.weights, model.weights)


def test_unseen_contexts_do_not_collide_with_trained_contexts(model):
    # Synthetic data: none of these bytes appear in the training texts.
    unseen = bytes(random.Random(6).choices(b"0123456789#$%&", k=3000))
    total_nats, first_byte_nats = model.read([unseen, unseen[:1]])[0]
    assert (total_nats - first_byte_nats) / math.log(2) == pytest.approx(
        8 * 2999, rel=1e-5
    )


@pytest.mark.parametrize("slot_bits", [0, 8])
def test_rare_context_join_gives_exact_scores(spark, model, slot_bits):
    small_model = train_context_mixer(
        make_documents_df(spark, ROWS), slot_bits=slot_bits
    )
    assert np.array_equal(small_model.weights, model.weights)
    assert (
        len(small_model.frequent.value[0])
        <= 4 << slot_bits
        < len(model.frequent.value[0])
    )
    rows = ROWS[:20] + make_edge_case_rows()
    scored = (
        small_model.with_scores(make_documents_df(spark, rows))
        .select("text", "mixed.score")
        .collect()
    )
    expected = model.measure(pa.array([row[1] or "" for row in rows]))["score"]
    assert Counter(map(tuple, scored)) == Counter(
        zip((row[1] for row in rows), expected)
    )


def test_initial_weights_are_byte_weighted_average_over_texts_of_any_length(spark):
    texts = [generate_text(n, 3000 * n) for n in (1, 2, 3)]
    docs_df = make_documents_df(spark, make_document_rows(texts))
    mixer = train_context_mixer(docs_df)
    assert np.ptp(mixer.weights) > 0.1

    warmup_df = docs_df.selectExpr("doc_id AS key", "doc_id AS lot", "text")
    per_text_weights = [
        mixer.warmed_up(warmup_df.filter(F.col("key") == n)).weights for n in range(3)
    ]
    expected = np.average(
        per_text_weights, axis=0, weights=[len(text.encode()) + 1 for text in texts]
    )
    assert mixer.warmed_up(warmup_df).weights == pytest.approx(expected, abs=1e-6)


def test_rare_contexts_use_packed_sparse_storage(spark, model):
    small_model = train_context_mixer(make_documents_df(spark, ROWS), slot_bits=8)
    num_rare_slots = len(model.frequent.value[0]) - len(small_model.frequent.value[0])
    num_rows, num_bytes = small_model.rare.table.selectExpr(
        "count(*)", "sum(length(records))"
    ).first()
    assert num_rows < num_rare_slots / 20 and num_bytes < 32 * num_rare_slots
    assert small_model.with_scores(make_documents_df(spark, [])).isEmpty()


def test_scoring_memory_does_not_grow_with_batch_size(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "COUNTED_BYTES", 2**16)
    # Synthetic data: random letters, so that contexts rarely repeat.
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(string.ascii_lowercase + " ", k=1024)) for _ in range(1024)
    ]

    def measure_peak_memory(batch_size: int) -> int:
        tracemalloc.start()
        try:
            model.measure(pa.array(texts[:batch_size]))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(1)
    assert measure_peak_memory(1024) < 1.5 * measure_peak_memory(64)


@pytest.mark.parametrize("leave_out", [False, True])
def test_per_byte_log_odds_match_reference_for_all_predictors(model, leave_out):
    def iter_contexts(stream: bytes):
        padded = b" " * 7 + stream
        for pos, byte in enumerate(stream):
            history = padded[pos : pos + 7]
            contexts = [
                *(history[-order:] for order in CONTEXT_ORDERS),
                history.rpartition(b" ")[2],
            ]
            yield from (
                (predictor, context, byte) for predictor, context in enumerate(contexts)
            )

    streams = to_byte_streams(pa.array([row[1] for row in ROWS]))
    next_byte_counts = defaultdict(Counter)
    for stream in streams[leave_out:]:
        for predictor, context, byte in iter_contexts(stream):
            next_byte_counts[predictor, context][byte] += 1
    expected = []
    for predictor, context, byte in iter_contexts(streams[0]):
        for shift in range(7, -1, -1):
            branch_counts = Counter()
            for next_byte, count in next_byte_counts[predictor, context].items():
                branch_counts[(next_byte ^ byte) >> shift] += count
            expected.append(
                math.log((branch_counts[0] + 0.3) / (branch_counts[1] + 0.3))
                * UNITS_PER_LOGIT
            )

    predictions = lookup_predictions(streams[:1], [model.frequent.value], leave_out)
    assert np.shape(predictions.rows) == (len(streams[0]),)
    actual = predictions.odds[predictions.rows].view(np.int8).reshape(-1)
    assert np.abs(actual - np.clip(expected, -127, 127)).max() < 0.501


def build_context_count_records(texts: pa.Array) -> np.ndarray:
    pair_counts = context_counts._count_pairs(
        context_counts._extract_grams(to_byte_streams(texts))
    )
    return np.concatenate(
        [
            context_counts._build_records(n, *counts)
            for n, counts in enumerate(pair_counts)
        ]
    )


def test_byte_streams_normalize_case_and_whitespace():
    # Synthetic data: unusual whitespace and control characters.
    texts = [
        None,
        "",
        " \t",
        "A\r\n\v\fÉ  \0 \x1c\x85Z ",
        *(row[1] for row in make_edge_case_rows()),
    ]
    expected = [" ".join(lower_words(text)).encode() + b"\n" for text in texts]
    assert to_byte_streams(pa.array(texts)) == expected
    assert to_byte_streams(pa.array([], pa.string())) == []


@pytest.mark.parametrize("least", [1, 2, 5, 100, 10**6])
def test_find_missing_slots_returns_exactly_the_infrequent_slots(least):
    # Synthetic data: a small alphabet including NUL, so that words of all lengths repeat.
    texts = pa.array(
        ["".join(random.Random(n).choices("aq\0 ", k=3000)) for n in range(10)]
    )
    records = build_context_count_records(texts)
    slots, slot_indices = np.unique(records["slot"], return_inverse=True)
    is_frequent = np.bincount(slot_indices, records["count"]) >= least
    assert np.array_equal(
        context_counts._find_missing_slots(texts, slots[is_frequent]),
        slots[~is_frequent],
    )


def test_skips_lookup_of_slots_implied_by_a_more_specific_frequent_slot(monkeypatch):
    texts = pa.array([row[1] for row in ROWS])
    original_find = context_counts._find
    searched_slots = []
    all_slots = np.unique(build_context_count_records(texts)["slot"])

    def spy_find(slots: np.ndarray, among: np.ndarray):
        searched_slots.extend(slots)
        return original_find(slots, among)

    monkeypatch.setattr(context_counts, "_find", spy_find)
    assert not len(context_counts._find_missing_slots(texts, all_slots))
    assert len(searched_slots) < len(all_slots) / 2


def test_unpack_slots_preserves_counts_of_any_size():
    cells = [(64, 3, 2**30), (32, 0, 65535), (96, 0, 65534), (64, 0, 1), (64, 3, 2**30)]
    slots = [0, 32, 64, 96, 128]
    expected = np.zeros((5, 16))
    for slot, cell, count in cells:
        expected[slots.index(slot), cell] = count
    packed = [
        pa.array([np.array(records, context_counts._RECORD_DTYPE).tobytes()])
        for records in ([], cells)
    ]
    tables = list(map(context_counts.unpack_slots, packed))
    assert np.array_equal(
        context_counts.lookup_slot_counts(np.array(slots), tables), expected
    )


def test_large_batch_log_odds_match_per_text_lookups_and_are_zero_when_left_out():
    # Synthetic data: random letters, to produce more n-grams than a single sort can index.
    texts = pa.array(
        ["".join(random.Random(n).choices("abcqr ", k=30_000)) for n in range(10)]
    )
    streams = to_byte_streams(texts)
    packed = pa.array([build_context_count_records(texts).tobytes()])
    tables = [context_counts.unpack_slots(packed)]
    batched = lookup_predictions(streams, tables)
    per_text = [lookup_predictions([stream], tables) for stream in streams]
    assert len(batched.odds) > 2**16
    assert np.array_equal(
        batched.odds[batched.rows],
        np.vstack([result.odds[result.rows] for result in per_text]),
    )
    assert not lookup_predictions(streams, tables, leave_out=True).odds.any()
