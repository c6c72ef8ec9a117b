"""Tests for curriculum-based source mixing."""

from collections import Counter

import numpy as np
import pytest

from gridhouse.llm import queries
from gridhouse.llm.curriculum import plan_curriculum, build_training_order
from gridhouse.operators.frames import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
    write_corpus,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def redistributed_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * rate > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2.0 * source_sizes[source]
            del weights[source]


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, tmp_path, settings
):
    rows = make_edge_case_rows() + make_document_rows([""], 8000, "empty")
    for i, (source, count) in enumerate({"a": 20, "B": 300, "c": 500, "d": 90}.items()):
        rows += make_document_rows(
            (generate_text(n, 30 + n % 90) for n in range(count)), 1000 * i, source
        )
    source_sizes = Counter()
    for _, text, _, source, _ in rows:
        source_sizes[source] += len(words(text))
    targets = redistributed_targets(source_sizes)
    corpus_dir = write_corpus(spark, tmp_path, rows)

    mixed = queries.mix_sources(spark, corpus_dir).collect()
    expected = [
        (n, len(words(text)), source_sizes[s], targets[s]) for n, text, _, s, _ in rows
    ]
    assert_same_rows([row[:4] for row in mixed], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mixed)
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source_size == source_sizes[source]]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )

    settings({"spark.sql.shuffle.partitions": "3"})
    rerun = queries.mix_sources(spark, corpus_dir).collect()
    assert sorted(map(repr, rerun)) == sorted(map(repr, mixed))


def test_training_order_follows_source_schedules(spark):
    source_weights = {"early": [4.0, 0.0], "late": [0.0, 0.0, 8.0], "steady": [2.0]}
    rows = [
        row
        for i, source in enumerate([*source_weights, "unscheduled"])
        for row in make_document_rows(
            (generate_text(n, 10) for n in range(200)), 1000 * i, source
        )
    ]
    docs_df = make_documents_df(spark, rows)
    schedules_df = create_small_dataframe(
        spark, list(source_weights.items()), SCHEDULE_SCHEMA
    )
    samples = build_training_order(
        plan_curriculum(docs_df, schedules_df, budget=1.125)
    ).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    assert Counter(sample.doc.source for sample in samples) == dict.fromkeys(
        source_weights, 300
    )
    assert list(samples[0].doc.asDict()) == docs_df.columns

    grid = np.linspace(0, 1, 20_001)
    for source, weights in source_weights.items():
        cumulative_weights = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(weights)), weights)
        )
        positions = [
            sample.position for sample in samples if sample.doc.source == source
        ]
        scheduled_counts = np.interp(
            positions, grid, 300 * cumulative_weights / cumulative_weights[-1]
        )
        assert scheduled_counts == pytest.approx(np.arange(300) + 0.5, abs=0.05)


def test_rejects_negative_weight(spark):
    schedules_df = create_small_dataframe(
        spark, [("web", [1.0, -1.0])], SCHEDULE_SCHEMA
    )
    with pytest.raises(Exception, match="below zero"):
        plan_curriculum(
            make_documents_df(spark, make_document_rows(["a b"])), schedules_df
        )
