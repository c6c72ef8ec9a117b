"""Tests for quality metrics and risk-controlled thresholds. Low-quality samples are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from gridhouse.llm import quality, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
    write_corpus,
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols, num_duplicate_lines = sum(c in "#*$%&|<>" for c in text or ""), len(
        lines
    ) - len(set(lines))
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    rng, fragments = random.Random(5), ["a ", "a\n", "é#😀 ", "\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    rows = make_document_rows(texts) + make_edge_case_rows()
    results = queries.filter_quality(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    assert all(row.kept != row.base_failed for row in results)


def test_rejects_low_quality_documents_only_in_strata_with_enough_labels(
    spark, tmp_path
):
    rows = []
    labels = [(None, 1, 0), (0, None, None), (1, 1, 0)]
    for first_id, lang, count in (
        (0, "en", 300),
        (1000, None, 300),
        (2000, "rare", 40),
    ):
        for doc_id in range(first_id, first_id + count):
            text = generate_text(doc_id, 40)
            is_good = doc_id % 10 > 0
            rows.append(
                (doc_id, text if is_good else text.replace(" ", "$$ "), lang, "web", 0)
            )
            labels += [(doc_id, int(is_good), 0)] * (doc_id % 3)
    results = queries.filter_quality(
        spark, write_corpus(spark, tmp_path, rows, labels)
    ).collect()
    rejected = {row.doc_id: row.failed_rules for row in results if not row.kept}
    assert rejected == {
        row[0]: ["symbols"] for row in rows if row[0] % 10 == 0 and row[0] < 2000
    }
    assert max(row.risk_bound for row in results) <= 0.05


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 200), (40, 900)])
def test_binomial_tail_at_clopper_pearson_bound_equals_error_rate(events, trials):
    bound = quality.clopper_pearson_upper_bound(events, trials, 0.01)
    terms = (
        math.comb(trials, k) * bound**k * (1 - bound) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.01)


def test_risk_limit_is_rarely_exceeded_even_when_stricter_levels_filter_more():
    rng = np.random.default_rng(5)
    num_bins = quality.NUM_LEVELS + 2
    probabilities = np.array(
        [0, *[0.002] * quality.NUM_LEVELS, 1 - 0.002 * quality.NUM_LEVELS]
    )
    holdouts = rng.multinomial(600, probabilities, 400)
    levels = [
        quality.choose_level(good_counts, np.full(num_bins, 50), 0.05, 0.05)[0]
        for good_counts in holdouts
    ]
    true_risks = np.cumsum(probabilities)[levels]
    assert np.mean(true_risks > 0.0501) <= 0.05 and np.mean(true_risks) > 0.025
