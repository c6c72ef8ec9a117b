"""Tests for the conditional random field and toxicity scoring. The insults are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from gridhouse.llm import queries
from gridhouse.llm.corpus import read_table
from gridhouse.llm.crf import forward_backward
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)

INSULTS = ["grubwit", "Snarkhead!", "fümpel"]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(7)
    transition_weight = 1.7
    expected = []
    expected_pairs = []
    chains = [rng.normal(0, 3, length) for length in (1, 7, 2, 1, 9, 5)]
    for emissions in chains:
        tags = np.array(list(product((0, 1), repeat=len(emissions))))
        pairs = tags * np.pad(tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(tags @ emissions + transition_weight * pairs.sum(axis=1))
        expected.extend(weights @ tags / weights.sum())
        expected_pairs.extend(weights @ pairs / weights.sum())
    is_start = np.concatenate([np.arange(len(chain)) == 0 for chain in chains])
    marginals, pair_marginals = forward_backward(
        np.concatenate(chains), transition_weight, is_start
    )
    assert marginals == pytest.approx(expected) and pair_marginals == pytest.approx(
        expected_pairs
    )


def test_detects_toxic_spans_despite_flipped_held_out_labels(spark, tmp_path):
    rng = random.Random(7)
    texts = []
    labels = [(None, 1, 1), (1, None, None)]
    for doc_id in range(400):
        toxic = doc_id % 5 == 0
        held_out = zlib.crc32(str(doc_id).encode()) % 4 == 2
        insults = rng.sample(INSULTS, 2) if toxic else ["", ""]
        texts.append(
            f"😀 {generate_text(doc_id, 30)} {insults[0]} {generate_text(-doc_id, 30)} {insults[1]}"
        )
        labels += [(doc_id, 1, int(toxic != held_out))] * 2
    text_with_toxic_suffix = generate_text(1, 20_000) + " grubwit ba fümpel ne" * 5
    rows = make_document_rows([*texts, text_with_toxic_suffix]) + make_edge_case_rows()
    scored = queries.tag_toxicity(
        spark, write_corpus(spark, tmp_path, rows, labels)
    ).collect()

    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    flagged = [row for row in scored if row.predicted]
    assert sorted(row.doc_id for row in flagged) == list(range(0, 401, 5))
    spans = {
        rows[row.doc_id][1][span.start : span.end]
        for row in flagged
        for span in row.spans
    }
    assert spans == set(INSULTS)


@pytest.mark.parametrize(
    "labels", [[], [(9005, 1, 0)]], ids=["no labels", "no toxic label"]
)
def test_flags_nothing_without_positive_labels(spark, tmp_path, labels):
    scored_df = queries.tag_toxicity(
        spark, write_corpus(spark, tmp_path, make_edge_case_rows(), labels)
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(
        make_edge_case_rows()
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = queries.tag_toxicity(spark, corpus_dir).filter("held_out")
    true_positives = "count_if(predicted = 1 AND toxic = 1)"
    labelled_df = scored_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    precision_and_recall = (
        f"{true_positives} / sum(predicted)",
        f"{true_positives} / sum(toxic)",
    )
    assert (
        min(labelled_df.filter("quality = 1").selectExpr(*precision_and_recall).first())
        > 0.9
    )
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    assert min(labelled_df.selectExpr(*precision_and_recall).first()) >= 0.9
