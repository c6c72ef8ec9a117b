"""Toxic span detection and document scoring from conditional random field (CRF) marginals.

The CRF is trained on token labels. These are derived from document-level labels by selecting a
small set of cues (words and prefixes) that together explain the toxic documents.
"""

import heapq
import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import bounded_sample, checkpoint, row_as_struct
from gridhouse.llm.crf import forward_backward, maximize_rprop
from gridhouse.llm.words import (
    LOW_BYTE_MASKS,
    Words,
    lengths_to_bounds,
    sliding_uint64,
    raw_bytes,
    find_true_runs,
    mix64,
    word_hashes,
    word_spans,
)
from gridhouse.llm.workers import Columns, measure_texts, arrow_safe_text
from gridhouse.operators.frames import union_by_name

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SUFFIX_BYTES = 5
_MISSING_FEATURE = 0

# Assumed fraction of a cue's occurrences in toxic documents, and its minimum log-likelihood ratio.
_CUE_PRECISION = 0.8
_CUE_EVIDENCE = 3.0
_CUE_WEIGHT_DECAY = 0.5

_FIELD_PENALTY, _FIELD_STEPS = 0.1, 30
_INITIAL_BIAS = -8.0
_INITIAL_SCALE = np.array([-4.0, 2.0, 2.0])

_SCORE_SCHEMA = """score double, toxic_words double,
            spans array<struct<start long, end long, probability double>>"""


class TokenFeatures:
    """The words of a batch of texts, with one row of hashed features per distinct word.

    The columns are the normalized word (lowercased, outer punctuation stripped), its prefixes, its
    suffix, and two context features that apply to the next and the previous token, respectively.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.first = np.diff(self.words.owners, prepend=-1) > 0
        vocabulary, self.codes = self.words.encode()
        normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
        data, bounds = raw_bytes(normalized)
        windows = sliding_uint64(data)
        lengths = np.diff(bounds)
        hashes = word_hashes(normalized)
        prefixes = windows[bounds[:-1]]
        suffixes = windows[np.maximum(bounds[1:] - _SUFFIX_BYTES, 0)]
        feature_specs = [
            (hashes, 1),
            *((prefixes & LOW_BYTE_MASKS[size], size) for size in _PREFIX_BYTES),
            (suffixes & LOW_BYTE_MASKS[_SUFFIX_BYTES], _SUFFIX_BYTES),
            (hashes, 1),
            (hashes, 1),
        ]
        columns = [
            np.where(
                lengths >= min_length,
                mix64(values) + np.uint64(index),
                _MISSING_FEATURE,
            )
            for index, (values, min_length) in enumerate(feature_specs)
        ]
        self.features = np.stack(columns, axis=1)

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's emission score, given ``weights`` shaped like ``features``."""
        prev_scores = np.roll(weights[:, -2][self.codes], 1) * ~self.first
        next_scores = np.roll(weights[:, -1][self.codes] * ~self.first, -1)
        return weights[:, :-2].sum(axis=1)[self.codes] + prev_scores + next_scores

    def gradients(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-token errors to the weights used by ``emissions``."""
        aligned_errors = (
            errors,
            np.roll(errors * ~self.first, -1),
            np.roll(errors, 1) * ~self.first,
        )
        word_grad, *context_grads = (
            np.bincount(self.codes, values, len(self.features))
            for values in aligned_errors
        )
        return np.stack(
            [word_grad] * (self.features.shape[1] - 2) + context_grads, axis=1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """CRF feature weights, plus logistic coefficients (``scale``) that map marginals to a score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    scale: np.ndarray

    def marginals(self, tokens: TokenFeatures) -> np.ndarray:
        """Return the probability that each token is part of a toxic span."""
        weights = np.append(self.weights, 0.0)[
            _lookup_feature_indices(tokens.features, self.features)
        ]
        return forward_backward(
            tokens.emissions(weights) + self.bias, self.stay, tokens.first
        )[0]

    def measure(self, texts: pa.Array) -> Columns:
        """Score a batch of texts and locate their toxic spans."""
        tokens = TokenFeatures(texts)
        words = tokens.words
        marginals = self.marginals(tokens)
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_index in np.unique(words.owners[marginals >= 0.5]):
            text_marginals = marginals[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            offsets = word_spans(texts[text_index].as_py())
            for start, stop in zip(*find_true_runs(text_marginals >= 0.5)):
                spans[text_index].append(
                    (
                        offsets[start][0],
                        offsets[stop - 1][1],
                        text_marginals[start:stop].max(),
                    )
                )
        return {
            "score": _sigmoid(_build_score_features(words, marginals) @ self.scale),
            "toxic_words": words.totals(marginals),
            "spans": spans,
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic_texts: int = 1000,
    max_clean_texts: int = 2000,
    max_text_bytes: int = 2**14,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic`` 1 or 0) and the matching ``docs`` texts.

    Samples at most ``max_toxic_texts`` toxic and ``max_clean_texts`` clean distinct texts,
    reweighted to match the overall class distribution. Texts over ``max_text_bytes`` are skipped,
    not truncated. Null ids and labels are ignored, and a text is toxic if any of its labels is 1.
    Without toxic labels, the model flags nothing.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    texts = docs.select("doc_id", arrow_safe_text().alias("text"))
    texts = texts.filter(F.octet_length("text") <= max_text_bytes).withColumn(
        "key", F.xxhash64("text")
    )
    text_labels = checkpoint(
        texts.join(valid_labels.distinct(), "doc_id")
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = {0: 0, 1: 0} | dict(text_labels.groupBy("toxic").count().collect())
    sampled_labels = union_by_name(
        bounded_sample(
            text_labels.filter(F.col("toxic") == label),
            F.col("key"),
            size,
            class_counts[label],
        )
        for label, size in enumerate((max_clean_texts, max_toxic_texts))
    )
    sampled_texts = (
        texts.select("key", "text").join(F.broadcast(sampled_labels), "key").distinct()
    )
    sample = sampled_texts.toArrow().sort_by("key")

    tokens = TokenFeatures(sample["text"].combine_chunks())
    targets = sample["toxic"].to_numpy()
    model = fit_crf(tokens, label_tokens(tokens, targets == 1))
    sample_weights = (
        np.array([class_counts[0], class_counts[1]])[targets]
        / np.bincount(targets)[targets]
    )
    score_features = _build_score_features(tokens.words, model.marginals(tokens))
    return replace(model, scale=_fit_scale(score_features, targets, sample_weights))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row as a ``doc`` struct, with predictions based only on its full ``text``.

    The predictions are ``score`` (0 to 1), ``toxic_words`` (the expected count) and ``spans``
    (ranges with a toxicity probability of at least 0.5, as zero-based, end-exclusive code point
    offsets). A null or empty text has no spans and scores like a text with no toxic words. Other
    columns may have any name or type, duplicate rows get equal scores, and empty input returns
    no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = measure_texts(
        docs.sparkSession,
        lambda texts: broadcast_model.value.measure(texts),
        _SCORE_SCHEMA,
    )
    return docs.select(row_as_struct(), predictions.alias("found")).select(
        "doc", "found.*"
    )


def label_tokens(tokens: TokenFeatures, is_toxic: np.ndarray) -> np.ndarray:
    """Derive boolean token-level toxicity labels from text-level labels.

    Cues are selected greedily by log-likelihood ratio. A toxic text is downweighted for each
    selected cue it contains, so that its other rare words, and those of its near duplicates, are
    not also labelled toxic.
    """
    text_indices = tokens.words.owners
    cue_features = tokens.features[:, : 1 + len(_PREFIX_BYTES)]
    in_toxic_text = is_toxic[text_indices]
    base_rate = (in_toxic_text.sum() + 1) / (len(text_indices) + 2)
    precision = max(_CUE_PRECISION, (1 + base_rate) / 2)
    toxic_llr = math.log(precision / base_rate)
    clean_llr = math.log((1 - precision) / (1 - base_rate))
    text_weights = np.where(is_toxic, toxic_llr, clean_llr)

    unique_features, feature_indices = np.unique(cue_features, return_inverse=True)
    postings = np.sort(
        (feature_indices[tokens.codes] << 32 | text_indices[:, None]).reshape(-1)
    )
    postings = postings[np.diff(postings, prepend=-1) > 0]
    posting_features = postings >> 32
    posting_texts = postings & 0xFFFFFFFF
    bounds = lengths_to_bounds(np.bincount(posting_features))
    scores = np.bincount(posting_features, text_weights[posting_texts])

    candidates = np.flatnonzero(
        (scores >= _CUE_EVIDENCE) & (unique_features != _MISSING_FEATURE)
    )
    heap = sorted(zip(-scores[candidates], candidates))
    is_cue = np.zeros(len(unique_features), bool)
    while heap:
        _, feature_index = heapq.heappop(heap)
        matching_texts = posting_texts[
            bounds[feature_index] : bounds[feature_index + 1]
        ]
        current_score = text_weights[matching_texts].sum()
        if current_score < _CUE_EVIDENCE:
            continue
        if heap and current_score < -heap[0][0]:
            heapq.heappush(heap, (-current_score, feature_index))
        else:
            is_cue[feature_index] = True
            text_weights[matching_texts[is_toxic[matching_texts]]] *= _CUE_WEIGHT_DECAY
    return is_cue[feature_indices].any(axis=1)[tokens.codes] & in_toxic_text


def fit_crf(tokens: TokenFeatures, tags: np.ndarray) -> ToxicityModel:
    """Maximize the L2-regularized likelihood of ``tags``. Only toxic tokens' features get weights."""
    features = np.setdiff1d(
        tokens.features[tokens.gradients(tags * 1.0) > 0], np.uint64(_MISSING_FEATURE)
    )
    feature_indices = _lookup_feature_indices(tokens.features, features)
    is_toxic_pair = np.roll(tags, 1) & tags & ~tokens.first

    def gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:-2]
        bias = params[-2]
        transition_weight = params[-1]
        emissions = tokens.emissions(np.append(weights, 0.0)[feature_indices]) + bias
        marginals, pair_marginals = forward_backward(
            emissions, transition_weight, tokens.first
        )
        errors = tags - marginals
        weight_grad = np.bincount(
            feature_indices.ravel(), tokens.gradients(errors).ravel(), len(features) + 1
        )
        transition_grad = is_toxic_pair.sum() - pair_marginals.sum() - transition_weight
        return np.append(
            weight_grad[:-1] - _FIELD_PENALTY * weights, [errors.sum(), transition_grad]
        )

    initial_params = np.append(
        np.zeros(len(features)), [_INITIAL_BIAS if tags.any() else -np.inf, 0]
    )
    params = maximize_rprop(gradient, initial_params, _FIELD_STEPS)
    return ToxicityModel(features, params[:-2], params[-2], params[-1], _INITIAL_SCALE)


def _fit_scale(
    score_features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    normalized_weights = sample_weights * len(targets) / max(sample_weights.sum(), 1)

    def gradient(scale: np.ndarray) -> np.ndarray:
        errors = normalized_weights * (targets - _sigmoid(score_features @ scale))
        return errors @ score_features - (scale - _INITIAL_SCALE)

    return maximize_rprop(gradient, _INITIAL_SCALE, steps=200)


def _build_score_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and log1p of the expected toxic word count and percent."""
    expected_counts = words.totals(marginals)
    toxic_percent = 100 * expected_counts / np.maximum(words.counts, 1)
    return np.stack(
        [
            np.ones(len(expected_counts)),
            np.log1p(expected_counts),
            np.log1p(toxic_percent),
        ],
        axis=1,
    )


def _lookup_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each feature's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    indices = pc.index_in(
        pa.array(features.reshape(-1)), pa.array(vocabulary)
    ).fill_null(len(vocabulary))
    return indices.to_numpy().reshape(features.shape)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
