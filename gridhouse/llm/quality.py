"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

All cutoffs tighten together as the level increases. For each stratum, an exact binomial test on
the good documents of a labelled holdout checks each level against the allowed risk. The levels are
nested, so fixed-sequence testing needs no correction; a Bonferroni correction is applied across
strata. Every passing level meets the guarantee; the one with the fewest holdout errors is selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint, text_or_empty
from gridhouse.llm.words import Words, raw_bytes, mix64, window_hashes
from gridhouse.llm.workers import Columns, measure_texts, ship_library

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
NUM_LEVELS = 100

_SIGNALS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
              n_lines long, n_upper_words long, n_letterless_words long"""
_CALIBRATION_SCHEMA = "level int, n_good long, n_good_rejected long, risk_bound double"


@dataclass(frozen=True)
class QualityRule:
    """A SQL ratio of signals, with a cutoff interpolated linearly from ``lenient`` to ``strict``.

    A document is rejected if its ratio is past the cutoff in the direction of ``lenient``.
    """

    name: str
    ratio: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level from 1 to ``NUM_LEVELS``, or null for level 0."""
        return F.when(
            level > 0, self.lenient + (self.strict - self.lenient) * level / NUM_LEVELS
        )

    def first_rejecting_level(self) -> Column:
        """Return the lowest level that rejects a document, or ``NUM_LEVELS + 1`` if none does."""
        boundary_level = (
            (F.expr(self.ratio) - self.lenient)
            / (self.strict - self.lenient)
            * NUM_LEVELS
        )
        level = F.least(F.floor(boundary_level) + 1, F.lit(NUM_LEVELS + 1))
        return F.greatest(level, F.lit(1)).cast("int")


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", 1.0, 0.05
    ),
    QualityRule("upper_case", "try_divide(n_upper_words, n_words)", 1.0, 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 1.0, 0.2),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 25.0, 9.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.0, 3.0),
)


def compute_text_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, ``text_hash``, signal counts and ``base_failed`` per row.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` those
    that duplicate an earlier line, and ``n_repeat_words`` the words in repeated 8-grams. All
    counts cover the full text and are 0 for null or empty text. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    with_signals = docs.select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        measure_texts(docs.sparkSession, _count_signals, _SIGNALS_SCHEMA).alias(
            "signals"
        ),
    )
    flattened = with_signals.select("doc_id", "stratum", "text_hash", "signals.*")
    return flattened.withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    risk: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Calibrate each stratum's cutoffs on all ``labels`` (``doc_id``, ``quality`` 1 or 0).

    With probability ``1 - error_rate``, no stratum rejects more than a ``risk`` fraction of the
    good texts that pass the base rules. Returns ``stratum``, ``level``, per-rule ``cutoffs``, and
    the statistics ``n_good``, ``n_good_rejected`` and ``risk_bound``. A stratum with too few labels
    gets level 0, which rejects nothing. Null labels and ids are ignored. Duplicate texts are not
    independent samples, so they count once, and as good if any of their labels is good.
    """
    ship_library(signals.sparkSession)
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    counts = checkpoint(
        signals.where("NOT base_failed")
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("quality").alias("quality")),
            "doc_id",
        )
        .groupBy("stratum", "text_hash", _first_rejecting_level(rules).alias("level"))
        .agg(F.max("quality").alias("quality"))
        .groupBy("stratum", "level")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    error_per_stratum = error_rate / max(counts.select("stratum").distinct().count(), 1)

    def calibrate_stratum(key: tuple, level_counts: pd.DataFrame) -> pd.DataFrame:
        good_counts, bad_counts = (
            np.bincount(level_counts.level, level_counts[name], NUM_LEVELS + 2)
            for name in ("good", "bad")
        )
        return pd.DataFrame(
            [(*key, *choose_level(good_counts, bad_counts, risk, error_per_stratum))]
        )

    calibration = counts.groupBy("stratum").applyInPandas(
        calibrate_stratum, f"stratum string, {_CALIBRATION_SCHEMA}"
    )
    cutoffs = [rule.cutoff(F.col("level")).alias(rule.name) for rule in rules]
    return checkpoint(calibration.withColumn("cutoffs", F.struct(*cutoffs)))


def apply_rules(
    signals: DataFrame, calibration: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``kept``, the names of the ``failed_rules`` and the stratum's ``risk_bound``.

    Each row is evaluated on its text and stratum only, so null and duplicate ids need no special
    handling. Null is treated as its own stratum. Uncalibrated strata use only the base rules.
    """
    stratum_levels = calibration.select(
        F.col("stratum").alias("calibrated"), "level", "risk_bound"
    )
    failed_rules = [
        F.when(rule.first_rejecting_level() <= F.col("level"), rule.name)
        for rule in rules
    ]
    return (
        signals.join(
            stratum_levels, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(*signals.columns, "kept", "failed_rules", "risk_bound")
    )


def choose_level(
    good_counts: np.ndarray, bad_counts: np.ndarray, risk: float, error_rate: float
) -> tuple[int, int, int, float]:
    """Return the best level and its statistics, given document counts by first rejecting level."""
    n_good = int(good_counts.sum())
    good_rejected = np.cumsum(good_counts).astype(int)
    bad_rejected = np.cumsum(bad_counts).astype(int)
    max_level = 0
    while max_level < NUM_LEVELS and _binomial_test_rejects(
        risk, good_rejected[max_level + 1], n_good, error_rate
    ):
        max_level += 1
    gain = (bad_rejected - good_rejected)[: max_level + 1]
    best_levels = np.flatnonzero(gain == gain.max())
    level = int(best_levels[len(best_levels) // 2])
    risk_bound = (
        clopper_pearson_upper_bound(good_rejected[level], n_good, error_rate)
        if level
        else 0.0
    )
    return level, n_good, int(good_rejected[level]), risk_bound


def clopper_pearson_upper_bound(events: int, trials: int, error_rate: float) -> float:
    """Return the exact one-sided (Clopper-Pearson) upper confidence bound of a rate."""
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        low, high = (
            (low, rate)
            if _binomial_test_rejects(rate, events, trials, error_rate)
            else (rate, high)
        )
    return high


def _binomial_test_rejects(
    rate: float, events: int, trials: int, error_rate: float
) -> bool:
    """Return whether the binomial lower tail ``P(X <= events)`` is at most ``error_rate``."""
    if events >= rate * trials:
        return False
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    pmf = math.exp(
        log_comb + events * math.log(rate) + (trials - events) * math.log1p(-rate)
    )
    # Truncate the tail sum: the terms decay so fast that the rest is below double precision.
    tail_counts = np.arange(events, max(events - 40 * math.isqrt(events) - 40, 0), -1)
    pmf_ratios = np.cumprod(
        tail_counts / (trials - tail_counts + 1) * (1 - rate) / rate
    )
    return pmf * (1 + pmf_ratios.sum()) <= error_rate


def _first_rejecting_level(rules: Sequence[QualityRule]) -> Column:
    return F.array_min(F.array(*(rule.first_rejecting_level() for rule in rules)))


def _count_signals(texts: pa.Array) -> Columns:
    words = Words(texts)
    vocabulary, codes = words.encode()
    text_bytes, offsets = raw_bytes(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[text_bytes]
    )
    n_lines, n_distinct_lines = _count_lines(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False)[codes])

    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.totals(_flag_repeated_windows(words, codes)),
        "n_lines": n_lines,
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_text_indices = np.unique(text_indices << 32 | codes) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _flag_repeated_windows(words: Words, codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated windows by sorting on hash and comparing neighbours word by word."""
    starts = words.window_starts(REPEAT_WINDOW)
    text_word_keys = words.owners << 32 | codes
    hashes = window_hashes(mix64(text_word_keys), REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    left, right = (
        starts[order[idx], None] + np.arange(REPEAT_WINDOW)
        for idx in (hash_matches, hash_matches + 1)
    )
    is_equal = (text_word_keys[left] == text_word_keys[right]).all(axis=1)
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[left[is_equal]] = is_repeated[right[is_equal]] = True
    return is_repeated
