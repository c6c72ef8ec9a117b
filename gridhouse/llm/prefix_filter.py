"""Exact Jaccard similarity search over token runs, using prefix filtering.

A run is a sliding window of ``width`` tokens. If it has ``n`` distinct tokens, a set of ``m``
tokens that lacks the ``r`` rarest has a similarity of at most ``(n - r) / (m + r)``. Every similar
run must therefore contain one of the few rarest tokens (the prefix), and a frequent line surrounded
by unique tokens is never probed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridhouse.llm.compact_windows import sliding_distinct_counts
from gridhouse.llm.words import find_equal_runs, concat_ranges

_RUN_BATCH_SIZE = 2**12
_PAIR_BATCH_SIZE = 64
_EPSILON = 1e-9


@dataclass(frozen=True)
class TokenSpans:
    """Spans of ``tokens``, each with a document key, start offset and run count.

    Group ``i`` contains the spans ``groups[i]:groups[i + 1]``. For a query span, ``sizes`` is the
    maximum distinct token count of a matching run. For a candidate span, it is the minimum
    distinct token count over its runs.
    """

    tokens: np.ndarray
    groups: np.ndarray
    docs: np.ndarray
    origins: np.ndarray
    n_runs: np.ndarray
    sizes: np.ndarray

    def padded(self, indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected spans' padded token matrix and run counts for ``best_partners``."""
        positions = self.origins[indices, None] + np.arange(
            self.n_runs[indices].max() + width - 1
        )
        return self.tokens.take(positions, mode="clip"), self.n_runs[indices]


def min_set_sizes(tokens: np.ndarray, run_starts: np.ndarray, width: int) -> np.ndarray:
    """Return, for each token, the minimum distinct token count of the given runs that cover it."""
    sizes = np.full(len(tokens) + width - 1, width, np.int32)
    sizes[run_starts + width - 1] = sliding_distinct_counts(tokens, width)[run_starts]
    return sliding_window_view(sizes, len(tokens)).min(axis=0)


def select_rarest_tokens(
    tokens: np.ndarray,
    counts: np.ndarray,
    run_starts: np.ndarray,
    width: int,
    similarity: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield run starts, their prefix token positions, and the maximum set size that can match each.

    ``counts`` gives each token's frequency, or 0 if no candidate can contain it. ``run_starts``
    does not need to be sorted.
    """
    max_overlap = sliding_distinct_counts(np.where(counts > 0, tokens, 0), width)[
        run_starts
    ]
    eligible_starts = run_starts[
        max_overlap / sliding_distinct_counts(tokens, width)[run_starts] >= similarity
    ]
    if not len(eligible_starts):
        return
    # Rank tokens once up front so that each run only has to sort small integers.
    sorted_starts = np.sort(eligible_starts)
    positions = concat_ranges(
        sorted_starts, np.diff(sorted_starts, append=len(tokens)).clip(max=width)
    )
    positions_by_rank = positions[np.lexsort((tokens[positions], counts[positions]))]
    ranks = np.zeros(len(tokens), np.int32)
    tokens_by_rank = tokens[positions_by_rank]
    ranks[positions_by_rank] = np.arange(len(positions_by_rank))
    sizes = np.arange(1, width + 1)[:, None]
    prefix_lengths = ((sizes - np.arange(width)) / sizes >= similarity).sum(
        axis=1, dtype=np.int32
    )
    for batch_start in range(0, len(eligible_starts), _RUN_BATCH_SIZE):
        starts = eligible_starts[batch_start : batch_start + _RUN_BATCH_SIZE]
        sorted_ranks = np.sort(sliding_window_view(ranks, width)[starts])
        run_tokens = tokens_by_rank.take(sorted_ranks)
        is_first = np.ones(sorted_ranks.shape, bool)
        is_first[:, 1:] = run_tokens[:, 1:] != run_tokens[:, :-1]
        n_distinct = np.cumsum(is_first, axis=1, dtype=np.int32)
        flat_idx = np.flatnonzero(
            is_first & (n_distinct <= prefix_lengths[n_distinct[:, -1:] - 1])
        )
        flat_idx = flat_idx[counts[positions_by_rank[sorted_ranks.take(flat_idx)]] > 0]
        rows = flat_idx // width
        n_rarer = n_distinct.take(flat_idx) - 1
        max_sizes = np.minimum(
            (n_distinct[rows, -1] - n_rarer) / similarity - n_rarer + _EPSILON, width
        )
        yield starts[rows], positions_by_rank[
            sorted_ranks.take(flat_idx)
        ], max_sizes.astype(np.int32)


def find_first_matches(
    own: TokenSpans,
    query_mask: np.ndarray,
    other: TokenSpans,
    width: int,
    similarity: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matches as span and run indices in ``own``, the same in ``other``, and similarities.

    Each run selected by ``query_mask[span, run]`` gets its best match from the first earlier
    document in its group that has a similar run. ``other`` must be sorted by document within each
    group. It is scanned in chunks that double in size, so a span is compared with at most about
    twice as many candidates as necessary.
    """
    query_mask = query_mask.copy()
    group_sizes = np.diff(own.groups)
    starts = np.repeat(other.groups[:-1], group_sizes)
    ends = np.repeat(other.groups[1:], group_sizes)
    doc_starts, lengths = find_equal_runs(other.docs)
    doc_ends = np.repeat(doc_starts + lengths, lengths)
    active = np.flatnonzero(starts < ends)
    chunk_size = 1
    while len(active := active[other.docs[starts[active]] < own.docs[active]]):
        start, end = starts[active], ends[active]
        stop = np.minimum(doc_ends[np.minimum(start + chunk_size, end) - 1], end)
        own_idx = np.repeat(active, stop - start)
        other_idx = concat_ranges(start, stop - start)
        is_eligible = (other.docs[other_idx] < own.docs[own_idx]) & (
            other.sizes[other_idx] <= own.sizes[own_idx]
        )
        pairs_by_length = np.flatnonzero(is_eligible)[
            np.argsort(own.n_runs[own_idx[is_eligible]])
        ]
        matches = []
        for batch_start in range(0, len(pairs_by_length), _PAIR_BATCH_SIZE):
            pairs = pairs_by_length[batch_start : batch_start + _PAIR_BATCH_SIZE]
            padded_spans = own.padded(own_idx[pairs], width), other.padded(
                other_idx[pairs], width
            )
            other_runs, jaccard = best_partners(*padded_spans, width)
            match_idx = np.nonzero(
                (jaccard >= similarity) & query_mask[own_idx[pairs], : jaccard.shape[1]]
            )
            matches.append(
                (
                    pairs[match_idx[0]],
                    match_idx[1],
                    other_runs[match_idx],
                    jaccard[match_idx],
                )
            )
        if matches:
            pairs, own_runs, other_runs, jaccard = map(np.concatenate, zip(*matches))
            own_idx = own_idx[pairs]
            other_idx = other_idx[pairs]
            flat_idx = own_idx * query_mask.shape[1] + own_runs
            order = np.lexsort((other_idx, -jaccard, other.docs[other_idx], flat_idx))
            best = order[find_equal_runs(flat_idx[order])[0]]
            yield own_idx[best], own_runs[best], other_idx[best], other_runs[
                best
            ], jaccard[best]
            query_mask[own_idx, own_runs] = False
        starts[active], chunk_size = stop, 2 * chunk_size
        active = active[(stop < end) & query_mask[active].any(axis=1)]


def best_partners(
    own: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most similar run of ``other`` and its Jaccard score per row and run of ``own``.

    Each input is a token matrix, padded with arbitrary values, and the number of runs in each row.
    """
    own_mask = _first_occurrence_mask(*own, width)
    other_mask = _first_occurrence_mask(*other, width).transpose(0, 2, 1)
    intersection = (
        own_mask
        @ (own[0][:, :, None] == other[0][:, None]).astype(np.float32)
        @ other_mask
    )
    union = (
        own_mask.sum(axis=2, keepdims=True)
        + other_mask.sum(axis=1, keepdims=True)
        - intersection
    ).clip(1)
    best = (intersection / union).argmax(axis=2, keepdims=True)
    intersection, union = (
        np.take_along_axis(sizes, best, 2)[..., 0] for sizes in (intersection, union)
    )
    return best[..., 0], intersection.astype(np.float64) / union


def _first_occurrence_mask(
    tokens: np.ndarray, n_runs: np.ndarray, width: int
) -> np.ndarray:
    """Return a (row, run, position) mask of each distinct token's first occurrence in a run."""
    order = np.argsort(tokens, kind="stable")
    is_duplicate = np.diff(np.take_along_axis(tokens, order, 1)) == 0
    prev_positions = np.full(tokens.shape, -1, np.int32)
    np.put_along_axis(
        prev_positions, order[:, 1:], np.where(is_duplicate, order[:, :-1], -1), 1
    )
    starts = np.arange(n_runs.max(), dtype=np.int32)[:, None]
    positions = np.arange(tokens.shape[1])
    mask = (prev_positions[:, None] < starts) & (
        (starts <= positions) & (positions < starts + width)
    )
    mask[starts.T >= n_runs[:, None]] = False
    return mask.astype(np.float32)
