"""Compact representation of the MinHash values of every passage in a text.

In the Cartesian tree over a text's token hashes, each node is the minimum of its subtree, so all
passages that contain the node and stay within the subtree share a MinHash. The triple (subtree
start, node, subtree end) is a compact window. Passages of ``width`` tokens only need subtrees at
least that wide, of which there are about two per ``width`` tokens. Consecutive equal minima are
merged, so a phrase repeated many times in a row produces only one window.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridhouse.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    find_equal_runs,
    mix64,
    window_hashes,
    word_hashes,
)


def build_compact_windows(
    texts: pa.Array, passage_words: int, shingle_words: int, num_hashes: int
) -> dict[str, np.ndarray]:
    """Build compact windows over the word shingles of a batch of texts, for each hash function.

    Each window has a ``text`` index, a ``signature`` identifying the hash function and minimum, an
    ``anchor`` word offset where that minimum first occurs, and a half-open range [``start``,
    ``stop``) of passage start offsets, in words. ``first`` flags one window per text and signature.
    """
    words = Words(pc.ascii_lower(texts))
    shingles = window_hashes(word_hashes(words.flat), shingle_words)
    width = passage_words - shingle_words + 1
    passage_starts = words.window_starts(passage_words)
    results = []
    for multiplier in mix64(np.arange(num_hashes)) | 1:
        hashes = shingles * multiplier
        nodes = _find_top_nodes(hashes, width, passage_starts)
        text_indices = words.owners[nodes]
        text_starts = words.bounds[text_indices]
        text_ends = words.bounds[text_indices + 1] - shingle_words + 1
        left, right = _find_subtree_ranges(
            nodes, hashes[nodes] >> 32, text_starts, text_ends
        )
        window_keys = hashes[nodes] ^ mix64(text_indices)
        run_starts = np.flatnonzero(np.diff(window_keys, prepend=~window_keys[:1]))
        run_ends = np.flatnonzero(np.diff(window_keys, append=~window_keys[-1:]))
        is_first = np.zeros(len(run_starts), bool)
        is_first[np.unique(window_keys[run_starts], return_index=True)[1]] = True
        results.append(
            {
                "text": text_indices[run_starts],
                "signature": hashes[nodes[run_starts]].view(np.int64),
                "anchor": (nodes - text_starts)[run_starts],
                "start": (np.maximum(left, nodes - width + 1) - text_starts)[
                    run_starts
                ],
                "stop": (np.minimum(nodes, right - width) + 1 - text_starts)[run_ends],
                "first": is_first,
            }
        )
    return {
        name: np.concatenate([windows[name] for windows in results])
        for name in results[0]
    }


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair of aligned windows of size ``width``."""
    union_sizes = sliding_distinct_counts(
        np.stack([left, right], axis=1).reshape(-1), 2 * width
    )[::2]
    return (
        sliding_distinct_counts(left, width)
        + sliding_distinct_counts(right, width)
        - union_sizes
    ) / union_sizes


def _find_top_nodes(
    hashes: np.ndarray, width: int, passage_starts: np.ndarray
) -> np.ndarray:
    """Return the Cartesian tree nodes that are the leftmost minimum of at least one passage."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    nodes = (minima[passage_starts] & 0xFFFFFFFF).view(np.int64)
    return nodes[np.diff(nodes, prepend=-1) > 0]


def _find_subtree_ranges(
    nodes: np.ndarray,
    hashes: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token range of each node's subtree in the Cartesian tree.

    A subtree extends to the nearest ancestor on each side, or to the text boundary. The search is
    vectorised over all nodes and uses binary lifting to skip each node's descendants.
    """
    # Zero sentinels bound the search. ``sparse_table[k]`` holds minima of 2**k consecutive keys.
    keys = np.pad(hashes + 1, 1)
    positions = np.concatenate([[-1], nodes, [text_ends.max(initial=0)]])
    sparse_table = [keys]
    max_nodes_per_text = find_equal_runs(text_starts)[1].max(initial=0)
    while 2 * (span := 2 ** (len(sparse_table) - 1)) < max_nodes_per_text:
        sparse_table.append(
            np.minimum(sparse_table[-1][:-span], sparse_table[-1][span:])
        )
    node_keys = keys[1:-1]
    start = np.arange(len(nodes)) + 1
    stop = np.arange(len(nodes)) + 2
    for level, minima in reversed(list(enumerate(sparse_table))):
        start -= (minima.take(start - 2**level, mode="clip") > node_keys) * 2**level
        stop += (minima.take(stop, mode="clip") >= node_keys) * 2**level
    return np.maximum(positions[start - 1] + 1, text_starts), np.minimum(
        positions[stop], text_ends
    )


def sliding_distinct_counts(values: np.ndarray, width: int) -> np.ndarray:
    """Count distinct values per sliding window, as ``width`` minus the repeats within it."""
    earlier, later = _find_nearby_repeats(values, width)
    deltas = np.zeros(len(values), np.int64)
    np.add.at(deltas, np.maximum(later - width + 1, 0), 1)
    deltas[earlier + 1] -= 1
    return width - np.cumsum(deltas[: max(len(values) - width + 1, 0)])


def _find_nearby_repeats(
    values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of successive occurrences of a 64-bit value less than ``width`` apart."""
    # Pack hash and position into one key so a plain sort, the fastest option, groups equal values.
    position_mask = np.uint64(2 ** (len(values) + width).bit_length() - 1)
    keys = values.view(np.uint64) * GOLDEN_RATIO_64 & ~position_mask | np.arange(
        len(values), dtype=np.uint64
    )
    keys.sort()
    is_near = np.pad(np.diff(keys) < width, 1)
    positions = (keys[np.flatnonzero(is_near[:-1] | is_near[1:])] & position_mask).view(
        np.int64
    )
    # Truncated hashes can collide, so sort the remaining candidates on all 64 bits.
    positions = positions[
        np.argsort(values[positions].view(np.uint64) * GOLDEN_RATIO_64, kind="stable")
    ]
    repeats = np.flatnonzero(
        (np.diff(values[positions]) == 0) & (np.diff(positions) < width)
    )
    return positions[repeats], positions[repeats + 1]
