"""A flat array representation of the words in a batch of texts, with vectorized helpers."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridhouse.llm.corpus import WORD_PATTERN

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_WORD_REGEX = re.compile(WORD_PATTERN)
_IS_WHITESPACE = np.array([not _WORD_REGEX.match(chr(byte)) for byte in range(256)])


class Words:
    """The flattened words of a batch of texts. Text ``i`` is ``flat[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        self._lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.flat = self._lists.flatten()
        self.counts = (
            pc.list_value_length(self._lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self.bounds = lengths_to_bounds(self.counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.flat.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def joined(self) -> pa.Array:
        """Return the words of each text joined by single spaces."""
        return pc.binary_join(self._lists, pa.scalar(" ", self.flat.type)).fill_null("")

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word sliding window that fits in one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end code point offsets of each word in ``text``."""
    return [word.span() for word in _WORD_REGEX.finditer(text)]


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in UTF-8 encoded ``text``."""
    is_whitespace = _IS_WHITESPACE.take(np.frombuffer(b" " + text, np.uint8))
    return np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:])


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 through the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts, counts = find_equal_runs(sorted_values)
    return sorted_values[run_starts], counts


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``data`` in an Arrow binary array, split at element offsets ``bounds``."""
    offsets = np.asarray(bounds, np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_by_group(group_ids: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return the distinct group ids (small integers) and each column as one binary value per group."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    unique_ids, sizes = count_values(group_ids)
    return unique_ids, *(
        to_binary_array(column.take(order), lengths_to_bounds(sizes))
        for column in columns
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with a bijective mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all of its bytes."""
    data, bounds = raw_bytes(words)
    lengths = np.diff(bounds)
    windows = sliding_uint64(data)
    hashes = mix64(windows[bounds[:-1]] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    extra_block_counts = np.maximum(lengths - 1, 0) // 8
    word_indices = np.repeat(np.arange(len(words)), extra_block_counts)
    offsets = 8 * concat_ranges(1, extra_block_counts)
    extra_blocks = (
        windows[bounds[word_indices] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(hashes, word_indices, mix64(extra_blocks ^ mix64(offsets)))
    return hashes + lengths.astype(np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
