"""Batch encoding of texts to token ids, using a ``tokenizers`` definition."""

import json
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridhouse.llm.words import (
    to_binary_array,
    lengths_to_bounds,
    raw_bytes,
    word_hashes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Texts are split into chunks before these bytes. Punctuation splits only after an ASCII letter.
_WHITESPACE = " \n"
_PUNCTUATION = ".,;:!?"

_CACHE_SLOTS = 2**22
_MAX_CACHE_BYTES = 2**25
_CHUNKS_PER_CALL = 256


class BatchEncoder:
    """A tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it,
    so texts can be split there into frequently repeated chunks. For any other tokenizer, each text
    is one chunk. Cached chunks and their ids are stored in two arrays indexed by a hash table.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_ends(json.loads(definition))
        self._ends_word = _build_word_end_table()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_bounds = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._by_word:
            space_positions, punct_positions = (
                _find_char_positions(data, chars)
                for chars in (_WHITESPACE, _PUNCTUATION)
            )
            is_boundary[
                space_positions[
                    self._ends_word[
                        data[space_positions - 2], data[space_positions - 1]
                    ]
                ]
            ] = True
            is_boundary[
                punct_positions[
                    np.isin(
                        data[punct_positions - 1], list(string.ascii_letters.encode())
                    )
                ]
            ] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        id_bytes, id_bounds = raw_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            id_bounds[np.searchsorted(chunk_bounds, text_bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        slots = word_hashes(chunks) % _CACHE_SLOTS
        chunks = chunks.cast(pa.binary())
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._chunks.take(entries), chunks).to_numpy(
            zero_copy_only=False
        )
        uncached = chunks.filter(is_miss)
        self._entries[slots[is_miss]] = entries[is_miss] = len(
            self._chunks
        ) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        new_ids = [
            self._tokenize(batch.cast(pa.string()).to_pylist()) for batch in batches
        ]
        self._chunks = pa.concat_arrays(
            [self._chunks, uncached], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids], pa.system_memory_pool())
        return self._ids.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)
        self._chunks = self._ids = pa.array([b""])

    def _tokenize(self, chunks: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_bounds(token_counts)
        ).cast(pa.binary())


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> BatchEncoder:
    """Return the per-process encoder, so that tasks on the same worker share its cache."""
    return BatchEncoder(definition)


def _splits_at_word_ends(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_token_spans_chunks = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(_WHITESPACE + _PUNCTUATION)
        for token in definition["added_tokens"]
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not added_token_spans_chunks
    )


def _find_char_positions(data: np.ndarray, characters: str) -> np.ndarray:
    """Return the byte offsets of the given ASCII characters, skipping the first two bytes."""
    return (
        np.flatnonzero(
            np.any([data[2:] == byte for byte in characters.encode()], axis=0)
        )
        + 2
    )


def _build_word_end_table() -> np.ndarray:
    """Build a lookup table of the trailing byte pairs that rule out trailing Unicode whitespace."""
    table = np.ones((256, 256), bool)
    for space_char in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = space_char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = False
    return table
