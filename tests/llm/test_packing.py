"""Tests for tokenization and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridhouse.llm import packing, queries
from gridhouse.llm.tokenizing import BatchEncoder
from gridhouse.operators.frames import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
def test_best_fit_decreasing_matches_reference_packing(lengths, capacity):
    bin_loads = defaultdict(int)
    for run in packing.best_fit_decreasing(Counter(lengths), capacity):
        for i in range(run.pieces):
            bin_offset, index_in_bin = divmod(i, run.per_bin)
            assert (
                bin_loads[run.first_bin + bin_offset]
                == run.first_offset + index_in_bin * run.length
            )
            bin_loads[run.first_bin + bin_offset] += run.length
    assert sorted(bin_loads.values()) == reference_bin_packing(lengths, capacity)
    assert sorted(bin_loads) == list(range(len(bin_loads)))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(4)
    whitespace = "   \n\n\t\r\x1c\x85\xa0\u2028\u3000"
    fragments = [*whitespace, *"a The 's é è à 12 ... , ! 😀 <|endoftext|>".split()]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    ids, offsets = BatchEncoder(Path(tokenizer_path(name)).read_text()).encode(
        pa.array(texts)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_packs_each_piece_exactly_once_without_gaps(spark, tmp_path):
    boundary_texts = [" a" * count for count in (1022, 1023, 1024, 2047)]
    rows = (
        make_document_rows(
            [*boundary_texts, *(generate_text(n, 7 * n) for n in range(90))]
        )
        + make_edge_case_rows()
    )
    packed = queries.pack_documents(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        ):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert_same_rows([row[:5] for row in packed], expected)

    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    end_offsets = [
        list(accumulate(row.length for row in pieces)) for pieces in sequences.values()
    ]
    start_offsets = [[row.offset for row in pieces] for pieces in sequences.values()]
    assert start_offsets == [[0, *ends[:-1]] for ends in end_offsets]
    assert sorted(ends[-1] for ends in end_offsets) == reference_bin_packing(
        [row[3] for row in expected], 1024
    )


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_text(n, n) for n in range(40)]
    pieces_df = packing.tokenize_and_split(
        make_documents_df(spark, make_document_rows(texts)), tokenizer_path(), 32, 50256
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 32)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    reassembled_ids = [
        [id_ for _, ids in sorted(pieces_by_doc[n].items()) for id_ in ids]
        for n in range(40)
    ]
    assert Tokenizer.from_file(tokenizer_path()).decode_batch(reassembled_ids) == texts


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            create_small_dataframe(spark, [(3,), (9,), (None,)], "length long"), 8
        )
