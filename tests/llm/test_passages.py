"""Tests for compact windows and passage deduplication."""

import random
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridhouse.llm import passages, prefix_filter, queries, shared_keys
from gridhouse.llm.compact_windows import (
    build_compact_windows,
    sliding_distinct_counts,
    sliding_jaccard,
)
from gridhouse.llm.passages import find_passages
from gridhouse.llm.words import GOLDEN_RATIO_64
from gridhouse.operators.frames import create_small_dataframe
from gridhouse.runtime.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    lower_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    words,
    write_corpus,
)


def extract_passages(
    text: str | None, passage_size: int = 50, shingle_size: int = 5
) -> list[frozenset]:
    tokens = lower_words(text)
    shingles = [
        tuple(tokens[pos : pos + shingle_size])
        for pos in range(len(tokens) - shingle_size + 1)
    ]
    width = passage_size - shingle_size + 1
    return [
        frozenset(shingles[pos : pos + width])
        for pos in range(len(tokens) - passage_size + 1)
    ]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_each_passage_has_one_window_per_hash_with_signature_determined_by_shingles():
    rng = random.Random(9)
    texts = [
        "",
        "a b",
        *(" ".join(rng.choices("ab", k=60)) for _ in range(9)),
        generate_text(9, 200),
    ]
    windows = build_compact_windows(pa.array(texts), 8, 2, 3)
    signatures = defaultdict(list)
    for text, signature, anchor, start, stop, _ in zip(*windows.values()):
        min_shingle = tuple(words(texts[text])[anchor : anchor + 2])
        for pos in range(start, stop):
            assert min_shingle in extract_passages(texts[text], 8, 2)[pos]
            signatures[text, pos].append(signature)
    signatures_by_shingles = defaultdict(set)
    for text_index, text in enumerate(texts):
        for pos, shingles in enumerate(extract_passages(text, 8, 2)):
            signatures_by_shingles[shingles].add(
                tuple(signatures.pop((text_index, pos)))
            )
    assert not signatures
    assert all(
        len(variants) == 1 and len(variants.pop()) == 3
        for variants in signatures_by_shingles.values()
    )


def test_sliding_jaccard_matches_set_jaccard():
    left, right = np.random.default_rng(9).integers(0, 9, (2, 300))
    expected = [
        jaccard(set(left[n : n + 6]), set(right[n : n + 6])) for n in range(295)
    ]
    assert sliding_jaccard(left, right, 6).tolist() == expected


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    """Deduplicate one corpus containing all cases and return (text, result row) pairs by case."""

    def generate_edited_text(seed: int) -> str:
        tokens = generate_text(seed, 60).split()
        tokens[30:31] = [[], ["other"], ["more", tokens[30]]][seed % 3]
        return " ".join(tokens)

    head = generate_text(-3, 29)
    tail = generate_text(-4, 29)
    bodies_by_case = {
        "common": [generate_text(-1, 51)] * 40,
        "near": [
            text
            for seed in range(-40, -10)
            for text in (generate_text(seed, 60), generate_edited_text(seed))
        ],
        "short": [generate_text(-2, 38)] * 10,
        "bystanders": [f"{head} {tail[:45]}", f"{head[-45:]} {tail}"] * 40,
        "hidden": [f"{head} {tail}"] * 2,
        "chant": [" ".join(["buy it now"] * count) for count in (20, 90, 45, 300)],
    }
    labeled_bodies = [
        (case, body) for case, bodies in bodies_by_case.items() for body in bodies
    ]
    padded_texts = [
        " ".join(
            [
                *(f"a{n}x{k}" for k in range(n % 70)),
                body,
                *(f"z{n}x{k}" for k in range(20)),
            ]
        )
        for n, (_, body) in enumerate(labeled_bodies)
    ]
    duplicate_rows = make_document_rows(
        [generate_text(901, 30_000).replace("ba", "BA")], 8000
    )
    rows = make_document_rows(padded_texts) + duplicate_rows + make_edge_case_rows()
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("passages"), rows)
    results_by_case = defaultdict(list)
    for row in queries.dedup_passages(spark, corpus_dir).collect():
        is_labeled = row.doc_id in range(len(labeled_bodies))
        case, text = (
            (labeled_bodies[row.doc_id][0], padded_texts[row.doc_id])
            if is_labeled
            else ("odd", None)
        )
        results_by_case[case].append((text, row))
    return results_by_case


@pytest.mark.parametrize(
    "case, keepers", dict(common=1, hidden=1, chant=1, near=30).items()
)
def test_detects_all_copies_of_a_passage_and_keeps_one(cases, case, keepers):
    assert all(row.repeated_words >= 50 for _, row in cases[case])
    assert sum(row.text == text for text, row in cases[case]) == keepers
    for text, row in cases[case]:
        removed = {
            pos
            for passage in row.passages
            for pos in range(passage.start, passage.stop)
        }
        assert words(row.text) == [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]
        assert row.removed_words == len(removed)


def test_ignores_overlaps_shorter_than_a_passage(cases):
    for text, row in cases["short"] + cases["bystanders"]:
        assert (row.text, row.repeated_words, row.source_ids) == (text, 0, [])


def test_near_duplicate_detection_has_no_false_positives_and_high_recall(cases):
    doc_passages = {row.doc_id: extract_passages(text) for text, row in cases["near"]}
    reported, expected = set(), set()
    for _, row in cases["near"]:
        for match in row.passages:
            starts = range(match.start, match.stop - 49)
            target, source = doc_passages[row.doc_id], doc_passages[match.source_id]
            min_similarity = min(
                jaccard(target[pos], source[pos + match.shift]) for pos in starts
            )
            assert match.similarity == min_similarity >= 0.8
            reported |= {(row.doc_id, pos) for pos in starts}
            similar_starts = (
                pos
                for pos, p in enumerate(target)
                if any(jaccard(p, q) >= 0.8 for q in source)
            )
            expected |= {(row.doc_id, pos) for pos in similar_starts}
    assert len(reported) >= 0.95 * len(expected)


def test_preserves_edge_case_rows_and_empties_one_of_two_long_duplicates(cases):
    results = [row for _, row in cases["odd"]]
    assert [(row.removed_words, row.text) for row in results if row.passages] == [
        (30_000, "")
    ]
    unmatched = Counter(
        (row.doc_id, row.text) for row in results if not row.repeated_words
    )
    assert unmatched == Counter(
        row[:2] for row in make_edge_case_rows() if row[0] != 9005
    )


def test_find_passages_matches_brute_force_despite_higher_ranked_partial_overlaps(
    spark,
):
    def compute_doc_keys(rows: list[tuple]) -> dict[int, int]:
        return dict(
            make_documents_df(spark, rows)
            .selectExpr("doc_id", "xxhash64(doc_id, text)")
            .collect()
        )

    phrases, copies = [], []
    for seed in range(100, 106):
        base_words = generate_text(seed, 60).split()
        seed_phrases = [
            " ".join(base_words[pos : pos + 20]) for pos in range(0, 50, 10)
        ]
        padded_phrases = [
            f"{phrase} {generate_text(seed * 10 + n, 50)}"
            for n, phrase in enumerate(seed_phrases)
        ]
        phrases += seed_phrases
        for edit in ([], ["other"], ["more", base_words[30]], [base_words[30]]):
            prefix = padded_phrases if edit == [base_words[30]] else []
            copies.append(
                " ".join([*prefix, *base_words[:30], *edit, *base_words[31:]])
            )
        copies += [
            " ".join((base_words[:23] * 4)[offset : offset + 55] + [f"end{offset}"])
            for offset in (0, 9)
        ]
    # Try 50 IDs per phrase and keep the one that ranks first, so that it masks the true sources.
    candidate_rows = make_document_rows(
        [phrase for phrase in phrases for _ in range(50)], 1000
    )
    keys = compute_doc_keys(candidate_rows + make_document_rows(copies))
    candidate_groups = (
        candidate_rows[pos : pos + 50] for pos in range(0, len(candidate_rows), 50)
    )
    rows = [
        min(group, key=lambda row: keys[row[0]]) for group in candidate_groups
    ] + make_document_rows(copies)

    seed_phrases = {row[0]: extract_passages(row[1]) for row in rows}
    expected = {
        (doc, pos)
        for doc in seed_phrases
        for pos, p in enumerate(seed_phrases[doc])
        if any(
            jaccard(p, q) >= 0.8
            for n in seed_phrases
            if keys[n] < keys[doc]
            for q in seed_phrases[n]
        )
    }
    reported = set()
    for match in (
        find_passages(make_documents_df(spark, rows)).filter("doc != source").collect()
    ):
        target, source = seed_phrases[match.doc_id], seed_phrases[match.source_id]
        starts = range(match.start, match.stop - 49)
        assert match.similarity == min(
            jaccard(target[pos], source[pos + match.shift]) for pos in starts
        )
        reported |= {(match.doc_id, pos) for pos in starts}
    assert len(reported) == len(expected) > 100
    assert reported == expected


def test_comparison_count_scales_linearly_with_near_duplicates(monkeypatch):
    batch_sizes = []
    original_best_partners = prefix_filter.best_partners

    def spy_best_partners(left, right, width):
        batch_sizes.append(len(left[0]))
        return original_best_partners(left, right, width)

    def count_comparisons(num_docs: int) -> int:
        docs = np.arange(num_docs)
        tokens = np.tile(np.arange(46), (num_docs, 1))
        # Every tenth copy is unedited. Two edited copies match only if edited at the same position.
        for doc in docs[docs % 10 != 9]:
            tokens[doc, doc % 41 : doc % 41 + 5] += 100 * (doc + 1)
        token_sets = [set(row) for row in tokens.tolist()]
        earlier_matches = (
            (n for n in range(doc) if jaccard(token_sets[doc], token_sets[n]) >= 0.8)
            for doc in docs
        )
        first_matches = [next(matches, None) for matches in earlier_matches]
        ones = np.ones(num_docs, int)
        groups = np.array([0, num_docs])
        spans = prefix_filter.TokenSpans(
            tokens.ravel(), groups, docs, 46 * docs, ones, 46 * ones
        )
        batch_sizes.clear()
        results = prefix_filter.find_first_matches(
            spans, np.ones((num_docs, 1), bool), spans, 46, 0.8
        )
        pairs = [pair for left, _, right, *_ in results for pair in zip(left, right)]
        assert sorted(pairs) == [
            pair for pair in enumerate(first_matches) if pair[1] is not None
        ]
        assert len(pairs) == num_docs - 9
        return sum(batch_sizes)

    monkeypatch.setattr(prefix_filter, "best_partners", spy_best_partners)
    assert count_comparisons(800) < 4.4 * count_comparisons(200)


def test_find_passages_matches_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(passages, "_TILE_ROWS", 4)
    base_words = generate_text(77, 64).split()
    rng = random.Random(77)
    texts = []
    for n in range(40):
        edit_positions = rng.sample(range(64), 2)
        texts.append(
            " ".join(
                f"e{n}x{pos}" if pos in edit_positions else w
                for pos, w in enumerate(base_words)
            )
        )
    docs_df = make_documents_df(spark, make_document_rows(texts))
    doc_passages = [extract_passages(text) for text in texts]
    keys = dict(docs_df.selectExpr("doc_id", "xxhash64(doc_id, text)").collect())
    expected = {
        (doc, pos)
        for doc in keys
        for pos, p in enumerate(doc_passages[doc])
        if any(
            jaccard(p, q) >= 0.8
            for n in keys
            if keys[n] < keys[doc]
            for q in doc_passages[n]
        )
    }
    matches = find_passages(docs_df).filter("doc != source").collect()
    assert {
        (row.doc_id, pos) for row in matches for pos in range(row.start, row.stop - 49)
    } == expected
    assert len(expected) > 100


def test_returns_all_shared_key_records_with_first_occurrence(spark):
    rng = random.Random(9)
    records = [
        (rng.choice([0, rng.randrange(900)]), n % 50 - 25, n) for n in range(2000)
    ]
    records += [(-1, 7, 2000), (-1, 7, 2001)]
    schema = "key long, doc long, at int"
    occurrences = defaultdict(list)
    for key, doc, pos in records:
        occurrences[key].append((doc, pos))
    records_df = (
        create_small_dataframe(spark, records, schema)
        .repartition(5, "doc")
        .sortWithinPartitions("at")
    )

    def extract_records(batch: pa.RecordBatch) -> dict:
        return {name: batch[name].to_numpy() for name in ("key", "doc", "at")}

    records_df = records_df.selectExpr("*", "'' AS text")
    shared_df = shared_keys.find_shared_records(
        records_df, "text", extract_records, schema, 10**6, materialize, ["at"]
    )
    assert sorted(map(tuple, shared_df.collect())) == sorted(
        (key, doc, pos, *min(occurrences[key]), len(occurrences[key]))
        for key, doc, pos in records
        if min(occurrences[key])[0] != max(occurrences[key])[0]
    )


@pytest.mark.parametrize(
    "text", [generate_text(9, 2000), "again " * 2000], ids=["prose", "one word"]
)
def test_build_compact_windows_is_vectorized(text):
    def count_calls(repeats: int) -> int:
        texts = pa.array([" ".join([text] * repeats)])
        module_names = []
        sys.setprofile(
            lambda frame, *_: module_names.append(frame.f_globals.get("__name__", ""))
        )
        try:
            build_compact_windows(texts, 50, 5, 6)
        finally:
            sys.setprofile(None)
        # Filter by module, since Spark session objects may be finalized during profiling.
        return sum(name.startswith(("gridhouse", "numpy")) for name in module_names)

    count_calls(1)
    assert count_calls(32) < 1.5 * count_calls(1)


@pytest.mark.parametrize("length", [0, 5, 400])
def test_values_with_nearly_equal_hashes_are_counted_as_distinct(length):
    inverse = pow(int(GOLDEN_RATIO_64), -1, 2**64)
    values = [
        hashed * inverse % 2**64
        for hashed in random.Random(9).choices(range(9), k=length)
    ]
    expected = [len(set(values[pos : pos + 6])) for pos in range(length - 5)]
    assert sliding_distinct_counts(np.array(values, np.uint64), 6).tolist() == expected


def test_select_rarest_tokens_handles_unsorted_start_positions():
    rng = random.Random(9)
    tokens = rng.choices(range(1, 30), k=300)
    starts = rng.sample(range(290), 40)
    expected = []
    for start in starts:
        ranked_tokens = sorted(
            set(tokens[start : start + 10]), key=lambda token: (token % 4, token)
        )
        for rank, token in enumerate(ranked_tokens[: len(ranked_tokens) // 2 + 1]):
            max_match_size = min(2 * len(ranked_tokens) - 3 * rank, 10)
            expected.append((start, tokens.index(token, start), max_match_size))
    arrays = np.array(tokens), np.array(tokens) % 4 + 1, np.array(starts)
    (actual,) = prefix_filter.select_rarest_tokens(*arrays, 10, 0.5)
    assert list(zip(*actual)) == expected
