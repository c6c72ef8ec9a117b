"""Tests for SimHash fingerprints, tiled fingerprint comparison, and connected components."""

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from gridhouse.llm import queries, simhash
from gridhouse.llm.components import EDGE_SCHEMA, connected_components
from gridhouse.operators.frames import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    lower_words,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def reference_simhash(text: str | None) -> int:
    words = lower_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups_of(edges) -> dict:
    groups = {}
    for left, right in edges:
        merged = groups.get(left, {left}) | groups.get(right, {right})
        groups.update(dict.fromkeys(merged, merged))
    return groups


def pairs_within_hamming_distance(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.fixture(scope="module")
def corpus():
    """Return document rows, their fingerprints, and the set of fingerprints in each row's group."""
    texts = [
        f"{generate_text(n % 6, 400)} {generate_text(n, n // 6 * 2)}" for n in range(60)
    ]
    rows = (
        make_document_rows(
            [*texts, texts[0].replace("ba", "BA").replace(" ", "\n"), "a b"]
        )
        + make_edge_case_rows()
    )
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = groups_of(pairs_within_hamming_distance(fingerprints, 4))
    assert len(groups) > 10
    return rows, fingerprints, [frozenset(groups.get(fp, {fp})) for fp in fingerprints]


def min_id_per_group(rows, groups) -> dict:
    group_id_pairs = [
        (group, row[0]) for row, group in zip(rows, groups) if row[0] is not None
    ]
    return dict.fromkeys(groups) | dict(
        sorted(group_id_pairs, key=lambda pair: -pair[1])
    )


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path, corpus):
    rows, fingerprints, groups = corpus
    actual = queries.simhash_groups(
        spark, write_corpus(spark, tmp_path, rows)
    ).collect()
    min_ids = min_id_per_group(rows, groups)
    assert_same_rows(
        actual,
        [(row[0], f"{fp:016x}", min_ids[group]) for row, fp, group in zip(*corpus)],
    )


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark, corpus):
    rows, _, groups = corpus
    docs_df = make_documents_df(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs_df).collect()
    assert set(deduplicated) <= set(docs_df.collect())
    assert_same_rows(
        [row[:1] for row in deduplicated],
        [(n,) for n in min_id_per_group(rows, groups).values()],
    )


@pytest.mark.parametrize("tile_size, shared_blocks", [(5, 1), (64, 2), (64, 3)])
def test_tiling_a_large_bucket_preserves_connectivity(spark, tile_size, shared_blocks):
    rng = random.Random(8)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(24), n % 13)) for n in range(300)
    }
    fingerprints |= {~fp for fp in fingerprints}
    fingerprints_df = create_small_dataframe(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.link_similar_fingerprints(
        fingerprints_df, 4, tile_size, shared_blocks
    ).collect()
    assert groups_of(edges) == groups_of(pairs_within_hamming_distance(fingerprints, 4))


def test_bucket_size_stays_bounded_as_corpus_grows():
    shared_blocks_by_size = {
        10**power: simhash.choose_shared_blocks(10**power, 4) for power in range(13)
    }
    assert shared_blocks_by_size[10**6] == 1
    assert (
        max(size / 2 ** (64 * n / (4 + n)) for size, n in shared_blocks_by_size.items())
        < 10_000
    )


def test_prunes_tile_pairs_by_popcount_difference(spark):
    fingerprints = [
        (sum(1 << 5 * bit for bit in range(popcount)),) for popcount in range(13)
    ]
    pairs = simhash.build_tile_pairs(
        create_small_dataframe(spark, fingerprints, "fingerprint long"), 4, 1, 1
    ).collect()
    assert {row.right[0].bit_count() - row.left[0].bit_count() for row in pairs} == set(
        range(5)
    )


def test_finds_connected_components_spanning_multiple_partitions(spark):
    rng = random.Random(8)
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *((500, n) for n in range(400, 460)),
    ]
    edges += [(7000, 7001), (7001, 7000)]
    rng.shuffle(edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, EDGE_SCHEMA).repartition(4),
        links_per_task=30,
    )
    expected = [
        (node, min(group))
        for node, group in groups_of(edges).items()
        if node > min(group)
    ]
    assert_same_rows(components_df.collect(), expected)
