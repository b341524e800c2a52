"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from cabinmart.llm import near_duplicates
from cabinmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_neighbourhoods,
)
from cabinmart.llm.queries import near_duplicate_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    split_words,
)


def brute_force_near_duplicates(rows):
    word_lists = [split_words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    for row, shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            {
                other_row[0]
                for other_row, other_group in zip(rows, groups)
                if other_group == group
            }
            - {None},
            default=None,
        )
        yield row[0], len(shingles), min_doc_id, row[0] == min_doc_id


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.fixture
def crowd_tiles(monkeypatch):
    """Capture the tile rows produced when oversized neighbourhoods are split."""
    captured_tiles = []
    original_split = near_duplicates._split_crowds

    def split_and_capture(*args):
        links, tiles_df = original_split(*args)
        captured_tiles.append(tiles_df.collect())
        return links, tiles_df

    monkeypatch.setattr(near_duplicates, "_split_crowds", split_and_capture)
    return captured_tiles


def test_query_matches_brute_force(spark, small_dir, small_texts):
    expected = list(brute_force_near_duplicates(list(small_texts.items())))

    assert_same_rows(near_duplicate_documents(spark, small_dir), expected)
    assert sum(is_kept for *_, is_kept in expected) < len(set(small_texts.values()))


def test_thresholds_chains_and_oversized_neighbourhoods_match_brute_force(
    spark, crowd_tiles
):
    rng = random.Random(2)
    texts = [
        make_numbered_words(f"a{size}_", 0, length + 4)
        for size in (3, 30, 300)
        for length in (size, size * 4 // 3)
    ]
    texts += [make_numbered_words("b", 0, 304), make_numbered_words("b", 0, 405)]
    texts += [
        make_numbered_words("c", 10 * step, 10 * step + 104) for step in range(12)
    ]
    for _ in range(70):
        edit_positions = rng.sample(range(5, 100, 10), 3)
        texts.append(
            " ".join(
                f"{'e' if position in edit_positions else 'd'}{position}"
                for position in range(100)
            )
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(block_shingles=2000)
    )

    assert_same_rows(groups_df, list(brute_force_near_duplicates(rows)))
    assert any(row.tile.low != row.tile.high for row in crowd_tiles[0])


def test_near_duplicates_and_shared_passage_do_not_require_tiling(spark, crowd_tiles):
    # These are near duplicates of the original (appended last), but not of each other.
    rows = [
        (
            doc_id,
            f"{make_numbered_words('a', 0, 100)} {make_numbered_words(f'own{doc_id}_', 0, 20)}",
        )
        for doc_id in range(299)
    ]
    rows.append((299, make_numbered_words("a", 0, 100)))
    rows += [
        (
            doc_id,
            f"{make_numbered_words('b', 0, 60)} {make_numbered_words(f'own{doc_id}_', 0, 40)}",
        )
        for doc_id in range(300, 600)
    ]

    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(block_shingles=5000)
    )

    assert groups_df.where("kept").count() == 301
    assert crowd_tiles == [[]]


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_every_pair_within_max_distance_shares_a_pivot(spark, errors):
    config = SimilarityConfig(chunks=3, chunk_errors=errors)
    rng = np.random.default_rng(errors)
    signatures = np.repeat(rng.integers(0, 1 << 16, (100, 12), np.uint16), 2, axis=0)
    for signature in signatures[1::2]:
        signature[rng.choice(12, config.max_distance, replace=False)] ^= 1
    chunks = signatures.view(np.int64).tolist()
    signatures_df = spark.createDataFrame(
        list(enumerate(chunks)), "node bigint, chunks array<bigint>"
    )

    pivots = defaultdict(set)
    for pivot, node in build_neighbourhoods(signatures_df, errors).collect():
        pivots[node].add(pivot)
    assert all(pivots[node] & pivots[node + 1] for node in range(0, 200, 2))


def test_miss_probability_at_threshold_is_negligible():
    assert SimilarityConfig().miss_probability < 2e-7


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        find_near_duplicate_groups(odd_docs),
        list(brute_force_near_duplicates(edge_case_rows())),
    )


def test_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    assert_same_rows(
        drop_near_duplicates(odd_docs),
        odd_docs.where("NOT text <=> 'one two'").distinct(),
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
