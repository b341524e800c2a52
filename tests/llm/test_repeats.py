"""Test induced suffix sorting and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cabinmart.llm import repeats
from cabinmart.llm.induced_sort import sort_suffixes
from cabinmart.llm.queries import repeated_passages
from cabinmart.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from cabinmart.llm.spill import DiskPriorityQueue, SpillManager
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text


def brute_force_remove_repeats(rows, min_bytes):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    window_counts = Counter(
        hash(data[i : i + min_bytes])
        for _, data in encoded_docs
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[i : i + min_bytes])] > 1:
                duplicate_mask[i : i + min_bytes] = b"x" * min_bytes
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60),
    st.integers(1, 5),
    st.sampled_from([2, 9, 999]),
)
def test_induced_sort_matches_naive_sort(
    tmp_path_factory, symbols, repetitions, max_lcp
):
    text = bytes(symbols) * repetitions
    spill_manager = SpillManager(str(tmp_path_factory.getbasetemp()), memory_bytes=256)
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8), max_lcp, spill_manager
    )

    suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in suffix_array] == suffixes
    assert lcp_array.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_suffix_sort_peak_memory_is_below_output_size(tmp_path):
    text = generate_text(1, 40_000).encode()
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(
        np.frombuffer(text, np.uint8),
        64,
        SpillManager(str(tmp_path), memory_bytes=1 << 16),
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert peak_bytes < (suffix_array.nbytes + lcp_array.nbytes) / 2
    assert [text[i : i + 64] for i in suffix_array.tolist()] == sorted(
        text[i : i + 64] for i in range(len(text))
    )
    assert not list(tmp_path.iterdir())


def test_priority_queue_returns_spilled_pairs_in_order(tmp_path):
    queue = DiskPriorityQueue(SpillManager(str(tmp_path), memory_bytes=512))
    popped = []
    for keys in np.split(np.random.default_rng(0).permutation(1000), 50):
        queue.push(np.sort(keys)[:, None] * [1, -1])
    while len(batch := queue.peek(7)):
        popped += batch.tolist()
        queue.drop(len(batch))

    assert popped == [[key, -key] for key in range(1000)]


def test_repeated_passages_match_brute_force(spark, small_dir, small_texts):
    expected = [
        (
            doc_id,
            total_bytes,
            total_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, total_bytes, spans, deduplicated in brute_force_remove_repeats(
            small_texts.items(), 400
        )
    ]

    assert_same_rows(repeated_passages(spark, small_dir), expected)
    assert any(
        0 < removed_bytes < total_bytes
        for _, total_bytes, removed_bytes, *_ in expected
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_same_rows(
        find_repeats(odd_docs), list(brute_force_remove_repeats(edge_case_rows(), 400))
    )


def test_resplitting_skewed_groups_preserves_results(spark, monkeypatch):
    rng = random.Random(3)
    anchor_sizes = []
    original_pieces = repeats._pieces
    monkeypatch.setattr(
        repeats,
        "_pieces",
        lambda *args: anchor_sizes.append(args[-1]) or original_pieces(*args),
    )

    def random_text(length):
        return "".join(rng.choices("abcé", k=length))

    passage = "the passage that every text here has in part"
    rows = [
        (i, random_text(20) + passage[: rng.randint(25, 34)] + random_text(20))
        for i in range(80)
    ]
    rows += [
        (100 + i, random_text(5) + random_text(i % 7 + 1) * i + random_text(5))
        for i in range(40)
    ]
    rows += [
        (200, "0123456789ABCDEFGHIJ"),
        (201, "KLMNOPQRSTUVWXYZ"),
        (202, "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ]
    config = RepeatSearchConfig(
        min_bytes=32, shard_bytes=2000, family_bytes=150, memory_bytes=2048
    )

    assert_same_rows(
        find_repeats(make_documents_df(spark, rows), config),
        list(brute_force_remove_repeats(rows, 32)),
    )
    assert anchor_sizes == [10, 30, 32]


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    at_threshold = generate_text(1, 200)[:400]
    below_threshold = generate_text(2, 200)[:399]
    rows = [
        (1, f"1ä{at_threshold}é1"),
        (2, f"2Ĥ{at_threshold}è2"),
        (3, at_threshold),
        (4, f"4{below_threshold}4"),
        (5, f"5{below_threshold}5"),
        (6, None),
    ]

    assert collect_by_key(
        remove_repeats(make_documents_df(spark, [*rows, (7, "")])),
        "doc_id",
        "text",
        "n_chars",
    ) == {
        1: ("11", 2),
        2: ("22", 2),
        4: (f"4{below_threshold}4", 401),
        5: (f"5{below_threshold}5", 401),
        6: (None, 0),
        7: ("", 0),
    }


def test_find_repeats_handles_empty_input(no_docs):
    assert find_repeats(no_docs).collect() == []
