"""Tests for tokenization, splitting and packing, checked against the reference tokenizer and exhaustive search."""

import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabinmart.llm.batches import RaggedArray, lengths_to_offsets, find_words
from cabinmart.llm.bin_search import best_fit_decreasing, improve_by_swaps
from cabinmart.llm.corpus import read_tokenizer_file
from cabinmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from cabinmart.llm.queries import packed_documents
from cabinmart.llm.word_cache import WordCache
from tests.compare import assert_same_rows
from tests.llm.corpora import edge_case_rows


def expected_pieces(rows, tokenizer_file="word_bpe_49k.json", capacity=4096):
    tokenizer = Tokenizer.from_str(read_tokenizer_file(tokenizer_file).decode())
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def sequence_fills(rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


def test_query_packs_all_tokens_into_fewest_sequences(spark, small_dir, small_texts):
    rows = packed_documents(spark, small_dir).collect()

    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(small_texts.items())
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    sequence_lengths = sequence_fills(rows)
    assert max(sequence_lengths) <= 4096
    assert len(sequence_lengths) == -(-sum(sequence_lengths) // 4096)


@pytest.mark.parametrize("tokenizer_file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(odd_docs, tokenizer_file):
    assert_same_rows(
        tokenize_and_split(odd_docs, tokenizer_file),
        list(expected_pieces(edge_case_rows(), tokenizer_file)),
    )


def test_sharded_packing_places_each_piece_at_its_offset(odd_docs):
    packed = pack_pieces(
        tokenize_and_split(odd_docs, capacity=500), capacity=500, shard_pieces=50
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    assert_same_rows(
        [row[:5] for row in rows], list(expected_pieces(edge_case_rows(), capacity=500))
    )
    assert max(sequence_fills(rows)) == 500
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_pieces(tokenize_and_split(no_docs)).collect() == []


def test_swaps_use_fewer_bins_than_best_fit():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = best_fit_decreasing(sizes, 10)

    assert len(set(initial_bins)) == 3
    assert len(set(improve_by_swaps(sizes, initial_bins, 10))) == 2


@pytest.mark.parametrize("seed", range(5))
def test_swap_search_reaches_local_maximum_of_squared_bin_loads(seed):
    sizes = np.random.default_rng(seed).integers(290, 480, 90)
    initial_bins = best_fit_decreasing(sizes, 1000)
    bins = improve_by_swaps(sizes, initial_bins, 1000)

    bin_contents = [sizes[bins == index].tolist() for index in set(bins)]
    assert max(map(sum, bin_contents)) <= 1000
    assert len(bin_contents) <= len(set(initial_bins))
    for source, target in permutations(
        [items for items in bin_contents if sum(items) < 1000], 2
    ):
        outgoing_sizes = [*source, *map(sum, combinations(source, 2))]
        for delta in {
            outgoing - incoming
            for outgoing in outgoing_sizes
            for incoming in (0, *target)
        }:
            new_loads = (sum(source) - delta, sum(target) + delta)
            assert (
                max(new_loads) > 1000
                or new_loads[0] ** 2 + new_loads[1] ** 2
                <= sum(source) ** 2 + sum(target) ** 2
            )


def test_word_cache_encodes_each_word_once_until_cleared():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return RaggedArray(
            np.frombuffer("".join(words).encode(), np.uint8),
            lengths_to_offsets(list(map(len, words))),
        )

    cache = WordCache(encode_words, max_ids=4)
    for text in (b"ab c ab", b"c de", b"c"):
        texts = RaggedArray(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert bytes(
            cache.encode(texts.values, *find_words(texts)).values.tolist()
        ) == text.replace(b" ", b"")
    assert sorted(cache_misses) == ["ab", "c", "c", "de"]
