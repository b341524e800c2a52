"""Test SentencePiece encoding and decoding against the sentencepiece package."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabinmart.llm.batches import RaggedArray, lengths_to_offsets
from cabinmart.llm.corpus import read_tokenizer_file
from cabinmart.llm.piece_lattice import build_suffix_array
from cabinmart.llm.queries import encoded_documents
from cabinmart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import edge_case_rows

# Appending these protobuf fields to a serialized model overrides its type to unigram or character.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_CHARACTERS = b"\x12\x02\x18\x04"


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(DEFAULT_MODEL)


@pytest.fixture(scope="module")
def package(model):
    return SentencePieceProcessor(model_proto=model)


def test_encoded_documents_match_sentencepiece(spark, small_dir, small_texts, package):
    token_ids_by_doc = {
        doc_id: package.encode(text) for doc_id, text in small_texts.items()
    }

    expected = [
        (doc_id, len(token_ids), True, token_ids)
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    assert_same_rows(encoded_documents(spark, small_dir), expected)


def test_edge_case_rows_round_trip(odd_docs, no_docs, package):
    round_trip_df = odd_docs.withColumn("ids", encode_pieces()["ids"]).select(
        "doc_id", "ids", decode_pieces("ids")
    )

    assert_same_rows(
        round_trip_df,
        [
            (doc_id, package.encode(text or ""), text or "")
            for doc_id, text, *_ in edge_case_rows()
        ],
    )
    assert no_docs.select(encode_pieces()).collect() == []


@pytest.mark.parametrize("variant", [b"", AS_UNIGRAM])
def test_encoding_random_piece_sequences_matches_sentencepiece(model, variant):
    reference = SentencePieceProcessor(model_proto=model + variant)
    codec = PieceCodec(model + variant)
    rng = random.Random(0)
    edge_cases = [
        "\n",
        "\t",
        "🦩",
        "<s>",
        "aaaa",
        "====",
        "\x00",
        "ﬁ",
        *([] if variant else [" ", " " * 21, "▁"]),
    ]
    pieces = [
        reference.id_to_piece(token_id) for token_id in range(259, len(reference))
    ]
    pieces = (
        [piece for piece in pieces if "▁" not in piece]
        if variant
        else [p.replace("▁", " ") for p in pieces]
    )
    for batch_size in (1, 3, 600):
        samples = [
            map(rng.choice, rng.choices([edge_cases, pieces], k=rng.randrange(9)))
            for _ in range(batch_size)
        ]
        texts = ["a" * bool(variant) + "".join(fragments) for fragments in samples]
        assert [row.tolist() for row in codec.encode(texts).rows()] == reference.encode(
            texts
        )


def test_decoding_random_ids_matches_sentencepiece(model, package):
    rng = random.Random(1)
    rows = [
        [rng.randrange(rng.choice([4, 270, 32000])) for _ in range(rng.randrange(7))]
        for _ in range(2000)
    ]
    token_ids = RaggedArray(
        np.array([token_id for row in rows for token_id in row]),
        lengths_to_offsets(list(map(len, rows))),
    )

    assert PieceCodec(model).decode(token_ids) == [package.decode(row) for row in rows]


def test_decode_handles_null_and_out_of_range_ids(spark, package):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 10**6])], "number int, ids array<int>"
    ).coalesce(1)

    assert_same_rows(
        ids_df.select("number", decode_pieces("ids")),
        [(1, ""), (2, package.decode([0, 0, 0]))],
    )
    assert not ids_df.select(encode_pieces(F.lit("a▁b"))).first()[0].lossless


def test_rejects_unsupported_model_type(model):
    with pytest.raises(ValueError, match="unigram or byte-pair"):
        PieceCodec(model + AS_CHARACTERS)


@pytest.mark.parametrize("alphabet", [2, 90, 60_000])
def test_suffix_array_is_sorted_to_requested_depth(alphabet):
    symbols = np.tile(np.random.default_rng(0).integers(0, alphabet, 150), 3)
    padded = [*symbols.tolist(), *[0] * 16]

    suffixes = [padded[i : i + 16] for i in range(len(symbols))]
    assert [suffixes[i] for i in build_suffix_array(symbols, 16)] == sorted(suffixes)
