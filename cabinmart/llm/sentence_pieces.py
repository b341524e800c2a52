"""SentencePiece encoding and decoding of whole texts, for models with byte fallback.

The sentencepiece package is only used to load the model and normalise the text. Each distinct word is segmented
once per worker using suffix-array matching, producing the same token ids as that package.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from cabinmart.llm.batches import RaggedArray, lengths_to_offsets, concat_ranges
from cabinmart.llm.corpus import apply_batched_udf, read_tokenizer_file
from cabinmart.llm.piece_lattice import NO_PIECE, Segmenter
from cabinmart.llm.word_cache import TOKENIZER_SLICE_BYTES, WordCache

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# Protobuf field numbers for the model's trainer spec and its model type, followed by the supported model types.
_TRAINER_FIELD, _KIND_FIELD = 2, 3
_UNIGRAM, _BYTE_PAIR = 1, 2


def encode_pieces(
    text: Column | str = "text", model_file: str = DEFAULT_MODEL
) -> Column:
    """Encode text into a struct of token `ids` and a `lossless` flag, true if decoding restores the original text.

    Encoding is lossy if normalisation changes the text or the text contains the space marker U+2581. Null text is
    treated as empty and produces no ids. Control piece strings in the input are encoded as ordinary text.
    """
    model = _broadcast_model(model_file)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model.value)
        originals = list(RaggedArray.of_texts(texts).decoded())
        ids = codec.encode(originals)
        lossless = [
            decoded == original
            for decoded, original in zip(codec.decode(ids), originals)
        ]
        return pa.StructArray.from_arrays(
            [ids.to_arrow(), lossless], ["ids", "lossless"]
        )

    return apply_batched_udf(
        encode, "ids array<int>, lossless boolean", text, TOKENIZER_SLICE_BYTES
    )


def decode_pieces(ids: Column | str, model_file: str = DEFAULT_MODEL) -> Column:
    """Decode an array of token ids into text. A null array decodes to an empty string.

    Control pieces produce no output, each invalid UTF-8 byte becomes U+FFFD, and null or out-of-vocabulary ids
    are decoded as the unknown piece.
    """
    model = _broadcast_model(model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            _get_codec(model.value).decode(RaggedArray.of_lists(id_lists)), pa.string()
        )

    return apply_batched_udf(decode, "string", ids)


class PieceCodec:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, model: bytes):
        self._processor = processor = _load_processor(model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(pieces))
            if not any(is_special(i) for is_special in special_checks)
        ]
        vocabulary = {
            pieces[piece_id]: (piece_id, processor.get_score(piece_id))
            for piece_id in normal_ids
        }
        if not set("".join(vocabulary)) <= set(vocabulary) or any(
            _SPACE_MARKER in p.lstrip(_SPACE_MARKER) for p in vocabulary
        ):
            raise ValueError(
                "Pieces must consist of characters of the vocabulary, and must not span words"
            )
        self._segmenter = Segmenter(
            vocabulary, by_merging=_read_model_type(model) == _BYTE_PAIR
        )
        self._cache = WordCache(self._encode_words)
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        surfaces = [
            (
                b""
                if processor.is_control(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in surfaces])
        adds_prefix_space = processor.normalize("a").startswith(_SPACE_MARKER)
        self._may_start_with_added_space = [
            adds_prefix_space and piece.startswith(_SPACE_MARKER) for piece in pieces
        ]

    def encode(self, texts: list[str]) -> RaggedArray:
        normalized = RaggedArray.of_texts(
            pa.array(map(self._processor.normalize, texts), pa.large_string())
        )
        data, (lead_byte, *trail_bytes) = normalized.values, _SPACE_MARKER.encode()
        spaces = np.flatnonzero(data[: -len(trail_bytes)] == lead_byte)
        spaces = spaces[
            (data[spaces + 1] == trail_bytes[0]) & (data[spaces + 2] == trail_bytes[1])
        ]
        # No piece spans the start of a run of spaces, so it is safe to split the texts into words there.
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces[np.diff(spaces, prepend=0) != 1 + len(trail_bytes)]] = is_split[
            normalized.bounds
        ] = True
        splits = np.flatnonzero(is_split)
        return self._cache.encode(
            data,
            RaggedArray(splits[:-1], np.searchsorted(splits, normalized.bounds)),
            splits[1:],
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        in_vocabulary = (ids.values >= 0) & (ids.values < len(self._surfaces))
        piece_ids = np.where(
            in_vocabulary, ids.values, self._processor.unk_id()
        ).astype(np.int32)
        surfaces = RaggedArray.of_texts(self._surfaces.take(piece_ids))
        offsets = surfaces.bounds[ids.bounds]
        first_nonempty = np.searchsorted(surfaces.bounds, offsets[:-1], "right") - 1
        # Split at control pieces so that bytes on either side are never decoded as a single character.
        breaks = ids.holding(surfaces.bounds[:-1]).where(self._is_control[piece_ids])
        texts = []
        for (start, end), first, splits in zip(
            pairwise(offsets.tolist()), first_nonempty.tolist(), breaks.rows()
        ):
            text = "".join(
                _decode_utf8(surfaces.values[a:b])
                for a, b in pairwise([start, *splits, end])
            )
            texts.append(
                text[1:]
                if text and self._may_start_with_added_space[piece_ids[first]]
                else text
            )
        return texts

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Segment words into piece ids, using byte fallback for out-of-vocabulary characters."""
        ids, code_points = self._segmenter.segment(words)
        oov_indices = np.flatnonzero(ids.values == NO_PIECE)
        oov_bytes = RaggedArray.of_texts(
            pa.array(map(chr, code_points[oov_indices].tolist()), pa.string())
        )
        counts = np.ones(len(code_points), np.int64)
        counts[oov_indices] = oov_bytes.lengths
        values = np.repeat(ids.values, counts)
        offsets = lengths_to_offsets(counts)
        values[concat_ranges(offsets[oov_indices], oov_bytes.lengths)] = self._byte_ids[
            oov_bytes.values
        ]
        return RaggedArray(values, offsets[ids.bounds])


def _broadcast_model(model_file: str) -> Broadcast:
    model = read_tokenizer_file(model_file)
    _load_processor(model)
    return SparkSession.active().sparkContext.broadcast(model)


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the worker process's shared codec, so its caches are reused across tasks."""
    return PieceCodec(model)


def _load_processor(model: bytes) -> SentencePieceProcessor:
    processor = SentencePieceProcessor(model_proto=model)
    if _read_model_type(model) not in (_UNIGRAM, _BYTE_PAIR) or not processor.is_byte(
        processor.piece_to_id("<0x00>")
    ):
        raise ValueError(
            "The model must be a unigram or byte-pair model with byte fallback"
        )
    return processor


def _read_model_type(model: bytes) -> int:
    """Read the model type from the protobuf, since the sentencepiece package does not expose it."""
    return [
        _UNIGRAM,
        *_read_proto_field(
            b"".join(_read_proto_field(model, _TRAINER_FIELD)), _KIND_FIELD
        ),
    ][-1]


def _read_proto_field(message: bytes, field_number: int) -> list[int | bytes]:
    values, offset = [], 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        if tag >> 3 == field_number:
            values.append(value)
    return values


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    if message[offset] < 128:
        return message[offset], offset + 1
    high_bits, end = _read_varint(message, offset + 1)
    return high_bits << 7 | message[offset] - 128, end


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data.data, "utf-8")
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "�", str(data.data, "utf-8", "surrogateescape")
        )
