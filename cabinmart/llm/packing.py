"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling",
2024). The resulting pieces are hash-partitioned into bounded-size shards, each with the same length distribution
as the full corpus. Each shard is then bin-packed using best-fit decreasing followed by local search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabinmart.llm.batches import RaggedArray, lengths_to_offsets, find_words
from cabinmart.llm.bin_search import best_fit_decreasing, improve_by_swaps
from cabinmart.llm.corpus import (
    apply_batched_udf,
    read_tokenizer_file,
    ship_library,
    choose_num_tasks,
)
from cabinmart.llm.word_cache import TOKENIZER_SLICE_BYTES, WordCache
from cabinmart.runtime import materialize, sql_defaults

SEQUENCE_TOKENS = 4096

_ID_BYTES = 4
# Token ids contain zero bytes and have skewed frequencies, which only a codec with entropy coding can exploit.
_ID_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_TOKENIZER_PROBE_TEXT = "It's  1,5\tof\n\nthe words ."


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str = "word_bpe_49k.json",
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the ids into pieces of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece` (index), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). Null or empty text yields a single piece containing only the EOS token.
    Each row is processed independently, even if its id is null or duplicated. Other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_file).decode()
    )

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(definition.value).encode(texts).ending_with(eos_id)
        rows = ids.holding(ids.values.astype("<u4")).rows()
        pieces = [
            [row[i : i + capacity].tobytes() for i in range(0, len(row), capacity)]
            for row in rows
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    encoded_df = docs.select(
        "doc_id",
        apply_batched_udf(
            tokenize_batch, "array<binary>", size=TOKENIZER_SLICE_BYTES
        ).alias("pieces"),
    )
    return encoded_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 1 << 14
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`. Pieces in a sequence are contiguous from offset 0.

    The bin-packing search receives only lengths, about `shard_pieces` per task, which must be between 1 and
    `capacity`. Pieces of equal length are placed in input order. Empty input yields no rows.
    """
    ship_library()
    pieces_df = pieces_df.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    with sql_defaults(pieces_df.sparkSession, _ID_COMPRESSION_CONF):
        indexed_df = materialize(
            pieces_df.withColumn("number", F.monotonically_increasing_id())
        )
    num_shards = max(1, math.ceil(indexed_df.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        lengths = np.asarray(shard["length"])
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"Every piece must have a length between 1 and {capacity}")
        bins = improve_by_swaps(
            lengths, best_fit_decreasing(lengths, capacity), capacity
        )
        sequence_ids = (
            np.unique(bins, return_inverse=True)[1] * num_shards
            + shard["shard"][0].as_py()
        )
        return pa.table(
            {
                "number": shard["number"],
                "sequence_id": sequence_ids,
                "offset": _compute_offsets(bins, lengths),
            }
        )

    lengths_df = indexed_df.select(
        "number",
        "piece.length",
        F.pmod(F.xxhash64("number"), F.lit(num_shards)).alias("shard"),
    )
    assignments = lengths_df.repartition(
        choose_num_tasks(pieces_df.sparkSession, num_shards), "shard"
    ).groupBy("shard")
    assignments = assignments.applyInArrow(
        pack_shard, "number bigint, sequence_id bigint, offset bigint"
    )
    return indexed_df.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with the pieces' `doc_ids` and `offsets` for the attention mask."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_offsets(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(bins, kind="stable")
    global_offsets = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bins[order], bins[order])]
    )
    return offsets


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace between words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        full_text_ids = self._encode_each([_TOKENIZER_PROBE_TEXT])
        per_word_ids = self._encode_each(_TOKENIZER_PROBE_TEXT.split())
        self._cache = (
            WordCache(self._encode_each)
            if np.array_equal(full_text_ids.values, per_word_ids.values)
            else None
        )

    def encode(self, batch: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_texts(batch)
        if self._cache:
            return self._cache.encode(texts.values, *find_words(texts))
        return self._encode_each(texts.decoded())

    def _encode_each(self, texts: Iterable[str]) -> RaggedArray:
        rows = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(rows), np.int32),
            lengths_to_offsets(list(map(len, rows))),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one shared encoder per worker process, so its word cache is reused across tasks."""
    return _Encoder(definition)
