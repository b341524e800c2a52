"""Exact substring deduplication: use suffix arrays to remove every long substring that repeats in a corpus.

Unlike Lee et al. ("Deduplicating training data makes language models better", 2022), this never builds a global
suffix array. Texts are split into pieces so that identical substrings share an anchor (minimizer), and all pieces
with the same anchor (a family) go to the same shard. One suffix array per shard therefore finds every repeat.

To minimise shuffled text, families with a single occurrence are dropped, and identical pieces are counted and
deduplicated before the shuffle. Families that are still too large are split recursively using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.llm.anchors import MAX_WINDOW_BYTES, split_by_minimizers
from cabinmart.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    find_runs,
    merge_spans,
)
from cabinmart.llm.corpus import (
    map_batches,
    apply_batched_udf,
    row_key,
    choose_num_tasks,
    unique_column_name,
    replace_text,
)
from cabinmart.llm.induced_sort import sort_suffixes
from cabinmart.llm.spill import SpillManager
from cabinmart.operators.joins import join_aggregate, union_all
from cabinmart.runtime import materialize, release_materialized, create_scratch_folder
from cabinmart.sources.files import Location

_ROW_KEY_DDL = "row struct<id:bigint,mark:bigint>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. `min_bytes` is the minimum match length; the rest affect only performance.

    Families are batched into shards of about `shard_bytes`, and families larger than `family_bytes` are split again.
    Arrays and queues larger than `memory_bytes` spill to the shared directory if it is on a mounted file system.
    """

    min_bytes: int = 400
    shard_bytes: int = 1 << 21
    family_bytes: int = 1 << 22
    memory_bytes: int = 12 << 20

    def __post_init__(self):
        if not 1 <= self.min_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor length for each pass. The last is the full window, so its families hold only identical strings."""
        return sorted(
            {
                max(1, self.min_bytes // 3),
                self.min_bytes - self.min_bytes // 16,
                self.min_bytes,
            }
        )


def find_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (UTF-8 byte offsets) and remaining bytes (`kept`).

    A byte is removed if it lies in a substring of `min_bytes` that also occurs elsewhere, in the same row or another.
    All occurrences are removed, including the first, so a duplicated text of at least that length is removed entirely.
    Matches never span rows. Null text is treated as empty, ids may be null or duplicated, and other columns are not read.
    """
    with_spans_df = _with_removal_spans(
        docs.select("doc_id", "text"), "cut", config, whole_characters=False
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    n_bytes = F.length(text_bytes).cast("bigint").alias("n_bytes")
    return with_spans_df.select(
        "doc_id", n_bytes, "cut.spans", F.coalesce("cut.kept", text_bytes).alias("kept")
    )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from each text, dropping rows whose text is removed entirely.

    A character is removed if any of its bytes is. Rows without repeats, including null or empty texts, are unchanged.
    """
    temp_col = unique_column_name(docs)
    deduped_text = F.col(temp_col)["kept"].cast("string")
    return replace_text(
        _with_removal_spans(docs, temp_col, config, whole_characters=True).where(
            ~deduped_text.eqNullSafe("")
        ),
        deduped_text,
    ).drop(temp_col)


def _with_removal_spans(
    docs: DataFrame, name: str, config: RepeatSearchConfig, whole_characters: bool
) -> DataFrame:
    """Add a struct of removed `spans` and remaining bytes `kept` (null if unchanged). `name` must be an unused name."""
    texts = docs.select(
        row_key().alias("row"),
        F.lit(0).cast("bigint").alias("origin"),
        F.col("text").cast("binary"),
    )
    ranges_df = _find_repeated_ranges(texts, config, config.anchor_lengths)
    joined_df = docs.join(
        ranges_df.select(F.struct("*").alias(name)),
        row_key() == F.col(name)["row"],
        "left",
    )
    ranges = F.col(name)["ranges"]
    udf_input = F.struct(
        F.when(ranges.isNotNull(), F.col("text")).alias("text"), ranges.alias("ranges")
    )
    result_type = "spans array<struct<start:bigint,end:bigint>>, kept binary"
    return joined_df.withColumn(
        name,
        apply_batched_udf(
            lambda batch: _remove_spans(batch, whole_characters), result_type, udf_input
        ),
    )


def _find_repeated_ranges(
    texts: DataFrame, config: RepeatSearchConfig, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the byte `ranges` covering all repeats for each `row`. `origin` is a text's offset in its source row."""
    anchor_length, *remaining_lengths = anchor_lengths
    all_pieces_df = materialize(_pieces(texts, config.min_bytes, anchor_length))
    repeated_anchors_df = (
        all_pieces_df.groupBy("anchor")
        .agg(F.sum("hits").alias("hits"))
        .where(F.col("hits") > 1)
    )
    pieces_df = materialize(
        join_aggregate(
            all_pieces_df, repeated_anchors_df.select("anchor"), "anchor", "left_semi"
        )
    )
    release_materialized(all_pieces_df)

    representative = F.min(F.struct("row", "origin", "start", "length")).alias(
        "example"
    )
    distinct_df = pieces_df.groupBy("anchor", "digest").agg(
        representative, (F.count("*") > 1).alias("copied")
    )
    distinct_df = materialize(
        distinct_df.select("anchor", "digest", "copied", "example.*")
    )
    duplicates_df = pieces_df.join(
        distinct_df.where("copied"), ["anchor", "digest"], "left_semi"
    )
    start = F.col("origin") + F.col("start")
    match_dfs = [
        duplicates_df.select(
            "row", start.alias("start"), (start + F.col("length")).alias("end")
        )
    ]

    families_df = distinct_df.groupBy("anchor").agg(
        F.sum("length").alias("bytes"), F.bool_and("copied").alias("decided")
    )
    is_hot_key = (F.col("bytes") > config.family_bytes) & F.lit(bool(remaining_lengths))
    unresolved_df = families_df.where("NOT decided").select(
        "anchor", is_hot_key.alias("hot")
    )
    piece_texts_df = materialize(
        _fetch_piece_texts(
            texts, join_aggregate(distinct_df, unresolved_df, "anchor", "inner")
        )
    )
    match_dfs.append(materialize(_sort_shards(piece_texts_df.where("NOT hot"), config)))
    if not (skewed_df := piece_texts_df.where("hot").select(texts.columns)).isEmpty():
        match_dfs.append(
            _find_repeated_ranges(skewed_df, config, remaining_lengths).select(
                "row", F.inline("ranges")
            )
        )
    ranges_df = materialize(
        union_all(match_dfs)
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )
    release_materialized(pieces_df, distinct_df, piece_texts_df)
    return ranges_df


def _pieces(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = split_by_minimizers(
                RaggedArray.of_texts(batch["text"]), window, anchor_length
            )
            yield pa.record_batch(
                pieces._asdict()
                | {name: batch[name].take(pieces.row) for name in ("row", "origin")}
            )

    bigint_cols = ("start", "length", "anchor", "hits", "digest", "origin")
    return map_batches(
        texts,
        split_texts,
        ", ".join([_ROW_KEY_DDL, *(f"{name} bigint" for name in bigint_cols)]),
    )


def _fetch_piece_texts(texts: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Return one row per piece with its text. Pieces are grouped first so each source text is joined only once."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_texts, row_indices = RaggedArray.of_texts(
                batch["text"]
            ), pc.list_parent_indices(batch["wanted"])
            start, length, anchor, is_hot_key = batch["wanted"].flatten().flatten()
            slices = zip(
                (source_texts.bounds[np.asarray(row_indices)] + start).tolist(),
                length.to_pylist(),
            )
            text = pa.array(
                [
                    source_texts.values[offset : offset + size].tobytes()
                    for offset, size in slices
                ],
                pa.binary(),
            )
            source_cols = {
                "row": batch["row"].take(row_indices),
                "origin": pc.add(batch["origin"].take(row_indices), start),
            }
            yield pa.record_batch(
                {**source_cols, "text": text, "anchor": anchor, "hot": is_hot_key}
            )

    piece_list = F.collect_list(F.struct("start", "length", "anchor", "hot")).alias(
        "wanted"
    )
    joined_df = texts.join(
        pieces_df.groupBy("row", "origin").agg(piece_list), ["row", "origin"]
    )
    schema = f"{_ROW_KEY_DDL}, origin bigint, text binary, anchor bigint, hot boolean"
    return map_batches(
        joined_df.dropDuplicates(["row", "origin"]), extract_pieces, schema
    )


def _sort_shards(pieces_df: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    spill_manager = SpillManager(
        _get_local_scratch_dir(pieces_df.sparkSession), config.memory_bytes
    )

    def find_shard_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, config.shard_bytes):
            texts = RaggedArray.of_texts(shard["text"])
            starts, ends = find_runs(
                texts, _flag_repeated_windows(texts, config.min_bytes, spill_manager)
            )
            shift = (np.asarray(shard["origin"]) - texts.bounds[:-1])[starts.owners]
            spans = {
                "start": starts.values + shift,
                "end": ends + shift + config.min_bytes - 1,
            }
            yield pa.record_batch({"row": shard["row"].take(starts.owners), **spans})

    num_shards = (
        pieces_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // config.shard_bytes + 1
    partitioned_df = pieces_df.repartition(
        choose_num_tasks(pieces_df.sparkSession, num_shards), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        find_shard_repeats, f"{_ROW_KEY_DDL}, start bigint, end bigint"
    )


def _get_local_scratch_dir(spark: SparkSession) -> str | None:
    uri = urlparse(Location(spark, create_scratch_folder(spark)).qualified)
    return unquote(uri.path) if uri.scheme == "file" else None


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by anchor into shards, keeping all pieces with the same anchor together."""
    buffer = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        anchors = np.asarray(rows["anchor"])
        byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(rows["text"])))
        start = 0
        while True:
            last = (
                np.searchsorted(byte_offsets[:-1], byte_offsets[start] + shard_bytes)
                - 1
            )
            end = np.searchsorted(anchors, anchors[last], "right")
            if end == len(rows):
                break
            yield rows[start:end]
            start = end
        buffer = [rows[start:]]
    yield from buffer


def _flag_repeated_windows(
    texts: RaggedArray, window: int, spill_manager: SpillManager
) -> np.ndarray:
    """Flag the start of every duplicated `window`-byte substring, ignoring windows that cross a text boundary."""
    suffix_array, lcp = sort_suffixes(texts.values, window, spill_manager)
    in_bounds = spill_manager.zeros(len(suffix_array), bool)
    is_repeated = spill_manager.zeros(len(suffix_array), bool)
    for row in texts.holding(in_bounds).rows():
        row[: len(row) - window + 1] = True
    positions = suffix_array[:0]
    group_ids = np.zeros(0, np.int64)
    last_group_id = 0
    for block in spill_manager.blocks(len(suffix_array)):
        # Group adjacent suffixes whose longest common prefix (LCP) covers a full window.
        block_group_ids = last_group_id + np.cumsum(lcp[block] < window)
        is_valid = in_bounds[suffix_array[block]]
        last_group_id = block_group_ids[-1]
        positions = np.append(positions[-1:], suffix_array[block][is_valid])
        group_ids = np.append(group_ids[-1:], block_group_ids[is_valid])
        same_group = group_ids[1:] == group_ids[:-1]
        is_repeated[positions[1:][same_group]] = is_repeated[
            positions[:-1][same_group]
        ] = True
    return is_repeated


def _remove_spans(batch: pa.StructArray, whole_characters: bool) -> pa.Array:
    results = []
    for text, ranges in zip(
        RaggedArray.of_texts(batch.field("text")).rows(),
        batch.field("ranges").to_pylist(),
    ):
        spans = merge_spans((span["start"], span["end"]) for span in ranges or ())
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        parts = [
            text[start:end].tobytes()
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        results.append((spans, b"".join(parts) if spans else None))
    return pa.array(results, pa.struct({"spans": _SPANS_TYPE, "kept": pa.binary()}))
