"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

A signature is split into m chunks. If two signatures differ in fewer than m * (e + 1) positions, some chunk has at
most e mismatches (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each
chunk emits one key for every way to mask e of its positions, so all pairs within that distance share a key.

Candidate pairs are never materialised. Identical shingle sets are deduplicated first. Sets sharing a key are grouped
under the smallest node id, the pivot. A task compares the sets of one pivot and returns only the verified edges
needed to connect them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import (
    RaggedArray,
    generate_hash_multipliers,
    mix64,
    hash_word_windows,
    hash_words,
)
from cabinmart.llm.corpus import apply_batched_udf, row_key, choose_num_tasks
from cabinmart.operators.graphs import connected_components
from cabinmart.operators.joins import clear_output_partitioning, join_aggregate
from cabinmart.runtime import materialize, release_materialized

# Each MinHash is truncated to 16 bits, and four are packed into a 64-bit chunk.
_POSITION_DTYPE = np.dtype("<u2")
_POSITIONS_PER_CHUNK = 4
# Fixed per-set cost added to its shingle count when sizing tasks. This also bounds the number of sets per task.
_SET_OVERHEAD = 128
# A signature explodes into about a hundred keys, so a task takes fewer signatures than their size on disk suggests.
_SIGNATURES_PER_TASK = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Match sets of `shingle_words`-word shingles whose Jaccard similarity, as a percentage, is at least `percent`.

    `chunks` and `chunk_errors` set the signature Hamming distance up to which every pair is checked. A task holds
    about two blocks of `block_shingles`, which affects performance but not the result.
    """

    shingle_words: int = 5
    percent: int = 75
    chunks: int = 24
    chunk_errors: int = 1
    block_shingles: int = 1 << 19

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """Probability that a pair exactly at the threshold exceeds `max_distance`; 1 in 10 million by default."""
        num_hashes = self.chunks * _POSITIONS_PER_CHUNK
        p_match = self.percent / 100
        distances = range(self.max_distance + 1, num_hashes + 1)
        return sum(
            math.comb(num_hashes, d) * (1 - p_match) ** d * p_match ** (num_hashes - d)
            for d in distances
        )

    def links(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Sizes may be scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` flag.

    Words are compared after ASCII lowercasing, and shingles by 64-bit hash. A text shorter than a shingle counts
    as one shingle. A text that is null or has no words has no shingles and matches nothing. Rows with duplicate ids
    are each evaluated on their own text. `component_id` is null only if every id in the group is null. Other columns
    are not read.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. If several rows share that id, keep one of them."""
    kept_df = _assign_groups(docs, similarity).where("kept")
    empty_text_key = F.when(F.col("component").isNull(), F.col("row"))
    representatives = (
        kept_df.groupBy("component", empty_text_key)
        .agg(F.min("row").alias("row"))
        .select("row")
    )
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    return (
        keyed_docs.join(representatives, "row", "left_semi")
        .dropDuplicates(["row"])
        .select("document.*")
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", row_key().alias("row"), "text")
    sketch = apply_batched_udf(
        partial(_compute_sketches, similarity=similarity),
        "n_shingles bigint, digest binary, chunks array<bigint>",
    )
    sketches = texts.select("doc_id", "row", sketch.alias("sketch"))
    sketches = materialize(
        sketches.select(
            "doc_id", "row", "sketch.*", F.monotonically_increasing_id().alias("node")
        )
    )

    min_node = F.min(F.struct("node", "row", "n_shingles", "chunks")).alias("first")
    sets = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(min_node, F.min("doc_id").alias("least_id"))
    )
    sets = materialize(sets.select("digest", "least_id", "first.*"))

    edges = _find_similarity_edges(texts, sets, similarity)
    labelled = sets.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.select(
            "digest", "least_id", F.coalesce("component", "node").alias("component")
        )
    )
    release_materialized(sets, edges)
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = sketches.join(
        join_aggregate(labelled, component_ids, "component"), "digest", "left"
    )
    assignments = assignments.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def build_neighbourhoods(signatures: DataFrame, chunk_errors: int) -> DataFrame:
    """Map (`node`, `chunks`) rows to (`pivot`, `node`). Nodes with a chunk within `chunk_errors` share a pivot."""
    wildcards = combinations(range(_POSITIONS_PER_CHUNK), chunk_errors)
    keep_flags = np.array(
        [
            [pos not in masked for pos in range(_POSITIONS_PER_CHUNK)]
            for masked in wildcards
        ],
        _POSITION_DTYPE,
    )
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for (mask,) in (keep_flags * np.iinfo(_POSITION_DTYPE).max)
            .view("<i8")
            .tolist()
        )
    )
    keys = (
        signatures.select("node", F.posexplode("chunks").alias("index", "chunk"))
        .withColumn("mask", F.explode(masks))
        .select(
            "node",
            F.xxhash64("index", "mask", F.col("chunk").bitwiseAND(F.col("mask"))).alias(
                "key"
            ),
        )
    )
    key_stats = keys.groupBy("key").agg(
        F.min("node").alias("pivot"), F.count("*").alias("nodes")
    )
    shared_keys = key_stats.where(F.col("nodes") > 1).drop("nodes")
    return (
        join_aggregate(keys, shared_keys, "key", "inner")
        .select("pivot", "node")
        .distinct()
    )


def _find_similarity_edges(
    texts: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified (`source`, `target`) edges with the same connected components as the full similarity graph."""
    num_tasks = choose_num_tasks(
        sets.sparkSession, sets.count() // _SIGNATURES_PER_TASK + 1
    )
    signatures = sets.select("node", "chunks").repartition(num_tasks)
    members = build_neighbourhoods(signatures, similarity.chunk_errors).join(
        sets.select("node", "n_shingles"), "node"
    )
    members = materialize(
        members.select(
            "pivot", "node", (F.col("n_shingles") + _SET_OVERHEAD).alias("weight")
        )
    )

    candidates = sets.join(members, "node", "left_semi").select("node", "row", "chunks")
    shingles = apply_batched_udf(
        lambda batch: _hash_shingles(batch, similarity).to_arrow(), "array<bigint>"
    ).alias("shingles")
    full = materialize(
        texts.join(candidates, "row")
        .dropDuplicates(["row"])
        .select("node", "chunks", shingles)
    )

    weights = members.groupBy("pivot").agg(F.sum("weight").alias("weight"))
    oversized = materialize(
        weights.where(F.col("weight") > similarity.block_shingles).select("pivot")
    )
    edges = members.select("pivot", "node").toDF("source", "target").limit(0)
    zero = F.lit(0)
    tiles = members.join(oversized, "pivot", "left_anti").select(
        "node", zero.alias("block"), _tile_key(zero, zero)
    )
    if not oversized.isEmpty():
        edges, split_tiles = _split_crowds(
            members.join(oversized, "pivot", "left_semi"), full, similarity
        )
        tiles = tiles.unionByName(split_tiles)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    tile_edges = (
        tiles.join(full, "node").groupBy("tile").applyInArrow(verify_tile, edges.schema)
    )
    edges = materialize(edges.unionByName(tile_edges))
    release_materialized(members, full)
    return edges


def _tile_key(block: Column, other_block: Column) -> Column:
    blocks = [
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    ]
    return F.struct("pivot", *blocks).alias("tile")


def _split_crowds(
    members: DataFrame, full: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split neighbourhoods too large for one task. Return verified edges and tiles covering all unresolved pairs.

    Two exact pruning rules keep the common cases linear. Texts that only share a passage have too many unique
    shingles to match any member. Near duplicates are connected to the centre, the member with the fewest
    unique shingles, so they don't need to be compared with each other.
    """
    member_sets = full.join(members, "node", "left_semi")
    postings = member_sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    unique = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), *(F.min(c).alias(c) for c in ("node", "size"))
    )
    unique = unique.where(F.col("holders") == 1).groupBy("node", "size").count()
    unique = unique.select(
        "node", F.col("size").cast("bigint"), F.col("count").alias("own")
    )
    below_threshold = 100 * (F.col("size") - F.col("own")) < similarity.percent * F.col(
        "size"
    )
    candidates = materialize(
        members.join(unique, "node", "left").where(~below_threshold.eqNullSafe(True))
    )

    centres = (
        candidates.groupBy("pivot")
        .agg(F.min(F.struct("own", "node"))["node"].alias("node"))
        .join(full, "node")
    )
    centres = centres.select(
        "pivot", F.col("node").alias("centre"), F.col("shingles").alias("central")
    )
    sizes = [
        F.size(col).cast("bigint")
        for col in (F.array_intersect("shingles", "central"), "shingles", "central")
    ]
    compared = (
        candidates.join(full, "node")
        .join(centres, "pivot")
        .withColumn("settled", similarity.links(*sizes))
    )
    candidates = materialize(
        compared.select("pivot", "centre", "node", "weight", "settled")
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0))
            / similarity.block_shingles
        ).cast("int")

    matched = F.col("settled")
    n_pending = F.col("n_open")
    n_matched = F.col("n_settled")
    counts = candidates.groupBy("pivot").agg(
        count_blocks(~matched).alias("n_open"), count_blocks(matched).alias("n_settled")
    )
    assignments = clear_output_partitioning(
        join_aggregate(candidates, counts.where(n_pending > 0), "pivot", "inner")
    )
    block = F.when(matched, n_pending + F.pmod(F.hash("node"), n_matched)).otherwise(
        F.pmod(F.hash("node"), n_pending)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(matched, n_pending).otherwise(n_pending + n_matched) - 1
    )
    assignments = assignments.select(
        "pivot", "node", block.alias("block"), F.explode(paired_blocks).alias("partner")
    )
    edges = candidates.where(matched).select(
        F.col("centre").alias("source"), F.col("node").alias("target")
    )
    return edges, assignments.select(
        "node", "block", _tile_key(F.col("block"), F.col("partner"))
    )


def _hash_shingles(texts: pa.Array, similarity: SimilarityConfig) -> RaggedArray:
    words = hash_words(RaggedArray.of_texts(texts).lower())
    hashes, is_valid = hash_word_windows(words, similarity.shingle_words)
    is_valid[words.bounds[:-1][words.lengths > 0]] = True
    return words.holding(hashes).where(is_valid).distinct()


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    sets = _hash_shingles(texts, similarity)
    hashes32 = sets.values.astype(np.uint32)
    multipliers = generate_hash_multipliers(
        similarity.chunks * _POSITIONS_PER_CHUNK, seed=9
    ).astype(np.uint32)
    minhashes = np.stack(
        [
            sets.holding(hashes32 * multiplier).reduce(np.minimum)
            for multiplier in multipliers
        ],
        axis=1,
    )
    chunks = mix64(minhashes.astype(np.uint64)).astype(_POSITION_DTYPE).view("<i8")
    sketches = {
        "n_shingles": sets.lengths,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
        ),
        "chunks": RaggedArray(
            chunks.ravel(), np.arange(len(chunks) + 1) * similarity.chunks
        ).to_arrow(),
    }
    return pa.record_batch(sketches).to_struct_array()


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a tile's spanning edges, verifying only pairs within `max_distance` that aren't already connected."""
    nodes = np.asarray(tile["node"])
    blocks = np.asarray(tile["block"])
    signatures = (
        RaggedArray.of_lists(tile["chunks"])
        .values.view(_POSITION_DTYPE)
        .reshape(len(nodes), -1)
    )
    sets = RaggedArray.of_lists(tile["shingles"])
    sets = sets.holding(np.asarray(pa.array(sets.values).dictionary_encode().indices))
    doc_freq = np.bincount(sets.values)
    sizes = sets.lengths
    shared_counts = sets.holding(doc_freq[sets.values] > 1).reduce(dtype=np.int64)
    candidates = np.flatnonzero(100 * shared_counts >= similarity.percent * sizes)

    single_block = blocks.min() == blocks.max()
    labels = np.arange(len(nodes))
    marked_by = np.full(len(doc_freq), -1)
    edges = []
    for next_index, current in enumerate(candidates[:-1].tolist(), 1):
        others = candidates[next_index:]
        others = others[
            (labels[others] != labels[current])
            & (single_block | (blocks[others] != blocks[current]))
        ]
        max_overlap = np.minimum(shared_counts[others], shared_counts[current])
        others = others[similarity.links(max_overlap, sizes[current], sizes[others])]
        others = others[
            (signatures[others] != signatures[current]).sum(axis=1)
            <= similarity.max_distance
        ]
        if len(others):
            marked_by[sets.values[sets.bounds[current] : sets.bounds[current + 1]]] = (
                current
            )
            other_sets = sets.take(others)
            overlap = other_sets.holding(
                marked_by[other_sets.values] == current
            ).reduce(dtype=np.int64)
            matches = others[similarity.links(overlap, sizes[current], sizes[others])]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            edges += [(current, other) for other in matches[first_indices].tolist()]
            labels[np.isin(labels, matched_labels)] = labels[current]
    sources, targets = nodes[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"source": sources, "target": targets})
