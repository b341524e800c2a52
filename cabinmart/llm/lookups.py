"""Count keys extracted from texts, such as words or byte n-grams, and look up their values.

The key table grows with the corpus and can't be broadcast, while a join would shuffle every token and be
skewed by the frequent ones. So a bounded number of the most frequent keys is broadcast, and only the
remaining rare keys go through the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import HASH_MULTIPLIER, RaggedArray, differs_from_previous
from cabinmart.llm.corpus import map_batches, apply_batched_udf
from cabinmart.operators.joins import join_aggregate
from cabinmart.runtime import materialize

MAX_BROADCAST_KEYS = 1 << 20

_MAX_BUFFERED_KEYS = 1 << 21
_SUMS_SCHEMA = "struct<keys:bigint,found:bigint,total:double,others:array<bigint>,times:array<bigint>>"

KeyExtractor = Callable[[RaggedArray], RaggedArray]


class KeyIndex:
    """An index of 64-bit keys that uses a single hash table probe and falls back to binary search."""

    def __init__(self, keys: np.ndarray):
        """Build the index. On a hash collision the earliest key keeps the slot, so pass frequent keys first."""
        self._keys = keys.view(np.uint64)
        self._order = np.argsort(self._keys).astype(np.int32)
        self._sorted = self._keys[self._order]
        self._shift = 63 - len(keys).bit_length()
        self._slots = np.zeros(1 << 64 - self._shift, np.int32)
        self._slots[self._slot(self._keys[::-1])] = np.arange(len(keys))[::-1]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original array, or -1 if it is absent."""
        if not len(self._keys):
            return np.full(len(keys), -1)
        indices = self._slots.take(self._slot(keys))
        misses = np.flatnonzero(self._keys.take(indices) != keys)
        candidates = np.searchsorted(self._sorted[:-1], keys[misses])
        indices[misses] = np.where(
            self._sorted[candidates] == keys[misses], self._order[candidates], -1
        )
        return indices


@dataclass(frozen=True)
class Lookup:
    """A key extractor and the lookup table that maps its keys to values.

    `known` has columns `key`, `count` and `value`. The optional `values_of` computes `key` and `value` for a
    DataFrame of keys missing from `known`; without it, those keys have no value.
    """

    keys_of: KeyExtractor
    known: DataFrame
    values_of: Callable[[DataFrame], DataFrame] | None = None


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return each `key` and its `count` across all texts, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            keys = extract_keys(RaggedArray.of_texts(batch["text"])).values.view(
                np.int64
            )
            buffer.append(
                pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["key", "count"]
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0]) > _MAX_BUFFERED_KEYS:
                    yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = map_batches(
        docs.select("text"), count_partition, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    keys, counts = map(np.asarray, pa.concat_batches(batches).columns)
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(differs_from_previous(keys[order]))
    return pa.record_batch(
        [keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)],
        ["key", "count"],
    )


def sum_lookups(
    docs: DataFrame,
    lookups: Mapping[str, Lookup],
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's `doc_id` and one struct of aggregates per lookup, in a column named after the lookup.

    `keys` counts the text's keys, `found` counts those with a value, and `total` sums their values. The texts are
    read once and never shuffled. `broadcast_limit` affects performance but not the result.
    """
    frequent_keys = {
        name: _collect_frequent_keys(lookup.known, broadcast_limit)
        for name, lookup in lookups.items()
    }
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(frequent_keys)
    extractors = {name: lookup.keys_of for name, lookup in lookups.items()}

    def sum_batch(batch: pa.Array) -> pa.Array:
        texts = RaggedArray.of_texts(batch)
        sums = [
            _sum_frequent(extract(texts), *broadcast_tables.value[name])
            for name, extract in extractors.items()
        ]
        return pa.StructArray.from_arrays(sums, list(extractors))

    sums = apply_batched_udf(
        sum_batch, ", ".join(f"{name} {_SUMS_SCHEMA}" for name in lookups)
    ).alias("sums")
    partial_df = docs.select("doc_id", sums).select(
        "doc_id", "sums.*", F.monotonically_increasing_id().alias("row")
    )
    result = partial_df = materialize(partial_df)
    for name, lookup in lookups.items():
        combined = F.struct(
            F.col(f"{name}.keys"),
            (F.col(f"{name}.found") + F.coalesce("found", F.lit(0))).alias("found"),
            (F.col(f"{name}.total") + F.coalesce("total", F.lit(0.0))).alias("total"),
        )
        rare = partial_df.select(
            "row",
            F.inline(F.arrays_zip(f"{name}.others", f"{name}.times")).alias(
                "key", "times"
            ),
        )
        result = (
            result.join(_sum_rare(rare, lookup), "row", "left")
            .withColumn(name, combined)
            .drop("found", "total")
        )
    return result.drop("row")


def _collect_frequent_keys(
    lookup_df: DataFrame, limit: int
) -> tuple[KeyIndex, np.ndarray]:
    """Collect up to `limit` of the most frequent keys and their values, using a count histogram to avoid a sort."""
    count_bin = F.floor(4 * F.log2("count"))
    min_bin, cumulative_keys = None, 0
    for candidate_bin, num_keys in sorted(
        lookup_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        cumulative_keys += num_keys
        if cumulative_keys <= limit:
            min_bin = candidate_bin
    frequent_keys = (
        lookup_df.where(count_bin >= F.lit(min_bin))
        .select("key", "count", "value")
        .toArrow()
    )
    frequent_keys = frequent_keys.sort_by([("count", "descending")])
    return KeyIndex(np.asarray(frequent_keys["key"])), np.append(
        frequent_keys["value"], 0.0
    )


def _sum_frequent(
    keys: RaggedArray, key_index: KeyIndex, values: np.ndarray
) -> pa.Array:
    indices = key_index.find(keys.values)
    rare_keys = keys.where(indices < 0)
    distinct_rare_keys, counts = rare_keys.counted()
    sums = {
        "keys": keys.lengths,
        "found": keys.lengths - rare_keys.lengths,
        "total": keys.holding(values.take(indices)).reduce(),
        "others": distinct_rare_keys.to_arrow(),
        "times": distinct_rare_keys.holding(counts).to_arrow(),
    }
    return pa.record_batch(sums).to_struct_array()


def _sum_rare(rare_keys: DataFrame, lookup: Lookup) -> DataFrame:
    values = lookup.known.select("key", "value")
    if lookup.values_of:
        missing_keys = (
            rare_keys.select("key").distinct().join(values, "key", "left_anti")
        )
        values = values.unionByName(lookup.values_of(missing_keys))
    sums = [
        F.sum("times").alias("found"),
        F.sum(F.col("times") * F.col("value")).alias("total"),
    ]
    return join_aggregate(rare_keys, values, "key", "inner").groupBy("row").agg(*sums)
