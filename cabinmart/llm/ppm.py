"""Score texts with a byte-level prediction by partial matching (PPM) model pretrained on a corpus.

The model is a trie of contexts (up to `order` bytes preceding a symbol) with next-symbol counts. A symbol is
encoded in the longest context in which it was observed. Each longer context emits an escape, with probability
estimated by method D (Howard, "The design and analysis of efficient lossless data compression systems", 1993),
and the symbols observed in that context are excluded from all shorter ones.

The trie grows with the corpus, so it is stored as two DataFrames. Contexts and (context, next symbol) pairs are
packed into integer keys with one 9-bit digit per symbol. Dropping the leading digit gives the parent key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import RaggedArray, lengths_to_offsets
from cabinmart.llm.lookups import Lookup, count_keys
from cabinmart.runtime import materialize

_DIGIT_BITS = 9
# Digits 1 to 256 represent bytes. 257 marks the end of a text and pads the context before its start.
_BOUNDARY = _ALPHABET = 257


@dataclass(frozen=True)
class ContextTrie:
    """PPM context trie. `edges` holds the `count` of each observed (context, symbol) pair, packed as `key`.

    `nodes` has one row per `context` with `total` (sum of its counts), `kinds` (number of distinct symbols) and
    `shadow` (total count of those symbols in the parent context, which is excluded after an escape).
    """

    order: int
    nodes: DataFrame
    edges: DataFrame

    def as_lookup(self) -> Lookup:
        """Build a lookup of log10 probabilities for each byte of a text and its end-of-text marker."""
        max_order_df = self.edges.where(F.col("key") >= 1 << _DIGIT_BITS * self.order)
        observed_df = max_order_df.join(
            self.nodes, _context_key("key") == F.col("context")
        )
        log_prob = F.log10((F.col("count") - 0.5) / F.col("total")).alias("value")
        return Lookup(
            partial(_keys, order=self.order),
            materialize(observed_df.select("key", "count", log_prob)),
            self.walk,
        )

    def walk(self, keys_df: DataFrame) -> DataFrame:
        """Return each `key` with its last symbol's log10 probability as `value`, backing off toward the root."""
        suffixes_df = keys_df.select(
            "key", F.explode(_suffix_keys("key", self.order)).alias("ending")
        )
        suffixes_df = suffixes_df.join(
            self.nodes, _context_key("ending") == F.col("context"), "left"
        )
        suffixes_df = suffixes_df.join(
            self.edges.withColumnRenamed("key", "ending"), "ending", "left"
        )
        node_stats = F.when(
            F.col("context").isNotNull(),
            F.struct("context", "total", "kinds", "shadow", "count"),
        )
        paths_df = suffixes_df.groupBy("key").agg(
            F.sort_array(F.collect_list(node_stats), asc=False).alias("path")
        )
        initial_state = _build_coding_state(
            F.lit(1.0), F.lit(False), F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
        )
        return paths_df.select(
            "key",
            F.log10(
                F.aggregate(
                    "path", initial_state, _encode_or_escape, _apply_uniform_fallback
                )
            ).alias("value"),
        )


def train_trie(docs: DataFrame, order: int = 4) -> ContextTrie:
    """Build an unpruned trie by counting every byte in all its contexts, after lowercasing ASCII letters."""
    if not 1 <= order <= 6:
        raise ValueError("order must lie between 1 and 6")
    max_order_df = count_keys(docs, partial(_keys, order=order))
    suffixes_df = max_order_df.select(
        F.explode(_suffix_keys("key", order)).alias("key"), "count"
    )
    edges_df = materialize(
        suffixes_df.groupBy("key").agg(F.sum("count").alias("count"))
    )

    # A context has at most 257 symbols and 257 children, so there are no hot keys to cause skew.
    parent_key = F.array_max(
        F.array_remove(_suffix_keys("key", order), F.col("key"))
    ).alias("in_parent")
    with_parent_df = edges_df.select("*", parent_key).join(
        edges_df.toDF("in_parent", "shadow"), "in_parent", "left"
    )
    nodes_df = with_parent_df.groupBy(_context_key("key").alias("context")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("kinds"),
        F.sum("shadow").alias("shadow"),
    )
    return ContextTrie(order, materialize(nodes_df), edges_df)


def _keys(texts: RaggedArray, order: int) -> RaggedArray:
    """Pack each byte and end-of-text marker into an integer key with the `order` preceding symbols."""
    digits = np.insert(
        texts.lower().values.astype(np.uint16) + 1,
        np.repeat(texts.bounds, order),
        _BOUNDARY,
    )
    keys = digits[:-order].astype(np.uint64)
    for offset in range(1, order + 1):
        keys <<= _DIGIT_BITS
        keys |= digits[offset : offset + len(keys)]
    ends = texts.bounds[1:] + order * np.arange(len(texts.lengths))
    return RaggedArray(
        np.delete(keys, ends[:, None] + np.arange(1, order)),
        lengths_to_offsets(texts.lengths + 1),
    )


def _context_key(key: str) -> Column:
    return F.shiftright(key, _DIGIT_BITS)


def _suffix_keys(key: str, order: int) -> Column:
    """Return the keys for the last symbol at every context length from 0 to `order`."""
    masks = [(1 << _DIGIT_BITS * num_digits) - 1 for num_digits in range(1, order + 2)]
    return F.array(*(F.col(key).bitwiseAND(mask) for mask in masks))


def _build_coding_state(
    probability: Column,
    is_encoded: Column,
    excluded_total: Column,
    excluded_distinct: Column,
) -> Column:
    fields = {
        "probability": probability,
        "coded": is_encoded,
        "total": excluded_total,
        "kinds": excluded_distinct,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _encode_or_escape(before: Column, node: Column) -> Column:
    """Encode the symbol in this context or escape. The escape probability is 1 if all symbols are excluded."""
    total = node["total"] - before["total"]
    num_distinct = node["kinds"] - before["kinds"]
    step_prob = F.when(
        num_distinct > 0, F.coalesce(node["count"] - 0.5, num_distinct / 2) / total
    ).otherwise(1.0)
    next_state = _build_coding_state(
        before["probability"] * step_prob,
        node["count"].isNotNull(),
        node["shadow"],
        node["kinds"],
    )
    return F.when(before["coded"], before).otherwise(next_state)


def _apply_uniform_fallback(progress: Column) -> Column:
    """Fall back to a uniform distribution over unseen symbols if no context encoded the symbol."""
    return progress["probability"] / F.when(progress["coded"], 1).otherwise(
        _ALPHABET - progress["kinds"]
    )
