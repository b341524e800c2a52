"""Document scoring with a byte-level PPM language model and a unigram baseline."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import RaggedArray, hash_words
from cabinmart.llm.lookups import MAX_BROADCAST_KEYS, Lookup, count_keys, sum_lookups
from cabinmart.llm.ppm import ContextTrie, train_trie
from cabinmart.runtime import materialize

# Additive smoothing for the baseline: the pseudocount added to every token, including unknown ones.
_SMOOTHING = 0.1
_END_TOKEN = 0


@dataclass(frozen=True)
class ScoringModel:
    """The PPM context trie and the `count` of each token, keyed by its 64-bit hash (`key`)."""

    trie: ContextTrie
    token_counts: DataFrame


def train_scoring_model(docs: DataFrame, order: int = 4) -> ScoringModel:
    """Train on the full text of every row. Duplicate rows each count, and null text is treated as empty."""
    return ScoringModel(
        train_trie(docs, order), materialize(count_keys(docs, _hash_tokens))
    )


def score_documents(
    docs: DataFrame, model: ScoringModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Score the likelihood of each row's ASCII-lowercased text. Rows are scored separately, regardless of `doc_id`.

    `score` is the PPM log10 probability of the text, including its end symbol, and `bits_per_byte` is the code
    length per symbol. `base_score` is the log10 probability under the smoothed unigram model. `n_tokens` counts
    the words plus an end token, `n_known` those seen in training, and `train_tokens` all training tokens.

    Null text is scored as empty. A model trained on an empty corpus is uniform over all 257 symbols.
    Other columns are not read.
    """
    train_tokens, vocab_size = model.token_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    unknown_log_prob = math.log10(
        _SMOOTHING / (train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    log_ratios = model.token_counts.withColumn(
        "value", F.log10(1 + F.col("count") / _SMOOTHING)
    )
    sums = sum_lookups(
        docs,
        {"tokens": Lookup(_hash_tokens, log_ratios), "symbols": model.trie.as_lookup()},
        max_broadcast_keys,
    )
    return sums.select(
        "doc_id",
        F.col("tokens.keys").alias("n_tokens"),
        F.col("tokens.found").alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("tokens.total") + unknown_log_prob * F.col("tokens.keys")).alias(
            "base_score"
        ),
        F.col("symbols.total").alias("score"),
        (-math.log2(10) * F.col("symbols.total") / F.col("symbols.keys")).alias(
            "bits_per_byte"
        ),
    )


def _hash_tokens(texts: RaggedArray) -> RaggedArray:
    return hash_words(texts.lower()).ending_with(_END_TOKEN)
