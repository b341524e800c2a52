"""Evaluate document quality rules and record the results in a ledger table.

Texts are scanned once. The ledger stores each document's metrics and a bitmask of failed rules, a few dozen bytes
per row. Policies and ablations are bitwise operations on the ledger, so trying a new policy never rescans the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import (
    RaggedArray,
    find_runs,
    find_words,
    hash_long_spans,
    hash_spans,
    hash_word_windows,
)
from cabinmart.llm.corpus import apply_batched_udf

# Rule name -> SQL failure condition. Append only: a rule's position determines its bit in stored ledgers.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "control_characters": "100 * n_controls > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 20 * n_lines",
    "short_lines": "n_words < 4 * n_lines",
    "many_digits": "100 * n_digits > 20 * word_chars",
}

# Byte values counted by each metric. A non-ASCII character counts as one letter, via its UTF-8 lead byte.
_BYTE_CLASSES = {
    "word_chars": [*range(9), *range(14, 32), *range(33, 128), *range(192, 256)],
    "n_symbols": b"#*$%&|<>",
    "n_letters": [*string.ascii_letters.encode(), *range(192, 256)],
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_controls": [*range(9), *range(14, 32), 127],
}
MEASUREMENTS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_finished_lines",
    "n_repeat_words",
    "top_word_count",
)

_SENTENCE_END_BYTES = list(b".!?\"')")
_PHRASE_WORDS = 3


def build_rule_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any `hard` rule, or more than `tolerated` of the `soft` rules."""

    version: int
    hard: Sequence[str]
    soft: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        passes_hard = failed_rules.bitwiseAND(build_rule_mask(self.hard)) == 0
        return passes_hard & (
            F.bit_count(failed_rules.bitwiseAND(build_rule_mask(self.soft)))
            <= self.tolerated
        )


BASE_POLICY = Policy(1, hard=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "mostly_capitals",
        "one_word_dominates",
        "control_characters",
    ),
    soft=("repeated_lines", "unfinished_lines", "short_lines", "many_digits"),
    tolerated=1,
)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the MEASUREMENTS columns, and the `failed_rules` and `evaluated_rules` bitmasks per row.

    Null text is treated as empty: all metrics are zero, so it fails `too_few_words`. Rows with null or
    duplicate ids are processed normally. Other columns are not read.
    """
    metrics = apply_batched_udf(
        _measure_batch, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )
    failed_mask = sum(
        F.when(F.expr(condition), build_rule_mask([rule])).otherwise(0).cast("bigint")
        for rule, condition in RULES.items()
    )
    ledger_df = docs.select("doc_id", metrics.alias("measured")).select(
        "doc_id", "measured.*"
    )
    return ledger_df.withColumns(
        {
            "failed_rules": failed_mask,
            "evaluated_rules": F.lit(build_rule_mask(RULES)).cast("bigint"),
        }
    )


def apply_policy(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `policy_version` and the `kept` flag, which is null for rows that predate any of the policy's rules."""
    required_mask = build_rule_mask([*policy.hard, *policy.soft])
    passes_policy = F.when(
        F.col("evaluated_rules").bitwiseAND(required_mask) == required_mask,
        policy.keeps(F.col("failed_rules")),
    )
    return ledger_df.withColumns(
        {"policy_version": F.lit(policy.version), "kept": passes_policy}
    )


def ablate_rules(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each rule with failures, count the failing documents and the documents and words recovered by dropping it.

    `always_with` is a bitmask of the other rules that all failing documents also fail; any of them could replace it.
    """
    rule_bits = F.create_map(
        *(F.lit(item) for rule in RULES for item in (rule, build_rule_mask([rule])))
    )
    failures_df = _count_failure_patterns(ledger_df).select(
        "*", F.explode(rule_bits).alias("rule", "bit")
    )
    other_failures = F.col("failed_rules").bitwiseXOR(F.col("bit"))
    is_recovered = (
        policy.keeps(other_failures) & ~policy.keeps(F.col("failed_rules"))
    ).cast("int")
    return (
        failures_df.where(F.col("failed_rules").bitwiseAND(F.col("bit")) != 0)
        .groupBy("rule")
        .agg(
            F.sum("documents").alias("failed_documents"),
            F.sum(is_recovered * F.col("documents")).alias("freed_documents"),
            F.sum(is_recovered * F.col("words")).alias("freed_words"),
            F.bit_and(other_failures).alias("always_with"),
        )
    )


def compare_policies(
    ledger_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count `documents` and `words` for each combination of `kept_before` and `kept_after`."""
    failed_mask = F.col("failed_rules")
    group_cols = [
        old_policy.keeps(failed_mask).alias("kept_before"),
        new_policy.keeps(failed_mask).alias("kept_after"),
    ]
    sums = [F.sum(name).alias(name) for name in ("documents", "words")]
    return _count_failure_patterns(ledger_df).groupBy(*group_cols).agg(*sums)


def _count_failure_patterns(ledger_df: DataFrame) -> DataFrame:
    return ledger_df.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _measure_batch(batch: pa.Array) -> pa.Array:
    texts = RaggedArray.of_texts(batch)
    starts, ends = find_words(texts)
    word_hashes = starts.holding(hash_spans(texts.values, starts.values, ends))
    vocabulary, word_counts = word_hashes.counted()
    histograms = np.array([np.bincount(text, minlength=256) for text in texts.rows()])
    metrics = {
        "n_words": word_hashes.lengths,
        **{
            name: histograms[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
        **_measure_lines(texts, ends),
        "n_repeat_words": _count_repeated_phrase_words(word_hashes),
        "top_word_count": vocabulary.holding(word_counts).reduce(np.maximum),
    }
    return pa.record_batch(metrics).select(MEASUREMENTS).to_struct_array()


def _measure_lines(texts: RaggedArray, word_ends: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line metrics for each text, ignoring blank lines."""
    starts, ends = find_runs(texts, texts.values != ord("\n"))
    last_word_end = np.append(0, word_ends)[np.searchsorted(word_ends, ends, "right")]
    has_word = last_word_end > starts.values
    lines = starts.where(has_word)
    line_hashes = lines.holding(
        hash_long_spans(texts.values, lines.values, ends[has_word])
    )
    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - line_hashes.distinct().lengths,
        "n_finished_lines": lines.where(
            np.isin(texts.values[last_word_end[has_word] - 1], _SENTENCE_END_BYTES)
        ).lengths,
    }


def _count_repeated_phrase_words(word_hashes: RaggedArray) -> np.ndarray:
    ngram_hashes, is_complete = hash_word_windows(word_hashes, _PHRASE_WORDS)
    # Salt the hashes with the row index so n-grams only match within the same document.
    ngram_hashes += word_hashes.owners.view(np.uint64)
    sorted_hashes = np.sort(ngram_hashes[is_complete])
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    duplicate_starts = np.flatnonzero(
        is_complete & np.asarray(pc.is_in(ngram_hashes, duplicate_hashes))
    )
    is_covered = np.zeros(len(ngram_hashes), bool)
    is_covered[duplicate_starts[:, None] + np.arange(_PHRASE_WORDS)] = True
    return word_hashes.where(is_covered).lengths
