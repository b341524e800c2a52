"""I-Match fingerprints for near-duplicate detection: hashes of a document's mid-frequency terms.

Very common terms are uninformative and very rare ones are typos or ids, so the lexicon only includes terms within
an inverse document frequency (IDF) range (Chowdhury et al., 2002). A single hash of a document's lexicon terms
changes whenever any of them does, so additional hashes cover random subsets of the lexicon that an edit may leave
intact (Kolcz, Chowdhury and Alspector, "Improved robustness of signature-based near-replica detection via
lexicon randomization", 2004). The subsets use decreasing sampling rates to suit both short and long documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import (
    HASH_MULTIPLIER,
    RaggedArray,
    generate_hash_multipliers,
    concat_ranges,
    mix64,
    hash_words,
)
from cabinmart.llm.corpus import apply_batched_udf, unique_column_name
from cabinmart.llm.lookups import KeyIndex, count_keys
from cabinmart.operators.joins import join_aggregate
from cabinmart.runtime import materialize

# Terms are runs of letters and digits, with ASCII letters lowercased.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_EMPTY_HASHES = ("0" * 16, "0" * 8)
_SEPARATOR = "-"


@dataclass(frozen=True)
class SubsetConfig:
    """Sampling rates for the lexicon subsets. Texts with fewer than `min_terms` lexicon terms use all their terms.

    The default rate halves every twelve subsets, so a few hashes still match even if half of a text is replaced.
    """

    shares: tuple[float, ...] = tuple(2 ** -(3 + step / 12) for step in range(72))
    min_terms: int = 5
    seed: int = 8


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(50_000)
) -> DataFrame:
    """Return the hash `key` and `idf` of each term in the IDF range, computed over the full text of all documents.

    Terms found in only one document are always excluded. By default, a term must appear in between 1 in 50,000 and
    1 in 10 documents. Every row counts as a document, including duplicates and nulls.
    """
    doc_freqs = count_keys(docs, _hash_distinct_terms).where(F.col("count") > 1)
    term_idfs = doc_freqs.select(
        "key", F.log(docs.count() / F.col("count")).alias("idf")
    )
    return materialize(term_idfs.where(F.col("idf").between(min_idf, max_idf)))


def with_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    config: SubsetConfig = SubsetConfig(),
    broadcast_terms: int = 1 << 21,
) -> DataFrame:
    """Add or replace fingerprint columns. `columns` maps outputs to text columns (default: `fingerprint` from `text`).

    A fingerprint is a list of hex hashes: 64 bits for the full lexicon, then 32 bits per subset, or zero if the text
    has no terms in it. Identical texts have identical fingerprints, and null text is treated as empty. A lexicon
    with more than `broadcast_terms` terms is joined instead of broadcast, with the same result.
    """
    columns = columns or {"fingerprint": "text"}
    inputs = {
        name: [F.col(text_col).alias("text")] for name, text_col in columns.items()
    }
    df, tmp_col, index = docs, unique_column_name(docs), None
    if lexicon.count() <= broadcast_terms:
        keys = np.asarray(lexicon.toArrow().sort_by("idf")["key"])
        index = docs.sparkSession.sparkContext.broadcast(KeyIndex(keys))
    else:
        for name, text_col in columns.items():
            doc_terms = _collect_lexicon_terms(
                docs.select(F.col(text_col).alias("text")), lexicon
            ).toDF(tmp_col, tmp_col + name)
            df = join_aggregate(
                df.withColumn(tmp_col, F.md5(text_col)), doc_terms, tmp_col
            )
            inputs[name].append(F.col(tmp_col + name).alias("terms"))

    def fingerprint_batch(texts: pa.StructArray) -> pa.Array:
        terms = _hash_distinct_terms(RaggedArray.of_texts(texts.field("text")))
        matched = (
            terms.where(index.value.find(terms.values) >= 0)
            if index
            else RaggedArray.of_lists(texts.field("terms"))
        )
        return _compute_fingerprints(
            terms, matched.holding(matched.values.view(np.uint64)), config
        )

    fingerprints = apply_batched_udf(
        lambda batch: pa.StructArray.from_arrays(
            [fingerprint_batch(texts) for texts in batch.flatten()], list(columns)
        ),
        f"struct<{', '.join(f'`{name}`: string' for name in columns)}>",
        F.struct(*(F.struct(*fields).alias(name) for name, fields in inputs.items())),
    )
    df = df.withColumn(tmp_col, fingerprints).withColumns(
        {name: F.col(tmp_col)[name] for name in columns}
    )
    return df.drop(tmp_col, *(tmp_col + name for name in columns))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes in two fingerprints, ignoring subsets that are empty for both texts."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda a, b: F.when(a != b, False).when(~a.isin(*_EMPTY_HASHES), True),
    )
    num_equal = F.size(F.filter(matches, lambda is_match: is_match))
    num_compared = F.size(F.array_compact(matches))
    return F.coalesce(F.try_divide(num_equal, num_compared), F.lit(1.0))


def _hash_distinct_terms(texts: RaggedArray) -> RaggedArray:
    """Return the sorted hashes of each text's distinct terms."""
    return hash_words(texts.translated(_TERM_TRANSLATION_TABLE)).distinct()


def _collect_lexicon_terms(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    terms = apply_batched_udf(
        lambda batch: _hash_distinct_terms(RaggedArray.of_texts(batch)).to_arrow(),
        "array<bigint>",
    )
    occurrences = texts.select(
        F.md5("text").alias("digest"), terms.alias("key")
    ).withColumn("key", F.explode("key"))
    return (
        occurrences.join(lexicon, "key", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("key"))
    )


def _compute_fingerprints(
    terms: RaggedArray, matched: RaggedArray, config: SubsetConfig
) -> pa.Array:
    matched = matched.distinct()
    num_texts = len(terms.lengths)
    combined = RaggedArray(
        np.append(matched.values, terms.values),
        np.append(matched.bounds, matched.bounds[-1] + terms.bounds[1:]),
    )
    selected = combined.take(
        np.arange(num_texts) + num_texts * (matched.lengths < config.min_terms)
    )
    sampling_params = zip(
        generate_hash_multipliers(len(config.shares), config.seed), config.shares
    )
    subsets = [
        selected,
        *(
            selected.where(selected.values * mult <= int(rate * 2**64) - 1)
            for mult, rate in sampling_params
        ),
    ]
    hashes = np.stack([_hash_sequence(subset) for subset in subsets], axis=1)
    rows = zip(hashes[:, 0], hashes[:, 1:].astype("<u4"))
    encoded = (
        full_hash.tobytes().hex()
        + _SEPARATOR
        + subset_hashes.tobytes().hex(_SEPARATOR, 4)
        for full_hash, subset_hashes in rows
    )
    return pa.array(
        [fingerprint.rstrip(_SEPARATOR) for fingerprint in encoded], pa.string()
    )


def _hash_sequence(terms: RaggedArray) -> np.ndarray:
    return terms.holding(
        mix64(
            terms.values
            + concat_ranges(1, terms.lengths).view(np.uint64) * HASH_MULTIPLIER
        )
    ).reduce()
