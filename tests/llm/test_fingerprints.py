"""Tests for I-Match fingerprints, checked against their underlying term sets."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabinmart.llm.fingerprints import (
    SubsetConfig,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpora import ascii_lower


def extract_terms(text):
    return frozenset(re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(text)))


@pytest.fixture(scope="module")
def lexicon(small_docs):
    return build_lexicon(small_docs)


@pytest.fixture(scope="module")
def band(small_texts):
    doc_frequencies = Counter(
        term for text in small_texts.values() for term in extract_terms(text)
    )
    return {
        term
        for term, count in doc_frequencies.items()
        if count > 1 and math.log(len(small_texts) / count) >= math.log(10)
    }


def compute_similarities(spark, lexicon, pairs, subsets=SubsetConfig()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    fingerprints_df = with_fingerprints(
        pairs_df, lexicon, {"one": "a", "other": "b"}, subsets
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("one", "other")
        ).collect()
    ]


def test_main_hashes_match_iff_lexicon_terms_match(
    small_docs, small_texts, lexicon, band
):
    hashes = collect_by_key(
        with_fingerprints(small_docs, lexicon),
        "doc_id",
        F.left("fingerprint", F.lit(16)),
    )
    terms_by_doc = {doc_id: extract_terms(text) for doc_id, text in small_texts.items()}
    hashed_terms = {
        doc_id: terms & band if len(terms & band) >= 5 else terms
        for doc_id, terms in terms_by_doc.items()
    }

    assert lexicon.count() == len(band)
    hash_term_pairs = {
        (hashes[doc_id], hashed_terms[doc_id]) for doc_id in hashed_terms
    }
    assert (
        len(hash_term_pairs)
        == len(set(hashes.values()))
        == len(set(hashed_terms.values()))
    )


def test_ignores_word_order_case_and_terms_outside_idf_band(
    spark, small_texts, lexicon
):
    text = max(
        filter(str.isascii, small_texts.values()),
        key=lambda text: len(extract_terms(text)),
    )
    edited_text = " ".join(reversed(text.upper().split())) + ", the typoxyzzy!"

    assert compute_similarities(
        spark, lexicon, [(text, edited_text), (None, ""), ("", text)]
    ) == [1, 1, 0]


def test_similarity_decreases_with_edit_size(spark, small_texts, lexicon):
    texts = sorted(
        {text for text in small_texts.values() if len(extract_terms(text)) > 150},
        key=lambda text: text[50:],
    )

    def compute_mean_similarity(edit_fraction):
        offsets = [int(len(text) * edit_fraction) for text in texts]
        pairs = [
            (text, other[:offset] + text[offset:])
            for text, other, offset in zip(texts, texts[9:], offsets)
        ]
        return sum(compute_similarities(spark, lexicon, pairs)) / len(pairs)

    small_edit_score, half_edit_score, full_edit_score = map(
        compute_mean_similarity, (0.02, 0.5, 1)
    )
    assert small_edit_score > 0.7 > half_edit_score > 0.05 > full_edit_score


def test_half_replaced_text_is_more_similar_than_unrelated_text(
    spark, small_texts, lexicon
):
    texts = sorted(
        {text for text in small_texts.values() if len(extract_terms(text)) > 100},
        key=lambda text: text[50:],
    )
    unrelated_pairs = list(zip(texts, texts[9:]))
    edited_pairs = [
        (text, text[: len(text) // 2] + other[: len(text) // 2])
        for text, other in unrelated_pairs
    ]

    scores = zip(
        compute_similarities(spark, lexicon, edited_pairs),
        compute_similarities(spark, lexicon, unrelated_pairs),
    )
    assert (
        sum(edited_score > unrelated_score for edited_score, unrelated_score in scores)
        >= 0.95 * len(unrelated_pairs)
        > 0
    )


def test_similarity_uses_only_main_hash_without_subsets(spark, lexicon):
    assert compute_similarities(
        spark,
        lexicon,
        [("a b", "b a"), ("a b", "a c"), ("", None)],
        SubsetConfig(shares=()),
    ) == [1, 0, 1]


def test_join_and_broadcast_fingerprints_match_on_edge_cases(
    odd_docs, small_docs, lexicon
):
    docs = odd_docs.unionByName(small_docs, allowMissingColumns=True).withColumn(
        "fingerprint", F.lit("old")
    )
    broadcast_df, joined_df = (
        with_fingerprints(docs, lexicon, broadcast_terms=limit) for limit in (10**6, 0)
    )

    assert broadcast_df.columns == joined_df.columns == docs.columns
    assert_same_rows(joined_df, broadcast_df)
    assert_same_rows(broadcast_df.drop("fingerprint"), docs.drop("fingerprint"))


def test_empty_lexicon_falls_back_to_all_terms(spark, no_docs):
    empty_lexicon = build_lexicon(no_docs)

    assert with_fingerprints(no_docs, empty_lexicon).collect() == []
    assert compute_similarities(
        spark, empty_lexicon, [("a b", "B, a"), ("a b", "c d")]
    ) == [1, 0]
