"""Test language-model scores against a symbol-by-symbol reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabinmart.llm.queries import document_scores
from cabinmart.llm.scoring import score_documents, train_scoring_model
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)

TRAINING_TEXTS = [
    generate_text(1, 600),
    generate_text(1, 600),
    generate_text(2, 300, "de"),
    "",
    None,
    "aaaaaaa",
]


def extract_ngrams(text, order=4):
    symbols = [None] * order + list(ascii_lower(text).encode()) + [None]
    return [
        (tuple(symbols[i - order : i]), symbols[i]) for i in range(order, len(symbols))
    ]


def brute_force_scores(training_texts, rows):
    trie = defaultdict(Counter)
    for (context, symbol), frequency in Counter(
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ).items():
        for start in range(len(context) + 1):
            trie[context[start:]][symbol] += frequency

    def ppm_probability(context, symbol):
        escape_probability, excluded = 1.0, set()
        for start in range(len(context) + 1):
            symbol_counts = {
                candidate: count
                for candidate, count in trie[context[start:]].items()
                if candidate not in excluded
            }
            if symbol in symbol_counts:
                return (
                    escape_probability
                    * (symbol_counts[symbol] - 0.5)
                    / sum(symbol_counts.values())
                )
            if symbol_counts:
                escape_probability *= (
                    len(symbol_counts) / 2 / sum(symbol_counts.values())
                )
            excluded |= set(symbol_counts)
        return escape_probability / (257 - len(excluded))

    unigram_counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [
            unigram_counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        unigram_log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        ppm_log_prob = sum(
            frequency * math.log10(ppm_probability(*ngram))
            for ngram, frequency in Counter(extract_ngrams(text)).items()
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), unigram_counts.total(), unigram_log_prob, ppm_log_prob


@pytest.fixture(scope="module")
def model(spark):
    return train_scoring_model(make_documents_df(spark, enumerate(TRAINING_TEXTS)))


def test_document_scores_match_brute_force(spark, small_dir, small_texts):
    holdout_ids = {
        doc_id for doc_id in small_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [
        text for doc_id, text in small_texts.items() if doc_id not in holdout_ids
    ]
    expected = [
        (doc_id, doc_id in holdout_ids, *metrics)
        for doc_id, *metrics in brute_force_scores(training_texts, small_texts.items())
    ]

    assert_same_rows(document_scores(spark, small_dir).drop("bits_per_byte"), expected)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_edge_case_scores_are_independent_of_broadcast_size(
    odd_docs, model, broadcast_keys
):
    scores_df = score_documents(odd_docs, model, broadcast_keys).drop("bits_per_byte")

    assert_same_rows(
        scores_df, list(brute_force_scores(TRAINING_TEXTS, edge_case_rows()))
    )


def test_symbol_probabilities_sum_to_one(spark, model):
    contexts = [
        sum(byte + 1 << 9 * (4 - i) for i, byte in enumerate(text))
        for text in (b"aaaa", b"zthe", b"????")
    ]
    keys_df = (
        spark.range(1, 258)
        .select("id", F.explode(F.lit(contexts)))
        .selectExpr("id + col AS key")
    )
    totals = (
        model.trie.walk(keys_df)
        .groupBy(F.shiftright("key", 9))
        .agg(F.sum(F.pow(10, "value")))
        .collect()
    )

    assert [total for _, total in totals] == pytest.approx([1, 1, 1])


def test_empty_tables(spark, no_docs):
    empty_model = train_scoring_model(no_docs)
    rows = [(1, "ab"), (2, None)]

    scores_df = score_documents(make_documents_df(spark, rows), empty_model).drop(
        "bits_per_byte"
    )

    assert_same_rows(scores_df, list(brute_force_scores([], rows)))
    assert score_documents(no_docs, empty_model).collect() == []
