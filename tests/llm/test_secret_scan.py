"""Test secret scanning. All credentials in this file are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from cabinmart.llm import char_cnn
from cabinmart.llm.queries import secret_findings
from cabinmart.llm.secret_labels import bootstrap_findings
from cabinmart.llm.secret_scan import (
    threshold_for_recall,
    redact_secrets,
    detect_secrets,
    train_secret_model,
)
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def random_string(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


@pytest.fixture(scope="module")
def model(small_docs):
    return train_secret_model(bootstrap_findings(small_docs))


def test_secret_findings_include_all_base_rule_spans(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["ToKeN=", "api_key :", "paſſword=", "secret", *"  =:'\"\n😀"]
    fragments += ["AKIAZ7", "ABCDE12345", "abcdef01" * 2, "fade" * 4]
    rows = [
        *edge_case_rows(),
        *(
            (100 + i, "".join(rng.choices(fragments, k=rng.randrange(60))))
            for i in range(400)
        ),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings = secret_findings(spark, str(tmp_path)).collect()

    def summarize_spans(doc_id, spans):
        counts = [sum(span.startswith(kind) for span in spans) for kind, *_ in RULES]
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    expected = [summarize_spans(doc_id, base_spans(text)) for doc_id, text, *_ in rows]
    assert_same_rows([row[:5] for row in findings], expected)
    span_summaries = [
        summarize_spans(
            row.doc_id, re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        )
        for row in findings
    ]
    assert_same_rows(span_summaries, expected)
    assert all(
        sum(row[column_index] for row in expected) > 5 for column_index in (1, 2, 3)
    )


def test_model_maintains_recall_and_calibration_on_unseen_corpus(spark, model):
    unseen_df = make_documents_df(
        spark, [(seed, generate_text(seed, 200, "de")) for seed in range(40)]
    )
    findings = bootstrap_findings(unseen_df, examples=2000).collect()
    labels = np.array([row.is_secret for row in findings])
    probabilities = model.probabilities([row[:3] for row in findings])

    assert (probabilities[labels] >= model.threshold).mean() >= 0.97
    assert (probabilities[~labels] >= model.threshold).mean() <= 0.03
    assert ((probabilities - labels) ** 2).mean() < 0.02


def test_redacts_secrets_missed_by_base_rules_without_false_positives(spark, model):
    redaction_cases = {
        f"use ghp_{random_string(1, 36)} here": "use [SECRET] here",
        f"é😀 Authorization: Bearer {random_string(2, 300)}": "é😀 Authorization: Bearer [SECRET]",
        f"mysql://admin:{random_string(3, 14)}@db.example/x": "mysql://admin:[SECRET]@db.example/x",
        f'token = "{"0a" * 20}" and AKIA{"A1" * 8}.': 'token = "[SECRET]" and [SECRET].',
    }
    non_secrets = [
        "request 3f2b8c1e-9d4a-4b7e-8c21-0a9b8c7d6e5f failed in createUserSessionManager",
        "pwd = ${DATABASE_PASSWORD} see /report/data/2024/index",
        "card 4000123412341234 of somebodywithalongname.78@mail.example",
        'token = "[SECRET]"',
    ]
    expected = [*redaction_cases.values(), *non_secrets]
    redacted_df = redact_secrets(
        make_documents_df(spark, enumerate([*redaction_cases, *non_secrets])), model
    )

    assert collect_by_key(redacted_df, "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in enumerate(expected)
    }


def test_corpus_finding_counts_match_base_rules(small_docs, small_texts, model):
    spans_by_doc = collect_by_key(small_docs, "doc_id", detect_secrets(model))

    assert {doc_id: len(spans) for doc_id, spans in spans_by_doc.items()} == {
        doc_id: len(base_spans(text)) for doc_id, text in small_texts.items()
    }


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs, model):
    assert_same_rows(redact_secrets(odd_docs, model), odd_docs)


def test_training_and_redaction_handle_empty_corpus(no_docs):
    assert (
        redact_secrets(
            no_docs, train_secret_model(bootstrap_findings(no_docs))
        ).collect()
        == []
    )


def test_recall_threshold_includes_sample_size_margin():
    assert threshold_for_recall(np.arange(1000) / 1000, 0.9) == pytest.approx(
        0.084, abs=0.002
    )
    assert threshold_for_recall(np.array([0.9, 0.3, 0.6]), 0.9) == 0.3


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.Network(
        *(weights.astype(float) for weights in char_cnn._init_network(rng))
    )
    examples = [("key=", random_string(1, 20), " x"), ("a ", "plain", "")]
    char_codes = char_cnn._encode_windows(examples).values
    labels = np.array([1, 0])
    gradient = char_cnn._Activations(network, char_codes).gradient(labels)

    def compute_loss(weights):
        logits = char_cnn._Activations(weights, char_codes).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, weights in network._asdict().items():
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-3
        )
