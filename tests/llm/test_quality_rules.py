"""Test quality ledger metrics against a Python reference, and quality policies on synthetic low-quality text."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabinmart.llm.corpus import read_table
from cabinmart.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    ablate_rules,
    apply_policy,
    build_ledger,
    compare_policies,
    build_rule_mask,
)
from cabinmart.llm.queries import quality_verdicts
from cabinmart.runtime import materialize
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

CLEAN = generate_text(1, 96)
QUALITY_RULE_CASES = [
    (CLEAN, []),
    (CLEAN.replace(".", ""), ["unfinished_lines"]),
    (generate_text(1, 49), ["too_few_words"]),
    (f"{CLEAN}\n{CLEAN}", ["repeated_phrases", "repeated_lines"]),
    (CLEAN.upper(), ["mostly_capitals"]),
    (CLEAN.replace(" ", "# "), ["many_symbols"]),
    (CLEAN.replace(" ", " | "), ["many_symbols", "one_word_dominates"]),
    (CLEAN.replace(" ", "\x01 "), ["control_characters"]),
    (
        CLEAN.replace(" ", "0123456789 "),
        ["odd_word_length", "few_letters", "many_digits"],
    ),
    (re.sub(r"( \S+) ", r"\1\n", CLEAN), ["unfinished_lines", "short_lines"]),
]


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        build_ledger(
            make_documents_df(
                spark,
                [(doc_id, text) for doc_id, (text, _) in enumerate(QUALITY_RULE_CASES)],
            )
        )
    )


def test_quality_verdicts_match_reference_counts_and_labels(spark, medium_dir):
    texts = collect_by_key(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    labels = collect_by_key(
        read_table(spark, medium_dir, "labels"), "doc_id", "quality"
    )
    rows = quality_verdicts(spark, medium_dir).collect()

    expected = [counted(*document) for document in texts.items()]
    assert_same_rows(
        [row[:7] for row in rows],
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) / len(label_matches) > 0.99


def test_ledger_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        build_ledger(odd_docs).select(BASE_COLUMNS),
        [counted(*row[:2]) for row in edge_case_rows()],
    )
    assert ablate_rules(build_ledger(no_docs)).collect() == []


def test_each_rule_sets_its_own_bit(ledger):
    assert {rule for _, rules in QUALITY_RULE_CASES for rule in rules} == set(RULES)
    assert collect_by_key(ledger, "doc_id", "failed_rules") == {
        doc_id: build_rule_mask(rules)
        for doc_id, (_, rules) in enumerate(QUALITY_RULE_CASES)
    }


def test_policies_use_stored_rule_bitmask(ledger):
    assert {
        row.doc_id
        for row in apply_policy(ledger).where("kept AND policy_version = 2").collect()
    } == {0, 1}
    changes_df = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).drop("words")
    assert_same_rows(changes_df, [(True, True, 2), (True, False, 6), (False, False, 2)])


def test_verdict_is_null_when_required_rule_was_not_evaluated(ledger):
    stale_ledger_df = ledger.withColumn(
        "evaluated_rules", F.lit(build_rule_mask(BASE_POLICY.hard))
    )

    assert {row.kept for row in apply_policy(stale_ledger_df).collect()} == {None}
    assert {
        row.kept for row in apply_policy(stale_ledger_df, BASE_POLICY).collect()
    } == {True, False}


def test_ablation_reports_rejections_unique_to_each_rule(ledger):
    report = collect_by_key(
        ablate_rules(ledger),
        "rule",
        "failed_documents",
        "freed_documents",
        "freed_words",
        "always_with",
    )

    assert report["many_symbols"] == (2, 1, 96, 0)
    assert report["one_word_dominates"] == (1, 0, 0, build_rule_mask(["many_symbols"]))
    assert report["unfinished_lines"] == (2, 1, 96, 0)
