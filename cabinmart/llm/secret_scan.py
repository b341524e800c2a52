"""Secret detection and redaction. A character-level CNN scores each candidate in its context.

Base-rule matches are always reported. Other candidates are reported if their calibrated probability reaches
a threshold chosen to meet a target recall on held-out findings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import RaggedArray, merge_spans
from cabinmart.llm.char_cnn import (
    CHARS_AFTER,
    CHARS_BEFORE,
    Example,
    Network,
    sigmoid,
    train_network,
)
from cabinmart.llm.corpus import apply_batched_udf, replace_text
from cabinmart.llm.secret_candidates import (
    BASE_RULES,
    PREFILTER_PATTERN,
    Candidate,
    find_candidates,
)

_OFFSET_FIELDS = dict.fromkeys(("start", "end", "value_start"), pa.int64())
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), **_OFFSET_FIELDS, "probability": pa.float64()}
)
_HOLDOUT_MODULUS = 4
_MAX_EXAMPLE_LENGTH = 512
# z-score for the one-sided 95% Wilson lower bound on recall.
_Z_SCORE = 1.645


@dataclass(frozen=True)
class SecretModel:
    """The network, the Platt scaling `slope` and `intercept` for its logits, and the decision threshold."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: list[Example]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(examples) + self.intercept)


def train_secret_model(
    findings: DataFrame, min_recall: float = 0.98, max_examples: int = 10_000
) -> SecretModel:
    """Train on up to `max_examples` rows of `before`, `value`, `after` and `is_secret`, sampled by hash.

    A quarter of the values are held out for calibration. The threshold is 0.5, lowered if needed to meet
    `min_recall` on the holdout set. Rows without a value or label are ignored; null context is treated as empty.
    """
    valid_findings = findings.where(
        F.length("value").between(1, _MAX_EXAMPLE_LENGTH)
        & F.col("is_secret").isNotNull()
    ).select(
        F.coalesce(F.right("before", F.lit(CHARS_BEFORE)), F.lit("")).alias("before"),
        "value",
        F.coalesce(F.left("after", F.lit(CHARS_AFTER)), F.lit("")).alias("after"),
        F.col("is_secret").cast("boolean"),
        (F.crc32("value") % _HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    sample = (
        valid_findings.orderBy(F.xxhash64(*valid_findings.columns))
        .limit(max_examples)
        .collect()
    )

    def get_fold(held_out: bool) -> tuple[list[Example], np.ndarray]:
        rows = [row for row in sample if row.held_out == held_out]
        if len({row.is_secret for row in rows}) < 2:
            raise ValueError(
                "Too few findings: both folds need secrets and harmless values"
            )
        return [row[:3] for row in rows], np.array([row.is_secret for row in rows])

    network = train_network(*get_fold(held_out=False))
    examples, labels = get_fold(held_out=True)
    logits = network.logits(examples)
    slope, intercept = _fit_platt_scaling(logits, labels)
    threshold = threshold_for_recall(
        sigmoid(slope * logits[labels] + intercept), min_recall
    )
    return SecretModel(network, slope, intercept, min(0.5, threshold))


def threshold_for_recall(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold in `positive_probs` whose Wilson lower bound on recall meets `min_recall`.

    Falls back to the lowest probability if there are too few positive examples.
    """
    count = len(positive_probs)
    recall = 1 - np.arange(count) / count
    margin = _Z_SCORE * np.sqrt(
        recall * (1 - recall) / count + (_Z_SCORE / count / 2) ** 2
    )
    lower_bound = (recall + _Z_SCORE**2 / count / 2 - margin) / (
        1 + _Z_SCORE**2 / count
    )
    return float(
        np.sort(positive_probs)[max(0, np.count_nonzero(lower_bound >= min_recall) - 1)]
    )


def detect_secrets(model: SecretModel, text: Column | str = "text") -> Column:
    """Return an array of findings in the full text, sorted by start and then kind. Null or empty text has none.

    Each finding has its `kind`, the code point offsets `start`, `end` and `value_start`, and the model's `probability`.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        rows = [[]] * len(texts)
        for row_index, _, findings in _scan_texts(texts, model):
            rows[row_index] = [
                (*candidate, probability) for candidate, probability in findings
            ]
        return pa.array(rows, pa.list_(_FINDING_TYPE))

    result_type = "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint,probability:double>>"
    return apply_batched_udf(scan_batch, result_type, text)


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each detected secret value with `placeholder`. Rows with null text or no findings are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for row_index, text, findings in _scan_texts(texts, model):
            spans = merge_spans(
                (candidate.value_start, candidate.end) for candidate, _ in findings
            )
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            rows[row_index] = placeholder.join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
        return pa.array(rows, pa.string())

    return replace_text(docs, apply_batched_udf(redact_batch, "string"))


def _scan_texts(
    texts: pa.Array, model: SecretModel
) -> Iterator[tuple[int, str, list[tuple[Candidate, float]]]]:
    """Yield the row index, text and findings for each row with at least one finding."""
    matched_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.large_binary()), PREFILTER_PATTERN)
    )
    scanned = [
        (text, find_candidates(text))
        for text in RaggedArray.of_texts(texts.take(matched_indices)).decoded()
    ]
    examples = [
        candidate.in_context(text)
        for text, candidates in scanned
        for candidate in candidates
    ]
    probabilities = iter(model.probabilities(examples).tolist())
    for row_index, (text, candidates) in zip(matched_indices.to_pylist(), scanned):
        scored = zip(candidates, probabilities)
        if findings := [
            (match, prob)
            for match, prob in scored
            if match.kind in BASE_RULES or prob >= model.threshold
        ]:
            yield row_index, text, findings


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the slope finite when the classes are separable."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.stack([logits, np.ones_like(logits)])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(coefficients @ inputs)
        hessian = (inputs * predicted * (1 - predicted)) @ inputs.T + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])
