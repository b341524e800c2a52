"""Language identification that models each document as a mixture of languages.

A text is split into short spans, and each span is scored by the likelihood of its byte n-grams under each language.
Expectation-maximisation (EM) estimates the share of each language, and a penalised likelihood selects the number
of languages in the text (after Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents", 2014). A background component with a uniform n-gram distribution accounts for spans
that match no trained language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    sliding_int_view,
    generate_hash_multipliers,
)
from cabinmart.llm.corpus import map_batches, apply_batched_udf
from cabinmart.runtime import materialize

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_SPAN_BYTES = 32
_HASH_MULTIPLIERS = generate_hash_multipliers(_MAX_NGRAM_ORDER, seed=5).astype(
    np.uint32
)
# Smoothing: the probability mass each language reserves for n-grams not seen in training.
_UNSEEN_SHARE = 0.1
# Cap, in nats, on the log-likelihood penalty a single span can contribute against a language.
_MAX_EVIDENCE = 20
_LIKELIHOOD_BATCH_SIZE = 1 << 18
_EM_STEPS = 8

# Lowercase letters and map digits, punctuation and whitespace to 0, which carries no language signal.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_LETTER_PATTERN = regex.compile(r"\p{L}")
_MIXTURE_TYPE = pa.map_(pa.string(), pa.float64())


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against a uniform distribution, indexed by n-gram bucket and language."""

    languages: Sequence[str]
    evidence: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram counts of every `text` whose `lang` is not null.

    The n-grams are hashed into a fixed number of buckets, so the model takes half a megabyte per language
    regardless of corpus size. Raises ValueError if there are more than `max_languages` distinct labels.
    """
    labelled_df = labelled_df.where(F.col("lang").isNotNull()).select("lang", "text")
    labels = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(labels) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(labels), 1 << _BUCKET_BITS), np.int64)
        for batch in batches:
            for label in pc.unique(batch["lang"]):
                letters = _pad_to_spans(
                    batch["text"].filter(pc.equal(batch["lang"], label))
                )
                for buckets in _buckets(sliding_int_view(letters.values, "<u4")):
                    counts[labels.index(label.as_py())] += np.bincount(
                        buckets, minlength=1 << _BUCKET_BITS
                    )
        counts[:, 0] = 0
        yield pa.record_batch(
            [*np.nonzero(counts), counts[counts > 0]], ["label", "bucket", "count"]
        )

    partial_counts = map_batches(
        labelled_df, count_ngrams, "label bigint, bucket bigint, count bigint"
    )
    totals = materialize(
        partial_counts.groupBy("bucket", "label").agg(F.sum("count").alias("count"))
    ).toArrow()
    counts = np.zeros((1 << _BUCKET_BITS, len(labels)))
    counts[np.asarray(totals["bucket"]), np.asarray(totals["label"])] = totals["count"]
    trained = np.flatnonzero(counts.any(axis=0))
    ratios = (1 - _UNSEEN_SHARE) * counts[:, trained] / counts[:, trained].mean(
        axis=0
    ) + _UNSEEN_SHARE
    ratios[0] = 1
    return LanguageModel(
        [labels[index] for index in trained],
        np.log(ratios).astype(np.float32, order="C"),
    )


def detect_language(
    model: LanguageModel, text: Column | str = "text", penalty: float = 6.0
) -> Column:
    """Return a struct column with the text's primary language `lang`, a `score` from 0 to 1, and its `mixture`.

    The mixture maps the selected languages to their shares; any remainder matches no trained language.
    The score is the primary language's share times the probability that its spans are in that language. Each
    additional language must improve the log likelihood by more than `penalty` nats plus half the log of the span count.

    Null texts and texts without letters return 'und' with score 0 and an empty mixture, as do all texts if the
    model has no languages. Ties between languages are broken alphabetically.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    result_type = "lang string, score double, mixture map<string,double>"
    return apply_batched_udf(
        lambda texts: _detect_batch(texts, broadcast_model.value, penalty),
        result_type,
        text,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows with at least `min_share` of their text in `languages`, which defaults to all trained languages.

    Texts without letters are dropped; if the model has no languages, all other rows pass. Rows are returned
    unchanged and duplicates are preserved.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN.pattern))
    languages = list(model.languages if languages is None else languages)
    detected_df = docs.select(
        F.struct("*").alias("row"), detect_language(model).alias("language")
    )
    shares = F.map_values(
        F.map_filter("language.mixture", lambda language, _: language.isin(languages))
    )
    return detected_df.where(
        F.aggregate(shares, F.lit(0.0), lambda acc, x: acc + x) >= min_share
    ).select("row.*")


def _pad_to_spans(texts: pa.Array) -> RaggedArray:
    """Normalise each text and zero-pad it to a whole number of spans, so no n-gram crosses into the next text."""
    letters = RaggedArray.of_texts(texts).translated(_LETTER_TRANSLATION_TABLE)
    offsets = lengths_to_offsets(
        ((letters.lengths + _MAX_NGRAM_ORDER) // _SPAN_BYTES + 1) * _SPAN_BYTES
    )
    padded = RaggedArray(np.zeros(offsets[-1], np.uint8), offsets)
    for target, row in zip(padded.rows(), letters.rows()):
        target[1 : len(row) + 1] = row
    return padded


def _buckets(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket at every byte offset for each n-gram order. N-grams without letters map to bucket 0."""
    windows = windows.copy()
    for order, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
        yield (
            windows & np.uint32((1 << 8 * order) - 1)
        ) * multiplier >> 32 - _BUCKET_BITS


def _compute_span_log_likelihoods(
    letters: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return log likelihoods by component and span, relative to the span maximum. The background component is last."""
    num_languages = len(model.languages)
    windows = sliding_int_view(letters, "<u4")
    log_likelihoods = np.zeros(
        (num_languages + 1, len(letters) // _SPAN_BYTES), np.float32
    )
    batch_size = _LIKELIHOOD_BATCH_SIZE // (num_languages * _SPAN_BYTES) + 1
    for start in range(0, log_likelihoods.shape[1], batch_size):
        spans = (
            windows[start * _SPAN_BYTES : (start + batch_size) * _SPAN_BYTES]
            .reshape(-1, _SPAN_BYTES)
            .T
        )
        byte_scores = sum(
            model.evidence.take(buckets, axis=0) for buckets in _buckets(spans)
        )
        # All n-gram orders cover the same bytes, so average their log likelihoods to avoid double counting.
        log_likelihoods[:-1, start : start + batch_size] = (
            byte_scores.sum(axis=0).T / _MAX_NGRAM_ORDER
        )
    return np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE)


class _Mixtures:
    """Mixture models over the spans of a batch of texts. Share arrays are indexed by component and text."""

    def __init__(self, texts: pa.Array, model: LanguageModel):
        letters = _pad_to_spans(texts)
        self._firsts = letters.bounds[:-1] // _SPAN_BYTES
        self._spans = letters.lengths // _SPAN_BYTES
        self._weights = np.where(
            letters.values.reshape(-1, _SPAN_BYTES).any(axis=1), 1, 1e-9
        ).astype(np.float32)
        self._evidence = _compute_span_log_likelihoods(letters.values, model)
        self._likelihood = np.exp(self._evidence)

    def _per_text(self, span_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(span_values, self._firsts, axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self._spans, axis=1) * self._likelihood

    def _fit(self, component_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit the components in `component_mask` with EM and return their shares and log likelihood."""
        shares = component_mask.astype(np.float32)
        for _ in range(_EM_STEPS if component_mask.sum(axis=0).max() > 1 else 0):
            joint = self._joint(shares)
            expected_counts = self._per_text(
                joint * (self._weights / joint.sum(axis=0))
            )
            shares = (
                np.maximum(
                    expected_counts / expected_counts.sum(axis=0), np.float32(1e-9)
                )
                * component_mask
            )
        return shares, self._per_text(np.log(self._joint(shares).sum(axis=0)))

    def select(self, penalty: float) -> np.ndarray:
        """Add components in descending order of unconstrained share while the penalised likelihood improves."""
        unconstrained_shares, _ = self._fit(
            np.ones((len(self._likelihood), len(self._spans)), bool)
        )
        rank = np.argsort(
            np.argsort(-unconstrained_shares, axis=0, kind="stable"), axis=0
        )
        cost = penalty + np.log(self._spans) / 2
        best_shares, best_score = self._fit(rank == 0)
        for num_extra in range(1, len(unconstrained_shares)):
            shares, score = self._fit(rank <= num_extra)
            improved = score - num_extra * cost > best_score
            if not improved.any():
                break
            best_shares[:, improved], best_score[improved] = (
                shares[:, improved],
                (score - num_extra * cost)[improved],
            )
        return best_shares

    def certainty(self, shares: np.ndarray, primary: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the primary component's spans belong to it, not all to another one."""
        joint = self._joint(shares)
        responsibilities = joint[
            np.repeat(primary, self._spans), np.arange(joint.shape[1])
        ] / joint.sum(axis=0)
        log_likelihoods = self._per_text(responsibilities * self._evidence)
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return likelihoods[primary, np.arange(len(primary))] / likelihoods.sum(axis=0)


def _detect_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if model.languages:
        mixtures = _Mixtures(texts, model)
        shares = mixtures.select(penalty)
        primary = shares[:-1].argmax(axis=0)
        scores = np.clip(
            shares[:-1].max(axis=0) * mixtures.certainty(shares, primary), 0, 1
        ).tolist()
        for row, (text, mixture) in enumerate(
            zip(RaggedArray.of_texts(texts).decoded(), shares.T.tolist())
        ):
            if _LETTER_PATTERN.search(text):
                selected = [
                    (language, share)
                    for language, share in zip(model.languages, mixture)
                    if share
                ]
                predictions[row] = (
                    model.languages[primary[row]],
                    scores[row],
                    selected,
                )
    return pa.array(
        predictions,
        pa.struct(
            {"lang": pa.string(), "score": pa.float64(), "mixture": _MIXTURE_TYPE}
        ),
    )
