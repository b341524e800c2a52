"""Queries that run the corpus operators with production settings on a data directory's `documents` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.llm.corpus import read_table
from cabinmart.llm.language import detect_language, train_language_model
from cabinmart.llm.near_duplicates import find_near_duplicate_groups
from cabinmart.llm.packing import tokenize_and_split, pack_pieces
from cabinmart.llm.quality import BASE_POLICY, apply_policy, build_ledger
from cabinmart.llm.repeats import find_repeats
from cabinmart.llm.scoring import score_documents, train_scoring_model
from cabinmart.llm.secret_candidates import BASE_RULES
from cabinmart.llm.secret_labels import bootstrap_findings
from cabinmart.llm.secret_scan import detect_secrets, train_secret_model
from cabinmart.llm.sentence_pieces import encode_pieces


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    pieces_df = tokenize_and_split(_read_documents(spark, data_dir))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on a 90% split of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, of=10)
    scores_df = score_documents(docs, train_scoring_model(docs.where(~is_held_out)))
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language count with a model trained on a labelled 75% split."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    language = detect_language(train_language_model(docs.where(~is_held_out)))
    return docs.select("doc_id", language.alias("language")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        _array_size("language.mixture").alias("n_languages"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets detected in each document, with counts and a digest of the base rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    docs = _read_documents(spark, data_dir)
    findings = detect_secrets(train_secret_model(bootstrap_findings(docs)))
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in BASE_RULES),
        F.sha2(format_findings(filter_by_kind(*BASE_RULES)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ledger row with its results under the base and current policies."""
    results_df = apply_policy(build_ledger(_read_documents(spark, data_dir)))
    results_df = results_df.withColumn(
        "base_failed", ~BASE_POLICY.keeps(F.col("failed_rules"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(
        *leading_cols,
        *(name for name in results_df.columns if name not in leading_cols),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained as the group's representative."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", encode_pieces().alias("encoded")
    )
    return encoded_df.select(
        "doc_id",
        _array_size("encoded.ids").alias("n_pieces"),
        "encoded.lossless",
        "encoded.ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")
