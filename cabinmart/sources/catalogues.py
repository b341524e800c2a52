"""Flatten aircraft model catalogues from nested JSON documents to CSV."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.functions.catalogue_json import MODEL_COLUMNS, parse_catalogue
from cabinmart.functions.parsing import to_utc_timestamp_ntz
from cabinmart.runtime import materialize

_EXPORT_COLUMN_TYPES = {
    "document_id": "bigint",
    **dict.fromkeys(MODEL_COLUMNS, "string"),
}

# Use standard CSV. By default Spark escapes quotes with a backslash and trims values when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class FlattenResult(NamedTuple):
    """Model rows from valid documents, and the `document_id` and `rejection` reason of invalid ones."""

    models: DataFrame
    rejected: DataFrame


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per JSON file, with its path hash as `document_id` and modification time as `received_at`."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("document_id"),
        F.col("value").alias("json_text"),
        F.expr(to_utc_timestamp_ntz("_metadata.file_modification_time")).alias(
            "received_at"
        ),
        F.col("_metadata.file_path").alias("file_path"),
    )


def flatten(documents: DataFrame) -> FlattenResult:
    """Parse each document once and flatten it into model rows. A rejected document produces no model rows."""
    parse_result = parse_catalogue(F.col("json_text"))
    parsed = materialize(
        documents.withColumn("outcome", parse_result).drop("json_text")
    )
    return FlattenResult(
        models=parsed.select("document_id", F.inline("outcome.models")),
        rejected=parsed.select("*", "outcome.rejection")
        .drop("outcome")
        .where(F.col("rejection").isNotNull()),
    )


def write_models_csv(models: DataFrame, path: str) -> None:
    """Write model rows to a new folder as CSV with a header. An existing folder is never overwritten."""
    models.select(*_EXPORT_COLUMN_TYPES).write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(path)


def read_models_csv(
    spark: SparkSession, path: str, with_document_id: bool = True
) -> DataFrame:
    """Read flattened model rows from CSV. Empty fields become null, and a header/schema mismatch is an error."""
    columns = _EXPORT_COLUMN_TYPES if with_document_id else MODEL_COLUMNS
    schema = ", ".join(f"{name} {_EXPORT_COLUMN_TYPES[name]}" for name in columns)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)
