"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but the last
preserve the input columns. Null IDs and labels, duplicate rows and extra columns pass through unless a stage
documents otherwise. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinmart.llm.corpus import read_table
from cabinmart.llm.language import filter_by_language, train_language_model
from cabinmart.llm.near_duplicates import drop_near_duplicates
from cabinmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from cabinmart.llm.repeats import RepeatSearchConfig, remove_repeats
from cabinmart.llm.secret_labels import bootstrap_findings
from cabinmart.llm.secret_scan import redact_secrets, train_secret_model
from cabinmart.runtime import materialize, release_materialized
from cabinmart.session import build_session

# Passages over 50 words almost always reach this length, and matches this long don't occur by chance.
PASSAGE_BYTES = 200


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly outside the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each group of exact or near duplicates. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of the remaining duplicate passages, and drop documents left empty as a result."""
    return remove_repeats(docs, RepeatSearchConfig(PASSAGE_BYTES))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No document is dropped, and null text stays null."""
    return redact_secrets(docs, train_secret_model(bootstrap_findings(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its sequence position, token IDs and checksum. Null text is treated as empty."""
    packed = pack_pieces(
        tokenize_and_split(docs).withColumn("ids_crc32", F.crc32("ids"))
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write the training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
