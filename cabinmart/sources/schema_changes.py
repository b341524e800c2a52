"""Schema drift detection: compare a file's declared schema with its source's expected schema."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinmart.sources.schemas import SOURCES, AddedColumn

ALLOW, HOLD, FAIL = "allow", "hold", "fail"

# Action taken on the run for each type of schema change. A run stays on hold until its new column is approved.
ACTIONS = {
    "new_nullable_column": ALLOW,
    "approved_column": ALLOW,
    "new_required_column": HOLD,
    "missing_column": FAIL,
    "type_change": FAIL,
    "unknown_source": FAIL,
}


def file_findings(added: Sequence[AddedColumn] = ()) -> Column:
    """Return a file's schema findings as an array of (`column_name`, `finding`, `action`) structs.

    Names and types must match exactly. Column order and the nullability of expected columns are ignored.
    """
    types_by_source = {
        source.name: {field.header: field.declared_type for field in source.expected}
        for source in SOURCES
    }
    expected_types = F.from_json(
        F.lit(json.dumps(types_by_source)), "map<string,map<string,string>>"
    )[F.col("source_name")]
    declared_cols = F.filter(
        "declared_columns", lambda column: column["column_name"].isNotNull()
    )
    approved_cols = (col for col in added if col.backfill is not None)
    approved_headers = [
        F.when(F.col("source_name") == col.source_name, col.header)
        for col in approved_cols
    ]

    def classify_column(column: Column) -> Column:
        name = column["column_name"]
        is_new = expected_types[name].isNull()
        return (
            F.when(
                is_new & column["is_nullable"],
                _finding_struct(name, "new_nullable_column"),
            )
            .when(
                is_new & name.isin(approved_headers),
                _finding_struct(name, "approved_column"),
            )
            .when(is_new, _finding_struct(name, "new_required_column"))
            .when(
                ~expected_types[name].eqNullSafe(column["data_type"]),
                _finding_struct(name, "type_change"),
            )
        )

    missing_cols = F.array_except(
        F.map_keys(expected_types), declared_cols["column_name"]
    )
    changes = F.concat(
        F.transform(missing_cols, lambda name: _finding_struct(name, "missing_column")),
        F.transform(declared_cols, classify_column),
    )
    unknown_source = F.array(
        _finding_struct(F.lit(None).cast("string"), "unknown_source")
    )
    return F.when(expected_types.isNull(), unknown_source).otherwise(
        F.array_compact(changes)
    )


def schema_findings(
    files_df: DataFrame, added: Sequence[AddedColumn] = ()
) -> DataFrame:
    """Return one row per file, column and finding, deduplicated across redeliveries."""
    findings = F.inline(file_findings(added))
    return files_df.select(
        "file_id", "source_name", "ingestion_date", "run_id", findings
    ).distinct()


def _finding_struct(column_name: Column, finding: str) -> Column:
    return F.struct(
        column_name.alias("column_name"),
        F.lit(finding).alias("finding"),
        F.lit(ACTIONS[finding]).alias("action"),
    )
