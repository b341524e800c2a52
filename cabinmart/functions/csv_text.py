"""Parse CSV content stored in a string column.

Spark's CSV reader maps fields by position, using one schema for all files. Column order varies between
source files, so these helpers resolve fields against each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END = r"\r?\n"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"({_QUOTED}|[^,]*+),"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def extract_header(text: Column) -> Column:
    return F.split(text, _LINE_END, 2)[0]


def extract_record_lines(text: Column) -> Column:
    """Return the non-empty lines after the header."""
    body = F.coalesce(F.get(F.split(text, "\n", 2), 1), F.lit(""))
    return F.array_remove(F.split(body, _LINE_END), "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, otherwise unchanged fields. Most lines have no quotes and skip the field regex."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the field is empty or the position is 0 or out of range."""
    return F.nullif(F.get(fields, (position - 1).cast("int")), F.lit(""))


def parse_id(field: Column) -> Column:
    """Parse a bigint, allowing a sign and surrounding spaces. Return null for invalid input."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.rlike(rf"\A{_QUOTED}\z"), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
