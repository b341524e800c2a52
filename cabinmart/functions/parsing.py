"""Parse raw strings into typed values. Invalid input yields null rather than an error.

These functions return SQL strings so that DataFrames and catalog views can share one definition.
"""

from __future__ import annotations


def parse_integer(column: str) -> str:
    """Parse a 32-bit integer with an optional sign. Values such as '19.0' and '9000 kg' yield null."""
    return f"try_cast({column} AS int)"


def parse_money(column: str) -> str:
    """Parse a plain decimal number and round it to cents, half away from zero."""
    return _cast_if_matches(column, r"^\s*+[+-]?[0-9.]++\s*+$", "decimal(18,2)")


def parse_local_timestamp(column: str) -> str:
    """Parse an ISO date and time as a local timestamp_ntz, independent of the session time zone."""
    return _cast_if_matches(
        column, r"^\s*+\d{4}-\d\d-\d\d[ T]\d\d:\d\d", "timestamp_ntz"
    )


def to_utc_timestamp_ntz(column: str) -> str:
    """Convert a timezone-aware timestamp to a UTC timestamp_ntz, independent of the session time zone."""
    return (
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )


def _cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    # A plain cast is too permissive: it accepts '2025' as a timestamp and '1e3' as a price.
    return f"if({column} RLIKE r'{pattern}', try_cast({column} AS {data_type}), NULL)"
