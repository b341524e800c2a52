"""Segment and band definitions for customers, aircraft, trips and prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer segments: the accepted group types, and fallback labels for customers without a known group.
GROUP_TYPES = ("Company", "Private Group", "Organisation")
INDIVIDUAL = "Individual"
UNKNOWN_GROUP = "Unknown group"

# Maximum seat count per aircraft size segment, and the fallback segment for all other aircraft.
SIZE_SEGMENTS = {"Private jet": 20, "Regional": 100, "Narrow-body": 220}
LARGEST_SIZE_SEGMENT = "Wide-body"


def aircraft_size(max_seats: Column) -> Column:
    """Return the size segment for the aircraft dimension. Unknown capacity defaults to the largest segment."""
    segment_cases = [
        F.when(max_seats <= seat_limit, segment)
        for segment, seat_limit in SIZE_SEGMENTS.items()
    ]
    return F.coalesce(*segment_cases, F.lit(LARGEST_SIZE_SEGMENT))


def known_aircraft_size(max_seats: Column) -> Column:
    """Return the size segment for analytics, or null if the capacity is unknown."""
    return F.when(max_seats.isNotNull(), aircraft_size(max_seats))


def occupancy_band(rate: Column) -> Column:
    """Map a trip's occupancy rate to a band label, or null if its capacity is unknown."""
    return (
        F.when(rate == 0, "empty")
        .when(rate < 0.5, "under half")
        .when(rate < 1, "half or more")
        .when(rate == 1, "full")
        .when(rate > 1, "overbooked")
    )


def price_band(price: Column, bounds: Sequence[float]) -> Column:
    """Return the band index: 1 plus the number of bounds at or below the price. Null prices yield null."""
    return sum(
        ((price >= bound).cast("int") for bound in bounds), F.when(price.isNotNull(), 1)
    )
