"""Default dates for runs and checks when the caller provides none.

Fixed defaults make runs reproducible. Scheduled runs pass their own date, which the CLI requires.
"""

from datetime import date, datetime

# Orders may arrive after their trip. Nightly runs recompute this many past service dates to pick up late arrivals.
LOOKBACK_DAYS = 7

# The last nightly run date of the reporting period, and the UTC time at which that period is checked.
CLOSING_DATE = date(2025, 7, 31)
CLOSING_CHECK_TIME = datetime(2025, 8, 1)

# Replays start from a build on one of these run dates and backfill this range of service dates.
LAST_RUN_BEFORE_OUTAGE = date(2025, 7, 27)
PREVIOUS_CLOSING_DATE = date(2025, 6, 30)
BACKFILL_RANGE = (date(2025, 6, 10), date(2025, 6, 25))

# Run dates on which a replay ingests the updates that arrive after the reporting period.
UPDATE_RUN_DATES = (date(2025, 8, 7), date(2025, 8, 14))

# ML models are trained only on service dates before these cutoffs and evaluated on the dates that follow.
CANCELLATION_SCORING_START = date(2025, 6, 1)
FIRST_FORECAST_WEEK = date(2025, 6, 30)
