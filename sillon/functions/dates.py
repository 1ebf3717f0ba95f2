"""Date expressions and season definitions for the West African farming year."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillon.functions.numeric import as_column

# Maps each climate season to its months.
SEASON_MONTHS = {
    "Harmattan": (12, 1, 2),
    "Grande Saison Sèche": (3, 4),
    "Grande Saison Pluies": (5, 6, 7),
    "Petite Saison Sèche": (8,),
    "Petite Saison Pluies": (9, 10, 11),
}

# Maps each growing season to its standard sowing and harvest dates, as (month, day).
GROWING_SEASONS = {
    "Grande Saison Pluies": ((5, 1), (8, 15)),
    "Petite Saison Pluies": ((9, 1), (11, 30)),
}


def climate_season(date_col: Column | str) -> Column:
    """Return the name of the climate season that the date falls in."""
    month = F.month(date_col)
    return F.coalesce(
        *(
            F.when(month.isin(*months), season)
            for season, months in SEASON_MONTHS.items()
        )
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def year_month(date_col: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202405."""
    return F.year(date_col) * 100 + F.month(date_col)


def plausible_year_or_zero(year: Column | str) -> Column:
    """Return the year if it is between 1900 and 2100, else 0, so that typos do not each create a partition."""
    year = as_column(year)
    return F.when(year.between(1900, 2100), year).otherwise(0)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal (default: now) that is independent of session and system time zones."""
    timestamp = timestamp or utc_now()
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
