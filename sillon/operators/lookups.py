"""Filtered, paginated queries over plots, cycles, weather, alerts and prices. Filters set to ``None`` are ignored.

Filter values are always passed as literals in the query plan and never interpolated into SQL strings.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.keyed import all_not_null, top_n_per_key
from sillon.operators.ordering import with_row_number

MAX_CYCLES_PER_PAGE = 1000
MAX_DAYS_PER_SITE = 730


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Return the rows that match every ``column=value`` filter."""
    for name, value in filters.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def filter_by_crops(df: DataFrame, crops: Collection[str] | None = None) -> DataFrame:
    """Return the rows for the given crops."""
    return df if crops is None else df.where(F.col("culture").isin(list(crops)))


def list_plots(plots: DataFrame, crop: str | None = None) -> DataFrame:
    """Return deduplicated plots, optionally only those whose usual crop is ``crop``."""
    return filter_by_values(plots, culture=crop).dropDuplicates(["parcelle_id"])


def get_cycle_page(
    cycles: DataFrame,
    year: int | None = None,
    crop: str | None = None,
    plot: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` matching cycles, ordered by id."""
    _validate_limit(limit, MAX_CYCLES_PER_PAGE)
    return (
        filter_by_values(cycles, annee=year, culture=crop, parcelle_id=plot)
        .orderBy("cycle_id")
        .limit(limit)
    )


def filter_by_date_range(
    days: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the days from ``start`` to ``end``, inclusive."""
    if start is not None:
        days = days.where(F.col("jour") >= start)
    return days if end is None else days.where(F.col("jour") <= end)


def get_latest_days(
    days: DataFrame, start: date | None = None, end: date | None = None, limit: int = 90
) -> DataFrame:
    """Return each site's latest ``limit`` days in the inclusive date range; ``rang`` is 1 for the most recent."""
    _validate_limit(limit, MAX_DAYS_PER_SITE)
    latest = top_n_per_key(
        filter_by_date_range(days, start, end), ["site_id"], [F.desc("jour")], limit
    )
    return _move_columns_first(latest, "site_id", "jour", "rang")


def list_alerts_by_status(alerts: DataFrame, resolved: bool = False) -> DataFrame:
    """Return the open (or resolved) alerts; ``rang`` is 1 for the most recent."""
    order = [F.desc_nulls_last("date_alerte"), "alerte_id"]
    return _move_columns_first(
        with_row_number(filter_by_values(alerts, resolue=resolved), order),
        "alerte_id",
        "rang",
    )


def get_latest_quotes(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` quotes per market and crop."""
    valid = quotes.where(all_not_null(["culture", "semaine"]))
    latest = top_n_per_key(
        valid, ["marche_id", "culture"], [F.desc("semaine"), F.desc("cotation_id")], n
    )
    return latest.select(
        "cotation_id", "marche_id", "culture", "rang", "semaine", "prix_fcfa_kg"
    )


def _validate_limit(limit: int, max_limit: int) -> None:
    if not 0 <= limit <= max_limit:
        raise ValueError(f"limit must be between 0 and {max_limit}, not {limit}")


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *(name for name in df.columns if name not in columns))
