"""Range joins between periods, such as crop cycles, and their site's daily weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.operators.keyed import attach

PERIOD_KEYS = ("site_id", "date_semis", "date_recolte")

# Dates are binned into blocks of 2**5 days. A cycle overlaps four or five blocks and covers about 75% of their days.
_BLOCK_BITS = 5
# Block numbers in the join key wrap around after this many blocks, about eleven years.
_BLOCK_MODULUS = 128


def get_distinct_periods(cycles: DataFrame) -> DataFrame:
    """Return the distinct (site, sowing date, harvest date) periods that span at least one day.

    Periods per site are bounded by the calendar rather than the cycle count, so per-period work avoids skew by site.
    """
    return (
        cycles.where(F.col("date_semis") <= F.col("date_recolte"))
        .select(*PERIOD_KEYS)
        .distinct()
    )


def join_days_to_periods(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Join each period to its site's days from sowing to harvest, inclusive.

    The range join is rewritten as an equi-join on site and date block, so few out-of-range days need filtering out.
    Block numbers wrap around and a period explodes to at most ``_BLOCK_MODULUS`` blocks, so a harvest year mistyped
    as 9999 costs at most that many rows plus the days that actually exist. ``days`` is scanned once.
    """
    first_block = day_block("date_semis")
    last_block = F.least(day_block("date_recolte"), first_block + (_BLOCK_MODULUS - 1))
    blocks = F.when(
        F.col("date_semis") <= F.col("date_recolte"),
        F.sequence(first_block, last_block),
    )
    exploded = periods.withColumn("_block", F.explode(blocks)).withColumn(
        "_block", F.pmod("_block", _BLOCK_MODULUS)
    )
    # Both sides grow with the data; the hint prevents a broadcast join based on an underestimated size.
    return (
        exploded.hint("shuffle_hash")
        .join(
            days.withColumn("_block", F.pmod(day_block("jour"), _BLOCK_MODULUS)),
            ["site_id", "_block"],
        )
        .where(F.col("jour").between(F.col("date_semis"), F.col("date_recolte")))
        .drop("_block")
    )


def filter_cycles_covering_days(cycles: DataFrame, days: DataFrame) -> DataFrame:
    """Return the cycles whose sowing-to-harvest period contains any of the given days for the same site."""
    site_days = days.where(F.isnotnull("jour")).select("site_id", "jour").distinct()
    periods = (
        join_days_to_periods(get_distinct_periods(cycles), site_days)
        .select(*PERIOD_KEYS)
        .distinct()
    )
    return attach(cycles, periods, PERIOD_KEYS, "left_semi")


def with_period_aggregates(
    cycles: DataFrame, days: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each cycle's days, computed once per period. They are null if no days match."""
    # Repartition by site before exploding into blocks, so that one row per period is shuffled instead of several.
    summaries = (
        join_days_to_periods(get_distinct_periods(cycles).repartition("site_id"), days)
        .groupBy(*PERIOD_KEYS)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    return attach(cycles, summaries.hint("shuffle_hash"), PERIOD_KEYS)


def day_block(day: Column | str) -> Column:
    """Return the index of the fixed-width date block that contains ``day``."""
    return F.shiftright(F.unix_date(day), _BLOCK_BITS)
