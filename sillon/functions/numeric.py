"""Fast fixed-point decimal arithmetic on double columns.

Measures are decimal numbers stored as doubles. Floating-point sums depend on row order, so a total that should end
in exactly 5 can round either way. The aggregates here sum integer multiples of 1e-9 instead, which is exact in
doubles up to 2**53 units. Beyond that they degrade to normal double precision, whereas a decimal column would
overflow and fail the job.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sillon.functions.reuse import built_once

MEASURE_DECIMAL_PLACES = 9

# Larger than the floating-point error of a short formula, smaller than the gap between 13-significant-digit numbers.
_RELATIVE_ROUNDING_EPSILON = 2**-45
# In units of the last retained decimal place. Caps the epsilon so it cannot push a large number to the next value.
_MAX_ROUNDING_EPSILON = 2**-7


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(col) < math.inf


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col), as_column(col))


@built_once
def finite_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces non-finite values in the given columns with null."""
    return {name: finite_or_null(name) for name in names}


def clip(col: Column | str, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip values to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    col = as_column(col)
    return F.when(col < low, low).when(col > high, high).otherwise(col)


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_half_up(col: Column | str, decimals: int) -> Column:
    """Round half away from zero, compensating for floating-point representation error.

    ``0.35 * 3`` is slightly below 1.05 in binary but still rounds to 1.1. The final addition normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    scaled = as_column(col) * scale
    epsilon = F.greatest(
        F.least(scaled * _RELATIVE_ROUNDING_EPSILON, F.lit(_MAX_ROUNDING_EPSILON)),
        F.lit(-_MAX_ROUNDING_EPSILON),
    )
    return F.rint(scaled + epsilon) / scale + 0.0


def to_fixed_point(col: Column | str, decimals: int = MEASURE_DECIMAL_PLACES) -> Column:
    """Scale values by ``10**decimals`` and round to a whole number, stored as a double."""
    return F.rint(as_column(col) * 10.0**decimals)


def from_fixed_point(scaled: Column, decimals: int = MEASURE_DECIMAL_PLACES) -> Column:
    """Convert fixed-point values back to their original scale. Inverse of :func:`to_fixed_point`."""
    return scaled / 10.0**decimals


def exact_sum(col: Column | str, decimals: int = MEASURE_DECIMAL_PLACES) -> Column:
    """Aggregate function: return the order-independent sum of values with at most ``decimals`` decimal places."""
    return from_fixed_point(F.sum(to_fixed_point(col, decimals)), decimals)


def exact_sum_or_zero(
    col: Column | str, decimals: int = MEASURE_DECIMAL_PLACES
) -> Column:
    """Aggregate function: return :func:`exact_sum`, or 0 if there are no non-null values."""
    return F.coalesce(exact_sum(col, decimals), F.lit(0.0))


def exact_mean(col: Column | str, decimals: int = MEASURE_DECIMAL_PLACES) -> Column:
    """Aggregate function: return the order-independent mean of values with at most ``decimals`` decimal places."""
    return from_fixed_point(F.avg(to_fixed_point(col, decimals)), decimals)


def has_variation(col: Column | str) -> Column:
    """Aggregate function: return whether the values differ. Variance can be slightly above 0 for constant input."""
    return F.min(col) < F.max(col)


def sample_stddev(col: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation.

    The result is exactly 0 for constant input and null for fewer than two values.
    """
    return F.stddev_samp(col) * as_flag(has_variation(col))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across runs, partitioning and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2.0**53
