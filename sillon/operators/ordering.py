"""Row numbers, ranks and exact quantiles for tables and groups that are too large for one task.

A window over a whole table or a skewed group runs in a single task, and ``percentile`` holds a group's values in
memory. Here the rows are instead range-partitioned into balanced, ordered partitions. Each partition is counted
independently and then offset by the total size of the preceding partitions. Range boundaries are sampled and can
change between evaluations, so the partitioned data is materialized before use.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.execution import materialize, create_local_dataframe
from sillon.operators.keyed import all_not_null, attach


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "rang"
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must define a total order, with no ties."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(position_cols))

    offsets, next_row_number = [], 1
    for partition_id, min_id, size in sorted(
        ordered.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_row_number - min_id))
        next_row_number += size

    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets_df = F.broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    return ordered.join(offsets_df, "_slice").select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def compute_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Return a materialized, range-partitioned table of row counts (``weight``) per group and distinct value.

    Null keys and values are excluded.
    """
    values = (
        df.select(*keys, value_col)
        .toDF(*keys, "value")
        .where(all_not_null([*keys, "value"]))
    )
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    # `_all` is a constant grouping key for when the whole table is one group.
    helper_cols = {"_slice": F.spark_partition_id(), "_all": F.lit(0)}
    return materialize(
        counts.repartitionByRange(*keys, "value").withColumns(helper_cols)
    )


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts to the output of :func:`compute_value_counts`.

    ``below`` is the number of rows in the group with a lower value, and ``total`` is the group's row count.
    """
    group_window = Window.partitionBy(*keys, "_all")
    partition_keys = [*keys, "_all", "_slice"]
    partition_sizes = counts.groupBy(*partition_keys).agg(
        F.sum("weight").alias("_size")
    )
    offsets = partition_sizes.withColumns(
        {
            "_earlier": F.sum("_size").over(group_window.orderBy("_slice"))
            - F.col("_size"),
            "total": F.sum("_size").over(group_window),
        }
    )
    below_in_partition = F.sum("weight").over(
        Window.partitionBy(*partition_keys).orderBy("value")
    ) - F.col("weight")
    below = (F.col("_earlier") + below_in_partition).alias("below")
    return attach(counts, offsets, partition_keys).select(
        *keys, "value", "weight", below, "total"
    )


def rank_values_within_groups(
    df: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Return a table in the :func:`with_cumulative_counts` format without aggregating equal values.

    Requires only one shuffle by ``keys``, but each group must fit in a single task.
    """
    values = (
        df.select(*keys, value_col)
        .toDF(*keys, "value")
        .where(all_not_null([*keys, "value"]))
    )
    window = Window.partitionBy(*keys).orderBy("value")
    total = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return values.withColumns(
        {"weight": F.lit(1), "below": F.row_number().over(window) - 1, "total": total}
    )


def quantile(fraction: float, highest: Callable[[Column], Column] = F.max) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of a :func:`with_cumulative_counts` table.

    Pass a windowed maximum as ``highest`` to get a window expression instead.
    """

    def value_at(position: Column) -> Column:
        return highest(F.when(F.col("below") <= position, F.col("value")))

    position = (F.col("total") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * highest(position % 1)


def quartile_aggregates(highest: Callable[[Column], Column] = F.max) -> list[Column]:
    """Return the ``q1``, ``mediane`` and ``q3`` aggregates for a :func:`with_cumulative_counts` table."""
    return [
        quantile(q, highest).alias(name)
        for name, q in (("q1", 0.25), ("mediane", 0.5), ("q3", 0.75))
    ]


def with_descending_ranks(
    df: DataFrame, value_col: str, **rank_specs: Sequence[str]
) -> DataFrame:
    """Add one descending rank column per ``name=keys`` argument, ranking ``value_col`` within each group of keys.

    A row's rank is 1 plus the number of rows in its group with a higher value; null values tie for last. ``df`` is
    scanned once per rank column plus once more, so pass a materialized DataFrame.
    """
    with_sort_key = df.withColumn(
        "_order", F.coalesce(-F.col(value_col), F.lit(math.inf))
    )
    ranked = with_sort_key
    for name, keys in rank_specs.items():
        distribution = with_cumulative_counts(
            compute_value_counts(with_sort_key, keys, "_order"), keys
        )
        ranks = distribution.select(
            *keys, F.col("value").alias("_order"), (F.col("below") + 1).alias(name)
        )
        ranked = attach(ranked, ranks, [*keys, "_order"])
    return ranked.drop("_order")
