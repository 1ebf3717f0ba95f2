"""Helpers for sampling and aggregating numeric DataFrames for NumPy, with result sizes independent of table size."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert non-null numeric columns to a float64 matrix."""
    return np.column_stack(
        [np.asarray(column, dtype=float) for column in table.columns]
    )


def compute_sampling_cutoff(sample_size: int, total_rows: int) -> float:
    """Return a cutoff that more than ``sample_size`` of ``total_rows`` uniform draws fall below.

    The probability of falling short is negligible.
    """
    return (sample_size + 8 * math.sqrt(sample_size) + 30) / max(total_rows, 1)


def sample_by_lowest_draw(
    df: DataFrame, sample_size: int, total_rows: int
) -> DataFrame:
    """Return a random sample: the ``sample_size`` rows with the lowest ``draw``, out of ``total_rows``.

    Prefiltering makes each task send only its share of the sample; with a limit alone, each would send ``sample_size``.
    """
    return (
        df.where(F.col("draw") < compute_sampling_cutoff(sample_size, total_rows))
        .orderBy("draw")
        .limit(sample_size)
    )


def sum_block_statistic(
    df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], block_rows: int
) -> np.ndarray:
    """Return the flattened sum of ``statistic`` over all row blocks of ``df``.

    Each task computes a partial sum over its blocks, and a shuffle combines the partial sums element-wise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(start, block_rows)
            for batch in batches
            for start in range(0, len(batch), block_rows)
        )
        partial_sum = np.ravel(
            sum((statistic(to_matrix(block)) for block in blocks), 0.0)
        )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "value": partial_sum}
        )

    sums_df = (
        df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return sums_df.toArrow().sort_by("cell")["value"].to_numpy()
