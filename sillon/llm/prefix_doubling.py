"""Suffix ranking by prefix doubling (Manber and Myers, 1993), using Spark for the sorts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Prefixes up to this length are no wider than a pair of ranks, so they are sorted directly.
_INITIAL_PREFIX_BYTES = 16


def find_tied_suffixes(
    strings: DataFrame, bucket_col: str, id_cols: Sequence[str], prefix_length: int
) -> DataFrame:
    """Return the suffixes of each ``body`` that may share their first ``prefix_length`` bytes with another in their bucket.

    Each row has a ``position``, ``rank`` and ``next_rank``. Within a bucket, the rank pairs order the suffixes by those
    bytes and are equal only if the bytes are equal. ``id_cols`` uniquely identifies a string within its bucket.

    Each round sorts and ranks the pairs, then pairs every rank with the one at an offset that nearly doubles the bytes
    covered, until ``prefix_length`` is reached. A suffix is discarded as soon as any rank within it is unique
    (Dementiev et al., 2008). All rounds reuse the same partitioning by ``bucket_col``.
    """
    widths = [prefix_length, -(-prefix_length // 2)]
    while widths[-1] > _INITIAL_PREFIX_BYTES:
        widths.append(-(-widths[-1] // 2))
    widths.reverse()

    position = F.col("position")
    positions = F.explode(F.sequence(F.lit(0), F.length("body") - widths[0])).alias(
        "position"
    )
    suffixes = strings.where(F.length("body") >= prefix_length).select(
        bucket_col, *id_cols, "body", positions
    )
    prefix = F.substring("body", position + 1, widths[0])
    pairs = suffixes.select(bucket_col, *id_cols, position, prefix.alias("prefix"))
    sort_cols = ["prefix"]
    position_window = Window.partitionBy(bucket_col, *id_cols).orderBy(position)
    for width, next_width in pairwise(widths):
        offset = next_width - width
        rank_window = Window.partitionBy(bucket_col).orderBy(*sort_cols)
        rank_bounds = F.rank().over(rank_window).alias("first"), F.count("*").over(
            rank_window
        ).alias("last")
        ranked = pairs.select(bucket_col, *id_cols, position, *rank_bounds).where(
            F.col("first") < F.col("last")
        )

        # If an intermediate position was discarded, lead() no longer returns the row at position + offset.
        next_rank = F.lead("first", offset).over(position_window).alias("next_rank")
        next_position = F.lead(position, offset).over(position_window).alias("reached")
        paired = ranked.select(
            bucket_col,
            *id_cols,
            position,
            F.col("first").alias("rank"),
            next_rank,
            next_position
        )
        pairs = paired.where(F.col("reached") == position + offset).drop("reached")
        sort_cols = ["rank", "next_rank"]
    return pairs
