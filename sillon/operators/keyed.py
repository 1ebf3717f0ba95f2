"""Skew-tolerant joins, filters, deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.execution import estimate_size_bytes

CHANGE_COLUMN = "changement"
MAX_BROADCAST_KEYS = 2_000_000
NUM_KEY_BUCKETS = 4096


def attach(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``facts`` on ``keys``. Null keys never match.

    There is no broadcast hint: adaptive query execution (AQE) broadcasts the lookup if its runtime size allows, and
    otherwise splits skewed partitions. AQE skips both optimizations if a downstream aggregation reuses the join's
    output partitioning, e.g. grouping by crop, year and season after joining on crop and year. Packing the join keys
    into a single struct prevents that reuse.
    """
    join_key = F.struct(*keys)
    value_cols = [name for name in lookup.columns if name not in keys]
    lookup = lookup.where(all_not_null(keys)).select(
        join_key.alias("_key"), *value_cols
    )
    return facts.join(lookup, join_key == F.col("_key"), how).drop("_key")


def hint_hash_join_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a unique-key lookup is too large to broadcast, to avoid sorting the fact table."""
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        lookup.hint("shuffle_hash")
        if estimate_size_bytes(lookup) > threshold
        else lookup
    )


def filter_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``facts`` to ``keys``, a materialized or cached table of a few numeric or date columns.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast, so that unmatched rows are dropped without a shuffle.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return facts.join(F.broadcast(keys), keys.columns, "left_semi")
    return attach(facts, keys, keys.columns, "left_semi")


def filter_and_repartition_by_keys(
    facts: DataFrame, keys: DataFrame, partition_col: str
) -> DataFrame:
    """Filter like :func:`filter_by_keys` and repartition, shuffling ``facts`` once for any number of keys.

    ``partition_col`` must be a key column that is not skewed.
    """
    if keys.count() <= MAX_BROADCAST_KEYS:
        return facts.join(F.broadcast(keys), keys.columns, "left_semi").repartition(
            partition_col
        )
    # Use an inner join: Spark would push a semi-join below the repartition and shuffle the facts twice.
    return facts.repartition(partition_col).join(
        keys.repartition(partition_col).distinct().hint("shuffle_hash"), keys.columns
    )


def is_in_skewed_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows whose keys hash to a bucket with more than twice the mean row count.

    Any key outside those buckets accounts for at most 1/2048 of the rows. Calling this triggers a job that counts all
    rows; each task emits one count per bucket, regardless of key cardinality.
    """
    # Build the predicate as SQL so that a long bucket list takes one JVM call rather than one per bucket.
    bucket_expr = f"pmod(xxhash64(`{'`, `'.join(keys)}`), {NUM_KEY_BUCKETS})"
    counts = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    threshold = 2 * sum(counts.values()) / NUM_KEY_BUCKETS
    skewed_buckets = ", ".join(
        f"{bucket_id}L" for bucket_id in sorted(counts) if counts[bucket_id] > threshold
    )
    return (
        F.expr(f"{bucket_expr} IN ({skewed_buckets})")
        if skewed_buckets
        else F.lit(False)
    )


def get_changed_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are new or changed, using a null-safe comparison of the incoming columns."""
    row_struct = F.struct(*incoming.columns)
    joined = incoming.join(
        existing.select(*keys, row_struct.alias("_stored")), list(keys), "left"
    )
    return joined.where(~row_struct.eqNullSafe(F.col("_stored"))).select(
        *incoming.columns
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null, in a form that can be pushed down to the file scan."""
    condition = F.isnotnull(columns[0])
    for name in columns[1:]:
        condition &= F.isnotnull(name)
    return condition


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with their row number as ``rang``.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so each task sends only its own top rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rang", row_number).where(F.col("rang") <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def upsert_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version: Column | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``target``. Both must have one row per key; the result has the columns of ``target``.

    Matched rows are updated for every column in ``changes``, including null values, and unmatched rows are inserted.
    With a ``version``, only rows of a lower version are updated, so the upsert is idempotent and tolerates
    out-of-order changes. If ``target`` has a ``changement`` column, it tracks whether each row was inserted or
    updated since the initial load.
    """

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        version_cols = [] if version is None else [version.alias("_version")]
        value_cols = [column for column in df.columns if column not in keys]
        return df.select(*keys, F.struct(*value_cols, *version_cols).alias(struct_name))

    should_apply = F.isnotnull("new")
    if version is not None:
        should_apply &= F.isnull("old") | (
            F.col("new._version") > F.col("old._version")
        )

    updates = {name: F.col(f"new.{name}") for name in changes.columns}
    is_inserted = F.isnull("old") | (F.col(f"old.{CHANGE_COLUMN}") == "inserted")
    updates[CHANGE_COLUMN] = F.when(is_inserted, "inserted").otherwise("updated")

    def merge_column(name: str) -> Column:
        if name in keys:
            return F.col(name)
        old_value = F.col(f"old.{name}")
        return (
            F.when(should_apply, updates[name]).otherwise(old_value)
            if name in updates
            else old_value
        ).alias(name)

    joined = pack_values(target, "old").join(
        pack_values(changes, "new"), list(keys), "full"
    )
    return joined.select(*map(merge_column, target.columns))


def mark_initial_load(df: DataFrame) -> DataFrame:
    """Mark a table's initial rows as unchanged, the baseline for change tracking in :func:`upsert_rows`."""
    return df.withColumn(CHANGE_COLUMN, F.lit("unchanged"))
