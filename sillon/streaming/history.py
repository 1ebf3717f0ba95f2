"""Persistent history of the daily readings processed by a stream."""

from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.operators.keyed import filter_and_repartition_by_keys
from sillon.operators.weather import DAY_KEY, add_features_and_cap, deduplicate_readings
from sillon.rules import DEFAULT_RULES, Rules
from sillon.schemas import BIGINT, DATE, INT, double_fields, build_schema
from sillon.sources import files
from sillon.sources.partitioned import PartitionedTable

# A partition is compacted once more than this many batches have written to it.
MAX_APPENDS = 32


@dataclass(frozen=True, eq=False)
class ReadingHistory:
    """Stores the heat stress flag, water balance and selected capped ``measures`` for each site and day.

    This is by far a stream's largest table and late rows can land in any partition, so batches append rather than
    upsert. Reads and compaction deduplicate by keeping the lowest reading ID per site and day, which also makes it
    safe to replay a fully or partially written batch.
    """

    spark: SparkSession
    path: str
    partition: Column
    measures: Sequence[str] = ()
    rules: Rules = DEFAULT_RULES

    @property
    def table(self) -> PartitionedTable:
        """The underlying readings table, whose files are sorted by site."""
        measure_fields = double_fields("bilan_hydrique", *self.measures)
        schema = build_schema(
            site_id=BIGINT,
            jour=DATE,
            releve_id=BIGINT,
            stress_thermique=INT,
            **measure_fields,
        )
        return PartitionedTable(self.spark, self.path, schema, DAY_KEY, self.partition)

    def append(self, readings: DataFrame) -> set[int]:
        """Append a batch, deduplicated by site and day, and return the affected partitions."""
        table = self.table
        affected_partitions = table.partitions_of(readings.where(F.isnotnull("jour")))
        table.append(
            add_features_and_cap(deduplicate_readings(readings), self.rules),
            affected_partitions,
        )
        partition_dirs = table.folders()
        if partitions_to_compact := {
            partition
            for partition in affected_partitions
            if self._appends(partition_dirs[partition]) > MAX_APPENDS
        }:
            table.rewrite(
                _deduplicate_by_lowest_id(table.read(partitions_to_compact)),
                partitions_to_compact,
            )
        return affected_partitions

    def days(
        self, partitions: Container[int], keys_df: DataFrame, **periods: Column
    ) -> DataFrame:
        """Return one row per site and day for the (site, period) pairs in ``keys_df``.

        ``periods`` maps each period column name to the expression that derives it from the day. Readings are
        shuffled once, by site, and a later aggregation by site and period reuses that partitioning. If ``keys_df``
        is small enough to broadcast, non-matching readings are filtered out before the shuffle.
        """
        matched_df = filter_and_repartition_by_keys(
            self.table.read(partitions).withColumns(periods), keys_df, "site_id"
        )
        return _deduplicate_by_lowest_id(matched_df.drop(*periods))

    def _appends(self, partition_dir: str) -> int:
        """Count the distinct writes to a partition, using Spark's ``part-<task>-<write ID>`` file names."""
        return len(
            {
                name.split("-")[2]
                for name in files.list_names(self.spark, partition_dir)
                if name.startswith("part-")
            }
        )


def _deduplicate_by_lowest_id(readings: DataFrame) -> DataFrame:
    value_columns = [name for name in readings.columns if name not in DAY_KEY]
    return readings.groupBy(*DAY_KEY).agg(
        *(F.min_by(name, "releve_id").alias(name) for name in value_columns)
    )
