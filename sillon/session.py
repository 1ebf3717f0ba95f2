"""SparkSession creation and configuration tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that keep shuffles, spills and files small. Jobs need these in any session; see :func:`apply_job_conf`.
JOB_SPARK_CONF = {
    # Cleaned weather is already partitioned by site, so it can be joined on (site, day bucket) without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A default 128 MB split holds over ten million readings, more than a task can aggregate without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled weather data expands to four times its compressed size when a task sorts it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SESSION_SPARK_CONF = {
    **JOB_SPARK_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to broadcast based on runtime sizes and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs have most stages in common; these settings let them reuse cached, JIT-compiled generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Weather data compresses to over 100,000 rows per MB, so even small files and shuffles benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use Kryo because k-means caches and shuffles vectors.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# About 400,000 readings in Parquet format.
INPUT_BYTES_PER_PARTITION = 2**22
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MANAGED_INITIAL_PARTITIONS_KEY = "spark.sillon.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("sillon").config(
        map={**SESSION_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply ``JOB_SPARK_CONF`` to an externally created session without overriding keys that are already set.

    The settings are not reverted, because DataFrames are lazy and only planned when the caller triggers an action.
    """
    for key, value in JOB_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set enough initial shuffle partitions to sort ``input_bytes`` in memory; Spark coalesces the small ones.

    The count is only ever increased, and a user-configured initial partition count is never overridden.
    """
    current_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    target_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    is_managed = current_partitions in (
        None,
        spark.conf.get(_MANAGED_INITIAL_PARTITIONS_KEY, None),
    )
    if is_managed and target_partitions > max(
        int(current_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        for key in (_MANAGED_INITIAL_PARTITIONS_KEY, _INITIAL_PARTITIONS_KEY):
            spark.conf.set(key, str(target_partitions))
