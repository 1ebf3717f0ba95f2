"""File stream source and writer configuration shared by all streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files found recursively under ``input_dir``, using ``schema``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def build_checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from its checkpoint.

    ``trigger_interval`` is a duration such as "5 minutes". With ``None``, the query processes available data and stops.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
