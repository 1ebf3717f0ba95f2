"""Read and write job outputs as Parquet directories."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sillon.errors import MissingDataError
from sillon.execution import releasing_shuffles
from sillon.session import get_shuffle_partitions
from sillon.sources import files


def store(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``frame`` as Parquet and return a DataFrame that reads the written files."""
    files.require_safe_to_overwrite(frame.sparkSession, path)
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_bucketed(frame: DataFrame, path: str, bucket_key: str) -> DataFrame:
    """Like :func:`store`, but bucketed so that joins and aggregations on ``bucket_key`` avoid a shuffle.

    ``frame`` should already be partitioned by ``bucket_key``; each shuffle partition becomes a bucket. Spark only
    reads bucketing metadata from the catalog, so the directory is briefly registered as an external table. The
    returned DataFrame stays valid after the table is dropped, and other readers see plain Parquet files.
    """
    spark = frame.sparkSession
    table_name = f"spark_catalog.default.sillon_{uuid.uuid4().hex}"
    files.require_safe_to_overwrite(spark, path)
    writer = frame.write.bucketBy(get_shuffle_partitions(spark), bucket_key)
    try:
        with releasing_shuffles(spark):
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
            )
        bucketed_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    # An empty DataFrame writes no bucket files, which would leave other readers unable to infer the schema.
    return bucketed_df if files.size(spark, path) else store(frame.limit(0), path)


def require_committed(spark: SparkSession, path: str) -> None:
    """Raise ``MissingDataError`` if the output is missing or was only partially written."""
    if not files.is_committed(spark, path):
        raise MissingDataError(
            f"no finished result at {path}; run the job that writes it first"
        )


def read_stored(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a committed Parquet output, using ``schema`` if given."""
    require_committed(spark, path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
