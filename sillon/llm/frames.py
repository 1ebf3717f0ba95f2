"""Shared DataFrame utilities for the corpus operators: Arrow batch kernels, scratch tables and lookup joins."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sillon.execution import Scratch, configured

# Kernels use tens of times their input size in memory, so this keeps a Python worker within a few hundred megabytes.
ARROW_BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Columns = Mapping[str, Sequence]


class StepMaterializer(Scratch):
    """Materializes job steps as scratch tables, deleting each step's shuffle files once its table is written."""

    def keep(self, df: DataFrame) -> DataFrame:
        with configured(df.sparkSession, _STEP_SPARK_CONF):
            return super().keep(df)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a job's result. It outlives the job's :class:`StepMaterializer` and is dropped on application exit."""
    return StepMaterializer(df.sparkSession).keep(df)


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def text_digest() -> Column:
    """Return the SHA-256 of :func:`text_bytes`, which identifies a text by content regardless of row id."""
    return F.unhex(F.sha2(text_bytes(), 256))


def add_columns(
    df: DataFrame, kernel: Callable[..., Columns], schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns that ``kernel`` computes from batches of the named inputs, one output row per input row.

    The kernel receives one Arrow array per input and returns one sequence per column of ``schema``. Only the inputs
    are sent to Python, so the other columns may have any name and type.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)
    input_names = list(inputs)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _to_record_batch(
                kernel(**dict(zip(input_names, batch.flatten()))), arrow_schema
            ).to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Catalyst does not inline it into a downstream filter and run the kernel twice.
    kernel_udf = F.arrow_udf(apply_kernel, result_type).asNondeterministic()
    struct_name = unique_column_name(df, "_computed")
    result_df = df.withColumn(
        struct_name,
        kernel_udf(F.struct(*(column.alias(name) for name, column in inputs.items()))),
    )
    return result_df.withColumns(
        {name: F.col(struct_name)[name] for name in result_type.names}
    ).drop(struct_name)


def map_batches(
    df: DataFrame, kernel: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each batch of ``df``, passing the columns as Arrow arrays by keyword."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                kernel(**dict(zip(batch.schema.names, batch.columns))), arrow_schema
            )

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_kernel, result_type)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group of ``df``. The caller is responsible for bounding the group size."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(kernel(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply_kernel, result_type)


def look_up(
    df: DataFrame, lookup_df: DataFrame, **keys: Column
) -> tuple[DataFrame, Column]:
    """Left join ``lookup_df`` onto ``df`` as one struct column, and return the joined DataFrame and that column.

    ``keys`` maps each join key of ``lookup_df`` to an expression over ``df``. The join is null-safe. The struct is null
    for unmatched rows and never collides with a column of ``df``; the caller drops it when done. Lookup tables grow
    with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts, and adaptive query
    execution handles skewed keys.
    """
    struct_name = unique_column_name(df, "_found")
    struct_col = F.col(struct_name)
    join_condition = reduce(
        and_,
        (expression.eqNullSafe(struct_col[name]) for name, expression in keys.items()),
    )
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(struct_name))
    return df.join(struct_df.hint("shuffle_hash"), join_condition, "left"), struct_col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_typed_array(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.RecordBatch.from_arrays(
        [to_typed_array(field) for field in schema], schema=schema
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured. A row above the limit forms its own batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, ARROW_BATCH_BYTES)
