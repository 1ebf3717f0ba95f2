"""Read and write CSV with headers, using a lossless dialect (RFC 4180, UTF-8)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StructType,
)

from sillon.functions.numeric import finite_columns
from sillon.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an empty field as its null marker, then nulls every field equal to that marker. The default marker is
# the empty string, which would also null a quoted "", so use characters that never occur in real text.
_NULL_MARKER = "\x00\uffff"

# Multiline and compressed files are not splittable (one task per file), so cap the file size.
ROWS_PER_FILE = 500_000


def write_csv(
    frame: DataFrame, path: str, mode: str = "overwrite", **options: str
) -> None:
    """Write a CSV directory, overwriting by default. Nulls and non-finite numbers become empty fields."""
    files.require_safe_to_overwrite(frame.sparkSession, path)
    double_columns = [
        field.name for field in frame.schema if isinstance(field.dataType, DoubleType)
    ]
    writer = frame.withColumns(finite_columns(*double_columns)).write.options(
        **_CSV_OPTIONS, **options
    )
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        path, mode=mode
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    free_text: bool = True,
) -> DataFrame:
    """Read CSV with ``schema``, or as string columns if none is given. A malformed value fails the job.

    ``free_text`` enables multiline parsing, so each file is read by a single task. Otherwise files are splittable.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=free_text, nullValue=_NULL_MARKER
    )
    return reader.csv(path, schema=schema, mode="FAILFAST", enforceSchema=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, inferring the schema from all rows."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        path, inferSchema=True, dateFormat="yyyy-MM-dd"
    )


def profile_column_types(frame: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position, type category and non-null count."""
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("colonne"),
            F.lit(position).alias("rang"),
            F.lit(_get_type_category(field.dataType)).alias("genre"),
            F.count(frame[position - 1]).alias("nb_valeurs"),
        )
        for position, field in enumerate(frame.schema, start=1)
    ]
    return frame.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def _get_type_category(data_type: DataType) -> str:
    # Integers too wide for 64 bits are inferred as decimals of scale 0.
    if isinstance(data_type, IntegralType) or getattr(data_type, "scale", None) == 0:
        return "integer"
    if isinstance(data_type, FractionalType):
        return "float"
    return "date" if isinstance(data_type, DateType) else "text"
