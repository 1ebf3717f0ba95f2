"""Readers for the raw input tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sillon import schemas
from sillon.errors import MissingDataError
from sillon.session import scale_shuffle_partitions, apply_job_conf
from sillon.sources import files
from sillon.sources.csv_files import read_csv

# Single-farm files have no site or market ID column, and name the day column "date".
_SINGLE_FARM_ID = 1
_HEADER_ALIASES = {"date": "jour"}
_SURROGATE_KEY_COLUMNS = (
    "releve_id",
    "cycle_id",
    "cotation_id",
    "scenario_id",
    "alerte_id",
)


@dataclass(frozen=True)
class RawInputs:
    """Typed readers for the raw tables in one directory.

    Each table is ``<name>.parquet`` or ``<name>.csv``, either a file or a directory of files. Creating an instance
    calls :func:`sillon.session.apply_job_conf` on the session, and reading a Parquet table calls
    :func:`sillon.session.scale_shuffle_partitions`.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_job_conf(self.spark)

    def sites(self) -> DataFrame:
        """Read the farms and cooperatives."""
        return self._read("sites", schemas.SITES)

    def readings(self) -> DataFrame:
        """Read the raw daily weather readings, including duplicates and invalid values."""
        return self._read("meteo", schemas.READINGS)

    def responses(self) -> DataFrame:
        """Read the saved weather API responses."""
        return self._read("meteo_reponses", schemas.RESPONSES)

    def plots(self) -> DataFrame:
        """Read the plot register with its soil tests."""
        return self._read("parcelles", schemas.PLOTS)

    def cycles(self) -> DataFrame:
        """Read the declared crop cycles."""
        return self._read("production", schemas.CYCLES)

    def cycle_lines(self) -> DataFrame:
        """Read the unparsed CSV lines of late and corrected cycles."""
        return self._read("production_lignes", schemas.CYCLE_LINES)

    def quotes(self) -> DataFrame:
        """Read the weekly market prices."""
        return self._read("marche", schemas.QUOTES)

    def scenarios(self) -> DataFrame:
        """Read the yield prediction requests."""
        return self._read("scenarios", schemas.SCENARIOS)

    def alerts(self) -> DataFrame:
        """Read the alerts written by earlier runs."""
        return self._read("alertes", schemas.ALERTS)

    def holds(self, name: str) -> bool:
        """Return whether the named table exists as Parquet or CSV."""
        return any(
            files.exists(self.spark, f"{self.folder}/{name}.{extension}")
            for extension in ("parquet", "csv")
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{name}"
        if files.exists(self.spark, f"{path}.parquet"):
            scale_shuffle_partitions(
                self.spark, files.size(self.spark, f"{path}.parquet")
            )
            return self.spark.read.schema(schema).parquet(f"{path}.parquet")
        if files.exists(self.spark, f"{path}.csv"):
            return _read_csv_by_header(self.spark, f"{path}.csv", schema)
        raise MissingDataError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )


def _read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV, matching columns by case-insensitive name, dropping extras and defaulting missing metadata columns."""
    header = read_csv(spark, path).columns
    names = [
        _HEADER_ALIASES.get(raw_name.lower(), raw_name.lower()) for raw_name in header
    ]
    types = {field.name: field.dataType for field in schema}
    file_schema = schemas.build_schema(
        **{
            raw_name: types.get(name, schemas.STRING)
            for raw_name, name in zip(header, names)
        }
    )
    columns = [
        F.col(field.name) if field.name in names else _default_column(field, path)
        for field in schema
    ]
    # Weather files may include unused daily feature columns. These hold only numbers and labels, never free text.
    string_columns = {
        name
        for name, field in zip(names, file_schema)
        if field.dataType == schemas.STRING
    }
    has_free_text = not string_columns.issubset(schemas.DAY_FEATURES.names)
    return (
        read_csv(spark, path, file_schema, has_free_text).toDF(*names).select(*columns)
    )


def _default_column(field: StructField, path: str) -> Column:
    if field.name in ("site_id", "marche_id"):
        value = F.lit(_SINGLE_FARM_ID)
    elif field.name in _SURROGATE_KEY_COLUMNS:
        # Generated directly on a file scan, these IDs increase within each file and are stable across task retries.
        value = F.monotonically_increasing_id() + 1
    elif field.name == "recu_le":
        value = F.col("_metadata.file_modification_time")
    else:
        raise ValueError(f"{path} has no column {field.name}")
    return value.cast(field.dataType).alias(field.name)
