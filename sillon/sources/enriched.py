"""Access to the enrichment job's output directory, which the load, training and report jobs read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sillon.execution import repartition_if_small
from sillon.schemas import CLEAN_WEATHER, ENRICHED_CYCLES, PLOTS, WEEKLY_WEATHER
from sillon.sources import files
from sillon.sources.csv_files import read_csv, write_csv
from sillon.sources.stored import read_stored, require_committed

DAILY_WEATHER = "meteo_nettoyee"
WEEKS = "meteo_hebdo"
CYCLES = "dataset_enrichi"
REGISTER = "parcelles"

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class EnrichedStore:
    """Typed readers for the enriched datasets. Each raises ``MissingDataError`` if its dataset is not committed."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether the enriched cycles path exists."""
        return files.exists(self.spark, f"{self.folder}/{CYCLES}")

    def daily_weather(self) -> DataFrame:
        """Read the cleaned daily weather."""
        return read_stored(self.spark, f"{self.folder}/{DAILY_WEATHER}", CLEAN_WEATHER)

    def weekly_weather(self) -> DataFrame:
        """Read the weather aggregated by site and week."""
        return read_stored(self.spark, f"{self.folder}/{WEEKS}", WEEKLY_WEATHER)

    def cycles(self) -> DataFrame:
        """Read the enriched cycles."""
        return read_stored(self.spark, f"{self.folder}/{CYCLES}", ENRICHED_CYCLES)

    def cycles_from_csv(self) -> DataFrame:
        """Read the enriched cycles from their CSV copy, with the same schema and values."""
        return self._copy(CYCLES, ENRICHED_CYCLES)

    def daily_weather_from_csv(self) -> DataFrame:
        """Read the cleaned daily weather from the CSV copy written by the load job."""
        return self._copy(DAILY_WEATHER, CLEAN_WEATHER, free_text=False)

    def plots_from_csv(self) -> DataFrame:
        """Read the raw plot register from the CSV copy written by the load job."""
        return self._copy(REGISTER, PLOTS)

    def write_copy(self, name: str, df: DataFrame) -> None:
        """Overwrite the gzipped CSV copy used as a fallback when a table cannot be read."""
        write_csv(
            repartition_if_small(df), f"{self.folder}/{name}.csv", **_FAST_GZIP_OPTIONS
        )

    def _copy(self, name: str, schema: StructType, free_text: bool = True) -> DataFrame:
        path = f"{self.folder}/{name}.csv"
        require_committed(self.spark, path)
        return read_csv(self.spark, path, schema, free_text)
