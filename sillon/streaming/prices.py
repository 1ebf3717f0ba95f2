"""Aggregate a stream of quotes into annual crop prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.operators.enrichment import PRICE_KEY, annual_prices
from sillon.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from sillon.sources.partitioned import PartitionedTable
from sillon.streaming.arrivals import build_checkpointed_writer


def open_prices_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Open the table of running mean price and quote count per crop and calendar year."""
    schema = build_schema(
        culture=STRING, annee=INT, prix_moy_fcfa_kg=DOUBLE, nb_cotations=BIGINT
    )
    return PartitionedTable(
        spark, f"{folder}/prix_annuels", schema, PRICE_KEY, F.col("annee")
    )


def start_annual_prices(
    quotes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts annual prices into the table returned by :func:`open_prices_table`.

    The streaming state holds one sum and count per crop and year, not the individual quotes.
    """

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        open_prices_table(updates_df.sparkSession, folder).merge(updates_df)

    writer = build_checkpointed_writer(
        annual_prices(quotes), f"{folder}/checkpoints/annual_prices", every
    )
    return writer.outputMode("update").foreachBatch(process_batch).start()
