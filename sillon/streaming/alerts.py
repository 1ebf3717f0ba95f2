"""Raise and clear alerts for known cycles as daily weather readings arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.execution import cached
from sillon.functions.dates import plausible_year_or_zero, year_month
from sillon.operators.alerts import evaluate_alert_checks
from sillon.operators.enrichment import with_alert_flags
from sillon.operators.intervals import filter_cycles_covering_days
from sillon.rules import DEFAULT_RULES, Rules
from sillon.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema
from sillon.sources.partitioned import PartitionedTable
from sillon.streaming.arrivals import build_checkpointed_writer
from sillon.streaming.history import ReadingHistory


def open_alerts_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Open the table of all raised alerts and their latest values. Cleared alerts have ``active`` set to false."""
    schema = build_schema(
        cycle_id=BIGINT,
        type_alerte=STRING,
        site_id=BIGINT,
        parcelle_id=STRING,
        severite=STRING,
        valeur=DOUBLE,
        seuil=DOUBLE,
        annee=INT,
        active=BOOLEAN,
    )
    merge_keys = ("cycle_id", "type_alerte")
    return PartitionedTable(
        spark,
        f"{folder}/alertes_courantes",
        schema,
        merge_keys,
        plausible_year_or_zero("annee"),
    )


def read_active_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts that are active given all weather processed so far."""
    return (
        open_alerts_table(spark, folder).read().where("active").drop("annee", "active")
    )


def start_cycle_alerts(
    readings: DataFrame,
    cycles: DataFrame,
    folder: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that raises, updates and clears alerts. Each batch re-evaluates only cycles covering its days."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        history = ReadingHistory(
            spark, f"{folder}/releves_par_mois", year_month("jour"), rules=rules
        )
        history.append(batch_df)
        history_months = set(history.table.folders())
        table = open_alerts_table(spark, folder)
        with cached(
            filter_cycles_covering_days(cycles, batch_df)
        ) as affected_df, cached(
            _get_site_months(affected_df, history_months)
        ) as site_months_df:
            partitions = {
                month
                for (month,) in site_months_df.select(year_month("month"))
                .distinct()
                .collect()
            }
            daily_df = history.days(
                partitions, site_months_df, month=F.trunc("jour", "month")
            )
            checks_df = evaluate_alert_checks(
                with_alert_flags(affected_df, daily_df, rules), rules
            ).select(*table.schema.names)
            table.merge(
                _filter_alert_changes(
                    checks_df,
                    table.read_if_any(table.partitions_of(affected_df)),
                    table.keys,
                )
            )

    return (
        build_checkpointed_writer(readings, f"{folder}/checkpoints/cycle_alerts", every)
        .foreachBatch(process_batch)
        .start()
    )


def _get_site_months(cycles: DataFrame, history_months: set[int]) -> DataFrame:
    """Return the (site, month) pairs the cycles span, clamped to the history in case of a mistyped harvest year."""
    first_month, last_month = (
        date(*divmod(agg_func(history_months, default=200001), 100), 1)
        for agg_func in (min, max)
    )
    start_month = F.greatest(F.trunc("date_semis", "month"), F.lit(first_month))
    cycle_months = F.sequence(
        start_month,
        F.least("date_recolte", F.lit(last_month)),
        F.expr("INTERVAL 1 MONTH"),
    )
    return cycles.select("site_id", F.explode(cycle_months).alias("month")).distinct()


def _filter_alert_changes(
    checks_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the checks that raise a new alert, or update or clear an active one."""
    previous_df = stored_df.where("active").select(
        *keys, F.col("valeur").alias("before")
    )
    current_value = F.when(F.col("active"), F.col("valeur"))
    return (
        checks_df.join(previous_df, list(keys), "left")
        .where(~current_value.eqNullSafe(F.col("before")))
        .drop("before")
    )
