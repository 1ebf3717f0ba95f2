"""Score a stream of what-if scenario requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sillon.models.yields import YieldModel
from sillon.plans.modelling.yields import YIELD_MODEL
from sillon.streaming.arrivals import build_checkpointed_writer

_RESPONSES_TABLE = "reponses_scenarios"


def read_scenario_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read all scenario responses. The file sink's metadata log excludes files from uncommitted batches."""
    return spark.read.parquet(f"{folder}/{_RESPONSES_TABLE}")


def start_scenario_scoring(
    requests: DataFrame, model_dir: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Validate and score each request with the saved yield model, and append its response exactly once."""
    model = YieldModel.load(requests.sparkSession, f"{model_dir}/{YIELD_MODEL}")
    writer = build_checkpointed_writer(
        model.answer(requests), f"{folder}/checkpoints/scenario_scoring", every
    )
    return writer.start(
        f"{folder}/{_RESPONSES_TABLE}", format="parquet", outputMode="append"
    )
