"""Test helpers for building small DataFrames and inspecting results and query plans."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from sillon.execution import create_local_dataframe
from sillon.models.yields import ForestSettings

# For job integration tests. Model accuracy is tested with the full-size forest.
SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


def create_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name. Omitted columns are null."""
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, *rows: object
) -> list:
    """Evaluate the expression on each row. Single-column rows may be passed as scalars."""
    df = create_local_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [value for (value,) in df.select(expression).collect()]


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every file under the directory, for asserting that nothing was written."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
