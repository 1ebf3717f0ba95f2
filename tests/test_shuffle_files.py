"""Test that completed writes leave no shuffle files on the executors."""

from pathlib import Path

from sillon.execution import run_concurrently, materialize
from sillon.sources.stored import store


def test_writes_clean_up_shuffle_files_and_restore_session_conf(spark, tmp_path):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    def create_shuffled_df():
        return spark.range(1000).repartition(3, "id")

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    dfs = run_concurrently(
        spark,
        lambda: materialize(create_shuffled_df()),
        lambda: store(create_shuffled_df(), f"{tmp_path}/rows"),
    )
    assert [len(df.collect()) for df in dfs] == [1000, 1000]
    assert list_shuffle_files() <= files_before
    assert spark.conf.getAll == conf_before
