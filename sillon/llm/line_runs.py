"""A persistent, incrementally built index of line hashes, stored as levels of sorted runs like an LSM tree."""

import uuid
from collections import Counter
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import create_local_dataframe, union_all
from sillon.operators.keyed import top_n_per_key
from sillon.sources import files
from sillon.sources.ledger import CommitLog

_INDEX_SCHEMA = "hash binary, holders array<long>"


@dataclass(frozen=True)
class LineDedupRules:
    """Minimum key length (``min_chars`` code points) and document frequency (``min_docs``) of a boilerplate line."""

    min_chars: int = 40
    min_docs: int = 5

    def __post_init__(self) -> None:
        if self.min_docs < 1:
            raise ValueError("min_docs must be at least 1")


class LineHashIndex:
    """Maps each line hash to the ``min_docs`` largest ids of the documents containing it, which is all the rules need.

    A run is a Parquet table bucketed and sorted by hash, so runs can be joined and merged without a shuffle. Each
    batch adds a run at level 0, and ``fanout`` runs at one level are compacted into a single run at the next. Merging
    is idempotent and commutative, so batches can be added in any order and replayed safely. A commit log lists the
    live runs and is appended to only after a run is fully written, so an interrupted writer can simply retry its
    batch. Compaction deletes only the runs written by this instance; runs from earlier sessions remain until the
    owner of the directory removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        rules: LineDedupRules = LineDedupRules(),
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        """Open the index in ``index_dir``, or create one with ``buckets`` buckets (default: one per shuffle partition)."""
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = index_dir
        self._fanout = fanout
        self.rules = rules
        self._ledger = CommitLog(spark, f"{index_dir}/ledger")
        state = self._ledger.last()
        if state and state["rules"] != asdict(rules):
            raise ValueError(
                f"the index in {index_dir} was built with other rules: {state['rules']}"
            )
        self._buckets = (
            state.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self.levels: dict[str, int] = state.get("levels", {})
        self._own_paths: dict[str, str] = {}

    def add(self, line_hashes: DataFrame) -> None:
        """Add a batch's (``hash``, ``doc_id``) postings, skipping those that an existing run makes redundant."""
        postings = (
            line_hashes.where(F.isnotnull("doc_id")).select("hash", "doc_id").distinct()
        )
        top_postings = top_n_per_key(
            postings, ["hash"], [F.desc("doc_id")], self.rules.min_docs
        )
        new_postings = reduce(
            self._unknown_to,
            self.levels,
            top_postings.repartition(self._buckets, "hash"),
        )
        self._commit(
            new_postings.select("hash", F.array("doc_id").alias("holders")),
            level=0,
            replaced=[],
        )
        while full_levels := [
            level
            for level, count in Counter(self.levels.values()).items()
            if count >= self._fanout
        ]:
            runs = [
                run for run, level in self.levels.items() if level == min(full_levels)
            ]
            self._commit(
                union_all(map(self._read, runs)),
                level=min(full_levels) + 1,
                replaced=runs,
            )

    def frequent_lines(self) -> DataFrame:
        """Return each line ``hash`` found in at least ``min_docs`` documents, with the largest id as ``keeper``."""
        entries = (
            union_all(map(self._read, self.levels))
            if self.levels
            else create_local_dataframe(self._spark, [], _INDEX_SCHEMA)
        )
        frequent = self._merged(entries).where(F.size("holders") >= self.rules.min_docs)
        return frequent.select("hash", F.array_max("holders").alias("keeper"))

    def _unknown_to(self, postings: DataFrame, run_name: str) -> DataFrame:
        """Drop postings that the run contains or has ``min_docs`` larger ids for, using a sort-merge anti join."""
        run_df = self._read(run_name).withColumnRenamed("hash", "known").hint("merge")
        is_below_top_n = (F.size("holders") >= self.rules.min_docs) & (
            F.col("doc_id") < F.array_min("holders")
        )
        is_redundant = F.array_contains("holders", F.col("doc_id")) | is_below_top_n
        return postings.join(
            run_df, (F.col("hash") == F.col("known")) & is_redundant, "anti"
        )

    def _merged(self, entries: DataFrame) -> DataFrame:
        """Merge entries into one row per hash. Each run contributes at most ``min_docs`` ids to a group."""
        doc_ids = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("holders"))), asc=False
        )
        return entries.groupBy("hash").agg(
            F.slice(doc_ids, 1, self.rules.min_docs).alias("holders")
        )

    def _commit(self, entries: DataFrame, level: int, replaced: list[str]) -> None:
        run_name = f"line_run_{uuid.uuid4().hex}"
        self._own_paths[run_name] = path = f"{self._folder}/{run_name}"
        writer = (
            self._merged(entries)
            .write.format("parquet")
            .bucketBy(self._buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(run_name, path=path)
        self._spark.sql(f"DROP TABLE {run_name}")

        self.levels = {
            run: run_level
            for run, run_level in self.levels.items()
            if run not in replaced
        } | {run_name: level}
        self._ledger.append(
            rules=asdict(self.rules), buckets=self._buckets, levels=self.levels
        )
        for run in self._own_paths.keys() & replaced:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self._spark, self._own_paths.pop(run)
            )
            file_system.delete(hadoop_path, True)

    def _read(self, run_name: str) -> DataFrame:
        """Read a run by temporarily registering it as a table, since Spark only gets bucketing metadata from the catalog.

        The table is external, so dropping it leaves the files in place and the resolved scan stays valid.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        bucket_spec = (
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self._buckets} BUCKETS"
        )
        ddl = f"CREATE TABLE {table} ({_INDEX_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}"
        self._spark.sql(ddl, path=f"{self._folder}/{run_name}")
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")
