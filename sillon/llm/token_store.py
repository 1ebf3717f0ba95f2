"""ORC storage for token ids, for training jobs that read stripes in parallel or fetch single documents.

A store has one row per document, sorted by ``doc_id`` within and across its files:

=========  ===================================================================================================
``ids/``   ``doc_id``, ``shard``, ``offset`` (the document's token offset within its shard) and ``token_ids``
``shards`` ``shard``, ``start`` (the shard's global token offset), ``n_docs`` and ``n_tokens``; written last
=========  ===================================================================================================

ORC stores all token ids of a stripe in one stream of run-length encoded, bit-packed integers. Row indexes with min/max
statistics and a Bloom filter on ``doc_id`` let readers skip the files, stripes and row groups of other documents.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.frames import Columns, document_id, map_batches, text_bytes
from sillon.llm.word_encoder import WordEncoder
from sillon.sources.stored import require_committed

MAX_SHARDS = 2**20

_ROW_SCHEMA = "doc_id long, shard int, offset long, token_ids array<int>"
_SHARD_SCHEMA = "shard int, start long, n_docs long, n_tokens long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout: about ``shard_text_bytes`` of text per file, and a row index entry per ``index_stride`` rows."""

    shard_text_bytes: int = 2**28
    stripe_bytes: int = 2**24
    index_stride: int = 1000
    bloom_error: float = 0.01

    def writer_options(self) -> dict[str, object]:
        """Return the ORC writer options for this layout. Format 0.12 selects RLE v2 encoding."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new store. An existing store is never overwritten.

    ``tokenizer_file`` is a ``tokenizers`` library file on the driver; no special tokens are added. Null and empty
    texts produce only ``end_id``. Every row is written: null ids sort first, and rows with the same id are ordered by
    text hash. Other columns are ignored, and empty input gives an empty store. The texts are shuffled once, using
    range partitioning that handles skew even when copies of one document make up much of the table.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(document_id().alias("doc_id"), text_bytes().alias("text"))
    (total_bytes,) = texts_df.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    shards_by_size = math.ceil(total_bytes / layout.shard_text_bytes)
    num_shards = min(
        max(shards_by_size, spark.sparkContext.defaultParallelism), MAX_SHARDS
    )

    # Split duplicate rows by input partition id, which is stable across task retries; their order within it is not.
    sort_keys = ["doc_id", "digest", "origin"]
    keyed_df = texts_df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encoder = _ShardEncoder(
        WordEncoder(Path(tokenizer_file).read_text(encoding="utf-8")), end_id
    )
    map_batches(sorted_df, encoder, _ROW_SCHEMA).write.options(
        **layout.writer_options()
    ).orc(f"{folder}/ids")

    # The single-partition window only processes one row per shard.
    tokens_df = spark.read.schema(_ROW_SCHEMA).orc(f"{folder}/ids")
    shard_sizes_df = tokens_df.groupBy("shard").agg(
        F.count("*").alias("n_docs"), F.sum(F.size("token_ids")).alias("n_tokens")
    )
    shard_start = F.sum("n_tokens").over(
        Window.partitionBy(F.isnull("shard")).orderBy("shard")
    ) - F.col("n_tokens")
    shard_sizes_df.select(
        "shard", shard_start.alias("start"), "n_docs", "n_tokens"
    ).write.orc(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed store as ``doc_id``, ``start`` (the document's global token offset) and ``token_ids``.

    Spark splits the files at stripe boundaries, and filters on ``doc_id`` are pushed down to the ORC reader.
    """
    require_committed(spark, f"{folder}/shards")
    shards_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "start")
    )
    # Safe to broadcast: at most MAX_SHARDS rows of two numeric columns.
    tokens_df = (
        spark.read.schema(_ROW_SCHEMA)
        .orc(f"{folder}/ids")
        .join(F.broadcast(shards_df), "shard")
    )
    return tokens_df.select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "token_ids"
    )


class _ShardEncoder:
    """Encodes one task's batches in order, tracking the token offset. Each task attempt starts with a fresh copy."""

    def __init__(self, encoder: WordEncoder, end_id: int) -> None:
        self._encoder = encoder
        self._end_id = end_id
        self._written = 0

    def __call__(self, doc_id: pa.Array, text: pa.Array) -> Columns:
        token_ids, offsets = self._encoder.encode(text)
        token_ids = np.insert(token_ids, offsets[1:], self._end_id)
        offsets = offsets + np.arange(len(offsets))
        batch_offset, self._written = self._written, self._written + len(token_ids)
        return {
            "doc_id": doc_id,
            "shard": np.full(len(text), TaskContext.get().partitionId()),
            "offset": batch_offset + offsets[:-1],
            "token_ids": arrays.pack_lists(token_ids, offsets),
        }
