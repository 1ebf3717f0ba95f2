"""Line-level deduplication of boilerplate shared by many documents, such as menus, footers and cookie notices.

:func:`dedup_lines` processes a whole corpus. For incremental processing, maintain a :class:`LineHashIndex`, ``add``
the :func:`hash_lines` output of each batch to it, and call :func:`drop_frequent_lines` on the documents to be cleaned.
"""

from collections import defaultdict
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.frames import (
    Columns,
    StepMaterializer,
    add_columns,
    document_id,
    materialize_result,
    look_up,
    map_batches,
    text_bytes,
)
from sillon.llm.line_runs import LineDedupRules, LineHashIndex
from sillon.operators.keyed import attach


def dedup_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules(), batches: int = 4
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the text with boilerplate lines removed according to ``rules``.

    Texts are split on line feeds. A line's deduplication key is the line stripped of leading and trailing ASCII
    whitespace, with A-Z lowercased. Lines with a frequent key are dropped from every document except the one with the
    largest ``doc_id`` containing that key. The corpus is loaded into a new index in ``batches`` batches; the batch
    count does not affect the result.

    Null and empty texts count as one empty line, and texts are never truncated. Rows that share an id count as one
    document. Rows with a null id do not count toward line frequencies and have all frequent lines dropped. Empty input
    produces empty output.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = docs.sparkSession
    with StepMaterializer(spark) as materializer:
        line_hashes = materializer.keep(hash_lines(docs, rules))
        index = LineHashIndex(spark, materializer.folder(), rules)
        for batch in range(batches):
            index.add(
                line_hashes.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)
            )
        return drop_frequent_lines(docs, line_hashes, index)


def hash_lines(docs: DataFrame, rules: LineDedupRules = LineDedupRules()) -> DataFrame:
    """Return one row per document and line key, with the key's 128-bit ``hash`` and its line ``numbers``.

    Keys shorter than ``rules.min_chars`` are skipped. ``version`` is a hash of the text that distinguishes rows
    sharing a ``doc_id``.
    """
    texts = docs.select(
        document_id().alias("doc_id"),
        F.xxhash64("text").alias("version"),
        text_bytes().alias("text"),
    )
    return map_batches(
        texts,
        partial(_hash_lines, rules),
        "doc_id long, version long, hash binary, numbers array<int>",
    )


def drop_frequent_lines(
    docs: DataFrame, line_hashes: DataFrame, index: LineHashIndex
) -> DataFrame:
    """Drop the lines that are frequent in ``index``, adding the same columns as :func:`dedup_lines`.

    ``line_hashes`` is the :func:`hash_lines` output for ``docs``.
    """
    frequent = attach(line_hashes, index.frequent_lines(), ["hash"], "inner")
    duplicates = frequent.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    drops_by_doc = materialize_result(
        duplicates.groupBy("doc_id", "version").agg(
            F.flatten(F.collect_set("numbers")).alias("numbers")
        )
    )
    joined, drops_col = look_up(
        docs, drops_by_doc, doc_id=document_id(), version=F.xxhash64("text")
    )
    schema = "n_lines long, n_dropped long, kept_text binary"
    cleaned = add_columns(
        joined, _drop_lines, schema, texts=text_bytes(), numbers=drops_col["numbers"]
    ).drop(drops_col)
    return cleaned.withColumn(
        "kept_text", F.coalesce("kept_text", text_bytes()).cast("string")
    )


def _hash_lines(
    rules: LineDedupRules, doc_id: pa.Array, version: pa.Array, text: pa.Array
) -> Columns:
    line_numbers: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    for row, content in enumerate(text.to_pylist()):
        for line_number, line in enumerate(content.lower().split(b"\n")):
            key = line.strip()
            # A UTF-8 code point is at most four bytes, so long keys pass the length check without decoding.
            if (
                len(key) >= 4 * rules.min_chars
                or len(key.decode(errors="replace")) >= rules.min_chars
            ):
                line_numbers[row, xxhash.xxh3_128_digest(key)].append(line_number)
    row_indices = pa.array([row for row, _ in line_numbers], pa.int64())
    return {
        "doc_id": doc_id.take(row_indices),
        "version": version.take(row_indices),
        "hash": [digest for _, digest in line_numbers],
        "numbers": list(line_numbers.values()),
    }


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> Columns:
    """Remove the given line numbers from each text. Unchanged texts are returned as null to reduce data transfer."""
    contents = texts.to_pylist()
    drop_sets = [set(to_drop or ()) for to_drop in numbers.to_pylist()]
    return {
        "n_lines": [content.count(b"\n") + 1 for content in contents],
        "n_dropped": [len(to_drop) for to_drop in drop_sets],
        "kept_text": [
            (
                b"\n".join(
                    line
                    for i, line in enumerate(content.split(b"\n"))
                    if i not in to_drop
                )
                if to_drop
                else None
            )
            for content, to_drop in zip(contents, drop_sets)
        ],
    }
