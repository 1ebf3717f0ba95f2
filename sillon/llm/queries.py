"""Audit reports. Each applies one operator to a full table in a data directory and returns one row per document.

Texts and token lists are reported as hashes, so two runs or two copies of a corpus can be compared cheaply.
"""

import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import new_scratch_path, repartition_if_small
from sillon.llm import arrays, bpe
from sillon.llm.byte_pairs import Vocabulary
from sillon.llm.decontamination import find_contamination
from sillon.llm.embedding_duplicates import cluster_embeddings
from sillon.llm.frames import Columns, add_columns
from sillon.llm.identifiers import PII_KINDS
from sillon.llm.language import fit_language_model, identify_language
from sillon.llm.licenses import NAME, scan_licenses
from sillon.llm.line_dedup import dedup_lines
from sillon.llm.near_duplicates import ChosenPathConfig, cluster_near_duplicates
from sillon.llm.personal_data import find_personal_data
from sillon.llm.repeats import remove_repeats
from sillon.llm.token_store import read_tokens, write_tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning it across the available cores if it is small."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item, and which items match."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the count and hash of each document's byte-level BPE token ids, and the hash of the decoded text."""
    vocabulary = Vocabulary.from_rank_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents (``held_out``) is excluded from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, ChosenPathConfig(shingle_words=3, threshold=0.85)
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines are dropped for appearing in five or more documents, and the hash of the remaining text."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ORC as token ids, then read back each one's start offset, token count and checksum."""
    output_path = output_dir or new_scratch_path(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_tokens(
        docs,
        output_path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    stored = read_tokens(spark, output_path)
    with_checksums = add_columns(
        stored,
        _compute_checksums,
        "n_tokens long, ids_crc32 long",
        ids=F.col("token_ids"),
    )
    return with_checksums.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license by name, and all licenses detected by name or notice text."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter("licenses", lambda match: match["evidence"] == NAME)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(name_matches).alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        join_labels(name_matches).alias("base_labels"),
        join_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of an earlier one, and the hash of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's validated PII counts by kind and all its spans, with ``contextual`` spans last."""

    def format_span(span: Column) -> Column:
        kind = F.when(span["iteration"] == 0, span["kind"]).otherwise("contextual")
        return F.concat_ws(":", kind, span["start"], span["end"])

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(validated_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    validated_spans = F.filter("pii_spans", lambda span: span["iteration"] == 0)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        _sha256(F.array_join(F.transform(validated_spans, format_span), ",")).alias(
            "base_sha256"
        ),
        F.array_join(F.transform("pii_spans", format_span), ",").alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95 and report each embedding's neighbor count."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _compute_checksums(ids: pa.Array) -> Columns:
    values, offsets = arrays.unpack_lists(ids)
    uint32_ids = values.astype("<u4")
    bounds = offsets.tolist()
    checksums = [
        zlib.crc32(uint32_ids[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    return {"n_tokens": ids.value_lengths(), "ids_crc32": checksums}
