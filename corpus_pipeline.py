"""Convert raw documents to token ids: language filter, line dedup, near dedup, decontamination and encoding.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Ids may be null or duplicated, texts are never truncated, and
empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import repartition_if_small
from sillon.llm import bpe
from sillon.llm.byte_pairs import Vocabulary
from sillon.llm.decontamination import decontaminate
from sillon.llm.frames import StepMaterializer
from sillon.llm.language import (
    UNDETERMINED_LANGUAGE,
    fit_language_model,
    identify_language,
)
from sillon.llm.line_dedup import dedup_lines
from sillon.llm.near_duplicates import ChosenPathConfig, drop_near_duplicates
from sillon.llm.queries import RANK_FILE, resolve_tokenizer_path
from sillon.session import build_session

# About twice the chance-level cosine similarity between text in an unknown script and a language prototype.
MIN_LANGUAGE_SCORE = 0.03


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match any language in the ``lang`` column, regardless of their own label.

    Null texts and texts without letters are dropped. If no document is labelled, there are no reference languages
    and all rows are kept.
    """
    docs = repartition_if_small(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    scored_df = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.where(
        (F.col("lang_pred") != UNDETERMINED_LANGUAGE)
        & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the last document, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Null and empty texts are left unchanged.
    """
    deduped_df = dedup_lines(
        repartition_if_small(docs).select("doc_id", "text", F.struct("*").alias("row"))
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    is_unchanged = F.col("n_dropped") == 0
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.where(is_unchanged | F.col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id per group.

    Rows with a null id or no words are never grouped and are always kept.
    """
    return drop_near_duplicates(
        repartition_if_small(docs), ChosenPathConfig(shingle_words=5, threshold=0.8)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Removing only the matching span is not enough, as the surrounding text often contains the answer.
    Null texts are kept.
    """
    return decontaminate(
        repartition_if_small(docs),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
        max_hit_share=0.0,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the byte-level BPE ``token_ids`` for each row. Null texts have no tokens."""
    encoded_df = bpe.encode(
        repartition_if_small(docs).select("doc_id", "text"),
        Vocabulary.from_rank_file(resolve_tokenizer_path(RANK_FILE)),
    )
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet in the checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    materializer = StepMaterializer(spark)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materializer.keep(stage(spark, docs, sf_dir))
        materializer.release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
