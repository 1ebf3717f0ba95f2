"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.execution import create_local_dataframe

Doc = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly".split(),
    "fr": "eau ou ai en é è que ment tre ier eux oi elle ç".split(),
    "ru": "ст но то на ен ов ни ра во ко ро по ый".split(),
}

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "_computed _found _key _version anchor chunks count decoded digest hash hit_spans home item_ids kept kept_text"
    " licenses n_words N_HIT names node numbers owner pii_spans root row score shared spans token_ids version weight"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate words from random syllables, with occasional punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ".\n"]) for word in words
    ).rstrip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_docs(shared_text: str) -> list[Doc]:
    """Return nulls, empty and very long texts, duplicate rows and duplicate ids; several contain ``shared_text``."""
    long_text = generate_text(random.Random(7), 30_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (None, None),
        (None, shared_text),
        (9004, shared_text),
        (9004, shared_text),
        (9005, f"{shared_text}\nand more"),
        (9005, "The same id with another text"),
        (-9006, "Ünï\u0000cödé İ 漢字 😀\r\n  'S 'll"),
        (2**62, f"{long_text}\n{shared_text}\n{'a' * 5000} {'ab' * 3000}"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns whose names collide with operator columns."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(
        {name: F.lit("extra") for name in (*COLLIDING_COLUMN_NAMES, "with.dot")}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``tests.helpers.collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
