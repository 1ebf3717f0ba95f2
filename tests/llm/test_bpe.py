"""Tests for chunked byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random

import pyarrow as pa
import pytest

from sillon.execution import create_local_dataframe
from sillon.llm import bpe
from sillon.llm.byte_pairs import Vocabulary
from sillon.llm.queries import RANK_FILE
from tests.helpers import collect_sorted
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpora import documents, sort_rows, make_edge_case_docs

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    " ",
    "'",
    "'s",
    "'ll",
    "l",
    "a",
    "the",
    "É",
    "漢",
    "😀",
    "12",
    "²",
    "!",
    ".",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_rank_file(tokenizer_dir / RANK_FILE)


@pytest.mark.parametrize(
    "chunking",
    [bpe.ChunkingConfig(), bpe.ChunkingConfig(40, 12), bpe.ChunkingConfig(7, 0)],
)
def test_token_ids_match_tiktoken_regardless_of_chunking(
    spark, tokenizer_dir, vocabulary, chunking
):
    rng = random.Random(2)
    docs = [
        (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 150))))
        for i in range(200)
    ]
    docs += [
        (500, " " * 300 + "x" + "\n" * 300),
        (501, "<|endoftext|>"),
        *make_edge_case_docs("It's a shared text. " * 5),
    ]
    encoding = load_tiktoken_encoding(tokenizer_dir / RANK_FILE)

    result_df = bpe.decode(
        bpe.encode(documents(spark, docs), vocabulary, chunking), vocabulary
    )
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert collect_sorted(result_df, "doc_id", "token_ids", "decoded") == sort_rows(
        expected
    )
    assert result_df.columns == documents(spark, []).columns


def test_merges_lowest_rank_pair_first_and_breaks_ties_leftmost():
    vocabulary = Vocabulary(
        {bytes([value]): value for value in range(256)}
        | {b"bc": 256, b"ab": 257, b"aa": 258}
    )
    pieces = pa.array([b"abc", b"aaa", b"a" * 101])
    assert vocabulary.encode(pieces).to_pylist() == [
        [97, 256],
        [258, 97],
        [258] * 50 + [97],
    ]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(
    spark, tokenizer_dir, vocabulary
):
    partial_utf8_id = load_tiktoken_encoding(
        tokenizer_dir / RANK_FILE
    ).encode_single_token(b"\xc3")
    id_lists = [[partial_utf8_id], [], None, [None], [-1], [10**6]]
    df = bpe.decode(
        create_local_dataframe(
            spark, enumerate(id_lists), "id long, token_ids array<int>"
        ),
        vocabulary,
    )
    assert [row[1] for row in collect_sorted(df, "id", "decoded")] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_empty_output(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
