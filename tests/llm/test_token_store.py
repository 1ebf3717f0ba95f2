"""Tests for the ORC token store: exact round trips, row ordering, stripes and data skipping."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from sillon.errors import MissingDataError
from sillon.execution import configured
from sillon.llm import arrays, token_store, word_encoder
from sillon.llm.queries import WORD_TOKENIZER
from sillon.llm.token_store import OrcLayout, read_tokens, write_tokens
from tests.helpers import get_executed_plan, collect_sorted
from tests.llm.corpora import documents, sort_rows, make_edge_case_docs, generate_text


def test_cached_word_encoding_matches_full_text_tokenization(
    tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = (tokenizer_dir / WORD_TOKENIZER).read_text()
    rng = random.Random(20)
    encoder = word_encoder.WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *map(chr, range(0x400)),
        *["a", "The", "'s", "'LL", " ", "\n", ".", "<", "\u0338", "\u2003", "漢"] * 90,
    ]
    for special_token in ("", "", "", "<|endoftext|>", "<|ENDOFTEXT|>", ""):
        texts = [
            "".join(rng.choices(fragments, k=size)) + special_token
            for size in range(100)
        ]
        ids = arrays.pack_lists(*encoder.encode(pa.array(texts).cast(pa.binary())))
        assert ids.to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    assert encoder._is_word_wise


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip_matches_tokenizer_and_is_sorted_by_doc_id(
    spark, tokenizer_dir, tmp_path, name
):
    rng = random.Random(10)
    docs = [
        (doc_id, generate_text(rng, 50, "fr").title())
        for doc_id in rng.sample(range(1000), 80)
    ]
    docs += [
        (2000, "é ́e ΟΔΟΣ Σ a<|endoftext|>b it's\x1cso\x0b'S 42!"),
        *make_edge_case_docs("Shared text"),
    ]
    write_tokens(
        documents(spark, docs), f"{tmp_path}/store", tokenizer_dir / name, end_id=1
    )

    rows = collect_sorted(
        read_tokens(spark, f"{tmp_path}/store"), "start", "doc_id", "token_ids"
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = sort_rows(
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for key, text in docs
    )
    assert sort_rows(row[1:] for row in rows) == expected
    assert [doc_id for _, doc_id, _ in rows] == [doc_id for doc_id, _ in expected]
    assert [start for start, _, _ in rows] == [
        0,
        *accumulate(len(ids) for _, _, ids in rows[:-1]),
    ]
    doc_ids_per_file = [
        orc.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("store/ids/*.orc"))
    ]
    assert sum(doc_ids_per_file, []) == [doc_id for doc_id, _ in expected]


def test_duplicate_rows_are_split_across_shards_and_all_written(
    spark, tokenizer_dir, tmp_path
):
    docs = [(doc_id, "one word") for doc_id in [*range(100), *[50] * 900]]
    write_tokens(
        documents(spark, docs, 16),
        str(tmp_path),
        tokenizer_dir / WORD_TOKENIZER,
        1,
        OrcLayout(1000),
    )
    assert max(orc.ORCFile(path).nrows for path in tmp_path.glob("ids/*.orc")) < 250
    expected = [(3 * i, doc_id) for i, (doc_id, _) in enumerate(sorted(docs))]
    assert (
        collect_sorted(read_tokens(spark, str(tmp_path)), "start", "doc_id") == expected
    )


def test_stripes_are_read_in_parallel_and_pruned_by_doc_id(
    spark, tokenizer_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "MAX_SHARDS", 1)
    rng = random.Random(11)
    store_dir = f"{tmp_path}/store"
    docs = [(2 * i, generate_text(rng, 100)) for i in range(6000)]
    layout = OrcLayout(stripe_bytes=2**17)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}):
        write_tokens(
            documents(spark, docs), store_dir, tokenizer_dir / WORD_TOKENIZER, 1, layout
        )
    (path,) = tmp_path.glob("store/ids/*.orc")
    assert orc.ORCFile(path).nstripes > 2
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        assert (
            read_tokens(spark, store_dir)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(path)).where(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # Only even ids are stored. An odd id is within a row group's min/max range, so only the Bloom filter can prune it.
    assert (
        0 < count_scanned_rows(5000) <= layout.index_stride
        and count_scanned_rows(5001) == 0
    )
    last_doc_df = read_tokens(spark, store_dir).where("doc_id = 11998")
    assert "EqualTo(doc_id,11998)" in get_executed_plan(last_doc_df)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / WORD_TOKENIZER))
    assert (
        last_doc_df.first().token_ids[:-1]
        == tokenizer.encode(docs[-1][1], add_special_tokens=False).ids
    )


def test_missing_store_raises_and_empty_input_writes_empty_store(
    spark, tokenizer_dir, tmp_path
):
    with pytest.raises(MissingDataError):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        documents(spark, []), str(tmp_path), tokenizer_dir / WORD_TOKENIZER, end_id=1
    )
    assert read_tokens(spark, str(tmp_path)).isEmpty()
