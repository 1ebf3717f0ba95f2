"""Byte-level BPE encoding and decoding, with overlapping chunks for long texts.

Each chunk is pre-tokenised without its preceding context, so its first boundaries may be wrong. Once a chunk shares a
boundary with the preceding text, all later boundaries agree, so the two are stitched at that point. The pre-tokens are
then merged into token ids. Texts that fit in one chunk are encoded without a shuffle; the chunks of longer texts are
distributed across the cluster.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.byte_pairs import Vocabulary
from sillon.llm.frames import Columns, add_columns, look_up, map_batches

# Pre-tokenisation pattern for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The end of a chunk truncates its last pre-token and can change the previous one: "'l" splits differently from "'ll".
_UNSTABLE_TAIL_PIECES = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters: chunks start every ``size`` characters and overlap the next by ``overlap`` characters."""

    size: int = 2**16
    overlap: int = 256

    def __post_init__(self) -> None:
        if self.size < 1 or self.overlap < 0:
            raise ValueError("size must be at least 1 and overlap at least 0")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text without special tokens. Chunking does not affect the result.

    With ``round_trip``, also add the output of :func:`decode` in the same pass, avoiding a second Python worker.

    Null and empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    so document ids may be null or duplicated, and empty input produces empty output.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    is_long = F.coalesce(
        F.octet_length("text") > chunking.size + chunking.overlap, F.lit(False)
    )
    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )

    def encode_batch(texts: pa.Array, chunks: pa.Array) -> Columns:
        token_ids = _encode(vocabulary, texts, chunks)
        return {
            "token_ids": token_ids,
            "decoded": vocabulary.decode(token_ids) if round_trip else None,
        }

    def add_token_ids(df: DataFrame, chunks: Column) -> DataFrame:
        return add_columns(df, encode_batch, schema, texts=text, chunks=chunks)

    long_docs = docs.where(is_long)
    boundaries_df = _pre_tokenise_chunks(long_docs.select(text.alias("text")), chunking)
    long_docs, lookup_col = look_up(long_docs, boundaries_df, digest=F.sha2(text, 256))
    encoded_short_docs = add_token_ids(
        docs.where(~is_long), F.lit(None).cast("array<array<int>>")
    )
    return encoded_short_docs.union(
        add_token_ids(long_docs, lookup_col["chunks"]).drop(lookup_col)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of ``token_ids``. Truncated sequences may not be valid UTF-8.

    The result is null if the list is null or contains a null or unknown id.
    """
    return add_columns(
        df,
        lambda ids: {"decoded": vocabulary.decode(ids)},
        "decoded binary",
        ids=F.col("token_ids"),
    )


def _pre_tokenise_chunks(texts_df: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return one row per distinct text, keyed by ``digest``, with ordered candidate boundaries in ``chunks``."""
    keyed_df = texts_df.select(F.sha2("text", 256).alias("digest"), "text")
    chunks_df = map_batches(
        keyed_df,
        partial(_split_into_chunks, chunking),
        "digest string, start int, chunk string",
    ).distinct()
    boundaries_df = map_batches(
        chunks_df, _find_chunk_boundaries, "digest string, start int, ends array<int>"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "ends")))
    return boundaries_df.groupBy("digest").agg(sorted_chunks["ends"].alias("chunks"))


def _split_into_chunks(
    chunking: ChunkingConfig, digest: pa.Array, text: pa.Array
) -> Columns:
    texts = text.to_pylist()
    chunk_positions = [
        (row, start)
        for row, full_text in enumerate(texts)
        for start in range(0, len(full_text), chunking.size)
    ]
    return {
        "digest": digest.take([row for row, _ in chunk_positions]),
        "start": [start for _, start in chunk_positions],
        "chunk": [
            texts[row][start : start + chunking.size + chunking.overlap]
            for row, start in chunk_positions
        ],
    }


def _find_chunk_boundaries(
    digest: pa.Array, start: pa.Array, chunk: pa.Array
) -> Columns:
    ends = [
        offset + _find_piece_ends(text)[:-_UNSTABLE_TAIL_PIECES]
        for offset, text in zip(start.to_pylist(), chunk.to_pylist())
    ]
    return {"digest": digest, "start": start, "ends": ends}


def _find_piece_ends(text: str) -> np.ndarray:
    return np.cumsum(
        np.fromiter(map(len, regex.findall(SPLIT_PATTERN, text)), np.int32),
        dtype=np.int32,
    )


def _merge_chunk_boundaries(
    text: str, chunk_boundaries: list[np.ndarray]
) -> np.ndarray:
    """Merge per-chunk candidates into the exact pre-token boundaries of the text.

    If two consecutive chunks share no boundary, the gap is rescanned until they resynchronise.
    """
    segments, position = [], 0
    for ends in filter(len, [*chunk_boundaries, np.array([len(text)])]):
        while position < ends[-1] and ends[np.searchsorted(ends, position)] != position:
            position = regex.match(SPLIT_PATTERN, text, pos=position).end()
            segments.append([position])
        segments.append(ends[ends > position])
        position = max(position, int(ends[-1]))
    return np.concatenate(segments)


def _encode(
    vocabulary: Vocabulary, texts: pa.Array, chunk_boundaries: pa.Array
) -> pa.ListArray:
    boundaries = [np.zeros(1, np.int64)]
    char_offset = 0
    for text, candidates in zip(texts.to_pylist(), chunk_boundaries):
        if candidates.is_valid:
            ends = _merge_chunk_boundaries(
                text, [chunk.values.to_numpy() for chunk in candidates]
            )
        else:
            ends = _find_piece_ends(text)
        boundaries.append(char_offset + ends)
        char_offset += len(text)

    data, _ = arrays.unpack_bytes(texts)
    char_to_byte_offset = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    pieces = arrays.pack_bytes(data, char_to_byte_offset[np.concatenate(boundaries)])
    token_ids, piece_offsets = arrays.unpack_lists(vocabulary.encode(pieces))
    first_piece_indices = arrays.lengths_to_offsets(
        np.array([len(ends) for ends in boundaries[1:]])
    )
    return arrays.pack_lists(token_ids, piece_offsets[first_piece_indices])
