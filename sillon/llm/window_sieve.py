"""A Bloom filter over word windows (n-grams), used to prefilter a corpus to candidate passages for exact matching.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a window lie in one 64-bit cell, so a
probe needs a single memory access and Spark can build the cells with partial aggregation.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.frames import Columns, map_batches
from sillon.llm.words import TokenizedTexts

_BITS_PER_WINDOW = 4
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def iter_window_hashes(
    words: TokenizedTexts, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the first word index and hash of every window of that size. Windows never cross texts."""
    word_hashes = words.hashes()
    remaining_words = np.repeat(words.offsets[1:], words.counts()) - np.arange(
        len(word_hashes)
    )
    rolling_hashes = np.zeros(len(word_hashes), np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        last_word_hashes = word_hashes[size - 1 :]
        rolling_hashes = (
            rolling_hashes[: len(last_word_hashes)] * _HASH_MULTIPLIER
            + last_word_hashes
        )
        if size in sizes:
            starts = np.flatnonzero(remaining_words >= size)
            yield size, starts, arrays.mix64(rolling_hashes[starts]).view(np.int64)


@dataclass(frozen=True)
class WindowBloomFilter:
    """Matches every window it was built from, plus occasional false positives of the same ``sizes``."""

    sizes: frozenset[int]
    cells: np.ndarray

    @classmethod
    def of(cls, windows_df: DataFrame, max_bytes: int) -> Self:
        """Build the filter from ``size`` and ``hash`` columns, with one cell per window, capped at ``max_bytes``."""
        num_windows, sizes = windows_df.agg(F.count("*"), F.collect_set("size")).first()
        cells = np.zeros(max(min(num_windows, max_bytes // 8), 1), np.int64)
        bits_df = map_batches(
            windows_df.select("hash"),
            partial(_compute_bloom_bits, len(cells)),
            "cell long, bits long",
        )
        populated_cells = (
            bits_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(frozenset(sizes), cells)

    def windows(self, words: TokenizedTexts) -> np.ndarray:
        """Return a three-row array with the first word index, last word index and hash of each matching window."""
        matches = [np.empty((3, 0), np.int64)]
        for size, starts, hashes in iter_window_hashes(words, self.sizes):
            probe = _compute_bloom_bits(len(self.cells), hashes)
            is_match = self.cells[probe["cell"]] & probe["bits"] == probe["bits"]
            matches.append(
                np.stack(
                    [starts[is_match], starts[is_match] + size - 1, hashes[is_match]]
                )
            )
        return np.concatenate(matches, axis=1)

    def passages(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
        """Merge overlapping matches into passages and return each one's text index, word offset in it and bytes."""
        first_words, last_words = arrays.merge_spans(*self.windows(words)[:2])
        text_indices = np.searchsorted(words.offsets, first_words, side="right") - 1
        lengths = words.ends[last_words] - words.starts[first_words]
        content = words.data[arrays.concat_ranges(words.starts[first_words], lengths)]
        return (
            text_indices,
            first_words - words.offsets[text_indices],
            arrays.pack_bytes(content, arrays.lengths_to_offsets(lengths)),
        )


def _compute_bloom_bits(cell_count: int, hash: np.ndarray | pa.Array) -> Columns:
    remaining_hash = np.asarray(hash)
    bits = np.zeros(len(remaining_hash), np.int64)
    for _ in range(_BITS_PER_WINDOW):
        bits |= 1 << (remaining_hash & 63)
        remaining_hash = remaining_hash >> 6
    return {"cell": remaining_hash % cell_count, "bits": bits}
