"""Batch word tokenization that lowercases ASCII A-Z and leaves all other bytes unchanged."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sillon.llm import arrays


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps the bytes of a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# ALPHANUMERIC matches ASCII letters, digits and all non-ASCII bytes; NON_BLANK matches all but ASCII whitespace.
ALPHANUMERIC = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
NON_BLANK = build_byte_class_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups them by text."""

    data: np.ndarray
    in_word: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        word_byte_table: bytes = ALPHANUMERIC,
        lowercase: bool = True,
    ) -> Self:
        """Split texts into maximal runs of word bytes. A null text has no words."""
        data, text_offsets = arrays.unpack_bytes(texts)
        content = data.tobytes().lower() if lowercase else data.tobytes()
        in_word = np.frombuffer(content.translate(word_byte_table), bool)
        is_continuation = np.zeros(len(content) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            np.frombuffer(content, np.uint8),
            in_word,
            text_offsets,
            starts,
            ends,
            offsets,
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.BinaryArray:
        """Return all words, in order."""
        return arrays.pack_bytes(
            self.data[self.in_word], arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_slices(self.data, self.starts, self.ends - self.starts)

    def look_up(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 for out-of-vocabulary words."""
        return (
            pc.index_in(self.strings(), value_set=vocabulary).fill_null(-1).to_numpy()
        )
