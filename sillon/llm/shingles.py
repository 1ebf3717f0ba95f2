"""Batch operations on word shingle sets: construction, MinHash signatures and intersection sizes."""

import numpy as np
import pyarrow as pa

from sillon.llm import arrays
from sillon.llm.words import NON_BLANK, TokenizedTexts

SIGNATURE_SIZE = 128

_SHINGLES_PER_CHUNK = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = TokenizedTexts.of(texts, NON_BLANK)
    word_hashes = words.hashes()
    word_counts = words.counts()
    # Zero-pad each text so that shingles never cross texts and a short text still fills one shingle.
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(word_hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, word_counts)] = word_hashes
    shingles = padded[:-width].copy()
    for offset in range(1, width):
        shingles *= np.uint64(0xD6E8FEB86659FD93)
        shingles += padded[offset : offset - width]
    shingles = arrays.mix64(shingles)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return [
        arrays.distinct(shingles[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    ]


def compute_minhash_signatures(shingle_sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Return one signature row per set: a 16-bit MinHash for each of ``SIGNATURE_SIZE`` random permutations."""
    permutation_seeds = np.arange(SIGNATURE_SIZE, dtype=np.uint64) + np.uint64(
        seed * SIGNATURE_SIZE
    )
    multipliers = (arrays.mix64(permutation_seeds).astype(np.uint32) | 1)[:, None]
    min_hashes = np.full(
        (len(shingle_sets), SIGNATURE_SIZE), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            chunk = shingles[start : start + _SHINGLES_PER_CHUNK].astype(np.uint32)
            np.minimum(row, (multipliers * chunk).min(axis=1), out=row)
    return arrays.mix64(min_hashes.astype(np.uint64)).astype(np.uint16)


def compute_intersection_sizes(
    shingle_sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set other than itself.

    Computed as a product of incidence matrices, restricted to shingles that occur in more than one set.
    """
    shingles, offsets = arrays.unpack_lists(shingle_sets)
    order = np.argsort(shingles)
    is_first = arrays.run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_indices = arrays.offsets_to_row_indices(offsets)[order[is_shared]]
    column_indices = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((len(left), len(right)), np.int32)
    num_columns = column_indices[-1] + 1 if len(column_indices) else 0
    for start in range(0, num_columns, _SHINGLES_PER_CHUNK):
        chunk = slice(
            *np.searchsorted(column_indices, [start, start + _SHINGLES_PER_CHUNK])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_CHUNK, num_columns - start)),
            np.float32,
        )
        incidence[row_indices[chunk], column_indices[chunk] - start] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int32)
    return sizes
