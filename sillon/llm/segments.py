"""Minimizer-based text segmentation (Roberts et al., 2004), used to bucket identical substrings together.

A window is a fixed-length byte substring of one text. Its anchor (minimizer) is the minimum hash over the k-grams it
contains, so identical windows have the same anchor regardless of position. Adjacent windows usually share an anchor,
and a segment is a run of consecutive windows with the same anchor.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from sillon.llm import arrays

MIN_WINDOW_BYTES = 16

# A segment's bitmask has one bit per window and must fit in a long.
_MAX_WINDOWS_PER_SEGMENT = 62
_POSITIONS_PER_CHUNK = 2**15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Segments:
    """Segment ``i`` belongs to text ``texts[i]`` and has ``windows[i]`` windows, starting at ``data[starts[i]]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    width: int
    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int, fine: bool = False) -> Self:
        """Split texts into segments that cover every ``width``-byte window exactly once. Shorter texts have none.

        With ``fine``, anchors span most of a window, so they are more selective and produce shorter segments.
        """
        data, offsets = arrays.unpack_bytes(texts)
        # Anchors spanning just over half a window rarely match by chance, yet still persist for about a quarter of it.
        kgrams_per_window = min(
            width // 6 if fine else width * 7 // 15, _MAX_WINDOWS_PER_SEGMENT
        )
        anchors = _compute_window_anchors(data, width, kgrams_per_window)
        is_boundary = np.append(arrays.run_start_mask(anchors), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        ends = np.minimum(boundaries[1:], offsets[text_indices + 1] - width + 1)

        # Only periodic text keeps the same anchor for more than kgrams_per_window windows; split such runs.
        segments_per_run = np.maximum(
            -((boundaries[:-1] - ends) // kgrams_per_window), 0
        )
        starts = np.repeat(
            boundaries[:-1], segments_per_run
        ) + kgrams_per_window * arrays.concat_ranges(0, segments_per_run)
        window_counts = np.minimum(
            np.repeat(ends, segments_per_run) - starts, kgrams_per_window
        )
        return cls(
            data,
            offsets,
            width,
            np.repeat(text_indices, segments_per_run),
            starts,
            window_counts,
            arrays.mix64(anchors[starts]),
        )

    def where(self, mask: np.ndarray) -> Self:
        """Return the segments selected by ``mask``."""
        columns = ("texts", "starts", "windows", "anchors")
        return replace(self, **{name: getattr(self, name)[mask] for name in columns})

    def bodies(self) -> list[bytes]:
        """Return the bytes of each segment, from the start of its first window to the end of its last."""
        content = self.data.tobytes()
        ends = self.starts + self.windows + self.width - 1
        return [
            content[start:end]
            for start, end in zip(self.starts.tolist(), ends.tolist())
        ]


def _compute_window_anchors(
    data: np.ndarray, width: int, kgrams_per_window: int
) -> np.ndarray:
    """Compute the anchor of the window at each position, in chunks that fit in the CPU cache."""
    blocks = arrays.sliding_uint64(np.concatenate([data, np.zeros(width, np.uint8)]))
    last_block_offset = width - kgrams_per_window + 1 - 8
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _POSITIONS_PER_CHUNK):
        num_kgrams = (
            min(_POSITIONS_PER_CHUNK, len(data) - start) + kgrams_per_window - 1
        )
        chunk = blocks[start : start + num_kgrams + last_block_offset].copy()
        hashes = np.zeros(num_kgrams, np.uint64)
        for offset in (*range(0, last_block_offset, 8), last_block_offset):
            hashes ^= hashes >> np.uint64(29)
            hashes += chunk[offset : offset + num_kgrams]
            hashes *= _HASH_MULTIPLIER
        covered = 1
        while covered < kgrams_per_window:
            step = min(covered, kgrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[start : start + len(hashes)] = hashes
    return anchors
