"""Byte-level BPE vocabulary that encodes pre-tokens to token ids and decodes token ids back to bytes."""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sillon.llm import arrays

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorized merging takes one iteration per byte of the longest piece, so longer pieces are merged individually.
_MAX_VECTORIZED_PIECE_BYTES = 48


class Vocabulary:
    """Mapping of byte strings to ranks. A rank is both the token id and the merge priority (lowest merges first)."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._size = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(self._size)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] * self._size + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pa.array(merges, pa.int64())
        self._pair_ranks = np.array([*merges.values(), _NO_MERGE_RANK])

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Self:
        """Load a vocabulary from a driver-local file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-token as a list of token ids.

        A pre-token in the vocabulary maps directly to its id. Any other is encoded by repeatedly merging its
        lowest-ranked pair, taking the leftmost on ties.
        """
        encoded = pieces.dictionary_encode()
        unique = encoded.dictionary
        token_ids = pc.index_in(unique, value_set=self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(unique).to_numpy() > _MAX_VECTORIZED_PIECE_BYTES
        single, short, long = map(
            np.flatnonzero,
            (token_ids >= 0, (token_ids < 0) & ~is_long, (token_ids < 0) & is_long),
        )
        parts = [
            arrays.pack_lists(token_ids[single], np.arange(len(single) + 1)),
            self._merge_in_step(unique.take(short)),
            pa.array(
                [self._merge_alone(piece) for piece in unique.take(long).to_pylist()],
                pa.list_(pa.int32()),
            ),
        ]
        inverse_order = np.argsort(np.concatenate([single, short, long]))
        return pa.concat_arrays(parts).take(inverse_order[encoded.indices.to_numpy()])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null lists and lists with a null or unknown id decode to null."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self._size)),
            flat_ids,
            None,
        )
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            arrays.pack_lists(self._tokens.take(valid_ids), offsets), b""
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = pc.index_in(left * self._size + right, value_set=self._pairs)
        return self._pair_ranks[pair_indices.fill_null(-1).to_numpy()]

    def _merge_in_step(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Run vectorized BPE, applying one merge per piece per iteration and emitting pieces once fully merged."""
        data, offsets = arrays.unpack_bytes(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        piece_indices = np.arange(len(pieces))
        # ranks[i] is the merge rank of the pair (ids[i], ids[i + 1]); pairs never cross a piece boundary.
        ranks = self._rank_pairs(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE_RANK
        results = [pa.array([], pa.list_(pa.int32()))]
        order = [piece_indices[:0]]
        while len(piece_indices):
            offsets = arrays.lengths_to_offsets(lengths)
            min_rank, pos = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1]),
                1 << 32,
            )
            active = min_rank != _NO_MERGE_RANK
            keep_mask = np.repeat(active, lengths)
            results.append(
                arrays.pack_lists(
                    ids[~keep_mask].astype(np.int32),
                    arrays.lengths_to_offsets(lengths[~active]),
                )
            )
            order.append(piece_indices[~active])

            pos = pos[active]
            ids[pos], ranks[pos], keep_mask[pos + 1] = (
                min_rank[active],
                _NO_MERGE_RANK,
                False,
            )
            pos_with_prev = pos[pos > offsets[:-1][active]]
            pos_with_next = pos[pos + 2 < offsets[1:][active]]
            left = np.concatenate([pos_with_prev - 1, pos_with_next])
            right = np.concatenate([pos_with_prev, pos_with_next + 2])
            ranks[left] = self._rank_pairs(ids[left], ids[right])
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[active] - 1
            piece_indices = piece_indices[active]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(order)))

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Run BPE on one piece of any length using a min-heap of pairs. Tokens are indexed by their start offset."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and token_ends[start] < size:
                end = token_ends[token_ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if 0 < middle < size and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_pair(start)
                push_pair(prev_starts[start])
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
