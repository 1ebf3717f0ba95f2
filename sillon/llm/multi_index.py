"""An inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from sillon.llm import arrays

_KMEANS_ITERATIONS = 12
_ROWS_PER_CHUNK = 1024
_CALIBRATION_PAIRS = 4096


def normalize_rows(
    vectors: pa.Array, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize non-zero vectors as float64 and truncate or zero-pad to ``width``. Also return the original norms."""
    values, offsets = arrays.unpack_lists(vectors)
    rows = arrays.offsets_to_row_indices(offsets)
    columns = arrays.concat_ranges(0, np.diff(offsets))
    # Scale by the largest absolute component first so that squaring does not overflow or underflow.
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1]).astype(float)
    scaled = values / max_abs[rows]
    norms = np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
    matrix = np.zeros((len(norms), width or columns.max() + 1))
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = (scaled / norms[rows])[in_bounds]
    return matrix, max_abs * norms


@dataclass(frozen=True)
class MultiIndex:
    """An index whose cells are pairs of codes. A search probes the ``probes`` cells with the nearest centroids."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codebook_size: int,
        threshold: float,
        target_recall: float,
        seed: int,
    ) -> Self:
        """Train one codebook of up to ``codebook_size`` centroids per half on unit vectors, and calibrate ``probes``.

        The probe count is increased until recall on synthetic pairs reaches ``target_recall``. Each pair has a cosine
        similarity of exactly ``threshold``, the worst case, and counts as found if either vector probes the other's cell.
        """
        rng = np.random.default_rng(seed)
        first, second = (
            _fit_codebook(half, codebook_size, rng)
            for half in np.array_split(sample, 2, axis=1)
        )
        index = cls((first, second))
        queries = rng.choice(sample, _CALIBRATION_PAIRS)
        orthogonal = rng.choice(sample, _CALIBRATION_PAIRS) + rng.normal(
            scale=1e-3, size=queries.shape
        )
        orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbors = threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
        while True:
            query_cells = index.nearest_cells(queries)
            neighbor_cells = index.nearest_cells(neighbors)
            if (
                (query_cells == neighbor_cells[:, :1])
                | (neighbor_cells == query_cells[:, :1])
            ).any(axis=1).mean() >= target_recall:
                return index
            index = replace(index, probes=math.ceil(1.2 * index.probes))

    @property
    def width(self) -> int:
        """The total number of dimensions covered by the codebooks."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest_cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, nearest first. The first is the vector's assigned cell."""
        chunks = (
            unit_vectors[start : start + _ROWS_PER_CHUNK]
            for start in range(0, len(unit_vectors), _ROWS_PER_CHUNK)
        )
        return np.concatenate([self._traverse(chunk) for chunk in chunks])

    def _traverse(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Run a vectorized multi-sequence algorithm over a batch of vectors.

        Each half's codes are sorted by distance. The cell of the i-th and j-th codes ranks after the i * j - 1 cells
        that are at least as near in both halves, so only cells with i * j <= probes are candidates. These are ranked
        by the sum of their two distances.
        """
        sequences = []
        for half, codebook in zip(
            np.array_split(unit_vectors, 2, axis=1), self.codebooks
        ):
            distances = _shifted_squared_distances(half, codebook)
            codes = np.argsort(distances, axis=1, kind="stable")[:, : self.probes]
            sequences.append((codes, np.take_along_axis(distances, codes, axis=1)))
        (rows, row_distances), (columns, column_distances) = sequences
        i, j = np.nonzero(
            np.outer(np.arange(rows.shape[1]) + 1, np.arange(columns.shape[1]) + 1)
            <= self.probes
        )
        order = np.argsort(
            row_distances[:, i] + column_distances[:, j], axis=1, kind="stable"
        )[:, : self.probes]
        return np.take_along_axis(
            rows[:, i] * len(self.codebooks[1]) + columns[:, j], order, axis=1
        )


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances to each centroid, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(
    points: np.ndarray, codebook_size: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, min(codebook_size, len(points)), replace=False)
    chunks = np.array_split(points, math.ceil(len(points) / _ROWS_PER_CHUNK))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _shifted_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids
