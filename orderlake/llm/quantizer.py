"""Product quantizer for an inverted multi-index: one codebook per vector half, and one cell per pair of codes."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CHUNK_ROWS = 2048


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _k_means(
    points: np.ndarray,
    n_centroids: int,
    rng: np.random.Generator,
    n_iterations: int = 15,
) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that copies of a vector cannot seed multiple centroids."""
    points = np.unique(points, axis=0)
    centroids = points[rng.permutation(len(points))[:n_centroids]]
    for _ in range(n_iterations):
        assignments = _nearest(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            np.divide(
                np.bincount(assignments, values, len(centroids)),
                sizes,
                out=centroids[:, axis],
                where=sizes > 0,
            )
    return centroids


@dataclass(frozen=True)
class Quantizer:
    """Cell ``i * len(second) + j`` holds the vectors whose halves are nearest to ``first[i]`` and ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int) -> "Quantizer":
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(half, centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest(left, self.first) * len(self.second) + _nearest(
            right, self.second
        )

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.array_split(query, 2)
        return ((self.first - left) ** 2).sum(axis=1), ((self.second - right) ** 2).sum(
            axis=1
        )

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of summed distance (the multi-sequence algorithm).

        With both codebooks sorted by distance, summed distances never decrease along a row, so the heap only needs
        the next pair from each active row.
        """
        left, right = self.half_distances(query)
        rows, columns = (
            np.argsort(distances, kind="stable").tolist() for distances in (left, right)
        )
        left, right = left[rows].tolist(), right[columns].tolist()
        heap = [(left[0] + right[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
