"""Inverted file with product-quantised residuals (IVF-PQ) for range search (Jégou, Douze and Schmid, TPAMI 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SUBSPACE_DIMENSIONS = 8
_NUM_CODEWORDS = 256
_K_MEANS_ITERATIONS = 6
_DISTANCE_BATCH_SIZE = 1 << 21
# Allows for float32 rounding error in the distance bounds, which must never exclude a true neighbour.
_DISTANCE_TOLERANCE = 1e-4


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1)[:, None]
    return distances


def _split_into_batches(points: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _squared_distances(batch, centroids).argmin(axis=1)
            for batch in _split_into_batches(points, centroids)
        ]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first ``num_clusters`` points. Assumes the points are shuffled."""
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [
                np.bincount(labels, coordinates, len(centroids))
                for coordinates in points.T
            ],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return [
        np.ascontiguousarray(subvectors)
        for subvectors in np.split(
            points, points.shape[1] // SUBSPACE_DIMENSIONS, axis=1
        )
    ]


class IvfPqIndex(NamedTuple):
    centroids: np.ndarray
    """One coarse centroid per inverted list."""
    codebooks: np.ndarray
    """One codebook of residual codewords per subspace."""

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> IvfPqIndex:
        centroids = _k_means(sample, num_lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _k_means(subvectors, _NUM_CODEWORDS)
                    for subvectors in _split_subspaces(residuals)
                ]
            ),
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and its L2 reconstruction error."""
        subspaces = list(
            zip(
                _split_subspaces(points - self.centroids[list_ids]),
                self.codebooks,
                strict=True,
            )
        )
        codes = [
            _nearest_centroids(subvectors, codebook)
            for subvectors, codebook in subspaces
        ]
        error_vectors = np.hstack(
            [
                subvectors - codebook[code]
                for (subvectors, codebook), code in zip(subspaces, codes, strict=True)
            ]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            error_vectors, axis=1
        )

    def probes(
        self, points: np.ndarray, radius: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each point's assigned inverted list and all the lists it must probe, including the assigned one.

        If two points within ``radius`` are in different lists, they lie on opposite sides of the hyperplane between the
        centroids, so one of them is within half the radius of it. Probing across all such hyperplanes is sufficient.
        """
        list_ids, probes = [], []
        for batch in _split_into_batches(points, self.centroids):
            distances = _squared_distances(batch, self.centroids)
            list_ids.append(distances.argmin(axis=1))
            centroid_distances = np.sqrt(
                np.abs(_squared_distances(self.centroids[list_ids[-1]], self.centroids))
                + _DISTANCE_TOLERANCE
            )
            probes += map(
                np.flatnonzero,
                distances - distances.min(axis=1, keepdims=True)
                <= radius * centroid_distances + _DISTANCE_TOLERANCE,
            )
        return np.concatenate(list_ids), probes

    def may_be_within(
        self,
        radius: float,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of which encoded points in a list (rows) may be within ``radius`` of each query (columns).

        Distances are summed from per-subspace lookup tables, and are off by at most the point's reconstruction error.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = _split_subspaces(queries - self.centroids[list_id])
        for code, subvectors, codebook in zip(
            codes.T, residuals, self.codebooks, strict=True
        ):
            distances += _squared_distances(codebook, subvectors)[code]
        return distances <= np.square(radius + errors)[:, None] + _DISTANCE_TOLERANCE
