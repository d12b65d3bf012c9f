"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

_CODE_WORDS = 256
_SAMPLES_PER_CODE_WORD = 64
_LLOYD_STEPS = 8
_ROW_BATCH_SIZE = 2048
# Vectors per batch, sized so that their lookup tables fit in the CPU cache.
_TABLE_BATCH_SIZE = 64


@dataclass(frozen=True)
class Quantizer:
    """Inverted list centroids (``centres``) and residual ``codebooks`` indexed by (subspace, code, dimension)."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspace_dims: int) -> "Quantizer":
        """Train the centroids and residual codebooks with k-means.

        The rows of ``sample`` must be in random order, and their dimension must be a multiple of ``subspace_dims``.
        """
        centroids = _k_means(sample, lists)
        sample = sample[: _CODE_WORDS * _SAMPLES_PER_CODE_WORD]
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _k_means(subvectors, _CODE_WORDS)
                    for subvectors in _split_subspaces(residuals, subspace_dims)
                ]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's inverted list id and PQ code (one byte per subspace)."""
        list_ids = _nearest_centroids(vectors, self.centres)
        subspaces = _split_subspaces(
            vectors - self.centres[list_ids], self.codebooks.shape[2]
        )
        codes = np.column_stack(
            [
                _nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(subspaces, self.codebooks)
            ]
        )
        return list_ids, codes.astype(np.uint8)

    def decode(self, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their inverted list ids and PQ codes."""
        return self.centres[lists] + np.hstack(
            [codebook[column] for codebook, column in zip(self.codebooks, codes.T)]
        )

    def lists_within(
        self, vectors: np.ndarray, lists: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a mask of each vector's assigned list and every list whose boundary with it is at most ``margin`` away."""
        distances = _squared_distances(vectors, self.centres)
        distance_deltas = distances - np.take_along_axis(
            distances, lists[:, None], axis=1
        )
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[lists], self.centres).clip(min=0)
        )
        return distance_deltas <= 2 * margin * centroid_distances

    def reach(
        self, vectors: np.ndarray, lists: np.ndarray, codes: np.ndarray, angle: float
    ) -> np.ndarray:
        """Return each vector's squared search radius.

        This is the maximum squared distance from its reconstruction to any unit vector within ``angle`` of the original.
        """
        reconstructed = self.decode(lists, codes).astype(np.float64)
        parallel = (reconstructed * vectors).sum(axis=1)
        orthogonal = np.linalg.norm(reconstructed - parallel[:, None] * vectors, axis=1)
        max_angles = np.minimum(np.arctan2(orthogonal, parallel) + angle, np.pi)
        norms = np.hypot(parallel, orthogonal)
        return 1 + norms**2 - 2 * norms * np.cos(max_angles)

    def within_reach(
        self,
        lists: np.ndarray,
        codes: np.ndarray,
        squared_radii: np.ndarray,
        vectors: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the exact unit ``vectors`` (columns) within the search radius of each code (rows).

        Uses asymmetric distance computation, with one table lookup for the centroid and one per subspace. The squared
        norms of both sides are subtracted from ``squared_radii``, so the same lookup tables work for every list.
        """
        thresholds = (squared_radii - 1 - (self.decode(lists, codes) ** 2).sum(axis=1))[
            :, None
        ]
        unique_lists, lists = np.unique(lists, return_inverse=True)
        centroids = self.centres[unique_lists]
        code_columns = codes.T.astype(np.intp)
        masks = []
        for batch in np.split(
            -2 * vectors, range(_TABLE_BATCH_SIZE, len(vectors), _TABLE_BATCH_SIZE)
        ):
            cross_terms = (centroids @ batch.T).take(lists, axis=0)
            for subvectors, codebook, column in zip(
                _split_subspaces(batch, self.codebooks.shape[2]),
                self.codebooks,
                code_columns,
            ):
                cross_terms += (codebook @ subvectors.T).take(column, axis=0)
            masks.append(cross_terms <= thresholds)
        return np.hstack(masks)


def _split_subspaces(vectors: np.ndarray, dims: int) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, dims).transpose(1, 0, 2)


def _squared_distances(
    row_vectors: np.ndarray, column_vectors: np.ndarray
) -> np.ndarray:
    distances = row_vectors @ (-2 * column_vectors.T)
    distances += (row_vectors**2).sum(axis=1)[:, None]
    distances += (column_vectors**2).sum(axis=1)
    return distances


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = vectors[:n_clusters].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(vectors, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T]
        )
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
