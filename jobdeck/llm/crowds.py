"""Detect dense clusters of near-duplicate vectors, which act as hot keys in a vector search."""

import math
from dataclasses import dataclass

import numpy as np

NO_CLUSTER = -1

# Expected number of seeds in a cluster of the minimum size.
_SEEDS_PER_CLUSTER = 4
_SEED_BATCH_SIZE = 64
# Well above the rounding error of a double-precision cosine.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Dense clusters, each containing the vectors within ``angle / 2`` of one of the unit-length ``centres``.

    By the triangle inequality, any two vectors in a cluster are within ``angle`` of each other, so their edges can be
    counted without any pairwise comparisons.
    """

    centres: np.ndarray
    angle: float

    @classmethod
    def find(cls, sample: np.ndarray, angle: float, min_size: int) -> "Crowds":
        """Find clusters with at least ``min_size`` members in a randomly ordered ``sample`` of unit vectors."""
        seeds = sample[: _SEEDS_PER_CLUSTER * len(sample) // min_size]
        seed_batches = np.split(
            seeds, range(_SEED_BATCH_SIZE, len(seeds), _SEED_BATCH_SIZE)
        )
        neighbour_counts = np.concatenate(
            [
                (batch @ sample.T >= math.cos(angle)).sum(axis=1)
                for batch in seed_batches
            ]
        )
        centres, visited = [], np.zeros(len(sample), bool)
        for seed_index in np.flatnonzero(neighbour_counts >= min_size):
            if not visited[seed_index]:
                is_neighbour = (
                    sample @ sample[seed_index] >= math.cos(angle) - _ROUNDING_TOLERANCE
                )
                visited |= is_neighbour
                centre = sample[is_neighbour].sum(axis=0)
                centre /= np.linalg.norm(centre) or 1
                if np.count_nonzero(sample @ centre >= math.cos(angle / 2)) >= min_size:
                    centres.append(centre)
        return cls(np.reshape(centres, (-1, sample.shape[1])), angle)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cluster id and a mask of the other clusters it must search for matches.

        Clustered vectors search only clusters with a lower id. Unclustered vectors search every cluster in range.
        """
        cosines = vectors @ self.centres.T
        num_clusters = len(self.centres)
        is_member = cosines >= math.cos(self.angle / 2) + _ROUNDING_TOLERANCE
        cluster_ids = np.where(is_member, np.arange(num_clusters), num_clusters).min(
            axis=1, initial=num_clusters
        )
        in_range = (
            cosines >= math.cos(min(1.5 * self.angle, math.pi)) - _ROUNDING_TOLERANCE
        )
        return np.where(
            cluster_ids < num_clusters, cluster_ids, NO_CLUSTER
        ), in_range & (np.arange(num_clusters) < cluster_ids[:, None])
