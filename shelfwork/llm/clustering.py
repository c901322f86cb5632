"""Spherical k-means over a bounded sample of vectors."""

from __future__ import annotations

import numpy as np

ITERATIONS = 12


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def spherical_kmeans(
    unit_vectors: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Cluster unit vectors and return at most `num_clusters` normalized centroids. Empty clusters are dropped."""
    centroids = unit_vectors[
        np.random.default_rng(seed).permutation(len(unit_vectors))[:num_clusters]
    ]
    for _ in range(ITERATIONS):
        labels = (unit_vectors @ centroids.T).argmax(axis=1)
        centroids = normalize_rows(
            np.stack(
                [
                    unit_vectors[labels == label].sum(axis=0)
                    for label in np.unique(labels)
                ]
            )
        )
    return centroids
