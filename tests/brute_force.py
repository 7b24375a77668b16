"""Brute-force reference implementations for validating the distributed algorithms."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from hashlib import md5

import numpy as np

Rating = tuple[object, object, float]
Vectors = Mapping[object, np.ndarray]


def held_out(key: str) -> bool:
    """Return whether a key is in the fixed holdout set."""
    return int(md5(key.encode()).hexdigest()[:8], 16) % 10 == 0


def rank_top_k(
    scores: Mapping[object, float], k: int
) -> list[tuple[int, object, float]]:
    """Return (rank, ID, score) for the top ``k`` scores, breaking ties by ascending ID."""
    top_keys = sorted(scores, key=lambda key: (-scores[key], key))[: max(k, 0)]
    return [
        (rank, key, float(scores[key])) for rank, key in enumerate(top_keys, start=1)
    ]


def solve_ridge_vectors(
    ratings: Iterable[Rating], fixed_vectors: Vectors, penalty: float = 0.1
) -> Vectors:
    """Solve a ridge regression per first ID in the ratings, with the second IDs' vectors fixed."""
    grouped = defaultdict(list)
    for key, other_key, stars in ratings:
        grouped[key].append((fixed_vectors[other_key], stars))
    vectors = {}
    for key, observations in grouped.items():
        features, stars = map(np.array, zip(*observations))
        ridge = penalty * len(stars) * np.eye(features.shape[1])
        vectors[key] = np.linalg.solve(
            features.T @ features + ridge, features.T @ stars
        )
    return vectors


def transpose_ratings(ratings: Iterable[Rating]) -> list[Rating]:
    """Return the ratings with their two IDs swapped."""
    return [(other_key, key, stars) for key, other_key, stars in ratings]


def compute_residuals(
    ratings: Iterable[Rating], users: Vectors, businesses: Vectors
) -> list[float]:
    """Return predicted minus actual stars for ratings with both a user and a business vector."""
    return [
        users[u] @ businesses[b] - r
        for u, b, r in ratings
        if u in users and b in businesses
    ]


def find_connected_components(edges: Iterable[tuple[object, object]]) -> list[set]:
    """Return the connected components of an edge list as sets of nodes."""
    components: list[set] = []
    for edge in edges:
        overlapping = [
            component for component in components if not component.isdisjoint(edge)
        ]
        components = [
            component for component in components if component.isdisjoint(edge)
        ]
        components.append(set(edge).union(*overlapping))
    return components


def rmse(errors: Iterable[float]) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(list(errors)))))
