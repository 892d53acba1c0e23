"""Maximum inner product search in a block of vectors, using query-aware LSH collision counting (Huang et al., 2015).

Vectors are scaled by the block's largest norm and augmented with one extra dimension so that they lie on the
unit sphere, where a larger inner product with a query means a smaller distance to it.
"""

from __future__ import annotations

import math

import numpy as np

from txnrisk.ml.batches import register_pickle_by_value

_INITIAL_RADIUS = 0.25
# Small enough for a batch of vectors to stay in the CPU cache between gathering and scoring.
_VERIFY_BATCH_SIZE = 256
# Probability that a point's distance to the query under a Gaussian projection is at most its true distance.
_COLLISION_PROBABILITY = math.erf(math.sqrt(0.5))


def binomial_quantile(trials: int, probability: float, quantile: float) -> int:
    """Return the smallest number of successes whose cumulative probability is at least ``quantile``."""
    cumulative = 0.0
    for successes in range(trials):
        cumulative += (
            math.comb(trials, successes)
            * probability**successes
            * (1 - probability) ** (trials - successes)
        )
        if cumulative >= quantile:
            return successes
    return trials


class CollisionIndex:
    """An LSH index with one sorted array per random projection.

    ``miss_rate`` is the false negative rate for vectors within the search radius.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_projections: int,
        miss_rate: float,
        seed: int,
    ) -> None:
        self._ids, self._vectors = ids, vectors
        self._needed = binomial_quantile(
            num_projections, _COLLISION_PROBABILITY, miss_rate
        )
        self._directions = np.random.default_rng(seed).standard_normal(
            (num_projections, vectors.shape[1] + 1)
        )
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._scale = norms.max()
        unit_vectors = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        projected = self._directions @ unit_vectors.T
        order = np.argsort(projected, axis=1)
        # Shift the arrays into disjoint value ranges and concatenate them, so one searchsorted call covers them all.
        self._extent = np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 4 * self._extent * np.arange(num_projections)
        self._values = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids)), axis=1)
        self._offsets = np.empty_like(self._ranks)
        self._inside = np.empty(order.shape, bool)

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and exact scores of the top ``k`` vectors found, and the number of candidates verified.

        The windows around the query's projections expand until the ``k``-th best result is within their radius.
        """
        norm = np.hypot.reduce(query, initial=0)
        centers = self._directions[:, :-1] @ (query / norm)
        is_pending = self._ids != query_id
        ids = self._ids[:0]
        scores = np.zeros(0)
        num_verified = 0
        radius = _INITIAL_RADIUS
        while is_pending.any():
            candidates = np.flatnonzero(
                is_pending & (self.collisions(centers, radius) >= self._needed)
            )
            is_pending[candidates], num_verified = False, num_verified + len(candidates)
            # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
            exact_scores = [
                np.einsum(
                    "ij,j->i",
                    self._vectors.take(
                        candidates[start : start + _VERIFY_BATCH_SIZE], axis=0
                    ),
                    query,
                )
                for start in range(0, len(candidates), _VERIFY_BATCH_SIZE)
            ]
            ids, scores = _top_k(
                np.append(ids, self._ids[candidates]),
                np.concatenate([scores, *exact_scores]),
                k,
            )
            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1] / norm / self._scale, 0))
                if len(ids) == k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(2 * radius, kth_distance)
        return ids, scores, num_verified

    def collisions(self, centers: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the projections in which it falls within ``radius`` of the center."""
        low = self._places(centers - radius)
        high = self._places(centers + radius)
        # Ranks are unsigned, so those below a window wrap around to values larger than its width.
        in_window = np.less(
            np.subtract(self._ranks, low, out=self._offsets),
            high - low,
            out=self._inside,
        )
        return in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centers))
        )

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the rank of each value in its projection's sorted array, as a column vector."""
        positions = np.searchsorted(
            self._values, values.clip(-self._extent, self._extent) + self._shifts
        )
        return (positions - len(self._ids) * np.arange(len(values))).astype(
            self._ranks.dtype
        )[:, None]


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


register_pickle_by_value(__name__)
