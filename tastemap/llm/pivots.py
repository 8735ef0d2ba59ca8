"""Vector signatures made of each vector's nearest pivots, where the pivots are random directions.

With random pivots, whether two vectors share pivots depends only on their angle, not on the rest of the table. Pivots
sampled from the data would concentrate in large groups of near duplicates and split them up.

Real embeddings are biased towards a common direction, which would skew the inverted lists towards the few pivots near
it. Mean-centring spreads them over all pivots again, but widens the angle between near duplicates, so signatures must
be longer. Calibration on a bounded sample determines how much longer, and whether centring is cheaper overall.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Minimum recall for a centred index, measured on synthetic pairs built from the sample at exactly the threshold.
MIN_TRIAL_RECALL = 0.99

_WIDENING_FACTORS = (1, 1.5, 2, 3, 4)
# Below this mean cosine similarity, the inverted lists are balanced without centring.
_NEGLIGIBLE_BIAS = 0.02
_CELLS_PER_PRODUCT = 2**21


@dataclass(frozen=True)
class PivotSettings:
    """Index parameters. The defaults give about 99 % recall at a cosine similarity of 0.9, and more above that.

    ``n_pivots`` defaults to 16 times the square root of the number of distinct vectors. A signature has
    ``n_described`` pivots, and the vector is indexed under the first ``n_listed``. Candidate pairs must share at least
    ``min_shared`` pivots. ``centre`` is subtracted from the unit vectors; if it is not set, :func:`calibrate_settings`
    chooses it from a sample of ``n_sampled`` vectors.
    """

    n_pivots: int | None = None
    n_described: int = 24
    n_listed: int = 8
    min_shared: int = 4
    seed: int = 42
    centre: tuple[float, ...] = ()
    n_sampled: int = 1024

    def __post_init__(self) -> None:
        in_range = all(
            1 <= value <= self.n_described for value in (self.n_listed, self.min_shared)
        )
        if not in_range or self.n_described > (self.n_pivots or self.n_described):
            raise ValueError(
                "n_listed and min_shared must be from 1 to n_described, and that at most n_pivots"
            )


def nearest_pivots(vectors: np.ndarray, settings: PivotSettings) -> np.ndarray:
    """Return the ids of each vector's nearest pivots by angle, nearest first."""
    shape = vectors.shape[1], settings.n_pivots
    pivots = np.random.default_rng(settings.seed).standard_normal(
        shape, dtype=np.float32
    )
    pivots /= np.linalg.norm(pivots, axis=0)
    queries = (
        _l2_normalize(vectors) - settings.centre
        if len(settings.centre) == vectors.shape[1]
        else rescale_vectors(vectors)
    )
    nearest = []
    for chunk in np.array_split(
        queries, len(vectors) * settings.n_pivots // _CELLS_PER_PRODUCT + 1
    ):
        distances = -chunk.astype(np.float32) @ pivots
        top_k = np.argpartition(distances, settings.n_described - 1, axis=1)[
            :, : settings.n_described
        ]
        order = np.argsort(
            np.take_along_axis(distances, top_k, axis=1), axis=1, kind="stable"
        )
        nearest.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(nearest).astype(np.int32)


def calibrate_settings(
    sample: np.ndarray, min_cosine: float, settings: PivotSettings
) -> PivotSettings:
    """Return the centred settings with the shortest signature that reaches ``MIN_TRIAL_RECALL`` on the sample.

    Fall back to ``settings`` unless centring reduces the number of comparisons between non-matching vectors.
    """
    unit_vectors = np.random.default_rng(settings.seed).permutation(
        np.unique(_l2_normalize(sample), axis=0)
    )
    centre = unit_vectors.mean(axis=0)
    if 2 * len(unit_vectors) < settings.n_sampled or centre @ centre < _NEGLIGIBLE_BIAS:
        return settings
    sizes = [
        (round(factor * settings.n_described), round(factor * settings.n_listed))
        for factor in _WIDENING_FACTORS
    ]
    trials = [
        replace(
            settings,
            centre=tuple(centre.tolist()),
            n_described=n_described,
            n_listed=n_listed,
        )
        for n_described, n_listed in sizes
        if n_described <= settings.n_pivots
    ]
    sample_pivots, rotated_pivots = (
        nearest_pivots(side, trials[-1])
        for side in (unit_vectors, _rotate_to_cosine(unit_vectors, min_cosine))
    )
    best = next(
        (
            trial
            for trial in trials
            if _estimate_recall(sample_pivots, rotated_pivots, trial)
            >= MIN_TRIAL_RECALL
        ),
        None,
    )
    if best is None:
        return settings

    def count_collisions(signatures: np.ndarray, trial: PivotSettings) -> float:
        list_pivots = signatures[:, : trial.n_listed]
        return count_shared_pivots(list_pivots, list_pivots)[
            unit_vectors @ unit_vectors.T < min_cosine
        ].sum()

    return (
        best
        if count_collisions(sample_pivots, best)
        < count_collisions(nearest_pivots(unit_vectors, settings), settings)
        else settings
    )


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a matrix with the number of pivots shared by each row of ``left`` and each row of ``right``."""
    common = np.intersect1d(left, right)

    def to_incidence_matrix(pivots: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(np.isin(pivots, common))
        matrix = np.zeros((len(pivots), len(common)), dtype=np.float32)
        matrix[rows, np.searchsorted(common, pivots[rows, columns])] = 1
        return matrix

    return to_incidence_matrix(left) @ to_incidence_matrix(right).T


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, which preserves cosines and avoids overflow in squares."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = rescale_vectors(vectors)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _rotate_to_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector towards the next one so that its similarity to the original equals ``cosine``."""
    next_vectors = np.roll(unit_vectors, -1, axis=0)
    orthogonal = _l2_normalize(
        next_vectors
        - unit_vectors * (next_vectors * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _estimate_recall(
    left: np.ndarray, right: np.ndarray, settings: PivotSettings
) -> float:
    def count_shared(top_k: int) -> np.ndarray:
        return (left[:, :top_k, None] == right[:, None, :top_k]).sum(axis=(1, 2))

    return np.mean(
        (count_shared(settings.n_listed) > 0)
        & (count_shared(settings.n_described) >= settings.min_shared)
    )
