"""Binary codes for Hamming search, using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Unit vectors are centred and projected onto their principal components. A learned rotation then
minimises their distance to the vertices of a binary hypercube, which balances the bits; the signs
form the code. Concatenating rotations from several random initialisations allows codes with more
bits than the vectors have dimensions.

Multi-index hashing (Norouzi, Punjani and Fleet, 2012) indexes each disjoint substring of a code in
its own hash table. Two codes whose Hamming distance is less than the number of tables always
collide in at least one, and most slightly more distant pairs do too. The number of tables needed
for a target recall is estimated on held-out vectors, each paired with a synthetic neighbor exactly
at the similarity threshold.
"""

from typing import NamedTuple

import numpy as np

SKETCH_BITS = 64
MAX_ROTATIONS = 32
ROTATION_STEPS = 50

_TRIAL_PAIRS = 4_000
_TRIALS_PER_VECTOR = 8
# Fraction of the false-negative budget allocated to the sketch distance filter.
_SKETCH_MISS_SHARE = 0.2


class CodeBook(NamedTuple):
    """Encoding parameters, and the ``recall`` measured for pairs at the similarity threshold.

    A pair is a candidate if it shares a substring and its sketches (the first 64 bits of each
    code) are within Hamming distance ``radius``.
    """

    mean: np.ndarray
    planes: np.ndarray
    tables: int
    substring_bits: int
    radius: int
    recall: float

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's sketch and row of substrings, packed as 64-bit integers."""
        bits = (unit_vectors - self.mean) @ self.planes > 0
        substrings = _split_substrings(bits, self.substring_bits)[:, : self.tables]
        return _pack_bits(bits[:, :SKETCH_BITS]), _pack_bits(substrings)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.einsum("...i,i", bits, np.int64(1) << np.arange(bits.shape[-1]))


def _split_substrings(bits: np.ndarray, length: int) -> np.ndarray:
    count = bits.shape[1] // length if length else 1
    return bits[:, : count * length].reshape(len(bits), count, length)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def _build_trial_vectors(
    held_out: np.ndarray, unit_vectors: np.ndarray, rng: np.random.Generator
):
    """Build the recall evaluation set from held-out vectors, padded with random interpolations.

    The padding is needed because a small held-out set may lie entirely far from the hyperplanes.
    """
    weights = rng.random((_TRIAL_PAIRS, 1))
    left, right = (rng.choice(unit_vectors, _TRIAL_PAIRS) for _ in range(2))
    interpolated = normalize_rows(weights * left + (1 - weights) * right)
    return np.vstack([*[held_out] * _TRIALS_PER_VECTOR, interpolated])[:_TRIAL_PAIRS]


def _sample_neighbors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample one neighbor per row at similarity ``cosine``, in a direction the data varies in."""
    offsets = rng.permutation(unit_vectors) - rng.permutation(unit_vectors)
    offsets += 1e-6 * rng.normal(size=unit_vectors.shape)
    offsets -= (offsets * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalize_rows(offsets)


def _estimate_recalls(
    bit_flips: np.ndarray, substring_bits: int, recall: float
) -> tuple[int, np.ndarray]:
    """Return the sketch Hamming radius and the estimated recall for each number of tables."""
    distances = bit_flips[:, :SKETCH_BITS].sum(axis=1)
    radius = int(
        np.quantile(distances, 1 - _SKETCH_MISS_SHARE * (1 - recall), method="higher")
    )
    collisions = np.logical_or.accumulate(
        ~_split_substrings(bit_flips, substring_bits).any(axis=2), axis=1
    )
    return radius, (collisions & (distances <= radius)[:, None]).mean(axis=0)


def fit_code_book(
    unit_vectors: np.ndarray,
    cosine: float,
    recall: float,
    substring_bits: int,
    seed: int = 0,
) -> CodeBook:
    """Fit the shortest code that achieves ``recall`` at similarity ``cosine`` on the given sample.

    If the longest code still misses the target, the substring length is reduced. At zero bits all
    vectors collide, so the target recall is always reached.
    """
    rng = np.random.default_rng(seed)
    is_held_out = np.arange(len(unit_vectors)) % 4 == 0
    training = unit_vectors[~is_held_out] if len(unit_vectors) > 1 else unit_vectors
    mean = training.mean(axis=0)
    components = np.linalg.svd(training - mean, full_matrices=False)[2][:SKETCH_BITS].T
    trials = _build_trial_vectors(unit_vectors[is_held_out], unit_vectors, rng)
    train_points, trial_points, neighbor_points = (
        (rows - mean) @ components
        for rows in (training, trials, _sample_neighbors_at_cosine(trials, cosine, rng))
    )

    rotations = [learn_rotation(train_points, rng)]
    while True:
        stacked_rotations = np.hstack(rotations)
        bit_flips = (trial_points @ stacked_rotations > 0) != (
            neighbor_points @ stacked_rotations > 0
        )
        radius, recalls = _estimate_recalls(bit_flips, substring_bits, recall)
        if len(passing_indices := np.flatnonzero(recalls >= recall)):
            num_tables = int(passing_indices[0]) + 1
            planes = components @ stacked_rotations
            return CodeBook(
                mean,
                planes,
                num_tables,
                substring_bits,
                radius,
                recalls[num_tables - 1],
            )
        if len(rotations) < MAX_ROTATIONS:
            rotations.append(learn_rotation(train_points, rng))
        else:
            substring_bits -= 1
