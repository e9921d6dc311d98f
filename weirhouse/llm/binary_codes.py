"""Binary quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

A code holds the sign bits of a rotated vector. Dividing it by its *correction factor*, the cosine similarity
between code and vector, gives an unbiased estimate of the vector. Each vector is encoded under two independent
rotations, so the dot product of one vector's first estimate and another's second is an unbiased estimate of
their cosine similarity that requires neither original vector.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_MIN_CODE_BITS = 256


def compute_num_bands(cosine: float, band_bits: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed to miss a pair at `cosine` with probability at most `miss_rate`."""
    bits = 2 * _MIN_CODE_BITS
    flip_prob = math.acos(cosine) / math.pi
    distances = range(bits + 1)
    distance_probs = np.array(
        [
            math.comb(bits, d) * flip_prob**d * (1 - flip_prob) ** (bits - d)
            for d in distances
        ]
    )
    band_miss_probs = np.array(
        [
            1 - math.comb(bits - d, band_bits) / math.comb(bits, band_bits)
            for d in distances
        ]
    )
    bands = 1
    while distance_probs @ band_miss_probs**bands > miss_rate:
        bands += 1
    return bands


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its maximum absolute value first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Coder:
    """Binary quantizer for vectors of a fixed dimension, holding two rotations and each LSH band's bit indices."""

    rotations: np.ndarray
    band_places: np.ndarray

    @classmethod
    def seeded(cls, seed: int, dimension: int, bands: int, band_bits: int) -> "Coder":
        """Build a coder from a seed. Low-dimensional vectors are rotated into a larger space to improve precision."""
        rng = np.random.default_rng([seed, dimension])
        bits = max(_MIN_CODE_BITS, 8 * math.ceil(dimension / 8))
        q, r = np.linalg.qr(rng.standard_normal((2, bits, dimension)))
        rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]
        return cls(
            rotations,
            np.array(
                [rng.choice(2 * bits, band_bits, replace=False) for _ in range(bands)]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's two codes, concatenated into one row of bits, and its two correction factors."""
        rotated = normalize_rows(vectors) @ self.rotations.transpose(0, 2, 1)
        return np.hstack(rotated > 0), np.abs(rotated).sum(axis=2).T / math.sqrt(
            rotated.shape[2]
        )

    def band_values(self, codes: np.ndarray) -> np.ndarray:
        values = np.zeros((len(codes), len(self.band_places)), np.int64)
        for bit_indices in self.band_places.T:
            values = values << 1 | codes[:, bit_indices]
        return values

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        """Reconstruct unbiased estimates of the unit vectors from their first (0) or second (1) code."""
        signs = np.hsplit(codes, 2)[code_index] * 2.0 - 1
        return (
            signs
            @ self.rotations[code_index]
            / (math.sqrt(signs.shape[1]) * factors[:, code_index, None])
        )

    def error_bounds(
        self, left: np.ndarray, right: np.ndarray, cosine: float, miss_rate: float
    ) -> np.ndarray:
        """Bound the underestimation error, with confidence `1 - miss_rate`, for pairs at or above `cosine`.

        Each quantization error is orthogonal to its vector, with a random direction and a magnitude of
        tan(arccos(factor)). The variance sums the two error-vector cross terms and the error-error term.
        """
        _, bits, dimension = self.rotations.shape
        left_tan2 = left[:, :1] ** -2.0 - 1
        right_tan2 = right[:, 1] ** -2.0 - 1
        variance = (
            (left_tan2 + right_tan2) * (1 - cosine**2)
            + left_tan2 * right_tan2 * dimension / (bits - 1)
        ) / (bits - 1)
        # Add one standard deviation because a product of errors has heavier tails than a normal distribution.
        return (1 - NormalDist().inv_cdf(miss_rate)) * np.sqrt(variance)
