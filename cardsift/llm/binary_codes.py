"""Binary quantization of vectors, using the signs of their coordinates after a learned rotation.

The rotation is fitted by iterative quantization (Gong and Lazebnik, 2011), which aligns the data with the vertices
of the hypercube, so that few coordinates are near zero and similar vectors rarely differ in a sign bit.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

MAX_BITS = 64

_PROBABILITY_STEPS = 1024


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a matrix of L2-normalized row vectors. Inputs must be finite, non-zero and of equal dimension."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@cache
def _binomial_quantiles(n_bits: int, confidence: float) -> list[int]:
    """Return the `confidence` quantile of the Hamming distance for evenly spaced bit-flip probabilities."""
    flip_probs = np.linspace(0, 1, _PROBABILITY_STEPS + 1)[:, None]
    flip_counts = np.arange(n_bits + 1)
    coefficients = np.array(
        [math.comb(n_bits, count) for count in flip_counts], np.float64
    )
    cdf = np.cumsum(
        coefficients
        * flip_probs**flip_counts
        * (1 - flip_probs) ** (n_bits - flip_counts),
        axis=1,
    )
    return np.minimum((cdf < confidence).sum(axis=1), n_bits).tolist()


@dataclass(frozen=True, eq=False)
class Coder:
    """Binary quantizer that encodes unit vectors as the signs of `(vector - centre) @ rotation`."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0, iterations: int = 30) -> "Coder":
        """Fit by alternately quantizing the sample and updating the rotation to minimize quantization error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        n_dimensions = sample.shape[1]
        random_matrix = np.random.default_rng(seed).standard_normal(
            (n_dimensions, min(n_dimensions, MAX_BITS))
        )
        rotation = np.linalg.qr(random_matrix)[0]
        for _ in range(iterations):
            signs = np.where(centred @ rotation > 0, 1.0, -1.0)
            u, _, vt = np.linalg.svd(centred.T @ signs, full_matrices=False)
            rotation = u @ vt
        return cls(centre, rotation)

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        sign_bits = ((unit_vectors - self.centre) @ self.rotation > 0).astype(np.uint64)
        return np.bitwise_or.reduce(
            sign_bits << np.arange(self.n_bits, dtype=np.uint64), axis=1
        ).view(np.int64)

    def radius(
        self, unit_vector: np.ndarray, cosine_similarity: float, confidence: float
    ) -> int:
        """Return the Hamming radius that covers a neighbour at `cosine_similarity` with the given confidence.

        The bit-flip probability is proportional to the angle between `unit_vector` and the neighbour after centring.
        """
        centred = unit_vector - self.centre
        squared_norm = float(centred @ centred)
        if confidence >= 1 or 1 - cosine_similarity >= 2 * squared_norm:
            return self.n_bits
        flip_prob = (
            math.acos(min(1.0, 1 - (1 - cosine_similarity) / squared_norm)) / math.pi
        )
        return _binomial_quantiles(self.n_bits, confidence)[
            math.ceil(flip_prob * _PROBABILITY_STEPS)
        ]
