"""SetSketch (Ertl, 2021): registers that can be merged like HyperLogLog's and compared like MinHash's.

Each element generates an increasing sequence of exponentially spaced values, each assigned to a random register.
A register stores the truncated negative logarithm of its minimum value. The sketch of a union is therefore the
element-wise maximum of the sketches, and the register collision probability approximates the Jaccard similarity.
"""

import numpy as np

from weirhouse.llm.arrays import offsets_to_parent_indices

# With this base and rate, 16 bits cover sets of any size, and disjoint sets collide in 1 in 4,000 registers.
BASE = 1.001
RATE = 20.0
REGISTER = np.uint16

_MAX_DRAWS = 1 << 19


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, using its published constants."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return a row of `num_registers` registers for each set of 64-bit hashes. An empty set gets all zeros.

    Sampling stops for an element once its values exceed all register minima of its set, so most need only one draw.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_indices = offsets_to_parent_indices(offsets)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        batch_size = max(1, min(num_draws, _MAX_DRAWS // len(elements)))
        bits = splitmix64(
            elements
            + splitmix64(np.arange(num_draws, num_draws + batch_size, dtype=np.uint64))[
                :, None
            ]
        )
        increments = -np.log(((bits >> np.uint64(24)) + 0.5) / 2**40) / (
            RATE * num_registers
        )
        increments[0] += last_values
        values = np.cumsum(increments, axis=0)
        register_indices = (bits & np.uint64(0xFFFFFF)).astype(
            np.int64
        ) * num_registers >> 24
        np.minimum.at(
            minima.reshape(-1),
            (set_indices * num_registers + register_indices).ravel(),
            values.ravel(),
        )
        is_active = values[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_values = values[-1, is_active]
        num_draws = num_draws + batch_size
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, np.iinfo(REGISTER).max)
        .astype(REGISTER)
    )


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's maximum-likelihood Jaccard estimate and its log-likelihood ratio against `threshold`.

    The likelihood accounts for the set sizes and for which side is larger in each unequal register, so it is more
    accurate than using the fraction of equal registers alone.
    """
    num_registers = left.shape[1]
    num_greater = np.count_nonzero(left > right, axis=1)
    num_less = np.count_nonzero(left < right, axis=1)
    u = left_sizes / (left_sizes + right_sizes)
    v = 1 - u

    def log_likelihood(similarity: np.ndarray | float) -> np.ndarray:
        mismatch_probs = [
            -np.log1p(-diff_fraction * (BASE - 1) / BASE) / np.log(BASE)
            for diff_fraction in (u - v * similarity, v - u * similarity)
        ]
        outcomes = zip(
            (num_greater, num_less, num_registers - num_greater - num_less),
            (*mismatch_probs, 1 - sum(mismatch_probs)),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    # For a base this close to 1, the likelihood is maximized at the smaller root of a quadratic.
    left_term = u**2 * (num_registers - num_greater)
    right_term = v**2 * (num_registers - num_less)
    sqrt_discriminant = np.sqrt(
        (left_term - right_term) ** 2 + 4 * num_greater * num_less * (u * v) ** 2
    )
    estimate = (left_term + right_term - sqrt_discriminant) / (
        2 * num_registers * u * v
    )
    return estimate, log_likelihood(estimate) - log_likelihood(threshold)
