"""Sampling and optimization helpers for fitting small models on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

_RANK_RANGE = 1 << 62


def bounded_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Sample up to `size` distinct rows with the lowest `rank`, a new column derived from `row_hash`.

    The sample is independent of partitioning. Rows ranked well past the cutoff are filtered out before the shuffle.
    """
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    ranked = df.withColumn("rank", pmod(row_hash, lit(_RANK_RANGE))).where(
        col("rank") < int(fraction * _RANK_RANGE)
    )
    return ranked.distinct().orderBy("rank", *df.columns).limit(size)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, size: int, key: str, text: str
) -> DataFrame:
    """Sample up to `size` keys labelled 0 or 1 and return `rank`, `label` and `text` for the matching documents.

    Only the sampled labels are broadcast, so no text is shuffled.
    """
    keyed_labels = labels.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    )
    sample = bounded_sample(
        keyed_labels.where("key IS NOT NULL AND label IN (0, 1)"),
        xxhash64("key", "label"),
        size,
    )
    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    return texts.join(broadcast(sample), "key").select("rank", "label", "text")


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 150,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search. It must return its value and gradient."""
    x = x0
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_compute_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (
            gradient @ step
        ) and step @ step > 1e-24:
            step = step / 2
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        improvement, x, (value, gradient) = value - trial[0], x + step, trial
        if improvement <= 1e-7 * max(abs(value), 1):
            break
    return x


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
