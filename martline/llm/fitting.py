"""Bounded stratified sampling and numerical helpers for training small models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from martline.llm.tasks import sanitized_text

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Sample:
    """Training texts. ``labels`` index ``classes``; ``weights`` restore the original class distribution."""

    texts: pa.Array
    classes: list
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> Sample:
    """Collect a stratified sample of up to ``max_rows`` non-empty texts, with equal class quotas.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. Texts
    longer than ``max_chars`` are cropped at a pseudorandom offset. Rows are sampled by hash from
    ``labels`` alone, so the corpus is not shuffled and the result is independent of partitioning.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = dict(
        labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier can learn at most {MAX_CLASSES} classes.")
    if not class_counts:
        return Sample(pa.array([], pa.string()), [], np.zeros(0, int), np.zeros(0))

    class_size = coalesce(
        *(when(col("label") == label, n) for label, n in class_counts.items())
    )
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * class_size
    sampled_labels = labels.filter(rank < max_rows / len(class_counts)).distinct()
    sampled_labels = sampled_labels.orderBy(rank, "label").limit(max_rows)

    max_offset = greatest(length("text") - max_chars, lit(0))
    start = pmod(xxhash64("text"), max_offset + 1).cast("int") + 1
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", sanitized_text().alias("text"))
        .filter(col("text") != "")
        .select("label", substring("text", start, max_chars).alias("text"))
        .distinct()
        .orderBy(xxhash64("text"), "label")
        .limit(max_rows)
        .toArrow()
    )
    classes, class_indices, sample_counts = np.unique(
        rows["label"].to_pylist(), return_inverse=True, return_counts=True
    )
    classes = classes.tolist()
    population_counts = np.array([class_counts[label] for label in classes], float)
    class_weights = (
        population_counts / population_counts.sum() * len(rows) / sample_counts
    )
    texts = rows["text"].combine_chunks().cast(pa.string())
    return Sample(texts, classes, class_indices, class_weights[class_indices])


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to zero over ``steps``."""

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= math.sqrt(1 - 0.99**self._taken) / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest k such that P(X < k) <= ``alpha``, for X ~ Binomial(``trials``, ``p``)."""
    cdf = 0.0
    for k in range(trials):
        cdf += math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        if cdf > alpha:
            return k
    return trials
