"""Shared classifier utilities: holdout split, training set sampling and small model fitting."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, when, xxhash64

from tillstream.llm.batches import select_id_and_text
from tillstream.scratch import store

MAX_EXAMPLES = 200_000


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Flag the third of all ids reserved for evaluation and excluded from training."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(doc_id.cast("string")) % 3).eqNullSafe(1)


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` labelled documents.

    Documents are sampled by id hash. Labels are broadcast to avoid shuffling the text. Labels
    other than 0 and 1 are ignored, as are ids with conflicting labels.
    """
    texts = select_id_and_text(documents)
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        typed_labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
        .dropna()
    )
    sample = store(valid_labels.join(texts.select("doc_id"), "doc_id", "semi"))
    if (n_labelled := sample.count()) > max_examples:
        # Prefilter so that each task does not send ``max_examples`` rows to the global limit.
        sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
        prefiltered = sample.where(sample_key <= 2 * (max_examples + 100) / n_labelled)
        sample = store(prefiltered.orderBy(sample_key, "doc_id").limit(max_examples))
    return texts.join(broadcast(sample), "doc_id").select("text", "label")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit logistic regression on distinct feature rows, weighted by their ``counts``.

    ``targets`` may be soft labels in [0, 1]. An L2 penalty of strength ``pull`` shrinks the weights
    towards ``prior``, so empty input returns ``prior``. Uses Newton's method with step halving.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = counts @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + pull * (weights - prior)
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_isotonic(means: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to weighted ``means`` by pooling adjacent violators (PAVA)."""
    pools = []
    for mean, count in zip(means, counts):
        total, width = mean * count, 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, width = np.add(pools.pop(), (total, count, width))
        pools.append((total, count, width))
    return np.array(
        [total / count for total, count, width in pools for _ in range(int(width))]
    )


def collect_matrix(df: DataFrame) -> np.ndarray:
    """Collect a small numeric DataFrame as a matrix, sorting rows so that fits are reproducible."""
    return np.array(sorted(df.collect()), float).reshape(-1, len(df.columns))
