"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007)
approximate a Gaussian kernel. Each partition computes a partial sum of the normal equations, whose
size depends only on the number of features. Isotonic regression on leave-one-out scores then
calibrates the ridge scores to probabilities. Scoring is one pass over the texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, avg, count, stddev_pop, zeroifnull

from tillstream.llm.batches import (
    Batches,
    map_batches,
    map_text,
    sum_over_partitions,
    split_text_batches,
)
from tillstream.llm.learning import (
    MAX_EXAMPLES,
    collect_matrix,
    fit_isotonic,
    sample_labelled_examples,
)
from tillstream.llm.ragged import Ragged
from tillstream.llm.words import Words, hash_shingles
from tillstream.scratch import workspace

THRESHOLD = 0.5

# Regex for each word type; the statistic is the fraction of a document's words that match it.
WORD_TYPE_PATTERNS = {
    "shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}\p{Ll}",
    "letterless_words": r"^\PL*$",
    "numeric_words": r"\pN",
    "symbol_words": r"[#$%&*+<=>@\\^_`{|}~]",
    "exclaimed_words": r"[!?]$",
    "sentence_ends": r"\.$",
    "clause_ends": r"[,;:]$",
    "short_words": r"^\pL{1,3}$",
}
STATISTICS = (
    "text_length",
    "word_length",
    "line_length",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    *WORD_TYPE_PATTERNS,
)

_LENGTH_HALF_SATURATION = 10
_CALIBRATION_STEPS = 200


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTICS`` in [0, 1] for each full text, all zeros if it has no words.

    Length features saturate, so a text longer than any training example resembles the long ones.
    """
    text = Ragged.of_bytes(texts)
    words = Words.between_spaces(text)
    lines = Words.where(text, text.values != ord("\n")).codes
    codes = words.codes
    word_counts = np.maximum(words.codes.lengths, 1)

    def saturate(length: np.ndarray) -> np.ndarray:
        return length / (length + _LENGTH_HALF_SATURATION)

    def duplicate_ratio(items: Ragged) -> np.ndarray:
        return (items.lengths - items.as_sets().lengths) / np.maximum(items.lengths, 1)

    def word_mean(vocab_values: pa.Array) -> np.ndarray:
        return (
            codes.count(vocab_values.to_numpy(zero_copy_only=False)[codes.values])
            / word_counts
        )

    repeats_previous = np.zeros(len(codes.values) + 1, bool)
    repeats_previous[1:-1] = codes.values[1:] == codes.values[:-1]
    repeats_previous[codes.offsets] = False
    vocab = words.vocabulary.cast(pa.string())
    return np.column_stack(
        [
            saturate(codes.lengths),
            saturate(word_mean(pc.utf8_length(vocab))),
            saturate(codes.lengths / np.maximum(lines.lengths, 1)),
            codes.count(repeats_previous[:-1]) / word_counts,
            duplicate_ratio(codes),
            duplicate_ratio(
                hash_shingles(
                    Ragged(codes.values.astype(np.uint64) + 1, codes.offsets), 3
                )
            ),
            duplicate_ratio(lines) * (codes.lengths > 0),
            *(
                word_mean(pc.match_substring_regex(vocab, pattern))
                for pattern in WORD_TYPE_PATTERNS.values()
            ),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(centre), n_features)) / length_scales[:, None]
        )
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.sqrt(2 / len(self.phases)) * cosines


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and a calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null is scored as empty text."""
        return map_text(text, lambda texts: pa.array(self.predict(texts)), "double")

    def predict(self, texts: pa.Array) -> np.ndarray:
        raw_scores = self.features(compute_document_statistics(texts)) @ self.weights
        return np.interp(raw_scores, self.ridge_scores, self.probabilities).round(9)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 1.25,
    l2_penalty: float = 0.05,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` on at most ``max_examples`` labelled documents.

    The kernel width is ``bandwidth`` times the typical distance of a document from the mean.
    Null labels, unmatched labels and ids with conflicting labels are ignored; duplicate documents
    each count. With a single class every score equals that class, and with no labels it is 0.5.
    Identical texts get identical scores. Only ``doc_id``, ``text`` and ``quality`` are read.
    """

    def extract_statistics(batches: Batches) -> Iterator[list]:
        for batch in split_text_batches(batches):
            yield [
                *np.ascontiguousarray(compute_document_statistics(batch["text"]).T),
                batch["label"],
            ]

    schema = "".join(f"{name} double, " for name in STATISTICS) + "label int"
    labelled_texts = sample_labelled_examples(
        documents, labels, "quality", max_examples
    )
    with workspace(documents.sparkSession) as materialize:
        examples = materialize(map_batches(labelled_texts, extract_statistics, schema))
        moments = examples.agg(
            *(
                zeroifnull(agg(name))
                for agg in (avg, stddev_pop)
                for name in examples.columns
            )
        )
        (*means, base_rate), (*stddevs, _) = (
            collect_matrix(moments).reshape(2, -1).round(9)
        )
        length_scales = bandwidth * np.sqrt(len(STATISTICS)) * np.maximum(stddevs, 0.05)
        feature_map = FourierFeatures.draw(
            np.array(means), length_scales, n_features, seed
        )

        gram, rhs = _build_normal_equations(examples, feature_map, base_rate)
        gram_inverse = np.linalg.inv(gram + l2_penalty * np.eye(n_features))
        weights = gram_inverse @ rhs
        calibration = _fit_calibration(
            examples, feature_map, base_rate, gram_inverse, weights
        )
    return QualityModel(feature_map, weights, *calibration)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, preserving all columns."""
    return documents.where(model.score("text") >= threshold)


def _featurize_batches(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        *statistics, labels = (column.to_numpy() for column in batch.columns)
        yield feature_map(np.column_stack(statistics)), labels


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    dim = len(feature_map.phases)

    def sum_batches(batches: Batches) -> np.ndarray:
        total = np.zeros((dim, dim + 1))
        for features, labels in _featurize_batches(batches, feature_map):
            total += features.T @ np.column_stack([features, labels - base_rate])
        return total.ravel()

    total = sum_over_partitions(
        examples, sum_batches, dim * (dim + 1), np.float64
    ).reshape(dim, -1)
    return total[:, :-1], total[:, -1]


def _fit_calibration(
    examples: DataFrame,
    feature_map: FourierFeatures,
    base_rate: float,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the examples' leave-one-out scores."""

    def score_leave_one_out(batches: Batches) -> Iterator[list]:
        for features, labels in _featurize_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
            yield [
                (features @ weights - leverage * (labels - base_rate)) / (1 - leverage),
                labels,
            ]

    scored = map_batches(examples, score_leave_one_out, "score double, label int")
    # Bin by arctangent so that unbounded scores map to a bounded number of bins.
    binned = scored.groupBy(F.round(atan("score") * _CALIBRATION_STEPS))
    bins, means, counts = collect_matrix(binned.agg(avg("label"), count("*"))).T
    if not len(bins):
        return np.zeros(1), np.full(1, 0.5)
    return np.tan(bins / _CALIBRATION_STEPS), fit_isotonic(means, counts)
