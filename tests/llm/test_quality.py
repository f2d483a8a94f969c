import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, generate_words
from tests.support import assert_same_rows
from tillstream.llm import learning, quality


def junk(rng):
    """Generate synthetic low-quality text."""
    words = generate_words(rng, rng.randint(20, 200))
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * len(words))]
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = quality.FourierFeatures.draw(
        np.ones(3), np.full(3, 2.0), 20_000, seed=0
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@settings(max_examples=100)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 9)), min_size=1, max_size=8))
def test_isotonic_fit_matches_min_max_formula(points):
    means, counts = map(np.array, zip(*points))

    def min_weighted_mean(start, index):
        ends = range(index + 1, len(points) + 1)
        return min(
            np.average(means[start:end], weights=counts[start:end]) for end in ends
        )

    expected = [
        max(min_weighted_mean(a, n) for a in range(n + 1)) for n in range(len(points))
    ]
    assert learning.fit_isotonic(means, counts) == pytest.approx(expected)


def test_statistics_are_computed_independently_per_document():
    texts = ["go go NOW!\ngo go NOW!", *EDGE_CASE_TEXTS[1:]]
    batch_stats = quality.compute_document_statistics(pa.array(texts))
    assert (
        batch_stats
        == [quality.compute_document_statistics(pa.array([t]))[0] for t in texts]
    ).all()
    stats_by_name = dict(zip(quality.STATISTICS, batch_stats[0]))
    assert (stats_by_name["doubled_words"], stats_by_name["shouted_words"]) == (
        1 / 3,
        1 / 3,
    )
    assert (stats_by_name["repeated_lines"], stats_by_name["repeated_trigrams"]) == (
        1 / 2,
        1 / 4,
    )
    assert not batch_stats[1:4].any()


def test_classifies_unseen_documents(spark):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, rng.randint(20, 200)) if n % 4 else junk(rng)
        for n in range(400)
    ]
    texts[-1] = generate_prose(rng, 30) + " | ".join(generate_words(rng, 50_000))
    rows = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = documents(spark, rows, ["label", "score"])
    model = quality.fit_quality(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )

    scored_rows = docs.select("doc_id", model.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [n for n in range(200, 400) if scores[n] < 0.5] == [*range(200, 400, 4), 399]
    assert scores[1000] == scores[1001] and scores[None] == scores[1]
    expected = [(*row, "extra", "extra") for row in rows if scores[row[0]] >= 0.5]
    assert_same_rows(quality.drop_low_quality(docs, model), expected)


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = documents(spark, [(1, "One."), (2, None), (3, "x | y")])
    model = quality.fit_quality(docs, labels(spark, known))
    assert_same_rows(docs.select(model.score()), [(score,)] * 3)


def test_sampling_respects_max_examples_and_skips_invalid_labels(spark):
    docs = documents(spark, [(n, str(n)) for n in range(6)])
    labels_df = labels(
        spark, [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    assert_same_rows(
        learning.sample_labelled_examples(docs, labels_df, "quality"),
        [("0", 1), ("1", 0)],
    )
    assert (
        learning.sample_labelled_examples(
            docs, labels_df, "quality", max_examples=1
        ).count()
        == 1
    )


def test_empty_input_returns_no_documents(spark):
    model = quality.fit_quality(documents(spark, []), labels(spark, [(1, 1)]))
    assert quality.drop_low_quality(documents(spark, []), model).collect() == []
