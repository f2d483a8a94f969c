import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows
from tillstream.llm import jaccard, shingle_sets
from tillstream.llm.ragged import Ragged


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    pairs = combinations(sets.items(), 2)
    return {
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    }


def brute_force_clusters(texts, width, threshold):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    links, component_ids = find_similar_pairs(sets, Fraction(str(threshold))), {
        key: key for key in sets
    }
    for a, b in links:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            key: low if root == high else root for key, root in component_ids.items()
        }
    return [
        (
            key,
            len(shingles),
            component_ids[key],
            (
                min(other for other in sets if sets[other] == shingles)
                if shingles
                else key
            ),
            sum(key in link for link in links),
        )
        for key, shingles in sets.items()
    ]


def corpus():
    """Generate near-duplicate clusters and chains around the threshold, plus unrelated texts."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two WORDS", "Émile", "émile"]

    def apply_random_edits(base_words, num_edits):
        words = list(base_words)
        for _ in range(num_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 2)] = generate_words(rng, rng.randint(0, 2))
        return words

    shared_suffix = generate_words(rng, 60)
    for size, num_copies in [
        (100, 150),
        (40, 30),
        (12, 20),
        (200, 8),
        (80, 3),
        (9000, 2),
    ]:
        base_words = generate_words(rng, size)
        texts += [
            " ".join(apply_random_edits(base_words, rng.randint(0, 5)))
            for _ in range(num_copies)
        ]
    chain_words = generate_words(rng, 200)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 4)]
    texts += [
        " ".join(generate_words(rng, rng.randint(0, 30)) + shared_suffix)
        for _ in range(40)
    ]
    # Boundary cases: word-trigram Jaccard similarity of exactly 0.9, and just below it.
    texts += [" ".join(f"w{n}" for n in range(size)) for size in (22, 20)]
    texts += [" ".join(f"v{n}" for n in range(size)) for size in (21, 19)]
    return dict(zip(rng.sample(range(-50, 2000), len(texts)), texts))


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from("abcdefghijkl"), min_size=1), min_size=2, max_size=8
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_adaptive_prefix_filter_has_no_false_negatives(word_lists, threshold):
    levels = np.random.default_rng(0).integers(0, 40, 64, np.uint8)
    sets = shingle_sets.build_ordered_sets(
        pa.array(map(" ".join, word_lists)), 1, levels
    )
    links = shingle_sets.TileJoin(sets, threshold).links(len(word_lists))
    expected = find_similar_pairs(dict(enumerate(map(set, word_lists))), threshold)
    assert {(a, b) for a, neighbors in links for b in neighbors} == expected


def test_adaptive_prefix_extends_over_rare_shingles_only():
    rare = list(range(100))
    common = [200 << 56 | n for n in range(100)]
    sets = Ragged.of_lists([rare, rare[:11] + common[11:], []], np.uint64)
    prefixes, min_matches = shingle_sets.compute_adaptive_prefixes(
        sets, Fraction(9, 10)
    )
    assert min_matches[0] > 1 and min_matches[1:].tolist() == [1, 0]
    assert prefixes.lengths.tolist() == [10 + min_matches[0], 11, 0]


@pytest.mark.parametrize(
    ("width", "threshold", "block_weight", "count_links"),
    [
        (3, 0.9, jaccard.BLOCK_WEIGHT, False),
        (3, 0.9, 20_000, False),
        (5, 0.8, 30_000, True),
    ],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, width, threshold, block_weight, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", block_weight)
    docs = documents(spark, corpus().items(), ["size", "group", "component_id"])
    clusters_df = jaccard.cluster_near_duplicates(docs, width, threshold, count_links)
    expected = brute_force_clusters(corpus(), width, threshold)
    assert_same_rows(
        clusters_df, [row if count_links else row[:-1] for row in expected]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (8, None),
        (9, ""),
        (10, "c"),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, rows, ["row", "place"])
    )
    expected = [(3, "a b"), (None, "a b"), (8, None), (9, ""), (10, "c")]
    assert_same_rows(deduplicated_df, [(*row, "extra", "extra") for row in expected])


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_near_duplicates(documents(spark, [])).collect() == []
