import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from tillstream.llm import hamming, neighbour_graph

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def embeddings(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in ("key", "rank", "shard", "code")}
    )


def brute_force_knn(vectors, query_ids, k, distance_fn):
    return [
        (query_id, rank, vec_id, distance)
        for query_id in query_ids
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (distance_fn(vectors[query_id], vector), n)
                for n, vector in vectors.items()
                if n != query_id
            )[:k],
            1,
        )
    ]


def differing_bits(a, b):
    return (int.from_bytes(a, "little") ^ int.from_bytes(b, "little")).bit_count()


@pytest.mark.parametrize(
    ("width", "shard_size"), [(8, 1000), (11, 60), (1, 1000), (2, 8)]
)
def test_nearest_codes_match_brute_force(spark, width, shard_size):
    rng = random.Random(width)
    codes = [rng.randbytes(width) for _ in range(300)] + [b"", b"\x01"]
    codes += [codes[0]] * 150 + [codes[1][:-1] + bytes([n]) for n in range(50)]
    codes_by_id = dict(zip(rng.sample(range(-100, 1000), len(codes)), codes))
    rows = [
        *codes_by_id.items(),
        next(iter(codes_by_id.items())),
        (None, codes[0]),
        (2000, None),
    ]
    df = spark.createDataFrame(rows, "vec_id long, code binary").withColumn(
        "distance", lit(0)
    )
    result_df = hamming.find_nearest_codes(
        df, df.where("vec_id % 5 = 0"), 7, shard_size
    )
    assert_same_rows(
        result_df,
        brute_force_knn(
            codes_by_id, [n for n in codes_by_id if n % 5 == 0], 7, differing_bits
        ),
    )


def test_sign_codes_and_search_with_fewer_than_k_candidates(spark):
    rows = enumerate([[1.0, -1.0, 0.0] + [2.0] * 6, [-1.0] * 9, *INVALID_VECTORS])
    codes_df = hamming.compute_sign_codes(embeddings(spark, [*rows, (None, [1.0])]))
    assert_same_rows(codes_df, [(0, b"\x9f\x80"), (1, b"\0\0")])
    assert_same_rows(
        hamming.find_nearest_codes(codes_df, codes_df), [(0, 1, 1, 7), (1, 1, 0, 7)]
    )


def test_graph_search_recall_is_at_least_90_percent(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[:600] = vectors[0]
    vectors[600:900] = vectors[600] + 1e-3 * rng.standard_normal((300, 24))
    vectors_by_id = dict(enumerate(rng.permutation(vectors)))
    df = embeddings(
        spark, ((n, vector.tolist()) for n, vector in vectors_by_id.items())
    )

    graph = neighbour_graph.build_graph(df, 10, degree=12, sampled=8, shard_size=1300)
    assert graph.shards == 2 and graph.entries.count() == 2401
    queries_df = df.where("vec_id % 20 = 0")
    result_df = neighbour_graph.search_graph(graph, queries_df, 10, beam=32)
    actual = result_df.collect()
    expected = brute_force_knn(
        vectors_by_id, range(0, 3000, 20), 10, lambda a, b: -a @ b
    )
    recall = len(
        {(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}
    ) / len(expected)
    assert len(actual) == len(expected) and recall >= 0.9
    assert neighbour_graph.measure_recall(
        graph, queries_df, result_df, 10
    ) == pytest.approx(recall)
    assert all(
        r.score
        == pytest.approx(vectors_by_id[r.query_id] @ vectors_by_id[r.vec_id], 1e-12)
        for r in actual
    )


def test_small_graph_search_is_exhaustive_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1.0, 5.0],
        2: [1.0, 0.0],
        3: [1.0, -5.0],
        4: [-2.0],
        5: [0.0, 1.0],
    }
    edge_case_rows = [
        *enumerate(INVALID_VECTORS, 10),
        (None, [9.0, 9.0]),
        (3, valid_vectors[3]),
    ]
    df = embeddings(spark, [*valid_vectors.items(), *edge_case_rows])
    result_df = neighbour_graph.search_graph(
        neighbour_graph.build_graph(df, max_passes=2), df
    )
    expected = brute_force_knn(
        valid_vectors, valid_vectors, 20, lambda a, b: -sum(x * y for x, y in zip(a, b))
    )
    assert_same_rows(result_df, [(*row[:3], -row[3]) for row in expected])


def test_later_shard_batches_complete_partial_top_k_results(spark):
    vectors_by_id = {n: [float(n % 5 - 2), float(n % 7 + 1)] for n in range(40)}
    df = embeddings(spark, vectors_by_id.items())
    graph = neighbour_graph.build_graph(df, 12, max_passes=1, shard_size=2)
    expected = brute_force_knn(
        vectors_by_id, vectors_by_id, 12, lambda a, b: -np.dot(a, b)
    )
    assert graph.shards > 16
    result_df = neighbour_graph.search_graph(graph, df, 12)
    assert_same_rows(result_df, [(*row[:3], -row[3]) for row in expected])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    df = embeddings(spark, rows)
    assert (
        neighbour_graph.search_graph(neighbour_graph.build_graph(df), df).collect()
        == []
    )
    assert (
        hamming.find_nearest_codes(*[hamming.compute_sign_codes(df)] * 2).collect()
        == []
    )
