"""Approximate maximum inner product search, using greedy search over an NN-descent graph.

NN-descent is from Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for
generic similarity measures" (2011). Starting from random neighbours, each pass self-joins the graph
to get every node's two-hop neighbours as candidates, and keeps the best. The self-join shuffles
only node ids, which are cogrouped with the vectors once per pass.

Edges stay within a shard of bounded size. Each graph therefore fits in one task's memory, and
recall does not degrade as the table grows. The trade-off is one graph traversal per shard.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, posexplode, row_number, try_divide

from tillstream.llm.ragged import Ragged
from tillstream.llm.shards import (
    ShardedIndex,
    as_matrix,
    build_sharded_index,
    search_shards,
    filter_valid_vectors,
)
from tillstream.scratch import distribute_package, store, workspace

# ``around`` holds a node's neighbours and an equal number of reverse neighbours. ``via`` holds the
# nodes whose ``around`` lists are its next candidates, and ``changed`` counts its new neighbours.
_GRAPH_SCHEMA = "shard long, node int, around array<int>, via array<int>, changed int"
_CONVERGENCE_THRESHOLD = 0.1
_CELLS_PER_STEP = 1 << 20
_QUERIES_PER_STEP = 128
_EXPANDED_PER_STEP = 4


def build_graph(
    embeddings: DataFrame,
    max_results: int = 20,
    degree: int = 24,
    sampled: int = 12,
    max_passes: int = 10,
    shard_size: int = 1 << 14,
) -> ShardedIndex:
    """Build a graph index of valid ``embeddings`` for searches of up to ``max_results`` results.

    Each node keeps ``degree`` neighbours and expands ``sampled`` adjacent nodes per pass, new ones
    first. Iteration stops when fewer than 10% of the edges change. Every pass is materialized in
    the shared directory, and randomness is seeded by shard and pass number.

    Rows with a null id are skipped, as are vectors that are null, empty, zero or contain null or
    non-finite components. Duplicate rows are indexed once, and extra columns are ignored.
    """
    distribute_package(embeddings.sparkSession)
    index = build_sharded_index(
        filter_valid_vectors(embeddings), "embedding", shard_size, max_results
    )
    node_id = (
        row_number().over(Window.partitionBy("shard").orderBy("vec_ids", "key")) - 1
    )

    def init_shard(shard: pa.Table) -> pa.Table:
        return _NNDescentPass(shard, degree, sampled, 0).start()

    with workspace(embeddings.sparkSession) as materialize:
        nodes = materialize(index.entries.withColumn("node", node_id))
        vectors = nodes.select("shard", "node", "key").groupBy("shard")
        graph = materialize(vectors.applyInArrow(init_shard, _GRAPH_SCHEMA))
        for pass_number in range(1, max_passes + 1):

            def refine_shard(shard: pa.Table, candidates: pa.Table) -> pa.Table:
                return _NNDescentPass(shard, degree, sampled, pass_number).improve(
                    candidates
                )

            candidates = _join_two_hop_neighbours(graph).groupBy("shard")
            graph = materialize(
                vectors.cogroup(candidates).applyInArrow(refine_shard, _GRAPH_SCHEMA)
            )
            if (
                graph.agg(avg("changed")).first()[0] or 0
            ) < _CONVERGENCE_THRESHOLD * degree:
                break
        entries = nodes.join(graph.select("shard", "node", "around"), ["shard", "node"])
        return replace(index, entries=store(entries))


def search_graph(
    index: ShardedIndex, queries: DataFrame, k: int = 20, beam: int = 160
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, zero-padding the
    shorter one. Ties are broken by smallest id. A query's own id is excluded, and all other rows
    are returned if there are fewer than ``k``. Queries use the same schema and validation as the
    indexed rows. A wider ``beam`` increases recall and cost. Empty input gives empty output.
    """

    def search_shard(
        query_table: pa.Table, shard: pa.Table, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        (vectors, batches), adjacency = _prepare_query_batches(
            query_table, shard
        ), as_matrix(shard["around"], np.int32)
        results = [
            _greedy_search(vectors, adjacency, batch, max(beam, top_k), top_k)
            for batch in batches
        ]
        nodes, scores = map(np.concatenate, zip(*results))
        return nodes, -scores

    results = search_shards(
        index, filter_valid_vectors(queries).toDF("query_id", "key"), k, search_shard
    )
    return results.select(
        "query_id", "rank", "vec_id", (0.0 - col("distance")).alias("score")
    )


def measure_recall(
    index: ShardedIndex, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Compute recall@k of ``results`` against a brute-force scan of every shard.

    Run on a sample of queries to tune the beam for new data. Returns 1 if ground truth is empty.
    """

    def scan_shard(
        query_table: pa.Table, shard: pa.Table, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        (vectors, batches), nodes, distances = (
            _prepare_query_batches(query_table, shard),
            [],
            [],
        )
        for batch in batches:
            negated_scores = -batch @ vectors.T
            nodes.append(np.argsort(negated_scores, kind="stable")[:, :top_k].copy())
            distances.append(np.take_along_axis(negated_scores, nodes[-1], 1))
        return np.concatenate(nodes), np.concatenate(distances)

    ground_truth = search_shards(
        index, filter_valid_vectors(queries).toDF("query_id", "key"), k, scan_shard
    )
    joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
    recall = joined.agg(try_divide(count("score"), count("*"))).first()[0]
    return 1.0 if recall is None else recall


def _prepare_query_batches(
    query_table: pa.Table, shard: pa.Table
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a shard's vectors and query batches padded or truncated to the same dimension."""
    vectors = as_matrix(shard["key"], np.float64)
    queries = as_matrix(query_table["key"], np.float64, vectors.shape[1])[
        :, : vectors.shape[1]
    ]
    return vectors, np.array_split(queries, -(-len(queries) // _QUERIES_PER_STEP))


def _join_two_hop_neighbours(graph: DataFrame) -> DataFrame:
    first_hop = graph.select("shard", "node", posexplode("via").alias("turn", "via"))
    second_hop = graph.select("shard", col("node").alias("via"), "around")
    return first_hop.join(second_hop, ["shard", "via"])


class _NNDescentPass:
    """One NN-descent pass over a shard: score candidates and sample the nodes to expand next."""

    def __init__(self, shard: pa.Table, degree: int, sampled: int, number: int):
        self._shard = shard["shard"]
        self._size = len(shard)
        self._vectors = as_matrix(shard.sort_by("node")["key"], np.float64)
        self._degree = max(1, min(degree, self._size - 1))
        self._sampled = sampled
        self._random = np.random.default_rng([self._shard[0].as_py(), number])
        self._nodes = np.arange(self._size, dtype=np.int32)[:, None]

    def start(self) -> pa.Table:
        neighbours = self._random.integers(self._size, size=(self._size, self._degree))
        return self._graph(neighbours, np.ones(neighbours.shape, bool))

    def improve(self, candidates: pa.Table) -> pa.Table:
        # Each node is first in its own ``via``, so its candidates start with its current neighbours.
        order = np.lexsort(
            (candidates["turn"].to_numpy(), candidates["node"].to_numpy())
        )
        order = order.reshape(self._size, -1)
        adjacency = np.concatenate(
            [as_matrix(chunk, np.int32) for chunk in candidates["around"].chunks]
        )
        neighbours = adjacency[order[:, 0], : self._degree]
        is_new = np.zeros(neighbours.shape, bool)
        n_batches = min(
            self._size, 1 + adjacency.size * self._vectors.shape[1] // _CELLS_PER_STEP
        )
        for batch in np.array_split(self._nodes[:, 0], n_batches):
            best = self._best_of(
                batch, np.sort(adjacency[order[batch]].reshape(len(batch), -1))
            )
            is_new[batch] = (best[:, :, None] != neighbours[batch, None, :]).all(axis=2)
            neighbours[batch] = best
        return self._graph(neighbours, is_new)

    def _best_of(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select distinct neighbours from each sorted ``candidates`` row, nearest first."""
        scores = (self._vectors[candidates] @ self._vectors[nodes, :, None])[:, :, 0]
        scores[candidates == nodes[:, None]] = -np.inf
        scores[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -np.inf
        best = np.argpartition(-scores, self._degree - 1, axis=1)[:, : self._degree]
        best = np.take_along_axis(
            best, np.argsort(-np.take_along_axis(scores, best, 1)), 1
        )
        return np.take_along_axis(candidates, best, 1)

    def _graph(self, neighbours: np.ndarray, is_new: np.ndarray) -> pa.Table:
        """Add reverse edges and sample the nodes to expand in the next pass.

        A node with too many incoming edges keeps the sources that rank it highest, so outliers stay
        reachable. Unused slots hold random nodes, which help escape closed near-duplicate clusters.
        """
        targets = neighbours.T.ravel()
        edges = np.argsort(targets, kind="stable")
        rank = np.arange(len(edges)) - np.searchsorted(targets[edges], targets[edges])
        edges = edges[rank < self._degree]
        rank = rank[rank < self._degree]
        reverse_neighbours = self._random.integers(self._size, size=neighbours.shape)
        reverse_neighbours[targets[edges], rank] = edges % self._size
        priority = np.full(neighbours.shape, -1.0)
        priority[targets[edges], rank] = is_new.T.ravel()[edges]

        adjacency = np.hstack([neighbours, reverse_neighbours])
        priority = np.hstack([is_new, priority]) + self._random.random(adjacency.shape)
        to_expand = np.take_along_axis(
            adjacency, np.argsort(-priority)[:, : self._sampled], 1
        )
        return pa.table(
            {
                "shard": self._shard,
                "node": self._nodes[:, 0],
                "around": _to_list_array(adjacency),
                "via": _to_list_array(np.hstack([self._nodes, to_expand])),
                "changed": is_new.sum(axis=1, dtype=np.int32),
            }
        )


def _greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    beam: int,
    top_k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batched best-first beam search until every node in each beam has been expanded."""
    beam = min(beam, len(vectors))
    entry_points = np.arange(beam) * len(vectors) // beam
    nodes = np.tile(entry_points, (len(queries), 1))
    scores = queries @ vectors[entry_points].T
    unexpanded = np.ones(nodes.shape, bool)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, entry_points] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        rows = active[:, None]
        to_expand = np.lexsort((-scores[active], ~unexpanded[active]))[
            :, :_EXPANDED_PER_STEP
        ]
        unexpanded[rows, to_expand] = False
        candidates = np.sort(adjacency[nodes[rows, to_expand]].reshape(len(active), -1))
        is_new = ~visited[rows, candidates]
        is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        visited[rows, candidates] = True
        new_scores = np.full(candidates.shape, np.nan)
        query_vectors = queries[active[np.nonzero(is_new)[0]]]
        new_scores[is_new] = np.einsum(
            "ij,ij->i", vectors[candidates[is_new]], query_vectors
        )

        best = np.argsort(-np.hstack([scores[active], new_scores]), kind="stable")[
            :, :beam
        ]
        for current, new in (
            (nodes, candidates),
            (scores, new_scores),
            (unexpanded, is_new),
        ):
            current[active] = np.take_along_axis(
                np.hstack([current[active], new]), best, 1
            )

    # Sum in a fixed order so that a pair gets the same score wherever it is computed.
    scores = sum(
        queries[:, [dim]] * vectors[nodes, dim] for dim in range(vectors.shape[1])
    )
    best = np.lexsort((nodes, -scores))[:, :top_k]
    return np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return Ragged(matrix.astype(np.int32).ravel(), offsets).to_lists()
