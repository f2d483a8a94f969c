"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long paths contract in a logarithmic number of steps. Each task
first contracts its edges locally, so often few or no distributed iterations are needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillstream.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` must have two columns of the same orderable type. Nodes with only self-loops are omitted.
    """
    src, dst = (col(name) for name in edges.columns)
    oriented_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    oriented_edges = checkpoint(_contract_batches(oriented_edges.distinct()))
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select("low", "low").distinct()
    return oriented_edges.union(roots).toDF("node", "component")


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with a star forest that has the same components."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            high, low = (
                pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns
            )
            parent = np.arange(len(nodes))
            # Hook each root to its smallest adjacent root, then compress paths by pointer jumping.
            while not np.array_equal(
                high_root := parent[high], low_root := parent[low]
            ):
                np.minimum.at(
                    parent,
                    np.maximum(high_root, low_root),
                    np.minimum(high_root, low_root),
                )
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
            leaves = np.flatnonzero(parent != np.arange(len(nodes)))
            star_edges = [nodes.take(leaves), nodes.take(parent[leaves])]
            yield pa.record_batch(star_edges, schema=batch.schema)

    # Sort so that the batches, and therefore the output, are deterministic across task retries.
    return edges.sortWithinPartitions("low", "high").mapInArrow(contract, edges.schema)


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    # Spark only splits a skewed join key (a large star's root) if the other side is not an aggregate.
    joined = edges.join(checkpoint(_find_min_neighbours(edges, "low")), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.sum("is_high").alias("lower")
    )
    return degrees.where((col("lower") > 0) & (col("degree") > 1)).isEmpty()
