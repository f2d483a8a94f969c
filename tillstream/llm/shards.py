"""Shared vector search utilities: an index with bounded-size shards, searched in tiles.

Identical vectors are deduplicated into one entry, so duplicates cannot skew a shard or a bucket.
Entries are hash-partitioned into shards, and each tile (a query block and a shard) runs in one
task. Shards are searched in batches of increasing size. A query's current k-th distance bounds the
next batch's search and output, so the results to merge grow logarithmically with the shard count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    dense_rank,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tillstream.llm.ragged import Ragged, lengths_to_offsets
from tillstream.scratch import distribute_package, store

QUERIES_PER_BLOCK = 1 << 14

# Each batch multiplies the total number of shards searched by this factor.
_SHARD_BATCH_GROWTH = 4

# Takes a query block with ``key`` and ``bound`` columns, a shard's entries, and the number of
# neighbours per query. Returns two matrices with one row per query: entry indices and distances.
# Results beyond a query's bound are discarded, so they need not be accurate.
Search = Callable[[pa.Table, pa.Table, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardedIndex:
    """An index with one row per distinct ``key``, holding its ``shard`` and smallest ``vec_ids``.

    Ties go to the smaller id, so only a key's first ``max_results + 1`` ids can ever be returned.
    """

    entries: DataFrame
    shards: int
    max_results: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    return vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)


def build_sharded_index(
    df: DataFrame, key_col: str, shard_size: int, max_results: int
) -> ShardedIndex:
    """Deduplicate on ``key_col`` and hash-partition into shards of about ``shard_size`` entries."""
    if shard_size < 1 or max_results < 1:
        raise ValueError("the shard size and the number of results must be positive")
    keyed = df.select(col(key_col).alias("key"), "vec_id")
    # Spark applies this rank limit both before and after the shuffle.
    id_rank = dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    smallest_ids = keyed.withColumn("place", id_rank).where(
        col("place") <= max_results + 1
    )
    vec_ids = array_sort(collect_set("vec_id")).alias("vec_ids")
    entries = store(smallest_ids.groupBy("key").agg(vec_ids))
    num_shards = max(1, math.ceil(entries.count() / shard_size))
    return ShardedIndex(
        entries.withColumn("shard", _part("key", num_shards)), num_shards, max_results
    )


def search_shards(
    index: ShardedIndex, queries: DataFrame, k: int, search_fn: Search
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, ranked by ``distance`` and then by id.

    ``queries`` must have ``query_id`` and ``key`` columns. Self-matches are excluded. If a query id
    has several keys, the smallest is used.
    """
    if not 1 <= k <= index.max_results:
        raise ValueError(f"this index returns from 1 to {index.max_results} results")
    distribute_package(queries.sparkSession)
    queries = store(queries.groupBy("query_id").agg(F.min("key").alias("key")))
    num_blocks = math.ceil(queries.count() / QUERIES_PER_BLOCK)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.where(col("rank") <= k)

    shard_batch = range(min(_SHARD_BATCH_GROWTH, index.shards))
    bounded_queries = queries.withColumn("bound", lit(math.inf))
    top_k = select_top_k(
        _search_shard_batch(
            index, shard_batch, bounded_queries, num_blocks, k, search_fn
        )
    )
    while shard_batch := range(
        shard_batch.stop, min(_SHARD_BATCH_GROWTH * shard_batch.stop, index.shards)
    ):
        top_k = store(top_k)
        bounds = top_k.where(col("rank") == k).select(
            "query_id", col("distance").alias("bound")
        )
        bounded_queries = queries.join(bounds, "query_id", "left").fillna(
            math.inf, "bound"
        )
        candidates = _search_shard_batch(
            index, shard_batch, bounded_queries, num_blocks, k, search_fn
        )
        top_k = select_top_k(top_k.drop("rank").union(candidates))
    return top_k


def _search_shard_batch(
    index: ShardedIndex,
    shard_batch: range,
    queries: DataFrame,
    num_blocks: int,
    k: int,
    search_fn: Search,
) -> DataFrame:
    """Find candidates within each query's ``bound``, using at least ``num_blocks`` query blocks."""
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(num_blocks, math.ceil(num_cores / len(shard_batch)))

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(query_block) and len(shard):
            shard = sort_by_min_id(shard)
            entry_indices, distances = search_fn(query_block, shard, k + 1)
            within_bound = np.nonzero(
                ~(distances > query_block["bound"].to_numpy()[:, None])
            )
            vec_ids = _to_ragged(shard["vec_ids"]).take(entry_indices[within_bound])
            query_ids = query_block["query_id"].to_numpy()[within_bound[0]][
                vec_ids.owners
            ]
            columns = [
                query_ids,
                vec_ids.values,
                distances[within_bound][vec_ids.owners].astype(float),
            ]
        return pa.table(columns, ["query_id", "vec_id", "distance"])

    def replicate_to_tiles(
        df: DataFrame, start: Column, count: int, step: int
    ) -> GroupedData:
        tile = explode(
            sequence(start, start + (count - 1) * step, lit(step).cast("long"))
        )
        # Tiles are small but compute-heavy, so partitions must not be coalesced by byte size.
        num_partitions = min(4 * num_blocks * len(shard_batch), 16 * num_cores)
        return (
            df.withColumn("tile", tile)
            .repartition(num_partitions, "tile")
            .groupBy("tile")
        )

    entries = index.entries.where(col("shard").between(shard_batch[0], shard_batch[-1]))
    query_tiles = replicate_to_tiles(
        queries, _part("query_id", num_blocks), len(shard_batch), num_blocks
    )
    entry_tiles = replicate_to_tiles(
        entries, (col("shard") - shard_batch.start) * num_blocks, num_blocks, 1
    )
    schema = "query_id long, vec_id long, distance double"
    candidates = query_tiles.cogroup(entry_tiles).applyInArrow(search_tile, schema)
    return candidates.where(col("query_id") != col("vec_id"))


def sort_by_min_id(shard: pa.Table) -> pa.Table:
    """Sort a shard's entries by their smallest id, so that the entry index can break ties."""
    if "node" in shard.column_names:
        return shard.sort_by("node")
    return shard.take(pc.sort_indices(pc.list_element(shard["vec_ids"], 0)))


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type, min_width: int = 0
) -> np.ndarray:
    """Convert null-free lists to a zero-padded matrix with at least ``min_width`` columns."""
    return pad_rows(_to_ragged(lists), dtype, min_width)


def pad_rows(rows: Ragged, dtype: type, min_width: int = 0) -> np.ndarray:
    matrix = np.zeros((len(rows), rows.lengths.max(initial=min_width)), dtype)
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix


def _to_ragged(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    lengths = pc.list_value_length(lists).to_numpy()
    return Ragged(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))


def _part(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets))
