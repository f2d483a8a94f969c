"""Count item co-occurrences without materialising a row for each pair in a set.

Given the set-by-item incidence matrix X, the counts are the upper triangle of X'X. Large sets are
split into blocks of items, and the block pairs are distributed across all tasks. Each task
multiplies its partition in bounded chunks, producing one sparse vector per item. The vectors are
summed in a two-stage aggregation, and only counts that meet the threshold are exploded into rows.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from tillstream.operators.lookup import Lookup
from tillstream.scratch import checkpoint
from tillstream.session import get_shuffle_partitions

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_BLOCK = 512
_ITEMS_PER_PIECE = 500_000
_VECTORS_PER_BATCH = 256
_TASKS_PER_MERGE = 256
_VECTORS = "item BIGINT, partners ARRAY<BIGINT>, shared ARRAY<BIGINT>"


def frequent_pairs(memberships: DataFrame, at_least: int) -> DataFrame:
    """Return pairs ``item < partner`` whose co-occurrence count ``shared`` is ``at_least`` or more.

    ``memberships`` must have distinct rows of ``set`` and ``item``, both BIGINT.
    """
    vectors = build_pair_blocks(memberships).mapInArrow(_count_cooccurrences, _VECTORS)
    by_source = vectors.withColumn(
        "source", floor(spark_partition_id() / _TASKS_PER_MERGE)
    )
    merged = _sum_vectors(
        _sum_vectors(by_source.groupBy("item", "source"), 1).groupBy("item"), at_least
    )
    pairs = merged.select("item", inline(arrays_zip("partners", "shared")))
    return pairs.toDF("item", "partner", "shared")


def build_pair_blocks(memberships: DataFrame) -> DataFrame:
    """Build bounded-size ``items`` and ``partners`` arrays that cover each set's pairs once."""
    num_blocks = ceil(count("*") / _ITEMS_PER_BLOCK).alias("blocks")
    large_sets = Lookup(
        memberships.groupBy("set").agg(num_blocks).where(col("blocks") > 1)
    )
    item_blocks = checkpoint(
        large_sets.join(memberships, ["set"], "left")
        .groupBy("set", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    small_sets = item_blocks.where(col("block").isNull() & (size("items") > 1))
    replicated = large_sets.join(item_blocks, ["set"]).withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    # Block pairs are small but expensive to process, so AQE must not coalesce partitions by size.
    join_keys = ["set", "block", "other"]
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    transposed = replicated.select("set", "other", "block", "items").toDF(
        *join_keys, "partners"
    )
    block_pairs = replicated.repartition(num_partitions, *join_keys).join(
        transposed.hint("merge"), join_keys
    )
    return block_pairs.select("items", "partners").union(
        small_sets.select("items", "items")
    )


def _sum_vectors(vectors: GroupedData, at_least: int) -> DataFrame:
    """Sum each group's vectors, dropping counts below ``at_least``. The first key must be the item."""

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partners = np.empty(0, np.int64)
        pair_counts = np.empty(0)
        for batch in batches:
            partners = np.append(partners, batch["partners"].flatten().to_numpy())
            pair_counts = np.append(pair_counts, batch["shared"].flatten().to_numpy())
            partners, partner_codes = np.unique(partners, return_inverse=True)
            pair_counts = np.bincount(partner_codes, pair_counts).astype(np.int64)
        is_frequent = pair_counts >= at_least
        yield pa.record_batch(
            {
                "item": [key[0].as_py()],
                "partners": [partners[is_frequent]],
                "shared": [pair_counts[is_frequent]],
            }
        )

    return vectors.applyInArrow(sum_group, _VECTORS)


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _rechunk_batches(batches):
        yield from _count_upper_triangle(chunk)


def _rechunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition into chunks that are large enough to pre-aggregate well but fit in memory.

    Chunk size counts both items and partners. A batch with long arrays may span several chunks.
    """
    chunk, remaining = [], _ITEMS_PER_PIECE
    for batch in batches:
        row_sizes = sum(
            pc.list_value_length(column).to_numpy() for column in batch.columns
        )
        while len(batch):
            num_rows = int(np.searchsorted(np.cumsum(row_sizes), remaining)) + 1
            chunk.append(batch[:num_rows])
            remaining -= int(row_sizes[:num_rows].sum())
            batch, row_sizes = batch[num_rows:], row_sizes[num_rows:]
            if remaining <= 0:
                yield pa.Table.from_batches(chunk)
                chunk, remaining = [], _ITEMS_PER_PIECE
    if chunk:
        yield pa.Table.from_batches(chunk)


def _count_upper_triangle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each item, count every ``partner > item`` across the rows that contain the item."""
    (items, item_codes), (unique_partners, partner_codes) = (
        np.unique(pc.list_flatten(rows[name]).to_numpy(), return_inverse=True)
        for name in ("items", "partners")
    )
    item_lengths, partner_lengths = (
        pc.list_value_length(rows[name]).to_numpy() for name in ("items", "partners")
    )
    end_offsets = np.cumsum(partner_lengths)
    sorted_row_ids = np.repeat(np.arange(len(rows)), item_lengths)[
        np.argsort(item_codes, kind="stable")
    ]
    row_ids_by_item = np.split(sorted_row_ids, np.cumsum(np.bincount(item_codes))[:-1])

    for batch_start in range(0, len(items), _VECTORS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _VECTORS_PER_BATCH)
        partners, pair_counts = [], []
        for item, row_ids in zip(items[batch_slice], row_ids_by_item[batch_slice]):
            offsets = np.repeat(
                end_offsets[row_ids] - np.cumsum(partner_lengths[row_ids]),
                partner_lengths[row_ids],
            )
            seen_codes, counts = _count_codes(
                partner_codes[offsets + np.arange(len(offsets))], len(unique_partners)
            )
            is_greater = unique_partners[seen_codes] > item
            partners.append(unique_partners[seen_codes[is_greater]])
            pair_counts.append(counts[is_greater])
        yield pa.record_batch(
            {"item": items[batch_slice], "partners": partners, "shared": pair_counts}
        )


def _count_codes(codes: np.ndarray, cardinality: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct codes and their counts. Small inputs are sorted to avoid a dense count array."""
    if len(codes) < cardinality:
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    seen_codes = np.flatnonzero(counts)
    return seen_codes, counts[seen_codes]
