"""Exact nearest-neighbor search over binary codes using incremental multi-index hashing.

The method is from Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing" (2014). Codes are split into ``m`` segments, each with a hash table. Step ``t`` probes
segment ``t % m`` at radius ``t // m`` and verifies the candidates. Any unseen code then differs in
more than ``t`` bits, so a query terminates once its k-th verified distance is at most ``t``.
Distances verified in earlier shards carry over, which shrinks the search radius in later shards.
"""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    lit,
    lpad,
    sequence,
    shiftright,
    size,
    transform,
    unhex,
    when,
)

from tillstream.llm.ragged import Ragged, lengths_to_offsets
from tillstream.llm.shards import (
    build_sharded_index,
    pad_rows,
    search_shards,
    filter_valid_vectors,
)

# Queries are batched so that a single step cannot produce more candidates than this.
_CANDIDATES_PER_STEP = 1 << 21


def compute_sign_codes(embeddings: DataFrame) -> DataFrame:
    """Return each ``vec_id`` with a binary ``code``: one bit per component, set if it is positive.

    Rows with a null id are dropped, as are vectors that are null, zero or have non-finite values.
    """

    def encode_byte(byte_index: Column) -> Column:
        bits = (get("embedding", 8 * byte_index + bit) > 0 for bit in range(8))
        value = sum(
            when(is_set, 128 >> bit).otherwise(0) for bit, is_set in enumerate(bits)
        )
        return lpad(F.hex(value), 2, "0")

    byte_indices = sequence(lit(0), shiftright(size("embedding") - 1, 3))
    code = unhex(array_join(transform(byte_indices, encode_byte), ""))
    return filter_valid_vectors(embeddings).select("vec_id", code.alias("code"))


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 20, shard_size: int = 1 << 16
) -> DataFrame:
    """Return each query's ``k`` nearest codes: ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Both inputs have a ``vec_id`` and a binary ``code``. The result is exact, with ties broken by
    smaller id. A query never matches its own id, and gets all other rows if there are fewer than
    ``k``. Rows with a null in either column are dropped, duplicates count once, and shorter codes
    are zero-padded. Extra columns are ignored. The result is empty if either input is empty.
    """
    codes, queries = (
        df.select(col("vec_id").cast("long"), "code").dropna()
        for df in (codes, queries)
    )
    index = build_sharded_index(codes, "code", shard_size, k)
    neighbors = search_shards(index, queries.toDF("query_id", "key"), k, _search_shard)
    return neighbors.withColumn("distance", col("distance").cast("int"))


class MultiIndex:
    """An index with one hash table per segment. Codes are byte rows of whole 64-bit words."""

    def __init__(self, codes: np.ndarray, bits: int):
        self._codes = codes.view(np.uint64)
        # Segments of about log2(n) bits give about one code per bucket.
        segment_bits = max(4, math.ceil(math.log2(len(codes))))
        self._segments = np.array_split(np.arange(bits), math.ceil(bits / segment_bits))
        self._tables = []
        for keys, segment in zip(self._cut(codes), self._segments):
            bucket_sizes = np.bincount(keys, minlength=1 << len(segment))
            self._tables.append(
                Ragged(
                    np.argsort(keys, kind="stable"), lengths_to_offsets(bucket_sizes)
                )
            )

    def nearest(
        self, queries: np.ndarray, k: int, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each query's nearest codes.

        Ties are broken by smaller index. Results are exact up to the query's distance in
        ``bounds``, where its search stops.
        """
        num_codes = len(self._codes)
        query_words = queries.view(np.uint64)
        segment_keys = self._cut(queries)
        # Pack each result as distance * num_codes + index, so it sorts by distance, then index.
        sentinel = (8 * queries.shape[1] + 1) * num_codes
        top_k = np.tile(sentinel + np.arange(min(k, num_codes)), (len(queries), 1))
        active = np.arange(len(queries))
        for step in itertools.count():
            radius, segment = divmod(step, len(self._segments))
            masks = _bit_flip_masks(len(self._segments[segment]), radius)
            candidates = self._tables[segment].take(
                (segment_keys[segment][active, None] ^ masks).ravel()
            )
            query_indices = np.repeat(np.repeat(active, len(masks)), candidates.lengths)
            word_distances = np.bitwise_count(
                query_words[query_indices] ^ self._codes[candidates.values]
            )
            packed = (
                word_distances.sum(axis=1, dtype=np.int64) * num_codes
                + candidates.values
            )
            is_better = packed < top_k[query_indices, -1]
            top_k = _merge_top_k(
                top_k, query_indices[is_better], packed[is_better], sentinel + num_codes
            )
            active = active[
                np.minimum(top_k[active, -1] // num_codes, bounds[active]) > step
            ]
            if not len(active):
                return top_k % num_codes, top_k // num_codes

    def _cut(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]


@functools.lru_cache(maxsize=64)
def _bit_flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``bits`` that have exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)


def _merge_top_k(
    top_k: np.ndarray, row_indices: np.ndarray, values: np.ndarray, bound: int
) -> np.ndarray:
    """Merge ``values`` into ``top_k``, keeping the smallest distinct values in each row.

    All values must be less than ``bound``.
    """
    row_offsets = np.arange(len(top_k))[:, None] * bound
    merged = np.unique(
        np.concatenate([(row_offsets + top_k).ravel(), row_indices * bound + values])
    )
    return (
        merged[np.searchsorted(merged, row_offsets) + np.arange(top_k.shape[1])]
        - row_offsets
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    key_arrays = [
        Ragged.of_bytes(table["key"].combine_chunks()) for table in (block, shard)
    ]
    max_bytes = max(int(keys.lengths.max(initial=1)) for keys in key_arrays)
    queries, codes = (
        pad_rows(keys, np.uint8, 8 * math.ceil(max_bytes / 8)) for keys in key_arrays
    )
    index = MultiIndex(codes, 8 * max_bytes)
    batch_size = max(1, _CANDIDATES_PER_STEP // len(codes))
    bounds = block["bound"].to_numpy()
    slices = (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    )
    results = [
        index.nearest(queries[row_slice], k, bounds[row_slice]) for row_slice in slices
    ]
    indices, distances = map(np.concatenate, zip(*results))
    return indices, distances
