"""Write a corpus as packed matrices of token ids, ready for variable-length attention.

Packing uses best-fit decreasing with a segment tree over the free capacities, as in Ding et al.,
"Fewer Truncations Improve Language Modeling" (2024). Each task packs and writes its own input
partition, one bounded shard at a time. Tokens are never shuffled, and output from failed tasks
is never committed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode, substring
from tokenizers import Tokenizer

from tillstream.llm.batches import Batches, select_id_and_text, map_batches
from tillstream.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillstream.llm.tokenizing import (
    TokenChunks,
    tokenize_and_chunk,
    broadcast_tokenizer,
)

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)

_CELLS_PER_BATCH = 1 << 20


def write_token_matrices(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    shard_tokens: int = 1 << 23,
) -> None:
    """Tokenize, pack and write documents as Parquet at ``path``, which must not exist yet.

    Each output row is one packed sequence:

    - ``input_ids``: ``capacity`` little-endian unsigned ids of ``id_bytes`` each (2 if the
      vocabulary fits, otherwise 4). Positions after the first ``n_tokens`` are ``eos_id`` padding.
    - ``position_ids``: same encoding, restarting from 0 in each segment, and 0 in padding.
    - ``cu_seqlens``: cumulative segment lengths, starting with 0.
    - ``doc_ids``, ``doc_starts``: each segment's document id and token offset in that document.

    Only documents longer than ``capacity`` are split, and none is truncated. Every document ends
    with ``eos_id``, so a null or empty text yields only that token. Duplicate rows and null ids are
    kept, and documents of equal length are packed in input order. Extra columns are ignored, and
    empty input produces an empty table. Each task buffers about ``shard_tokens`` tokens.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    vocabulary = Tokenizer.from_buffer(definition.value).get_vocab()
    max_id = max(eos_id, capacity - 1, *vocabulary.values())
    id_dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def pack_partition(batches: Batches) -> Iterator[list]:
        sequence_id = TaskContext.get().partitionId() << 32
        chunk_batches = tokenize_and_chunk(batches, definition.value, eos_id, capacity)
        for shard in _group_into_shards(chunk_batches, shard_tokens, id_dtype):
            bins = best_fit_decreasing(shard.ids.lengths, capacity)
            batch_size = max(1, _CELLS_PER_BATCH // capacity)
            for start in range(0, len(bins), batch_size):
                rows = Ragged.of_lists(bins[start : start + batch_size], np.int64)
                yield [
                    sequence_id + np.arange(len(rows)),
                    *_build_sequence_columns(shard, rows, capacity, eos_id),
                ]
                sequence_id += len(rows)

    sequences = map_batches(
        select_id_and_text(documents), pack_partition, SEQUENCES_SCHEMA
    )
    sequences.write.parquet(path, compression="zstd")


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEQUENCES_SCHEMA).parquet(path)


def segments(sequences: DataFrame) -> DataFrame:
    """Unpack to ``doc_id``, ``start`` and ``ids``. Concatenate in order to rebuild documents."""
    unpacked = sequences.select("*", posexplode("doc_ids").alias("segment", "doc_id"))
    begin, end = (
        get("cu_seqlens", col("segment") + n) * col("id_bytes") for n in (0, 1)
    )
    return unpacked.select(
        "doc_id",
        get("doc_starts", "segment").alias("start"),
        substring("input_ids", begin + 1, end - begin).alias("ids"),
    )


def as_matrix(sequences: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` into a 2-D array for a training data loader."""
    raw_bytes = Ragged.of_bytes(pa.table(sequences)[column].combine_chunks()).values
    return raw_bytes.view(f"<u{sequences['id_bytes'][0]}").reshape(len(sequences), -1)


class BinCapacityTree:
    """A max segment tree that indexes open bins by their free capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def add(self, bin_index: int, free_capacity: int) -> None:
        self._bins[free_capacity].append(bin_index)
        self._refresh(free_capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``, if any, and return its index and free capacity."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        free_capacity = node - self._leaves
        bin_index = self._bins[free_capacity].pop()
        self._refresh(free_capacity)
        return bin_index, free_capacity

    def _refresh(self, free_capacity: int) -> None:
        node = self._leaves + free_capacity
        max_free = free_capacity if self._bins[free_capacity] else 0
        while node and self._tree[node] != max_free:
            self._tree[node] = max_free
            node, max_free = node // 2, max(max_free, self._tree[node ^ 1])


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items, longest first, into the best-fit bin and return each bin's item indices."""
    bins, open_bins = [], BinCapacityTree(capacity)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_index, free_capacity = open_bins.take_tightest(length) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if free_capacity > length:
            open_bins.add(bin_index, free_capacity - length)
    return bins


def _group_into_shards(
    batches: Iterable[TokenChunks], shard_tokens: int, id_dtype: np.dtype
) -> Iterator[TokenChunks]:
    """Buffer chunks into shards of about ``shard_tokens`` tokens, cast to ``id_dtype``."""
    batches = iter(batches)
    while True:
        buffer, n_tokens = [], 0
        for batch in batches:
            ids = batch.ids.values.astype(id_dtype)
            buffer.append(
                (batch.doc_ids, batch.starts, batch.doc_tokens, ids, batch.ids.lengths)
            )
            if (n_tokens := n_tokens + len(ids)) >= shard_tokens:
                break
        if not buffer:
            return
        doc_ids, *arrays = zip(*buffer)
        starts, doc_tokens, ids, lengths = map(np.concatenate, arrays)
        ids = Ragged(ids, lengths_to_offsets(lengths))
        yield TokenChunks(pa.concat_arrays(doc_ids), starts, doc_tokens, ids)


def _build_sequence_columns(
    shard: TokenChunks, rows: Ragged, capacity: int, pad_id: int
) -> list:
    """Build all ``SEQUENCES_SCHEMA`` columns except ``sequence_id`` from rows of chunk indices."""
    ids = shard.ids.take(rows.values)
    n_tokens = rows.count(ids.lengths)
    token_mask = np.arange(capacity) < n_tokens[:, None]

    def to_padded_binary(values: np.ndarray, pad_value: int) -> pa.Array:
        matrix = np.full(token_mask.shape, pad_value, ids.values.dtype)
        matrix[token_mask] = values
        return Ragged(matrix.ravel(), np.arange(len(rows) + 1) * capacity).to_binary()

    ends = ids.offsets[1:] - ids.offsets[rows.starts][rows.owners]
    cu_seqlens = Ragged(
        np.insert(ends, rows.starts, 0).astype(np.int32),
        lengths_to_offsets(rows.lengths + 1),
    )
    return [
        n_tokens.astype(np.int32),
        np.full(len(rows), ids.values.itemsize, np.int32),
        to_padded_binary(ids.values, pad_id),
        to_padded_binary(concat_ranges(np.zeros(len(ids), np.int64), ids.lengths), 0),
        cu_seqlens.to_lists(),
        pa.ListArray.from_arrays(
            rows.offsets.astype(np.int32), shard.doc_ids.take(rows.values)
        ),
        Ragged(shard.starts[rows.values], rows.offsets).to_lists(),
    ]
