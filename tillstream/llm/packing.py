"""Pack documents into fixed-length training sequences using the minimum bin slack heuristic.

The method is from Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing
problem" (1999). It needs only the number of chunks of each length, so the plan is built from a
histogram with at most ``capacity`` rows regardless of corpus size. Spark then numbers the chunks
of each length, and a chunk's row number determines its sequence and offset.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillstream.llm.batches import Batches, select_id_and_text, map_batches
from tillstream.llm.tokenizing import ID_TYPE, tokenize_and_chunk, broadcast_tokenizer
from tillstream.scratch import store

# Approximate limit on the hash buckets used to number chunks, plus one bucket per length.
_MAX_BUCKETS = 1 << 18
_MIN_ROWS_PER_BUCKET = 16
_SLOTS_SCHEMA = (
    "length long, _first long, _end long, _copies long, _sequence long, _offset long"
)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Return the chunks from ``chunk_documents``, each with its ``sequence_id`` and ``offset``."""
    return assign_chunks_to_sequences(
        chunk_documents(documents, tokenizer_path, eos_id, capacity), capacity
    )


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` file and split those longer than ``capacity``.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Every document ends with ``eos_id``, so a
    null or empty text produces one chunk with only that token. Duplicate rows and rows with a null
    id are processed normally. Extra columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for chunks in tokenize_and_chunk(
            batches, tokenizer_broadcast.value, eos_id, capacity
        ):
            ids = chunks.ids
            yield [
                chunks.doc_ids,
                chunks.starts,
                ids.lengths,
                chunks.doc_tokens,
                ids.to_binary(),
            ]

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_id_and_text(documents), chunk_batches, schema)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Chunks of equal
    length are assigned in a deterministic order, so the result does not depend on partitioning.
    Other columns are preserved; existing assignments are overwritten.
    """
    chunks = store(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slots = chunks.sparkSession.createDataFrame(
        list(_generate_slots(histogram, capacity)), _SLOTS_SCHEMA
    )
    return (
        _add_row_numbers_by_length(chunks, histogram)
        .join(broadcast(slots), "length")
        .where((col("_number") >= col("_first")) & (col("_number") < col("_end")))
        .select(
            "_piece.*",
            expr("_sequence + (_number - _first) div _copies").alias("sequence_id"),
            expr("_offset + (_number - _first) % _copies * length").alias("offset"),
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, ``n_tokens`` and ``ids``.

    Token ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded = call_function(
        "rpad", ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        "n_tokens",
        padded.alias("ids"),
    )


def plan_bin_packing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (chunk counts by length) and the number of bins that use it.

    A pattern combines the longest remaining chunk with the multiset of others that minimizes slack.
    It repeats until too few chunks of some length remain, which at least halves their count and
    leaves less than a bin's worth. The number of patterns is thus bounded by ``capacity`` alone.
    """
    remaining = Counter(histogram)
    lengths = sorted(+remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * n_bins
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, n_bins


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter:
    """Return the multiset of remaining lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``sums`` is set if some subset sums to ``s``. Copies of a length are added by
    binary splitting (1, 2, 4, ...). Long chunks are tried first to save short ones for later bins.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        unused = min(remaining[length], capacity // length)
        group_size = 1
        while unused:
            copies = min(group_size, unused)
            steps.append((sums, length, copies))
            sums |= (sums << length * copies) & capacity_mask
            unused = unused - copies
            group_size = 2 * group_size
        if sums >> capacity:
            break
    selected, total = Counter(), sums.bit_length() - 1
    for prev_sums, length, copies in reversed(steps):
        if not prev_sums >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def _generate_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the row number range, first sequence and offset for each length in each pattern."""
    assigned, sequence_id = Counter(), 0
    for pattern, n_bins in plan_bin_packing(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + copies * n_bins, copies, sequence_id, offset
            assigned[length] += copies * n_bins
            offset += length * copies
        sequence_id += n_bins


def _add_row_numbers_by_length(
    chunks: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Wrap each row in a ``_piece`` struct and add its zero-based ``_number`` within its ``length``.

    Lengths can be heavily skewed, so each is salted into buckets in proportion to its row count.
    """
    rows_per_bucket = max(_MIN_ROWS_PER_BUCKET, sum(histogram.values()) // _MAX_BUCKETS)
    bucket_counts = [
        (length, -(-count // rows_per_bucket)) for length, count in histogram.items()
    ]
    bucket_counts = chunks.sparkSession.createDataFrame(
        bucket_counts, "length long, _lanes long"
    )
    bucketed = (
        chunks.select("length", struct("*").alias("_piece"))
        .join(broadcast(bucket_counts), "length")
        .withColumn("_lane", pmod(xxhash64("_piece.doc_id", "_piece.start"), "_lanes"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("_lane"))
    buckets = bucketed.groupBy("length", "_lane").count()
    buckets = buckets.select(
        "length", "_lane", (running_count - col("count")).alias("_before")
    )
    bucket_window = Window.partitionBy("length", "_lane").orderBy("_piece")
    joined = bucketed.join(broadcast(buckets), ["length", "_lane"])
    return joined.withColumn(
        "_number", col("_before") + row_number().over(bucket_window) - 1
    )
