"""Run NumPy kernels over the Arrow batches of a DataFrame, a bounded amount of text at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.ragged import lengths_to_offsets
from tillstream.scratch import distribute_package

Batches = Iterator[pa.RecordBatch]

# Kernels need about 20 times the size of their input text in working memory.
SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_STRIPE_CELLS = 1 << 14


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of total size up to ``limit``. A larger row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries so that each has about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in bounded_slices(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[row_slice]
        # Arrow's pool would otherwise retain freed memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that yields each output batch as a list of columns."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Batches) -> Batches:
        for columns in kernel(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_text(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply a vectorized ``kernel`` to a text column, producing one value per row."""
    _prepare_workers(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays([kernel(texts[row_slice]) for row_slice in slices])

    return arrow_udf(run, data_type)(sanitize_text(text))


def sum_over_partitions(
    df: DataFrame, kernel: Callable[[Batches], np.ndarray], size: int, dtype: type
) -> np.ndarray:
    """Sum, element-wise, the arrays of length ``size`` that ``kernel`` returns per partition.

    The arrays are shuffled as compressed stripes, and each stripe is summed incrementally. Only the
    total is collected, so neither memory use nor result size grows with the number of partitions.
    """

    def encode_stripes(array: np.ndarray) -> Iterator[list]:
        starts = [
            start
            for start in range(0, size, _STRIPE_CELLS)
            if array[start:][:_STRIPE_CELLS].any()
        ]
        stripes = (array[start:][:_STRIPE_CELLS].tobytes() for start in starts)
        yield [
            starts,
            [pa.compress(stripe, "zstd", asbytes=True) for stripe in stripes],
        ]

    def sum_stripes(stripes: Iterable[tuple[int, bytes]]) -> np.ndarray:
        total = np.zeros(size, dtype)
        for start, compressed in stripes:
            stripe = total[start:][:_STRIPE_CELLS]
            stripe += np.frombuffer(
                pa.decompress(compressed, stripe.nbytes, "zstd"), dtype
            )
        return total

    def merge_stripes(batches: Batches) -> Iterator[list]:
        return encode_stripes(
            sum_stripes(
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
        )

    schema = "start long, stripe binary"
    partial_sums = map_batches(
        df, lambda batches: encode_stripes(kernel(batches)), schema
    )
    # Sort to fix the order of additions, which makes floating-point sums deterministic.
    sorted_stripes = partial_sums.repartition("start").sortWithinPartitions(
        "start", crc32("stripe")
    )
    return sum_stripes(map_batches(sorted_stripes, merge_stripes, schema).collect())


def _prepare_workers(spark: SparkSession) -> None:
    """Distribute the package and set the Arrow batch size to about two slices, if it is unset.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    distribute_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, int(1.9 * SLICE_BYTES))
