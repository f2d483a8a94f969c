"""Control data distribution and file layout for partitioned writes."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillstream.session import overridden

TARGET_FILE_BYTES = 128 << 20
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_SALT_BUCKETS = 8
_OPEN_FILES_PER_TASK = 32


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by its partition columns to avoid small files and straggler tasks.

    Each partition is salted by input partition ID, which is deterministic across task retries.
    Adaptive query execution (AQE) then splits oversized salt buckets and coalesces small ones.
    If AQE is disabled, Spark ignores the hint and every task writes its own rows.
    """
    salted = df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS)
    return salted.hint("rebalance", *partition_by, "_lane").drop("_lane")


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks keep one file open per partition instead of sorting first.

    The sort buffers rows uncompressed, at many times their Parquet size. A task with more
    partitions than the open file limit falls back to sorting only its remaining rows.
    """
    return overridden(
        spark,
        MAX_OPEN_FILES_KEY,
        int(spark.conf.get(MAX_OPEN_FILES_KEY)) or _OPEN_FILES_PER_TASK,
    )
