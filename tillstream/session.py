"""SparkSession setup with recommended settings. The library also works with any other session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

RECOMMENDED_CONF = {
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches fall back to sort-based aggregation above this many groups per task (default 128).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Our jobs generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream has its own session, which would otherwise recompile all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the plan for its listeners after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_OVERRIDES_LOCK = threading.Lock()
# Active overrides per session and config key, newest first, followed by the original value.
_overrides: dict[tuple[SparkSession, str], list[int | str | None]] = {}


def build_session(
    app_name: str = "tillstream", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. The master and resources come from ``spark-submit`` as usual."""
    builder = SparkSession.builder.appName(app_name).config(
        map=RECOMMENDED_CONF | dict(conf or {})
    )
    spark = builder.getOrCreate()
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with no separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def overridden(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a config value. Contexts in different threads may exit in any order."""
    with _OVERRIDES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _overrides.setdefault((spark, key), [previous_value])
        values.insert(0, value)
    try:
        yield
    finally:
        with _OVERRIDES_LOCK:
            values.remove(value)
            if len(values) == 1:
                del _overrides[spark, key]
            if values[0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[0])
