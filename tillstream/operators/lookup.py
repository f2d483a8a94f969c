"""Joins from a large, skewed table to a smaller one whose size is not known in advance."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillstream.scratch import checkpoint
from tillstream.session import get_shuffle_partitions

BROADCAST_BYTES = "spark.tillstream.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

_KEY_SLOTS = 1 << 16
_SALTS_PER_TASK = 4


class Lookup:
    """A checkpointed lookup table that picks its join strategy from its estimated size.

    Tables up to ``spark.tillstream.broadcastBytes`` are broadcast to avoid shuffling the fact
    table. Larger ones use a sort-merge join, with hot keys salted to spread them across tasks.
    """

    def __init__(self, rows: DataFrame):
        self.rows = checkpoint(rows)
        threshold = int(
            rows.sparkSession.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
        )
        size_bytes = (
            self.rows.agg(F.sum(_estimate_row_bytes(rows.schema))).first()[0] or 0
        )
        self.fits_broadcast = size_bytes <= threshold

    def select(self, *columns: str | Column) -> "Lookup":
        """Return a copy with columns dropped or renamed, reusing the original size estimate."""
        projected = copy.copy(self)
        projected.rows = self.rows.select(*columns)
        return projected

    def join(
        self,
        fact_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
        skewed: bool = True,
    ) -> DataFrame:
        """Equi-join ``fact_df`` to the lookup on ``keys``, with an optional extra condition.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys never match; wrap a key
        in a struct for a null-safe join. Each key column appears once in the result.

        Detecting hot keys costs an extra scan of ``fact_df``; pass ``skewed=False`` to skip it.
        Streams cannot be scanned in advance, so join each micro-batch if salting is needed.
        """
        if self.fits_broadcast:
            lookup_df = broadcast(self.rows)
        elif skewed and not fact_df.isStreaming:
            fact_df, lookup_df = _salt_hot_keys(fact_df, self.rows, keys)
            lookup_df, keys = lookup_df.hint("merge"), [*keys, "_salt"]
        else:
            lookup_df = self.rows.hint("merge")
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        if where is not None:
            conditions.append(where)
        joined_df = fact_df.join(
            lookup_df.withColumnsRenamed(key_aliases), conditions, how
        )
        return joined_df.drop("_salt", *key_aliases.values())


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a row in a hashed relation."""
    size_bytes = lit(24 + 8 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_bytes += coalesce(4 * octet_length(to_json(field.name)), lit(0))
    return size_bytes


def _salt_hot_keys(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Salt each join key in proportion to its share of the fact rows.

    Keys are counted in a fixed number of hash slots, which bounds the size of the hot-slot table.
    """
    slot = pmod(xxhash64(*keys), lit(_KEY_SLOTS))
    share = col("count") / F.sum("count").over(Window.partitionBy())
    num_salts = ceil(
        share * get_shuffle_partitions(fact_df.sparkSession) * _SALTS_PER_TASK
    )
    hot_slots_df = checkpoint(
        fact_df.groupBy(slot.alias("_slot"))
        .count()
        .select("_slot", num_salts.cast("int").alias("_salts"))
        .where(col("_salts") > 1)
    )
    fact_df, lookup_df = (
        df.join(broadcast(hot_slots_df), slot == col("_slot"), "left")
        for df in (fact_df, lookup_df)
    )
    # Derive each fact row's salt from its partition ID so that task retries reproduce it.
    num_salts = coalesce("_salts", lit(1))
    salted_dfs = (
        fact_df.withColumn("_salt", spark_partition_id() % num_salts),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )
    return [df.drop("_slot", "_salts") for df in salted_dfs]
