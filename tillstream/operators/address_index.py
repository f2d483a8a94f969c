"""Range join from IP addresses to their containing CIDR blocks, implemented as two hash joins."""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    getbit,
    least,
    lit,
    log2,
    sequence,
    when,
)

from tillstream.functions import ipv4
from tillstream.functions.bits import power_of_two, trailing_zeros
from tillstream.operators.address_ranges import (
    BLOCK_COLUMNS,
    CELL_BITS,
    address_to_cell,
    flatten_blocks,
)
from tillstream.operators.lookup import Lookup
from tillstream.operators.parsing import with_parsed
from tillstream.scratch import checkpoint

NESTING_COLUMNS = ("innermost_start", "prefix_bits")
NO_ADDRESS = -1


def with_address(df: DataFrame, address_col: str = "ip_address") -> DataFrame:
    """Add ``ip_value``, the unsigned value of a dotted-quad address, or ``NO_ADDRESS`` if invalid."""
    ip_value = coalesce(ipv4.parse_address(col(address_col)), lit(NO_ADDRESS))
    return with_parsed(df, "ip_value", ip_value)


class AddressIndex:
    """Index for looking up the attributes of distinct CIDR blocks by address, in batch or streaming.

    The blocks are flattened into disjoint ranges (see ``flatten_blocks`` for the arguments), so an
    address matches at most one. To provide an equi-join key, each /16 cell is split into about as
    many equal-width buckets as it has ranges. This limits the index to three rows per range. An
    address is usually compared with one or two ranges, and never with more than 256.
    """

    def __init__(
        self,
        blocks: DataFrame,
        longest_prefix_cols: Sequence[str] = (),
        summed: Sequence[str] = (),
        with_ends: bool = False,
    ):
        ranges = flatten_blocks(blocks, longest_prefix_cols, summed, with_ends)
        cell_window = Window.partitionBy("cell")
        bucket_bits = least(
            ceil(log2(count("*").over(cell_window))).cast("int"), lit(CELL_BITS)
        )
        prefix = col("_cell_prefix")
        bucket = col("_bucket")
        buckets = sequence(
            ipv4.first_address(col("_low"), prefix),
            col("_high"),
            ipv4.block_size(prefix),
        )
        # Only a cell's first row keeps the prefix length, so listing the cells needs no shuffle.
        is_first_in_cell = (col("_low") == col("_lowest")) & (bucket <= col("_low"))
        self._buckets = Lookup(
            ranges.withColumnsRenamed({"range_start": "_low", "range_end": "_high"})
            .withColumns(
                {
                    "_cell_prefix": ipv4.ADDRESS_BITS - CELL_BITS + bucket_bits,
                    "_lowest": F.min("_low").over(cell_window),
                }
            )
            .withColumn("_bucket", explode(buckets))
            .withColumn("_cell_prefix", when(is_first_in_cell, prefix))
            .drop("cell", "_lowest")
        )
        first_rows = self._buckets.rows.where(prefix.isNotNull())
        cells = first_rows.select(address_to_cell(bucket).alias("_cell"), prefix)
        self._cells = cells if self.fits_broadcast else checkpoint(cells)

    @property
    def fits_broadcast(self) -> bool:
        return self._buckets.fits_broadcast

    def attach(self, df: DataFrame, skewed: bool = True) -> DataFrame:
        """Left-join the index's columns onto ``df`` by ``ip_value``; unmatched rows get nulls.

        Input aggregated by address is not ``skewed``, because a bucket spans at most a /16.
        """
        in_range = col("ip_value").between(col("_low"), col("_high"))
        bucketed = self._with_bucket(df)
        joined = self._buckets.join(bucketed, ["_bucket"], "left", in_range, skewed)
        return joined.drop("_bucket", "_cell_prefix", "_low", "_high")

    def part_for(self, df: DataFrame) -> "AddressIndex":
        """Prune the index to the buckets needed by ``df``, such as a streaming micro-batch.

        A small input needs few buckets, so a large index is only scanned, not copied or shuffled.
        """
        if self.fits_broadcast:
            return self
        required_buckets = Lookup(self._with_bucket(df).select("_bucket").distinct())
        pruned = copy.copy(self)
        pruned._buckets = Lookup(
            required_buckets.join(self._buckets.rows, ["_bucket"], "semi", skewed=False)
        )
        return pruned

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the ``_bucket`` join key. In cells without blocks, use the address itself to avoid skew."""
        address = col("ip_value")
        bucket = coalesce(ipv4.first_address(address, col("_cell_prefix")), address)
        # Safe to broadcast: there are at most 65,536 cells, regardless of the number of blocks.
        return (
            df.join(
                broadcast(self._cells), address_to_cell(address) == col("_cell"), "left"
            )
            .withColumn("_bucket", bucket)
            .drop("_cell", "_cell_prefix")
        )


def build_nesting_index(blocks: DataFrame, with_ends: bool = False) -> AddressIndex:
    """Build an index that encodes *all* blocks containing an address in ``NESTING_COLUMNS``.

    The two columns hold the start of the most specific block and a bitmask of all matching prefix
    lengths. Rows can be aggregated by them before ``explode_blocks`` increases the row count.
    """
    distinct_blocks = blocks.select(*BLOCK_COLUMNS).distinct()
    encoded_blocks = distinct_blocks.withColumns(
        {
            "innermost_start": col("block_start"),
            "prefix_bits": power_of_two(col("prefix")),
        }
    )
    return AddressIndex(encoded_blocks, ["innermost_start"], ["prefix_bits"], with_ends)


def host_prefix_bits(address: Column) -> Column:
    """Return a bitmask of the prefix lengths at which an address is a usable host address.

    An address is the network or broadcast address of any block whose host bits lie within its
    trailing run of equal bits. This mask lets an index built ``with_ends`` serve host-only lookups.
    """
    ends_in_zeros = address.bitwiseXOR(-address.bitwiseAND(1)).bitwiseOR(
        ipv4.ADDRESS_COUNT
    )
    return ipv4.block_size(trailing_zeros(ends_in_zeros)) - 1


def explode_blocks(df: DataFrame) -> DataFrame:
    """Return one row per block encoded in ``NESTING_COLUMNS``, with its ``BLOCK_COLUMNS`` added."""
    bits = col("prefix_bits")
    candidate_prefixes = sequence(trailing_zeros(bits), ceil(log2(bits)).cast("int"))
    return (
        df.where(bits > 0)
        .withColumn("prefix", explode(candidate_prefixes))
        .where(getbit(bits, "prefix") == 1)
        .withColumn(
            "block_start", ipv4.first_address(col("innermost_start"), col("prefix"))
        )
    )
