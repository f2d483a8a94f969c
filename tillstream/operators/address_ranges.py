"""Conversions between CIDR blocks and address ranges.

A block is ``(block_start, prefix)`` and a range is ``(range_start, range_end)``, with inclusive,
unsigned bounds. Work is partitioned by *cell*, a /16 of the address space, so no window partition
holds more than one cell's blocks, regardless of nesting or ownership.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from tillstream.functions import ipv4

BLOCK_COLUMNS = ("block_start", "prefix")
CELL_BITS = 16


def address_to_cell(address: Column) -> Column:
    return shiftright(address, CELL_BITS)


def parse_valid_blocks(networks: DataFrame) -> DataFrame:
    """Keep rows whose ``network`` is a valid CIDR block, and add ``block_start`` and ``prefix``."""
    network = col("network")
    parsed = dict(zip(BLOCK_COLUMNS, ipv4.parse_cidr(network)))
    return networks.where(ipv4.is_valid_cidr(network)).withColumns(parsed)


def canonical_network() -> Column:
    """Format a row's block in CIDR notation as ``network``."""
    return ipv4.format_cidr(col("block_start"), col("prefix")).alias("network")


def with_block_ranges(blocks: DataFrame, with_ends: bool = False) -> DataFrame:
    """Add each block's host range, dropping blocks with no hosts, or its full range if ``with_ends``."""
    start = col("block_start")
    prefix = col("prefix")
    offset = 0 if with_ends else 1
    if not with_ends:
        blocks = blocks.where(prefix <= ipv4.NARROWEST_WITH_HOSTS)
    return blocks.withColumns(
        {
            "range_start": start + offset,
            "range_end": ipv4.last_address(start, prefix) - offset,
        }
    )


def flatten_blocks(
    blocks: DataFrame,
    longest_prefix_cols: Sequence[str] = (),
    summed: Sequence[str] = (),
    with_ends: bool = False,
) -> DataFrame:
    """Split distinct, possibly nested blocks into disjoint ranges that each lie in one ``cell``.

    Each range takes ``longest_prefix_cols`` from its most specific containing block (longest prefix
    match). The integer columns in ``summed`` are summed over all containing blocks.

    Uses a sweep line within each cell. Blocks never partially overlap, so a running sum of start
    and end events gives the nesting depth, and the most specific active block is the one last
    started at that depth.
    """
    start_event = struct(col("range_start").alias("point"), lit(1).alias("step"))
    end_event = struct((col("range_end") + 1).alias("point"), lit(-1).alias("step"))
    events = _clip_to_cells(with_block_ranges(blocks, with_ends)).select(
        "cell",
        "prefix",
        struct("prefix", *longest_prefix_cols).alias("block"),
        *summed,
        inline(array(start_event, end_event)),
    )

    step = col("step")
    order = ("point", step, step * col("prefix"))
    running_frame = (Window.unboundedPreceding, 0)
    cell_window = Window.partitionBy("cell").orderBy(*order)
    running_window = cell_window.rowsBetween(*running_frame)
    depth_window = (
        Window.partitionBy("cell", "depth").orderBy(*order).rowsBetween(*running_frame)
    )
    return (
        events.withColumns(
            {
                "depth": F.sum(step).over(running_window),
                "range_end": lead("point").over(cell_window) - 1,
                **{
                    name: F.sum(step * col(name)).over(running_window)
                    for name in summed
                },
            }
        )
        .withColumn(
            "block", last(when(step == 1, col("block")), True).over(depth_window)
        )
        .where((col("depth") > 0) & (col("point") <= col("range_end")))
        .select(
            "cell",
            col("point").alias("range_start"),
            "range_end",
            *(f"block.{name}" for name in longest_prefix_cols),
            *summed,
        )
    )


def merge_ranges(ranges: DataFrame, owner_col: str) -> DataFrame:
    """Merge each owner's overlapping and adjacent ranges into maximal ranges.

    Ranges are merged within cells first. Only those that reach a cell boundary, at most two per
    cell, go on to the owner-wide window partition.
    """
    merged_by_cell = _merge_contiguous_ranges(
        _clip_to_cells(ranges), [owner_col, "cell"]
    )
    start = col("range_start")
    end = col("range_end")
    is_interior = (address_to_cell(start - 1) == col("cell")) & (
        address_to_cell(end + 1) == col("cell")
    )
    regrouped = merged_by_cell.withColumn("cell", when(is_interior, col("cell")))
    return _merge_contiguous_ranges(regrouped, [owner_col, "cell"]).drop("cell")


def find_enclosed_gaps(ranges: DataFrame, owner_col: str) -> DataFrame:
    """Find gaps within each cell of ``flatten_blocks`` output with the same owner on both sides."""
    cell_window = Window.partitionBy("cell").orderBy("range_start")
    gaps = ranges.select(
        (col("range_end") + 1).alias("range_start"),
        (lead("range_start").over(cell_window) - 1).alias("range_end"),
        owner_col,
        lead(owner_col).over(cell_window).alias("_next_owner"),
    )
    is_gap = col("range_start") <= col("range_end")
    return gaps.where(is_gap & (col(owner_col) == col("_next_owner"))).drop(
        "_next_owner"
    )


def ranges_to_blocks(ranges: DataFrame) -> DataFrame:
    """Convert each range to the minimal set of CIDR blocks that covers it exactly.

    Among the same-size blocks that fit in a range, only the first and the last can lack a sibling
    to merge with, so each prefix length contributes at most two blocks.
    """
    prefix = col("prefix")
    start = col("block_start")
    size = ipv4.block_size(prefix)
    low = ipv4.first_address(col("range_start") + size - 1, prefix)
    high = ipv4.first_address(col("range_end") + 1, prefix)
    unpaired_starts = array(
        when(low.bitwiseAND(size) != 0, low),
        when(high.bitwiseAND(size) != 0, high - size),
    )
    return (
        ranges.withColumn("prefix", explode(ipv4.prefix_lengths()))
        .where(low < high)
        .withColumn("block_start", explode(unpaired_starts))
        .where(start.isNotNull())
        .drop("range_start", "range_end")
    )


def _clip_to_cells(ranges: DataFrame) -> DataFrame:
    start = col("range_start")
    end = col("range_end")
    cell = col("cell")
    exploded = ranges.withColumn(
        "cell", explode(sequence(address_to_cell(start), address_to_cell(end)))
    )
    return exploded.withColumns(
        {
            "range_start": greatest(start, shiftleft(cell, CELL_BITS)),
            "range_end": least(end, shiftleft(cell + 1, CELL_BITS) - 1),
        }
    )


def _merge_contiguous_ranges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("range_start")
    previous_max_end = F.max("range_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "_gap", when(col("range_start") <= previous_max_end + 1, 0).otherwise(1)
        )
        .withColumn("_run", F.sum("_gap").over(window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min("range_start").alias("range_start"),
            F.max("range_end").alias("range_end"),
        )
        .drop("_run")
    )
