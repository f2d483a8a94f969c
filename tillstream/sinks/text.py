"""Export lines in the text file formats used by producers and loaders.

Every writer fails if its output folder already exists, rather than overwriting it.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from tillstream.files import FileSystemClient
from tillstream.functions import wire
from tillstream.sinks.day_folders import DayFolders
from tillstream.sources.landed import BARE, KEYED

_RELEASE_LINES_PER_FILE = 2_000_000
# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def write_hive_day_partitions(landed_df: DataFrame, root: str) -> None:
    """Restore archived lines to ``year=/month=/day=`` partitions by ``folder_date``."""
    _create_day_folders(landed_df, root, KEYED).append(landed_df, "restored")


def write_plain_day_partitions(landed_df: DataFrame, root: str) -> None:
    """Restore archived lines to ``yyyy/MM/dd`` partitions by ``folder_date``."""
    _create_day_folders(landed_df, root, BARE).append(landed_df, "restored")


def write_original_files(landed_df: DataFrame, root: str) -> DayFolders:
    """Like ``write_hive_day_partitions``, but preserve original file boundaries and line order."""
    folders = _create_day_folders(landed_df, root, KEYED)
    folders.append(landed_df, "restored", file=col("file_id"), order=col("line_no"))
    return folders


def write_release(
    lines: DataFrame, folder: str, lines_per_file: int = _RELEASE_LINES_PER_FILE
) -> None:
    """Restore an archived release as a folder of part files, each starting with the header."""
    header_id, line_count = lines.agg(F.min("line_id"), count("*")).first()
    num_files = max(math.ceil(line_count / lines_per_file), 1)
    part_ids = when(
        col("line_id") == header_id, sequence(lit(0), lit(num_files - 1))
    ).otherwise(array(pmod(F.hash("line_id"), lit(num_files))))
    output_df = lines.withColumn("part", explode(part_ids)).repartitionById(
        num_files, "part"
    )
    output_df.sortWithinPartitions("line_id").select("line").write.text(folder)


def write_purchase_lines(
    purchases_df: DataFrame, lines_folder: str, rejected_folder: str
) -> None:
    """Write purchases in the wire format, and rows that it cannot represent as Parquet."""
    is_serializable = wire.has_no_delimiters()
    lines = purchases_df.where(is_serializable).select(
        wire.format_purchase_line().alias("line"),
        monotonically_increasing_id().alias("id"),
    )
    escaped_df = lines.select(
        wire.escape_leading_bom(col("line"), col("id") % (1 << _ROW_BITS) == 0)
    )
    escaped_df.write.option("maxRecordsPerFile", 0).text(lines_folder)
    purchases_df.where(~is_serializable).write.parquet(rejected_folder)


def _create_day_folders(lines: DataFrame, root: str, layout: str) -> DayFolders:
    if FileSystemClient(lines.sparkSession, root).exists(root):
        raise FileExistsError(f"{root} already exists")
    return DayFolders(lines.sparkSession, root, layout)
