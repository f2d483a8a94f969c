"""Readers for the archive, a folder that stores each feed and table as ``<name>.parquet``.

Each dataset may be a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream import schemas
from tillstream.functions import times

SCHEMAS = {
    "purchases": schemas.PURCHASES,
    "networks": schemas.NETWORKS,
    "countries": schemas.COUNTRIES,
    "event_lines": schemas.EVENT_LINES,
    "landed_lines": schemas.LANDED_LINES,
    "network_lines": schemas.RELEASE_LINES,
    "country_lines": schemas.RELEASE_LINES,
    "partner_purchases": schemas.PARTNER_PURCHASES,
    "fraud_complaints": schemas.FRAUD_COMPLAINTS,
}

BATCH_BYTES_KEY = "spark.tillstream.batchBytes"
DEFAULT_BATCH_BYTES = 256 << 30
FILE_RETENTION_KEY = "spark.tillstream.fileMemory"


def stream_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that cap micro-batch size and, by default, allow any file age.

    A stream tracks the names of processed files. Set ``spark.tillstream.fileMemory`` (e.g. ``30d``)
    to limit that history; files older than this, relative to the newest file, are then never read.
    """
    return {
        "maxBytesPerTrigger": spark.conf.get(BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES)),
        "maxFileAge": spark.conf.get(FILE_RETENTION_KEY, "36500d"),
    }


def read_table(spark: SparkSession, archive_path: str, name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{archive_path}/{name}.parquet")


def read_tables(spark: SparkSession, archive_path: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, archive_path, name) for name in names]


def read_day_lines(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read archived landed lines with the same schema as a read of their day partitions."""
    lines = read_table(spark, archive_path, "landed_lines")
    dated_df = lines.withColumns(times.day_columns(col("folder_date")))
    return dated_df.select(schemas.DAY_LINES.names)


def stream_table(spark: SparkSession, archive_path: str, name: str) -> DataFrame:
    """Read an archived table as a stream, including files that are added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**stream_options(spark))
    # A file stream accepts a single file only if its path is written as a glob.
    return reader.parquet(f"{archive_path}/{{{name}.parquet}}")
