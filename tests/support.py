"""Helpers that compare Spark results with DuckDB and with plain Python."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.schemas import PURCHASES
from tillstream.sources.archive import SCHEMAS

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_sample_archive_path(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write an archive with the given rows. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_purchases_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a purchases DataFrame from partial rows, filling missing columns with defaults."""
    default_values = (
        "atlas",
        1.0,
        datetime(2019, 4, 4, 12),
        "Books",
        "10.0.0.5",
        2019,
        4,
        4,
    )
    defaults = dict(zip(PURCHASES.names, default_values))
    return spark.createDataFrame([defaults | row for row in rows], PURCHASES)


def list_data_files(folder: str) -> list[Path]:
    """List the data files under a local directory, given as a path or a file URI."""
    return sorted(local(folder).rglob("part-*"))


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def connect_duckdb(archive: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each archive table."""
    conn = duckdb.connect()
    for path in Path(archive).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples in which NaN values compare equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(result_df: DataFrame, sql: str, archive: str) -> None:
    """Assert that the schema and rows match the DuckDB query. Doubles are compared exactly."""
    with connect_duckdb(archive) as conn:
        duckdb_schema = [
            (row[0], row[1].lower()) for row in conn.sql(f"DESCRIBE {sql}").fetchall()
        ]
        expected_dtypes = [
            (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
        ]
        assert result_df.dtypes == expected_dtypes
        assert_same_rows(result_df, conn.sql(sql).fetchall())
