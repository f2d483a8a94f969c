"""Read and write report tables in a JDBC database."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstream.concurrency import run_concurrently
from tillstream.scratch import checkpoint
from tillstream.session import is_local_mode

# Spark config keys for the database connection.
URL = "spark.jdbc.url"
USER = "spark.db.user"
PASSWORD = "spark.db.password"
JDBC_CLASS_KEY = "spark.jdbc.class"

_MAX_CONNECTIONS = 16
_STAGING_ATTEMPTS = 3


class _StagingRowMismatchError(Exception):
    """Raised when a staging table's row count differs from the expected count."""


class _Load(NamedTuple):
    """A pending table load, checkpointed and counted before any database access."""

    table: str
    rows: DataFrame
    expected: int

    @classmethod
    def of(cls, table: str, df: DataFrame) -> "_Load":
        df = checkpoint(df)
        return cls(table, df, df.count())


@dataclass(frozen=True)
class Database:
    """A database reachable from the executors. Its JDBC driver must be on Spark's classpath."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database named by ``spark.jdbc.url``, ``spark.db.user`` and ``spark.db.password``.

        Java may overlook a jar from ``--jars`` unless ``spark.jdbc.class`` names its class.
        """
        url = spark.conf.get(URL, None)
        if not url:
            raise ValueError(f"set {URL} to a database that all executors can reach")
        conf_keys = {"user": USER, "password": PASSWORD, "driver": JDBC_CLASS_KEY}
        props = {name: spark.conf.get(key, None) for name, key in conf_keys.items()}
        return cls(
            spark,
            url,
            {name: value for name, value in props.items() if value is not None},
        )

    @classmethod
    def from_settings_or_embedded(cls, spark: SparkSession) -> "Database":
        """Like ``from_settings``, but fall back to a new in-memory Derby database in local mode."""
        if spark.conf.get(URL, None) or not is_local_mode(spark):
            return cls.from_settings(spark)
        return cls(spark, f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true")

    def read(self, table: str) -> DataFrame:
        # Disable predicate pushdown for Derby, which stores text as CLOB and cannot compare it.
        use_pushdown = not self.url.startswith("jdbc:derby:")
        reader = self.spark.read.option("pushDownPredicate", use_pushdown)
        return reader.jdbc(self.url, table, properties=self.properties)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table from ``schema`` if it does not exist. All columns are nullable."""
        self._write(self._no_rows(schema), table, "ignore")

    def definition(self, table: str, schema: StructType) -> str:
        """Return the DDL that ``create`` runs, using the URL's dialect without connecting."""
        sql = self.spark._jvm.org.apache.spark.sql
        columns_ddl = sql.execution.datasources.jdbc.JdbcUtils.schemaString(
            sql.jdbc.JdbcDialects.get(self.url),
            self._no_rows(schema)._jdf.schema(),
            False,
            self.spark._jvm.scala.Option.empty(),
        )
        return f"CREATE TABLE {table} ({columns_ddl})"

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, recreating it only if the schema differs."""
        self.replace_all({table: df})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the rows of several tables in one transaction to keep them consistent."""
        loads = run_concurrently(
            self.spark, *(partial(_Load.of, *item) for item in tables.items())
        )
        for table, df, _ in loads:
            self.create(table, df.schema)
            if self.read(table).dtypes != df.dtypes:
                self._write(self._no_rows(df.schema), table, "overwrite")
        self._load(loads, keep_old_rows=False)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to an existing table, matching columns by position."""
        self._load([_Load.of(table, df)], keep_old_rows=True)

    @contextmanager
    def temporary_table(self, schema: StructType) -> Iterator[str]:
        """Create an empty table, yield its name and drop it on exit."""
        table = f"staging_{uuid.uuid4().hex[:16]}"
        self.create(table, schema)
        try:
            yield table
        finally:
            with self.transaction() as execute:
                execute(f"DROP TABLE {table}")

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns the number of affected rows.

        The transaction is committed on exit, or rolled back if the block raises.
        """
        java = self.spark._jvm.java
        props = java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                yield statement.executeUpdate
                connection.commit()
            finally:
                connection.rollback()

    def _load(self, loads: list[_Load], keep_old_rows: bool) -> None:
        """Write to staging tables from the executors, then publish them in one transaction.

        Each task commits independently, so a task that fails after committing writes duplicates
        when retried. The row count check detects this, and the load is rolled back and retried.
        """
        for _ in range(_STAGING_ATTEMPTS):
            with suppress(_StagingRowMismatchError), self._staged(
                loads
            ) as staging_tables, self.transaction() as execute:
                for (table, _, expected_count), staging_table in zip(
                    loads, staging_tables
                ):
                    if not keep_old_rows:
                        execute(f"DELETE FROM {table}")
                    if (
                        execute(f"INSERT INTO {table} SELECT * FROM {staging_table}")
                        != expected_count
                    ):
                        raise _StagingRowMismatchError
                return
        raise RuntimeError(f"retried tasks kept repeating rows meant for {table}")

    @contextmanager
    def _staged(self, loads: list[_Load]) -> Iterator[list[str]]:
        with ExitStack() as stack:
            staging_tables = [
                stack.enter_context(self.temporary_table(load.rows.schema))
                for load in loads
            ]
            writes = (
                partial(self._write, load.rows, staging_table, "append")
                for load, staging_table in zip(loads, staging_tables)
            )
            run_concurrently(self.spark, *writes)
            yield staging_tables

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return self.spark.range(0).select(*null_columns)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("numPartitions", _MAX_CONNECTIONS)
        writer.jdbc(self.url, table, mode, self.properties)
