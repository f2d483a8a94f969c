"""Catalog tables that support updates during reads and recovery from interrupted jobs.

``INSERT OVERWRITE`` deletes files before the new ones are committed, and ``INSERT INTO`` duplicates
rows on retry. Instead, each change is staged in a new folder, recorded in a small commit file, and
only then published with ``ALTER TABLE``. Opening a table republishes its latest commit, which
completes an interrupted change and restores a table that is missing from the catalog.
Each table supports one writer at a time; readers query it by name in SQL.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillstream import scratch
from tillstream.concurrency import run_concurrently
from tillstream.files import FileSystemClient
from tillstream.sinks.layout import rebalance_for_write, use_concurrent_writers

_LOCATION_PROPERTY = "tillstream.folder"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its read options. If set, ``line`` serializes each row as text."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    line: Callable[[Sequence[str]], Column] | None = None


def _format_csv_line(names: Sequence[str]) -> Column:
    """Serialize the named columns as a CSV line.

    Spark's CSV writer would leave a leading BOM (U+FEFF) unquoted, and readers would drop it.
    """

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return coalesce(
            when(value.rlike(r'\A\z|\A\uFEFF|[,"\r\n]'), quoted), value, lit("")
        )

    return concat_ws(",", *(format_field(col(name).cast("string")) for name in names))


PARQUET = FileFormat("parquet")
TEXT_LINES = FileFormat("text")
# Null is written as an empty field and the empty string as "". The reader only distinguishes them
# if nullValue is a sentinel that never appears in the files.
CSV = FileFormat(
    "csv",
    {"escape": '"', "lineSep": "\n", "multiLine": "true", "nullValue": "\ufdd0null"},
    _format_csv_line,
)


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase monotonically per ``source``."""

    source: str
    number: int


@dataclass
class _Commit:
    """A snapshot of all partition locations after a change, and the steps needed to publish it.

    Partitions are named by path, such as ``year=2019/month=4``; an unpartitioned table uses "".
    """

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    appended_from: dict[str, str] = field(default_factory=dict)


class StoredTable:
    """A named external table under ``folder``, optionally partitioned by non-null integers."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema.toNullable()
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._files = FileSystemClient(spark, folder)
        self._folder = self._files.absolute(folder)
        self._made: set[str] = set()
        self._commit = _Commit()
        empty_folder = f"{self._folder}/empty"
        register_external_table(
            spark, name, empty_folder, self.schema, partition_by, file_format
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Load and publish the latest commit if another writer has changed the table."""
        latest_path = self._latest_commit_file()
        if latest_path not in (None, self._commit_file(self._commit)):
            self._commit = _Commit(**json.loads(self._files.read_text(latest_path)))
            self._publish(self._commit, registered=())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the named partitions."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.where(self.partition_name().isin(list(partitions)))
        return df.select(*self.schema.names)

    def folders(self) -> dict[str, str]:
        """Return the current location of each partition."""
        return dict(self._commit.folders)

    def file_counts_and_sizes(self) -> dict[str, tuple[int, int]]:
        """Return each partition's file count and total size in bytes."""
        folders = self._commit.folders
        return dict(
            zip(folders, self._files.counts_and_sizes(list(folders.values())).values())
        )

    def unused_folders(self) -> list[str]:
        """List replaced or unpublished folders for the table's owner to clean up."""
        data_folders = self._files.glob(
            self._folder, "data-*/" + "*=*/" * len(self.partition_by)
        )
        return sorted(set(data_folders) - set(self._commit.folders.values()))

    def remove_own_leftovers(self) -> None:
        """Delete only the obsolete data folders and commit files that this instance wrote.

        Reads that started before the files were replaced still need them, so call this late.
        """
        active_paths = {*self._commit.folders.values(), self._commit_file(self._commit)}
        for path in self._made - active_paths:
            self._files.remove(path)
        self._made &= active_paths

    def partition_name(self, values: Mapping[str, Column] | None = None) -> Column:
        """Build the partition name from a row's partition columns, or from the given values."""
        keys = self.partition_by
        values = values or {key: col(key) for key in keys}
        segments = (concat(lit(f"{key}="), values[key].cast("string")) for key in keys)
        return concat_ws("/", *segments)

    def has_applied(self, batch: Batch | None) -> bool:
        last_applied = self._commit.batches.get(batch.source) if batch else None
        return last_applied is not None and batch.number <= last_applied

    def next_batch(self, source: str) -> Batch:
        """Return the batch that follows the last one applied from ``source``."""
        return Batch(source, self._commit.batches.get(source, -1) + 1)

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> None:
        """Replace all rows. Without ``rebalance`` the files follow the partitioning of ``df``."""
        if not self.has_applied(batch):
            self._replace(self._write(df, rebalance), self._commit.folders, batch)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``emptied``."""
        self._replace(self._write(df, rebalance), emptied)

    def drop_partitions(self, names: Iterable[str], batch: Batch | None = None) -> None:
        """Drop partitions without deleting their files. See ``unused_folders`` for cleanup."""
        if not self.has_applied(batch):
            self._replace({}, names, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows as new files. Existing files are neither read nor rewritten."""
        if self.has_applied(batch):
            return
        staged = self._write(df)
        current = self._commit.folders
        to_move = {name: folder for name, folder in staged.items() if name in current}
        self._record(
            _Commit(folders=staged | current, appended_from=to_move), staged, batch
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite only the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        if self.has_applied(batch):
            return
        affected = []
        if self._commit.folders:
            updates_df = scratch.checkpoint(updates_df)
            partitions_df = updates_df.select(self.partition_name()).distinct()
            affected = [name for (name,) in partitions_df.collect()]
            if not affected:
                return
        self._replace(
            self._write(merge_fn(self.read(affected), updates_df)), affected, batch
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Update the rows that match ``updates_df`` on ``keys`` and insert the new ones."""

        def merge_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            source_keys_df = source_df.select(struct(*keys).alias("_key"))
            unchanged_df = target_df.join(
                source_keys_df, struct(*keys) == col("_key"), "anti"
            )
            return unchanged_df.unionByName(source_df)

        self.merge(updates_df, merge_by_key)

    def _write(self, df: DataFrame, rebalance: bool = True) -> dict[str, str]:
        """Write ``df`` to a new staging folder and return the location of each partition."""
        staging_path = (
            f"{self._folder}/data-{self._commit.number + 1:08}-{uuid.uuid4().hex[:8]}"
        )
        df = df.to(self.schema)
        if rebalance and self.partition_by:
            df = rebalance_for_write(df, self.partition_by)
        source = self.file_format.source
        format_line = self.file_format.line
        if format_line:
            data_cols = df.drop(*self.partition_by).columns
            source = "text"
            df = df.select(format_line(data_cols).alias("line"), *self.partition_by)
        with nullcontext() if rebalance else use_concurrent_writers(df.sparkSession):
            df.write.format(source).partitionBy(self.partition_by).save(staging_path)
        folders = self._files.glob(staging_path, "*=*/" * len(self.partition_by))
        return {folder[len(staging_path) + 1 :]: folder for folder in folders}

    def _replace(
        self, staged: dict[str, str], emptied: Iterable[str], batch: Batch | None = None
    ) -> None:
        current = self._commit.folders
        replaced = current.keys() & {*staged, *emptied}
        unchanged = {
            name: folder for name, folder in current.items() if name not in replaced
        }
        self._record(
            _Commit(folders=unchanged | staged, replaced=sorted(replaced)),
            staged,
            batch,
        )

    def _record(
        self, commit: _Commit, staged: dict[str, str], batch: Batch | None
    ) -> None:
        previous = self._commit
        if self._latest_commit_file() not in (None, self._commit_file(previous)):
            raise RuntimeError(
                f"{self.name} has changed since it was opened; open it again"
            )
        commit.number = previous.number + 1
        commit.batches = previous.batches | dict([batch] if batch else [])
        self._files.create_text(self._commit_file(commit), json.dumps(asdict(commit)))
        self._publish(commit, registered=previous.folders)
        self._commit = commit
        self._made |= {*staged.values(), self._commit_file(commit)}

    def _latest_commit_file(self) -> str | None:
        return max(self._files.glob(self._folder, "_commits/*.json"), default=None)

    def _commit_file(self, commit: _Commit) -> str:
        return f"{self._folder}/_commits/{commit.number:08}.json"

    def _publish(self, commit: _Commit, registered: Collection[str]) -> None:
        """Publish a commit to the catalog. Every step is idempotent."""
        folders = commit.folders
        self._files.move_all(
            {
                file: folders[name] + file[len(staging_path) :]
                for name, staging_path in commit.appended_from.items()
                for file in self._files.glob(staging_path, "part-*")
            }
        )
        if self.partition_by:
            self._publish_partitions(commit, registered)
        elif folders:
            self._alter(f"SET LOCATION {to_sql_literal(folders[''])}")
        self.spark.catalog.refreshTable(self.name)

    def _publish_partitions(self, commit: _Commit, registered: Collection[str]) -> None:
        folders = commit.folders
        added = [
            f"{partition_clause(name)} LOCATION {to_sql_literal(folder)}"
            for name, folder in folders.items()
            if name not in registered
        ]
        if added:
            self._alter(f"ADD IF NOT EXISTS {' '.join(added)}")
        if dropped := [
            partition_clause(name) for name in commit.replaced if name not in folders
        ]:
            self._alter(f"DROP IF EXISTS {', '.join(dropped)}")
        # SET LOCATION accepts only one partition per statement.
        location_updates = (
            partial(
                self._alter,
                f"{partition_clause(name)} SET LOCATION {to_sql_literal(folders[name])}",
            )
            for name in commit.replaced
            if name in folders
        )
        run_concurrently(self.spark, *location_updates)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


class Warehouse:
    """A catalog database and the root folder for its tables and streaming checkpoints."""

    _scratch_databases: ClassVar[list[str]] = []

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark, self.database = spark, database
        self.folder = FileSystemClient(spark, folder).absolute(folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {to_sql_literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the shared checkpoint folder."""
        warehouse = cls(
            spark, f"tillstream_{uuid.uuid4().hex}", scratch.new_scratch_path(spark)
        )
        cls._scratch_databases.append(warehouse.database)
        return warehouse

    @classmethod
    @contextmanager
    def dropping_scratch(cls, spark: SparkSession) -> Iterator[None]:
        """On exit, drop the scratch warehouses created in the block. Consume their results first."""
        initial_count = len(cls._scratch_databases)
        try:
            yield
        finally:
            while len(cls._scratch_databases) > initial_count:
                spark.sql(
                    f"DROP DATABASE IF EXISTS `{cls._scratch_databases.pop()}` CASCADE"
                )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def checkpoint(self, job_name: str) -> str:
        return f"{self.folder}/checkpoints/{job_name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> StoredTable:
        """Open a table, creating an empty one if it does not exist."""
        return StoredTable(
            self.spark,
            self.qualified(name),
            self.path(name),
            schema,
            partition_by,
            file_format,
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> StoredTable:
        """Create or overwrite a table with the result of a query."""
        table = self.table(name, df.schema, partition_by, file_format)
        table.overwrite(df)
        return table


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
) -> None:
    """Register a table at ``folder`` if it is not yet registered. No files are read or modified."""
    # Hash the location, because Spark redacts property values that contain words such as "url".
    digest = hashlib.sha256(folder.encode()).hexdigest()
    if spark.catalog.tableExists(name):
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _LOCATION_PROPERTY
            )
            != digest
        ):
            raise ValueError(f"the name {name} is taken by another table")
        return
    FileSystemClient(spark, folder).make_folder(folder)
    clauses = [
        f"({schema.toDDL()}) USING {file_format.source} LOCATION {to_sql_literal(folder)}",
        f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = '{digest}')",
    ]
    if file_format.read_options:
        options = (
            f"'{key}' = {to_sql_literal(value)}"
            for key, value in file_format.read_options.items()
        )
        clauses.append(f"OPTIONS ({', '.join(options)})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    spark.sql(f"CREATE TABLE {name} {' '.join(clauses)}")


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_clause(name: str) -> str:
    """Convert a partition path to a SQL ``PARTITION`` clause."""
    values = (segment.replace("=", "='") + "'" for segment in name.split("/"))
    return f"PARTITION ({', '.join(values)})"
