"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstream.files import FileSystemClient
from tillstream.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

_contexts_with_library = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillstream-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillstream-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as compressed Parquet to allow column pruning."""
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function that writes to a temporary directory, which is deleted on exit."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield lambda df: store(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        FileSystemClient(spark, scratch_dir).remove(scratch_dir)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    # If this is not a directory, the package came from a zip that spark-submit already shipped.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark)}.zip"
        fs = FileSystemClient(spark, zip_path)
        fs.create(zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(zip_path))
    _contexts_with_library.add(spark.sparkContext)
