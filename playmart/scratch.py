"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root_dir = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/playmart-{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, uri: str):
    """Return the Hadoop `FileSystem` and `Path` for `uri`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Scratch:
    """A temporary directory for intermediate results.

    It is deleted when its `with` block exits, or otherwise on application shutdown.
    """

    def __init__(self, spark: SparkSession):
        self.folder = new_scratch_path(spark, "scratch")
        self._files, self._path = resolve_hadoop_path(spark, self.folder)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and read them back to truncate lineage and get size stats."""
        output_dir = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(output_dir)
        return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch storage for the lifetime of the application."""
    return Scratch(rows.sparkSession).store(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block. Faster than caching for wide rows."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
