"""Distributed, incremental file listing for feeds.

Traversal is breadth-first. Each task lists its partition of the pending directories, recurses into
a limited number of subdirectories, and returns the rest as pending. Results stay in DataFrames, so
driver memory does not grow with the number of files or directories.

Executors access files through Arrow, which supports local and mounted disks, HDFS and the common
object stores. Other file systems fall back to Spark's own listing, which goes through the driver.
"""

import itertools
import logging
import re
import sys
import time
import unicodedata
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.scratch import Scratch, resolve_hadoop_path

# Pickle this module by value so executors only need pyarrow installed, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS_PER_TASK = 64
ENTRIES_PER_BATCH = 10_000
# Directory mtimes are coarse and subject to clock skew, so only trust those older than this.
SETTLING_SECONDS = 60

FILE = "file"
HIDDEN = "hidden"
PENDING = "pending"
LISTED = "listed"
UNCHANGED = "unchanged"
FOLDER_COLUMNS = ["uri", "modified", "newest"]

# Times are epoch milliseconds. `newest` is the latest file mtime, set only for leaf directories.
_ENTRY_SCHEMA = "kind string, uri string, modified long, newest long, size long"
# Marker, metadata and in-progress files created by writers and file systems.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.DS_Store"
    r"|[_.].*\.(crc|tmp)|.*\._COPYING_"
)
_URI_UNSAFE_PATTERN = re.compile(r"[^A-Za-z0-9_!.~'()*,;:$&+=/@-]")
# File systems that update a directory's mtime when an entry is added.
_TIMED = ("local", "hdfs")


class HiddenFileError(ValueError):
    """Raised when a feed contains a hidden file or directory that Spark would skip."""

    def __init__(self, uri: str):
        super().__init__(f"Spark cannot read {uri}; please rename it")


@dataclass(frozen=True)
class Store:
    """An Arrow file system for use on executors. URIs are formatted as in Spark's file metadata."""

    prefix: str
    files: fs.FileSystem
    root: str

    @classmethod
    def serving(cls, prefix: str, path: str) -> "Store | None":
        """Return the store for a scheme and authority, or None if Arrow cannot access `path`."""
        try:
            filesystem, root = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", prefix) + "/"
            )
            exists = (
                filesystem.get_file_info(root.rstrip("/") + path).type
                != fs.FileType.NotFound
            )
        except (pa.ArrowException, OSError):
            return None
        return cls(prefix, filesystem, root.rstrip("/")) if exists else None

    def uri(self, path: str) -> str:
        return self.prefix + _URI_UNSAFE_PATTERN.sub(
            _escape_uri_char, path.removeprefix(self.root)
        )

    def path(self, uri: str) -> str:
        return self.root + unquote(uri.removeprefix(self.prefix))


@dataclass(frozen=True)
class Listing:
    """A listing result. `files` has the `file_path`, `landed_at` and `size` of non-empty files.

    `folders` is the state for the next incremental listing; its `kind` column indicates whether
    each directory was listed in this run. Without a `store`, only Spark can read the files.
    """

    files: DataFrame
    folders: DataFrame
    store: Store | None


def list_feed(
    spark: SparkSession,
    uri: str,
    scratch: Scratch,
    known: DataFrame | None = None,
    closed_after: timedelta | None = None,
) -> Listing:
    """Recursively list the files under `uri`, which may be a directory, a single file or a glob.

    Given the `known` directories from a previous listing, only new directories and those whose
    mtime changed are listed. This detects all added files, but not files overwritten in place.
    Object stores have no directory mtimes, so use `closed_after` there: a leaf directory whose
    newest file is older than that is not listed again.

    Spark's readers silently skip names starting with `_` or `.`, which would cause data loss.
    Such names raise `HiddenFileError` unless they are known marker files.
    """
    prefix, roots = _resolve_roots(spark, uri)
    store = Store.serving(prefix, roots[0])
    if store is None:
        logging.getLogger(__name__).warning(
            "Arrow cannot open %s; listing it on the driver", uri
        )
        return _listed_by_spark(spark, uri)

    root_uris = F.explode(
        F.lit([store.uri(store.root + root) for root in roots])
    ).alias("uri")
    pending = spark.range(1, numPartitions=1).select(
        root_uris, *map(_null_long_column, FOLDER_COLUMNS[1:])
    )
    levels = []
    if known is not None:
        known = known.select(*FOLDER_COLUMNS)
        is_closed = F.lit(False)
        if closed_after is not None:
            cutoff_ms = int(1000 * (time.time() - closed_after.total_seconds()))
            is_closed = F.coalesce(F.col("newest") < cutoff_ms, is_closed)
        levels.append(known.filter(is_closed).withColumn("kind", F.lit(UNCHANGED)))
        pending = pending.join(known, "uri", "left_anti").union(
            known.filter(~is_closed)
        )
        pending = pending.repartition(spark.sparkContext.defaultParallelism)

    while True:
        # Don't recurse from known directories: known subdirectories belong to other tasks.
        level = _scan_folders(
            pending, store, descents=FOLDERS_PER_TASK if known is None else 0
        )
        levels.append(level := scratch.store(level))
        hidden_uri, num_pending = level.agg(
            F.min(F.when(_is_kind(HIDDEN), F.col("uri"))), F.count_if(_is_kind(PENDING))
        ).first()
        if hidden_uri:
            raise HiddenFileError(hidden_uri)
        if not num_pending:
            break
        pending = level.filter(_is_kind(PENDING)).select(*FOLDER_COLUMNS)
        if known is not None:
            pending = pending.join(known, "uri", "left_anti")
            known = None
        num_partitions = max(
            num_pending // FOLDERS_PER_TASK, spark.sparkContext.defaultParallelism
        )
        pending = pending.repartition(min(num_partitions, num_pending))

    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels
    )
    files = entries.filter(_is_kind(FILE) & (F.col("size") > 0)).select(
        F.col("uri").alias("file_path"),
        clock.timestamp_from_epoch("modified", "MILLISECOND").alias("landed_at"),
        "size",
    )
    return Listing(
        files, entries.filter(_is_kind(LISTED, UNCHANGED)).drop("size"), store
    )


def origin_columns() -> list[Column]:
    """Return `file_path` and `landed_at` columns derived from Spark's `_metadata` column."""
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    return [
        F.col("_metadata.file_path").alias("file_path"),
        clock.timestamp_from_epoch(mtime_micros, "MICROSECOND").alias("landed_at"),
    ]


def _scan_folders(pending: DataFrame, store: Store, descents: int) -> DataFrame:
    """List the `pending` directories, recursing into up to `descents` subdirectories per batch."""
    string_type, long_type = pa.string(), pa.int64()
    schema = pa.schema(
        dict(
            kind=string_type,
            uri=string_type,
            modified=long_type,
            newest=long_type,
            size=long_type,
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _iter_entries(store, batch.to_pylist(), descents)
            while chunk := list(itertools.islice(entries, ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    return pending.mapInArrow(scan_partition, _ENTRY_SCHEMA)


def _iter_entries(store: Store, pending: list[dict], descents: int) -> Iterator[dict]:
    def make_file_entry(info: fs.FileInfo) -> dict:
        return dict(
            kind=FILE,
            uri=store.uri(info.path),
            modified=_get_mtime_millis(info),
            size=info.size,
        )

    # Read a directory's mtime before listing it, so files added in between register as a change.
    mtime_cutoff_ms = 1000 * (time.time() - SETTLING_SECONDS)
    infos = store.files.get_file_info([store.path(row["uri"]) for row in pending])
    queue = deque()
    for row, info in zip(pending, infos):
        if info.is_file:
            yield make_file_entry(info)
        elif row["modified"] is not None and row["modified"] == _get_mtime_millis(info):
            yield dict(row, kind=UNCHANGED)
        elif info.type == fs.FileType.Directory:
            queue.append(info)

    while queue:
        dir_info, child_mtimes = queue.popleft(), []
        for info in store.files.get_file_info(
            fs.FileSelector(dir_info.path, allow_not_found=True)
        ):
            if _MARKER_FILE_PATTERN.fullmatch(info.base_name):
                continue
            child_mtimes.append(_get_mtime_millis(info) if info.is_file else None)
            if info.base_name.startswith(("_", ".")):
                yield dict(kind=HIDDEN, uri=store.uri(info.path))
            elif info.is_file:
                yield make_file_entry(info)
            elif descents and info.type == fs.FileType.Directory:
                descents -= 1
                queue.append(info)
            else:
                yield dict(kind=PENDING, uri=store.uri(info.path))
        mtime = _get_mtime_millis(dir_info)
        yield dict(
            kind=LISTED,
            uri=store.uri(dir_info.path),
            modified=(
                mtime
                if store.files.type_name in _TIMED and mtime < mtime_cutoff_ms
                else None
            ),
            newest=None if None in child_mtimes else max(child_mtimes, default=None),
        )


def _resolve_roots(spark: SparkSession, uri: str) -> tuple[str, list[str]]:
    """Return the scheme and authority prefix of `uri` and the absolute paths it matches."""
    filesystem, pattern = resolve_hadoop_path(spark, uri)
    root_uris = [
        status.getPath().toUri() for status in filesystem.globStatus(pattern) or ()
    ]
    if not root_uris:
        raise FileNotFoundError(f"Nothing matches {uri}")
    scheme = root_uris[0].getScheme()
    authority = root_uris[0].getAuthority()
    prefix = f"{scheme}://{authority}" if authority else f"{scheme}:"
    return prefix, [root.getPath() for root in root_uris]


def _listed_by_spark(spark: SparkSession, uri: str) -> Listing:
    for depth in itertools.count():
        dir_glob = uri.rstrip("/") + "/*" * depth
        filesystem, child_glob = resolve_hadoop_path(spark, f"{dir_glob}/*")
        if not filesystem.globStatus(child_glob):
            break
        for hidden_entry in filesystem.globStatus(
            resolve_hadoop_path(spark, f"{dir_glob}/[_.]*")[1]
        ):
            if not _MARKER_FILE_PATTERN.fullmatch(hidden_entry.getPath().getName()):
                raise HiddenFileError(hidden_entry.getPath().toString())
    binary_files = spark.read.format("binaryFile").load(uri, recursiveFileLookup=True)
    files = binary_files.select(*origin_columns(), F.col("length").alias("size"))
    return Listing(
        files, spark.createDataFrame([], _ENTRY_SCHEMA).drop("size"), store=None
    )


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def _null_long_column(name: str) -> Column:
    return F.lit(None).cast("long").alias(name)


def _get_mtime_millis(info: fs.FileInfo) -> int | None:
    return None if info.mtime_ns is None else info.mtime_ns // 1_000_000


def _escape_uri_char(match: re.Match) -> str:
    """Percent-encode as Java URIs do: outside ASCII, escape only spaces and control characters."""
    is_visible = unicodedata.category(match[0]) not in ("Zs", "Zl", "Zp", "Cc")
    return (
        match[0] if is_visible and not match[0].isascii() else quote(match[0], safe="")
    )
