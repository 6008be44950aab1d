"""Read raw records from JSON files in nested directories on any file system Spark supports.

Raw records have `file_path`, `landed_at` and `raw` columns, plus their position in the file. They
are left unparsed so that malformed records can be quarantined unchanged.

Small files, which may number in the millions, are read by the executors directly from the listing.
Only large and compressed files go to Spark's text reader, which splits and decompresses them.
"""

import codecs
import json
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.scratch import Scratch
from playmart.sources.listing import Listing, Store, list_feed, origin_columns

MAX_PATH_FILE_BYTES = 1 << 20
SMALL_FILE_BYTES = 16 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, expressed in bytes read.
FILE_OPEN_COST_BYTES = 64 << 10
# File extensions that Hadoop recognizes as compressed.
COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_SPLIT_KEYS = ["file_path", "split_start"]


def read_json_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Read one raw record per line from every file under `uri`."""
    return read_listed_lines(list_feed(spark, uri, Scratch(spark)))


def read_json_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read one raw record per file under `uri`. Expects uncompressed, single-object files."""
    return read_listed_files(list_feed(spark, uri, Scratch(spark)))


def read_listed_lines(listing: Listing) -> DataFrame:
    """Read one raw record per line from the listed files.

    Large files are split across tasks, so line numbers are unknown at read time. In that case the
    position is given by `split_start` and `row_id`; `with_line_numbers` converts it to `line_no`.
    """
    files = listing.files
    spark = listing.files.sparkSession
    use_arrow = (F.col("size") <= SMALL_FILE_BYTES) & ~F.col("file_path").rlike(
        COMPRESSED_FILE_PATTERN
    )
    use_arrow &= F.lit(listing.store is not None)
    arrow_cost, num_spark_files = files.agg(
        F.sum(F.when(use_arrow, _estimated_read_cost())), F.count_if(~use_arrow)
    ).first()
    arrow_records = _read_file_records(
        files.filter(use_arrow), listing.store, arrow_cost, by_line=True
    )
    if not num_spark_files:
        return arrow_records
    spark_records = spark.read.text(
        _to_glob_patterns(files.filter(~use_arrow)), recursiveFileLookup=True
    ).select(
        *origin_columns(),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("raw"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    return (
        spark_records.union(arrow_records.withColumn("split_start", F.lit(0)))
        if arrow_cost
        else spark_records
    )


def read_listed_files(listing: Listing) -> DataFrame:
    """Read one raw record per listed file."""
    files = listing.files
    if listing.store:
        return _read_file_records(
            files,
            listing.store,
            files.agg(F.sum(_estimated_read_cost())).first()[0],
            by_line=False,
        )
    reader = files.sparkSession.read.format("binaryFile")
    return reader.load(_to_glob_patterns(files), recursiveFileLookup=True).select(
        *origin_columns(),
        F.lit(1).cast("long").alias("line_no"),
        F.col("content").cast("string").alias("raw"),
    )


def with_line_numbers(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `line_no` if it is missing. `lines` must be materialized and contain complete files.

    Line numbers come from an offset table with one row per split. The join is structured so that
    Spark eliminates it from plans that don't use `line_no`, such as staging the valid records.
    """
    if "line_no" in lines.columns:
        return lines
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = scratch.store(
        lines.groupBy(*_SPLIT_KEYS)
        .agg(F.max("row_id").alias("last_row_id"), F.count("*").alias("lines"))
        .select(*_SPLIT_KEYS, (cumulative_lines - F.col("last_row_id")).alias("offset"))
    )
    offset_per_split = offsets.groupBy(*_SPLIT_KEYS).agg(
        F.max("offset").alias("offset")
    )
    return (
        lines.join(offset_per_split, _SPLIT_KEYS, "left")
        .withColumn("line_no", F.col("row_id") + F.col("offset"))
        .drop("split_start", "row_id", "offset")
    )


def read_path_file(spark: SparkSession, uri: str) -> list[str]:
    """Read the paths from a JSONPaths file of the form `{"jsonpaths": ["$['artist']", ...]}`."""
    files = spark.read.format("binaryFile").load(uri)
    rows = (
        files.filter(F.col("length") <= MAX_PATH_FILE_BYTES).select("content").take(2)
    )
    if len(rows) != 1:
        raise ValueError(f"{uri} must be a single, small JSON file")
    paths = json.loads(rows[0].content).get("jsonpaths")
    if not isinstance(paths, list):
        raise ValueError(f"{uri} holds no list named jsonpaths")
    return paths


def _read_file_records(
    files: DataFrame, store: Store, weight: int | None, by_line: bool
) -> DataFrame:
    """Read raw records from `files` with Arrow, in partitions of about `TASK_BYTES`."""
    columns = dict(
        file_path=pa.string(), landed_at=pa.timestamp("us"), line_no=pa.int64()
    )
    schema = pa.schema(dict(columns, raw=pa.binary()))
    batch_bytes = SMALL_FILE_BYTES

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices = []
            line_numbers = []
            records = []
            buffered_bytes = 0
            for file_index, uri in enumerate(batch["file_path"].to_pylist()):
                with store.files.open_input_stream(
                    store.path(uri), compression=None
                ) as file:
                    content = file.read()
                file_records = (
                    content.removeprefix(codecs.BOM_UTF8).splitlines()
                    if by_line
                    else [content]
                )
                file_indices += [file_index] * len(file_records)
                line_numbers += range(1, len(file_records) + 1)
                records += file_records
                buffered_bytes += len(content)
                if buffered_bytes >= batch_bytes or file_index == len(batch) - 1:
                    file_metadata = batch.take(
                        pa.array(file_indices, pa.int32())
                    ).columns
                    yield pa.record_batch(
                        [*file_metadata, line_numbers, records], schema=schema
                    )
                    file_indices = []
                    line_numbers = []
                    records = []
                    buffered_bytes = 0

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    weight = weight or FILE_OPEN_COST_BYTES
    num_partitions = max(
        weight // TASK_BYTES, min(weight // FILE_OPEN_COST_BYTES, parallelism)
    )
    return (
        files.select("file_path", "landed_at")
        .repartition(num_partitions)
        .mapInArrow(
            read_partition,
            "file_path string, landed_at timestamp_ntz, line_no long, raw binary",
        )
        .withColumn("raw", F.col("raw").cast("string"))
    )


def _estimated_read_cost() -> Column:
    return F.col("size") + FILE_OPEN_COST_BYTES


def _to_glob_patterns(files: DataFrame) -> list[str]:
    """Collect the paths as escaped globs for Spark's readers, which plan each file on the driver."""
    paths = (unquote(path) for (path,) in files.select("file_path").collect())
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
