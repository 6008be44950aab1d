"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.operators.joins import skew_join
from playmart.scratch import Scratch

MAX_BROADCAST_ROWS = 500_000
STREAMED_ROWS = 2048

# A checkpoint is never recomputed, so its shuffle files can be deleted as soon as it is written.
CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class CheckpointStore(Scratch):
    """Checkpoints intermediate results to the shared directory with minimal disk usage."""

    def store(self, rows: DataFrame) -> DataFrame:
        with _checkpoint_settings(rows.sparkSession):
            return super().store(rows)


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory for the lifetime of the application."""
    return CheckpointStore(rows.sparkSession).store(rows)


@contextmanager
def _checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `CHECKPOINT_SETTINGS`. Only the thread that changed one restores it."""
    original_conf = {name: spark.conf.get(name) for name in CHECKPOINT_SETTINGS}
    changed_keys = [
        name
        for name, value in CHECKPOINT_SETTINGS.items()
        if original_conf[name] != value
    ]
    for name in changed_keys:
        spark.conf.set(name, CHECKPOINT_SETTINGS[name])
    try:
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, original_conf[name])


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most `MAX_BROADCAST_ROWS` rows.

    `rows` should be narrow and already materialised. Larger inputs fall back to a shuffle join.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow, materialised `lookup`, using a broadcast if small, else a skew join."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return skew_join(rows, lookup, [key], how)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_computed_columns(
    rows: DataFrame,
    source: str,
    compute: Callable[[pa.Array], Iterable[tuple[slice, Sequence[pa.Array]]]],
    columns: str,
) -> DataFrame:
    """Add the columns declared in the DDL string `columns`, replacing any with the same names.

    `compute` receives batches of the `source` column and yields results a few rows at a time.
    Unlike with a UDF, results that are much larger than their input never accumulate in memory.
    """
    added_schema = StructType.fromDDL(columns)
    retained_fields = [
        field for field in rows.schema if field.name.lower() not in added_schema.names
    ]
    schema = StructType([*retained_fields, *added_schema])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, results in compute(batch[source]):
                retained_columns = [
                    batch[field.name][row_slice] for field in retained_fields
                ]
                yield pa.record_batch([*retained_columns, *results], schema.names)

    return rows.mapInArrow(append_columns, schema)


def streamed(
    rows: DataFrame,
    partition_func: Callable[[Iterator[tuple]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each partition's rows, in order and as tuples, through a generator function."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = partition_func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, STREAMED_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    return rows.mapInArrow(process_partition, columns)


def join_results(
    rows: DataFrame, results: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """`rows` and the other columns of `results`, which replace any columns of the same names.

    `keys` says how to compute each key column of `results` from `rows`. Null keys match each other,
    and a row without a result gets nulls. They are computed before the join, so a text that is only
    needed for its key is not shuffled.
    """
    result_aliases = {name: temp_column_name() for name in results.columns}
    key_aliases = {name: temp_column_name() for name in keys}
    condition = [
        F.col(key_aliases[name]).eqNullSafe(F.col(result_aliases[name]))
        for name in keys
    ]
    added_columns = {
        name: F.col(result_aliases[name])
        for name in results.columns
        if name not in keys
    }
    keyed = rows.withColumns({key_aliases[name]: key for name, key in keys.items()})
    joined = keyed.join(results.withColumnsRenamed(result_aliases), condition, "left")
    return joined.withColumns(added_columns).drop(
        *result_aliases.values(), *key_aliases.values()
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each `doc_id`. All rows with a null id are kept."""
    docs_with_id = documents.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return documents
    row_col = temp_column_name()
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), sort_key).alias(row_col)
    )
    return deduplicated.select(f"{row_col}.*").union(
        documents.where(F.col("doc_id").isNull())
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as text, mod `num_folds`, is `fold`. False if null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def literal_array(values, element_type: str) -> Column:
    """Build a numeric array literal, sent as one JSON string to avoid a JVM call per element."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, values))}]"), f"array<{element_type}>"
    )
