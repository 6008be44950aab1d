"""Column profiling for the staging tables and schema drift detection for the raw log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from playmart.scratch import materialize
from playmart.sources.records import split_path, with_parsed_object
from playmart.tables import Table


def compute_column_profile(table: Table, df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and blank counts and min/max statistics per column in one scan.

    Returns one row per column, even for an empty table. Numeric values are cast to long.
    """
    column_names = table.column_names
    null_string = F.lit(None).cast("string")
    null_long = F.lit(None).cast("long")
    value_structs = [
        F.struct(
            (F.col(name) if table.is_text(name) else null_string).alias("text"),
            (null_long if table.is_text(name) else F.col(name).cast("long")).alias(
                "number"
            ),
        )
        for name in column_names
    ]
    value_counts = (
        df.select(F.posexplode(F.array(*value_structs)).alias("index", "cell"))
        .groupBy("index", "cell.text", "cell.number")
        .count()
    )
    placeholder_rows = df.sparkSession.range(len(column_names), numPartitions=1).select(
        F.col("id").cast("int"), null_string, null_long, F.lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_text = F.lit([table.is_text(name) for name in column_names])[F.col("index")]
    return (
        value_counts.union(placeholder_rows)
        .groupBy("index")
        .agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column_names)[F.col("index")].alias("column_name"),
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(is_text, count_rows_where(F.trim("text") == "")).alias(
                "blank_count"
            ),
            F.max(F.length("text")).alias("max_length"),
            F.min("number").cast("decimal(20,0)").alias("min_value"),
            F.max("number").cast("decimal(20,0)").alias("max_value"),
        )
        .drop("index")
    )


def detect_schema_drift(records: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Return the daily frequency of each top-level key and JSON type in the raw log.

    `is_mapped` indicates whether `json_paths` maps the key. Lines that are not JSON objects are
    ignored.
    """
    mapped_keys = [key for key, subpath in map(split_path, json_paths) if not subpath]
    # Aggregate by schema first, so only one sample line per day and schema is exploded.
    record_schema = F.coalesce(F.schema_of_variant("object"), "raw")
    samples = (
        with_parsed_object(records, VariantType())
        .groupBy(F.col("landed_at").cast("date").alias("landed_date"), record_schema)
        .agg(F.min("raw").alias("raw"), F.count("*").alias("lines"))
        .select("landed_date", "raw", "lines")
    )
    typed_keys = F.transform(
        F.map_entries("object"),
        lambda entry: F.struct(
            entry["key"].alias("json_key"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )
    # Append a null sentinel to count the line itself, avoiding a second parse for the totals.
    entries = F.array_append(F.array_distinct(typed_keys), F.lit(None))
    key_counts = materialize(
        with_parsed_object(samples, MapType(StringType(), VariantType()))
        .select("landed_date", "lines", F.inline(entries))
        .groupBy("landed_date", "json_key", "json_type")
        .agg(F.sum("lines").alias("records"))
    )
    is_total = F.col("json_key").isNull()
    lines_per_day = key_counts.filter(is_total).select(
        "landed_date", F.col("records").alias("lines")
    )
    return (
        key_counts.filter(~is_total)
        .join(F.broadcast(lines_per_day), "landed_date")
        .select(
            *key_counts.columns,
            (F.col("records") / F.col("lines")).alias("share"),
            F.col("json_key").isin(mapped_keys).alias("is_mapped"),
        )
    )


def _json_type(value: Column) -> Column:
    sql_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    sql_to_json_type = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', "
        "'OBJECT', 'object', 'ARRAY', 'array')"
    )
    return F.coalesce(F.try_element_at(sql_to_json_type, sql_type), F.lit("number"))
