"""Parse raw JSON records into typed rows, each with a validation status."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playmart.functions.numbers import parse_number
from playmart.scratch import Scratch
from playmart.sources.files import with_line_numbers
from playmart.tables import STAGING_EVENTS, STAGING_SONGS, Table

GOOD = "good"
BLANK = "blank"
NOT_ONE_OBJECT = "not_one_object"
TOO_LONG = "too_long"
BAD_NUMBER = "bad_number"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of record"
# Spark's JSON parser converts numbers with an exponent or many digits to double, losing precision.
# `_NEXT_INEXACT` captures the preceding text and the next such number outside a string literal.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+"
_INEXACT_PREFIX_PATTERN = r"[-0-9.]{20}|[-0-9.]++[eE]"
_NEXT_INEXACT = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|(?!{_INEXACT_PREFIX_PATTERN}){_DECIMAL_PATTERN})*+)'
    rf"({_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)
# Cheap pre-check: any record containing such a number also matches this pattern.
_MAYBE_INEXACT_PATTERN = r"[-0-9.](?:[eE]|[-0-9.]{19})"
_JSON_PATH_PATTERN = re.compile(
    r"""\$(?:\['([^']*)'\]|\["([^"]*)"\]|\.([^.\[]+))((?:[.\[].*)?)"""
)


def validate_log_records(
    records: DataFrame, json_paths: Sequence[str], table: Table = STAGING_EVENTS
) -> DataFrame:
    """Validate raw log records, mapping JSON paths to the columns of `table` by position."""
    return check_records(records, table, json_paths)


def validate_catalog_records(
    records: DataFrame, table: Table = STAGING_SONGS
) -> DataFrame:
    """Validate raw catalog records, mapping JSON keys to columns by exact name."""
    return check_records(records, table, [f"$['{name}']" for name in table.columns])


def check_records(
    records: DataFrame, table: Table, json_paths: Sequence[str]
) -> DataFrame:
    """Add the typed columns of `table`, a `verdict` and the invalid `column_name` to `records`.

    Keys are case-sensitive. Missing keys and blank numbers become null, and extra keys are
    ignored. `verdict` is one of this module's status constants and reports the first failure.
    Only invalid records keep their `raw` text.
    """
    text_df = _with_text_columns(records, table, json_paths)
    typed_df = text_df.withColumns(
        {name: _cast_column(table, name) for name in table.columns}
    )

    rules = [
        ("trim(raw) = ''", BLANK, "NULL"),
        ("object IS NULL", NOT_ONE_OBJECT, "NULL"),
    ]
    for name in table.columns:
        if not table.is_text(name):
            rules.append(
                (
                    f"{name}_text IS NOT NULL AND `{name}` IS NULL",
                    BAD_NUMBER,
                    f"'{name}'",
                )
            )
        elif limit := table.max_length(name):
            rules.append((f"length(`{name}`) > {limit}", TOO_LONG, f"'{name}'"))
    cases = " ".join(
        f"WHEN {condition} THEN array('{reason}', {column})"
        for condition, reason, column in rules
    )
    outcome_df = typed_df.withColumn(
        "outcome", F.expr(f"CASE {cases} ELSE array('{GOOD}', NULL) END")
    )

    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    result_fields = f"`{'`, `'.join(table.columns)}`, outcome[0] AS verdict, outcome[1] AS column_name"
    checked = outcome_df.selectExpr(
        *records.columns, f"inline(array(struct({result_fields})))"
    )
    return checked.withColumn("raw", F.when(is_bad(), F.col("raw")))


def nullify_overlong_text(checked: DataFrame, table: Table) -> DataFrame:
    """Set strings that exceed their column's length limit to null, as with invalid numbers."""
    limits = {
        name: limit for name in table.columns if (limit := table.max_length(name))
    }
    return checked.withColumns(
        {
            name: F.when(F.length(name) <= limit, F.col(name))
            for name, limit in limits.items()
        }
    )


@contextmanager
def parsed_once(checked: DataFrame) -> Iterator[DataFrame]:
    """Materialize validated records for reuse across outputs and yield them with line numbers."""
    with Scratch(checked.sparkSession) as scratch:
        yield with_line_numbers(scratch.store(checked), scratch)


def good(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("verdict") == GOOD)


def is_bad() -> Column:
    return ~F.col("verdict").isin(GOOD, BLANK)


def rejects(checked: DataFrame) -> DataFrame:
    """Return invalid records with their source location, rejection reason and raw text."""
    return checked.filter(is_bad()).select(
        "file_path", "line_no", F.col("verdict").alias("reason"), "column_name", "raw"
    )


def split_paths(table: Table, json_paths: Sequence[str]) -> list[tuple[str, str]]:
    """Split each path into its top-level key and subpath. Requires one path per column."""
    if len(json_paths) != len(table.columns):
        raise ValueError(
            f"{table.name} has {len(table.columns)} columns, but got {len(json_paths)} JSON paths"
        )
    return [split_path(path) for path in json_paths]


def split_path(json_path: str) -> tuple[str, str]:
    """Split a path such as `$['user'].id` into the key `user` and the subpath `.id`."""
    match = (
        _JSON_PATH_PATTERN.fullmatch(json_path) if isinstance(json_path, str) else None
    )
    if not match:
        raise ValueError(f"{json_path!r} is no JSON path that starts with a key")
    *key_groups, subpath = match.groups()
    return next(key for key in key_groups if key is not None), subpath


def with_parsed_object(
    records: DataFrame, object_type: DataType, text: Column | str = "raw"
) -> DataFrame:
    """Parse `text` into a struct, map or variant `object`; null unless it is a single JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array whose second element must be a sentinel that the text itself cannot contain.
    A struct `object_type` is extended with one extra field for the sentinel.
    """
    if isinstance(object_type, StructType):
        object_type = StructType(
            [*object_type, StructField(_END_SENTINEL, StringType())]
        )
    sentinel = F.xxhash64("raw").cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )
    parsed_df = records.withColumn(
        "values", F.from_json(wrapped, ArrayType(object_type), _STRICT_JSON_OPTIONS)
    )
    last = F.get("values", 1)
    if isinstance(object_type, VariantType):
        last = last.try_cast("map<string,string>")
    is_single_value = (F.size("values") == 2) & (
        last[_END_SENTINEL].cast("string") == sentinel
    )
    return parsed_df.select(
        *records.columns, F.when(is_single_value, F.get("values", 0)).alias("object")
    )


def _with_text_columns(
    records: DataFrame, table: Table, json_paths: Sequence[str]
) -> DataFrame:
    """Add `object` and extract each column's JSON path into a `<column>_text` string column."""
    paths_by_column = dict(zip(table.columns, split_paths(table, json_paths)))
    # Read numbers and nested values as variants, which preserve plain decimals exactly. Quote all
    # other numbers first to preserve their original text.
    quoted_json = F.regexp_replace("raw", _NEXT_INEXACT, '$1"$2"')
    lossless_json = F.when(
        F.col("raw").rlike(_MAYBE_INEXACT_PATTERN), quoted_json
    ).otherwise(F.col("raw"))
    types_by_key = {key: StringType() for key, _ in paths_by_column.values()}
    for name, (key, subpath) in paths_by_column.items():
        if subpath or not table.is_text(name):
            types_by_key[key] = VariantType()
    schema = StructType([StructField(*field) for field in types_by_key.items()])
    parsed_df = with_parsed_object(records, schema, lossless_json)

    # Rename struct fields by position, because JSON keys may differ only in case.
    field_names = [f"member_{index}" for index in range(len(types_by_key) + 1)]
    field_types = [*types_by_key.values(), StringType()]
    positional_struct = F.col("object").cast(
        StructType(list(map(StructField, field_names, field_types)))
    )
    text_columns = {}
    for name, (key, subpath) in paths_by_column.items():
        text = F.col(f"object.{field_names[list(types_by_key).index(key)]}")
        if types_by_key[key] == VariantType():
            text = F.try_variant_get(text, f"${subpath}", "string")
        text_columns[f"{name}_text"] = (
            text if table.is_text(name) else F.nullif(F.trim(text), F.lit(""))
        )
    return parsed_df.withColumn("object", positional_struct).withColumns(text_columns)


def _cast_column(table: Table, name: str) -> Column:
    text_column = f"{name}_text"
    return (
        F.col(text_column)
        if table.is_text(name)
        else parse_number(text_column, table.columns[name])
    )
