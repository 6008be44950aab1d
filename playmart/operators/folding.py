"""Text normalization for Unicode form, case and spacing. Accents are preserved."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.scratch import materialize


def with_normalized_text(df: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Add a normalized text column for each output-to-source mapping in `sources`.

    Spark has no built-in NFC normalization. ASCII text does not need it, so only distinct non-ASCII
    values go through the Python UDF, and only rows containing one are joined to the results.
    `df` is scanned several times.
    """
    texts = df.select(F.explode(F.array(*sources.values())).alias("_text"))
    lookup = texts.filter(~_is_ascii(F.col("_text"))).distinct()
    lookup = materialize(
        lookup.withColumn("_folded", _normalize_nfc_lower(F.col("_text")))
    )

    all_ascii = _is_ascii(F.concat_ws("", *sources.values()))
    ascii_df = df.filter(all_ascii).withColumns(
        {name: F.lower(sources[name]) for name in sources}
    )
    non_ascii_df = df.filter(~all_ascii)
    for name, source in sources.items():
        non_ascii_df = skew_join(
            non_ascii_df.withColumn("_text", F.col(source)), lookup, ["_text"], "left"
        )
        non_ascii_df = non_ascii_df.withColumn(
            name, F.coalesce("_folded", F.lower(source))
        )
        non_ascii_df = non_ascii_df.drop(*lookup.columns)
    return ascii_df.unionByName(non_ascii_df).withColumns(
        {name: F.regexp_replace(F.trim(name), " {2,}", " ") for name in sources}
    )


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _normalize_nfc_lower(text: Column) -> Column:
    # Defined locally so that the UDF is serialized to executors by value.
    @F.arrow_udf("string")
    def to_nfc_lower(texts):
        import unicodedata

        import pyarrow

        normalized = [
            unicodedata.normalize("NFC", text).lower() for text in texts.to_pylist()
        ]
        return pyarrow.array(normalized, pyarrow.string())

    return to_nfc_lower(text)
