"""Build training shards from raw documents: filter by language, deduplicate, decontaminate and mix.

Each stage is materialised as Parquet in shared storage and read back by the next, so losing an
executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import decontamination, language_id, mixing, near_duplicates, sharding
from playmart.llm.frames import materialise, temp_column_name
from playmart.llm.queries import SHARDS, read_table

MIN_LANGUAGE_SCORE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or with a language score below `MIN_LANGUAGE_SCORE`.

    Language profiles are fitted on rows with a `lang` label. If there are none, all rows are kept.
    Duplicate rows are kept or dropped together, and other columns pass through unchanged regardless
    of their names.
    """
    profiles = language_id.fit_languages(docs)
    if not profiles.languages:
        return docs
    row_col = temp_column_name()
    scored = language_id.identify_languages(
        docs.select(F.struct("*").alias(row_col), "text"), profiles
    )
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(f"{row_col}.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster and deduplicate identical rows."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Rows with null text are kept.

    Duplicate rows are kept or dropped together. Other columns pass through regardless of name.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources so that all have equal weight, without upsampling.

    A source far smaller than most is kept in full and does not lower the target for the others.
    Rows without a source are classified by their text; if no row has a source, all are kept.
    Duplicate rows are counted individually but kept or dropped together. Other columns pass through
    unchanged regardless of their names.
    """
    classifier = mixing.fit_classifier(docs, "source")
    return mixing.resample(
        docs, mixing.fit_mixture(docs, classifier, max_rate=1, source="source")
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `shard`, overwriting any existing value, and repartition by it."""
    return sharding.rebalance_by_shard(sharding.assign_shards(docs, SHARDS))


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
