"""Queries that run each corpus operator on its full input table with production settings."""

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    collocations,
    decontamination,
    extraction,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sentence_pieces,
    sharding,
    vector_search,
)
from playmart.llm.frames import in_fold
from playmart.scratch import new_scratch_path

SHARDS = range(64)
QUALITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicates.duplicate_groups(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 vectors by inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector_search.to_fixed_point(F.col("embedding")).alias("vector")
    )
    return vector_search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's substring deduplication counts and a hash of its remaining bytes."""
    deduplicated = repeated_passages.remove_repeats(
        read_table(spark, folder, "documents")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a k-NN model, holding out one of five folds."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    scored = quality.score_quality(
        documents, quality.fit_knn_model(documents, train_labels)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model, holding out one of seven folds."""
    scored = language_model.score_documents(
        read_table(spark, folder, "documents"), ~in_fold(7, 2)
    )
    return scored.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shared scratch storage, partitioned by shard, and read them back."""
    sharded = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return sharding.write_shards(sharded, new_scratch_path(spark, "shards"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's languages, holding out one of four folds from training."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    profiles = language_id.fit_languages(documents.filter(~held_out))
    return language_id.identify_languages(documents, profiles).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.to_json("languages").alias("languages"),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling rate and copy count so that sources are weighted equally.

    Each row also has its source's target and expected token counts, and whether the fit converged.
    """
    documents = read_table(spark, folder, "documents")
    classifier = mixing.fit_classifier(documents, "source")
    mixture = mixing.fit_mixture(documents, classifier, source="source")

    def lookup_by_source(totals: dict[str, float]) -> Column:
        totals_map = F.from_json(F.lit(json.dumps(totals)), "map<string, double>")
        return F.try_element_at(totals_map, F.col("source"))

    return mixing.with_sampling_rates(documents, mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        F.try_element_at("posterior", F.col("source")).alias("source_posterior"),
        "rate",
        "copies",
        lookup_by_source(mixture.targets).alias("source_target"),
        lookup_by_source(mixture.expected).alias("source_expected"),
        F.lit(mixture.converged).alias("converged"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words for each language."""
    candidates = collocations.find_collocations(read_table(spark, folder, "documents"))
    return collocations.strongest(candidates, 2000).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def piece_round_trips(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode(texts, model_path, add_end=True)
    encoded = encoded.select("doc_id", "ids", F.element_at("ends", -1).alias("n_bytes"))
    return sentence_pieces.decode(encoded, model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.col("n_bytes").cast("long"),
    )
