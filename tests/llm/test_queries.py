"""Test the queries and the pipeline on sample, empty and edge-case tables."""

import hashlib
import html
import re
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import frames, queries
from playmart.llm.frames import materialise
from tests.llm import corpus
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    read_column,
    with_conflicting_columns,
    write_dataset,
)
from tests.llm.test_repeated_passages import (
    brute_force_repeated_passages as cut_by_brute_force,
)
from tests.support import assert_same_rows, collect_sorted, running_ahead

NATIVE_QUERIES = [
    queries.benchmark_overlap,
    queries.sharded_documents,
    queries.mixing_rates,
]


@pytest.fixture(scope="module")
def sample(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    "name",
    ["duplicate_groups", "nearest_vectors", "benchmark_overlap", "top_collocations"],
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in corpus.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = connection.sql(
            (Path(queries.__file__).parent / f"sql/{name}.sql").read_text()
        )
        result_df = getattr(queries, name)(spark, str(sample))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_removed_repeats_match_brute_force(spark, sample):
    texts = read_column(sample, "documents", "text")
    assert read_column(sample, "documents", "doc_id") == list(range(len(texts)))
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, span_count, kept_bytes in cut_by_brute_force(texts)
    ]
    assert_same_rows(queries.removed_repeats(spark, str(sample)), expected)


def test_main_texts_match_article_elements(spark, sample):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    ids, urls, pages = (
        read_column(sample, "pages", name) for name in ("page_id", "url", "html")
    )
    texts = list(map(extract_article_text, pages))
    assert_same_rows(
        queries.main_texts(spark, str(sample)), zip(ids, urls, texts, map(len, texts))
    )


@pytest.mark.parametrize(
    "query, truth, is_right",
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.predicted_languages, "documents", "lang_pred = lang"),
    ],
)
def test_models_are_accurate_on_held_out_documents(
    spark, sample, query, truth, is_right
):
    held_out_df = query(spark, str(sample)).where("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, str(sample), truth), "doc_id"
    )
    assert labelled_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.95


def test_trigrams_predict_held_out_documents_better_than_unigrams(spark, sample):
    held_out_df = queries.language_model_scores(spark, str(sample)).where("held_out")
    gain_expr = "score - base_score"
    gains_df = held_out_df.selectExpr(
        f"sum({gain_expr}) / sum(n_tokens)", f"median(({gain_expr}) / n_tokens)"
    )
    overall_gain, median_gain = gains_df.first()
    assert overall_gain > 0.5 and median_gain > 0.1


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_operators(spark, sample, query):
    status_store = spark._jsparkSession.sharedState().statusStore()
    job_description = f"native {query.__name__}"
    spark.sparkContext.setJobDescription(job_description)
    query(spark, str(sample)).write.format("noop").mode("append").save()
    spark.sparkContext.setJobDescription(None)
    jvm_executions = status_store.executionsList()
    executions = [jvm_executions.apply(index) for index in range(jvm_executions.size())]
    plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]
    assert plans and not any(
        re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans
    )


def test_all_queries_handle_empty_tables(spark, tmp_path):
    all_queries = [
        *NATIVE_QUERIES,
        queries.main_texts,
        queries.duplicate_groups,
        queries.nearest_vectors,
    ]
    all_queries += [
        queries.removed_repeats,
        queries.quality_scores,
        queries.language_model_scores,
    ]
    all_queries += [
        queries.predicted_languages,
        queries.top_collocations,
        queries.piece_round_trips,
    ]
    all_queries.append(corpus_pipeline.run)
    data_dir = write_dataset(tmp_path)
    jobs = {
        query: partial(lambda job: job(spark, data_dir).count(), query)
        for query in all_queries
    }
    with running_ahead(jobs) as futures:
        assert [future.result() for future in futures.values()] == [0] * len(
            all_queries
        )


@pytest.mark.parametrize("broadcast_rows", [0, frames.MAX_BROADCAST_ROWS])
def test_each_stage_removes_only_expected_rows(
    spark, tmp_path, monkeypatch, no_broadcast, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    benchmark_text = generate_text(1000, 12)
    original = generate_text(1001, 200)
    clean = [
        (n, generate_text(n, 50), "ka", "hot" if n < 300 else "small")
        for n in range(400)
    ]
    clean += [
        (400, original, None, None),
        (401, generate_text(1002, 60_000), "ka", "hot"),
    ]
    clean.append((None, generate_text(1003, 20), "ka", "hot"))
    without_words = [
        (500, None, "ka", "hot"),
        (501, "", None, None),
        (502, "12 34", "ka", "small"),
    ]
    duplicates = [
        (600, original, "ka", "hot"),
        (601, replace_random_words(original, 1, 2), "ka", "hot"),
        clean[0],
    ]
    contaminated = [(700, f"{generate_text(1004, 30)} {benchmark_text}", "ka", "hot")]
    data_dir = write_dataset(
        tmp_path,
        documents=clean + without_words + duplicates + contaminated,
        benchmark=[(0, benchmark_text)],
    )
    documents = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    columns, rows_by_stage = documents.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        documents = materialise(stage(spark, documents, data_dir))
        assert documents.columns == columns
        rows_by_stage[name] = collect_sorted(
            documents.select("doc_id", "text", "lang", "source")
        )

    assert_same_rows(rows_by_stage["language_id"], clean + duplicates + contaminated)
    assert_same_rows(rows_by_stage["near_dedup"], clean + contaminated)
    assert_same_rows(rows_by_stage["decontamination"], clean)
    sources = [source for *_, source in rows_by_stage["mixing"]]
    assert set(rows_by_stage["mixing"]) < set(clean) and sources.count(
        "hot"
    ) < 100 <= sources.count("small")
    assert rows_by_stage["sharding"] == rows_by_stage["mixing"]
    assert documents.select("shard").distinct().count() > 30
