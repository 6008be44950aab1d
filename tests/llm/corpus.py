"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "labels": pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
    ),
    "pages": pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    ),
    "embeddings": pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float32())),
            ("label", pa.int32()),
        ]
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ku ta ti to na ni mi mo ra ru".split(),
    "sch": "sch ung ein ber ach ler tz pf gen ver".split(),
    "é": "é eau oi lè que ç aux ê ou vé".split(),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "words grams first fingerprint count value rate copies score kept spans shard slot bytes base "
    "start hit_words item_ids contaminated n_words n_tokens text_hash row_hash role block _salt "
    "lang_pred languages posterior bucket place word named domain index sketch digest node"
).split()


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return `text` with `num_replacements` of its words replaced by random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`, filling omitted trailing columns with null."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Sequence[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows))


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_dataset(dataset_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


def read_column(dataset_dir: Path, table_name: str, column: str) -> list:
    return pq.read_table(dataset_dir / f"{table_name}.parquet")[column].to_pylist()
