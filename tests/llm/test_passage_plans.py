"""Repeated passage removal must not collect text to the driver, even for small input files."""

import re

from playmart.llm import repeated_passages
from playmart.llm.frames import CheckpointStore
from playmart.scratch import materialize
from tests.test_plans import get_query_plan


def test_only_anchors_are_broadcast(spark, monkeypatch):
    plans, original_store = [], CheckpointStore.store

    def store_spy(self, df):
        plans.append(get_query_plan(df))
        return original_store(self, df)

    monkeypatch.setattr(CheckpointStore, "store", store_spy)
    # A small group size makes every anchor a hot key.
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 100)
    # Synthetic test text.
    text = " ".join(f"word{number}" for number in range(40))
    documents = materialize(
        spark.range(3).selectExpr("id AS doc_id", f"'{text}' AS text")
    )
    result_df = repeated_passages.remove_repeats(documents, batches=1)

    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        text.encode(),
        b"",
        b"",
    ]
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: \[(.*)\]",
        "".join([*plans, get_query_plan(result_df)]),
    )
    assert {re.sub(r"#\w+", "", columns) for columns in broadcast_inputs} == {"anchor"}
