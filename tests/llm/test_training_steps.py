"""Training steps over several parts of a corpus."""

from __future__ import annotations

from collections import Counter

from viewcraft.llm import packing, tokens


def test_steps_hold_equal_tokens(spark):
    texts = [(i, "one two " * (300 + i)) for i in range(400)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "50")
    try:
        documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
        rows = packing.pack_documents(documents, tokens.tokenizer_file()).select("sequence_id", "window", "step").distinct().collect()
    finally:
        spark.conf.set(batch, before)
    held = Counter()
    for row in rows:
        held[row.step] += row.window
    partitions = {r.sequence_id >> 40 for r in rows}
    assert len(partitions) == 2 and max(held.values()) == packing.STEP_TOKENS
    assert sum(n < packing.STEP_TOKENS for n in held.values()) <= len(packing.TIERS) * len(partitions)
