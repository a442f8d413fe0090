"""Counting the owners of credentials."""

from __future__ import annotations

from viewcraft.llm import secret_scan


def test_padded_credentials_are_counted_apart(spark):
    # Made-up passwords that end in base64 padding, each of another owner.
    rows = [(i, f"password = {word}==", f"s{i}", "en") for i, word in enumerate(("aGVsbG8x", "d29ybGQy", "Zm9vYmFy"))]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    assert [r.n_live for r in found.collect()] == [1, 1, 1]
