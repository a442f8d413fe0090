"""From raw documents to packed training windows.

Each stage takes all documents that its predecessor kept.  Stages write Parquet
to the shared checkpoint folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewcraft.llm.contamination import drop_contaminated
from viewcraft.llm.corpus import keep, read_corpus
from viewcraft.llm.near_duplicates import drop_near_duplicates
from viewcraft.llm.packing import pack_documents
from viewcraft.llm.quality_trees import fit_quality, keep_good
from viewcraft.llm.secret_scan import redact_secrets
from viewcraft.llm.tokens import tokenizer_file


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality trees reject.

    Null and empty texts are scored as texts without words, repeated rows alike.
    """
    return keep_good(docs, fit_quality(docs, read_corpus(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts.

    Rows without id and texts without words stay; of repeated rows, one stays.
    """
    return drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Null and empty texts hold none and stay; repeated rows are treated alike.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark.

    All rows stay, and null and empty texts stay as they are.
    """
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows.

    Null and empty texts are packed as their end id, repeated rows once each.
    """
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmarks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
