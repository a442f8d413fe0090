"""Lines that many documents share, kept only where they stand first.

Texts are read once to hash their lines; from then on only hashes and line
numbers move between tasks.  At the end each text is put together again from
the numbers of the lines it keeps.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep, read_corpus, text_hash

#: Characters that don't count at either end of a line.
MARGIN = " \t\n\v\f\r"


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row (``doc_id``, ``text_hash``, ``place``, ``line``) for each line whose
    key has ``min_chars`` characters or more; ``line`` is the key's hash.

    The key of a line is the line without white space at its ends and with A-Z
    in lower case.
    """
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    lines = documents.select("doc_id", text_hash().alias("text_hash"), F.posexplode(_lines(lowered)).alias("place", "key"))
    lines = lines.withColumn("key", F.btrim("key", F.lit(MARGIN)))
    return lines.where(F.char_length("key") >= min_chars).select(
        "doc_id", "text_hash", "place", F.unhex(F.md5("key")).alias("line")
    )


def drop_shared_lines(documents: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``documents`` without the lines that ``min_documents`` or more of them hold.

    The document with the smallest ``doc_id`` keeps all its copies of such a
    line.  Lines with short keys (see :func:`line_hashes`) always stay.

    All columns stay; ``text`` holds the lines that are left and ``n_chars``, if
    there is one, their length.  ``n_lines`` (before dropping) and ``n_dropped``
    are added, or replaced.  A null or empty text is one empty line.  Rows with
    equal ids count as one document, and so do all rows without id, which comes
    after the others.
    """
    lines = keep(line_hashes(documents, min_chars), "line-hashes")
    # Counting each document once before counting them spreads a line that all
    # documents share over many tasks.
    holders = lines.select("line", "doc_id").distinct()
    shared = holders.groupBy("line").agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_id"))
    # Stored, so that Spark can split the rows of a frequent line in the join.
    shared = keep(shared.where(F.col("holders") >= min_documents).drop("holders"), "shared-lines")
    dropped = (
        lines.join(shared, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("dropped"))
        .withColumnsRenamed({"doc_id": "own_id", "text_hash": "own_hash"})
    )
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash().alias("hash"))
    rows = rows.join(dropped, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash")), "left")
    rows = rows.withColumn("lines", _lines(F.col("row.text")))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    rows = rows.withColumn("kept", F.when(F.col("dropped").isNull(), places).otherwise(F.array_except(places, "dropped")))
    text = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    new = {"text": text, "n_lines": F.size("lines"), "n_dropped": F.size("lines") - F.size("kept")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.char_length(text).cast(documents.schema["n_chars"].dataType)
    old = [F.col("row")[c].alias(c) for c in documents.columns if c not in new]
    order = [*documents.columns, *(c for c in new if c not in documents.columns)]
    return rows.select(*old, *(value.alias(c) for c, value in new.items())).select(*order)


def lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and what is left of it."""
    documents = drop_shared_lines(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    return documents.select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.col("n_dropped").cast("long"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
