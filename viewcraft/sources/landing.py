"""Landed CSV session rows: reading, typing and validation.

Landing files keep every field as text.  Typing turns missing-value tokens
into nulls, reads minutes as a decimal number and accepts three date
layouts; a row whose non-null minutes or date cannot be read, or whose
minutes fall outside [0, 1440], breaks a rule and is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.functions.text import null_tokens
from viewcraft.settings import MAX_MINUTES

TEXT_FIELDS = ("user_id", "show_name", "watch_duration_minutes", "watch_date", "platform")
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Accepted date layouts: 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SS' and 'YYYY-MM-DD'.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files (with a header) as text, with the file each row
    came from as ``source_file``; same layout as the landing table."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("source_file"))
    )
    for c in TEXT_FIELDS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    return raw


def parse_minutes(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_watch_date(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DATE_TEXT), t.try_cast("timestamp_ntz"))


def type_landing_rows(rows: DataFrame) -> DataFrame:
    """Typed rows with ``rule``: null when the row is valid, else the first
    rule it breaks.  Other columns of the input are kept; a missing text
    field (such as ``platform``) is added as null."""
    for c in TEXT_FIELDS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    cleaned = rows.select(
        *[c for c in rows.columns if c not in TEXT_FIELDS],
        *[null_tokens(F.col(c)).alias(c) for c in TEXT_FIELDS],
    )
    minutes = parse_minutes("watch_duration_minutes")
    watch_date = parse_watch_date("watch_date")
    raw_minutes, raw_date = F.col("watch_duration_minutes"), F.col("watch_date")
    rule = (
        F.when(raw_minutes.isNotNull() & minutes.isNull(), F.lit("minutes_not_numeric"))
        .when((minutes < 0) | (minutes > MAX_MINUTES), F.lit("minutes_out_of_range"))
        .when(raw_date.isNotNull() & watch_date.isNull(), F.lit("date_unparsable"))
    )
    return cleaned.select(
        *[c for c in rows.columns if c not in TEXT_FIELDS],
        "user_id",
        "show_name",
        minutes.alias("watch_duration_minutes"),
        watch_date.alias("watch_date"),
        "platform",
        rule.alias("rule"),
        raw_minutes.alias("_minutes_text"),
        raw_date.alias("_date_text"),
    )


def typed_sessions(rows: DataFrame) -> DataFrame:
    """All landed rows typed, unparsable values as null (no quarantine)."""
    return type_landing_rows(rows).drop("rule", "_minutes_text", "_date_text")


LANDING_CSV_SCHEMA = (
    "user_id STRING, show_name STRING, watch_duration_minutes STRING, watch_date STRING, platform STRING"
)


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream landed CSV files (with a header) as text, ``files_per_batch``
    files per micro-batch, with each row's file as ``source_file``."""
    return (
        spark.readStream.schema(LANDING_CSV_SCHEMA)
        .option("header", True)
        .option("maxFilesPerTrigger", int(files_per_batch))
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("source_file"))
    )
