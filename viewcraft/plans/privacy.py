"""Protecting viewers: releases without personal data, and erasure on request."""

from __future__ import annotations

import hashlib
import re
import secrets
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewcraft.operators.reshape import dedup_latest
from viewcraft.plans.models import raw_sessions
from viewcraft.plans.retention import latest_versions
from viewcraft.session import use_utc, work_dir
from viewcraft.sources.tables import read_table

#: Stored datasets in which users can be named.
USER_TABLES = ("watch_sessions", "session_csv_rows", "watch_events", "request_log", "access_log", "playback_routes")
_AUDIT = "table_name string, rows_removed long, rows_kept long, users_found long, version int, location string"
_WORD = r"[\p{L}\p{N}_]"


def pseudonym(value: Column, secret: str) -> Column:
    """Keyed hash (HMAC-SHA-256) of a text, in hexadecimal digits.

    Without the secret, hashing all known ids doesn't reveal whose pseudonym it is.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def anonymize(sessions: DataFrame, secret: str, min_viewers: int = 10) -> DataFrame:
    """Sessions with pseudonyms for users and days for times.

    Names of shows with fewer than ``min_viewers`` users, which could give a viewer
    away, become ``Other``.  Rows without a user, show or date are left out.
    """
    known = sessions.dropna(subset=["user_id", "show_name", "watch_date"])
    viewers = known.select("show_name", "user_id").distinct().groupBy("show_name").count()
    common = viewers.where(F.col("count") >= min_viewers).select("show_name", F.lit(True).alias("common"))
    return known.join(common, "show_name", "left").select(
        pseudonym(F.col("user_id"), secret).alias("viewer"),
        F.when(F.col("common"), F.col("show_name")).otherwise("Other").alias("show_name"),
        F.to_date("watch_date").alias("watch_day"),
        "watch_duration_minutes",
        "engagement_score",
        "completion_rate",
    )


def anonymized_sessions(
    spark: SparkSession, data_dir: str, secret: str | None = None, min_viewers: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each session as a table without personal data.

    Releases made with the same ``secret`` share pseudonyms; by default each run has
    its own.  The secret is not stored.  Rows are sorted, so that their order doesn't
    tell when a session was loaded.
    """
    use_utc(spark)
    latest = dedup_latest(raw_sessions(spark, data_dir), ["event_id"], "created_at")
    path = out_dir or work_dir(spark, "anonymized_sessions")
    release = anonymize(latest, secret or secrets.token_hex(32), min_viewers)
    release.sortWithinPartitions("watch_day", "viewer", "show_name").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def named_users(table: DataFrame, user_ids: Iterable[str]) -> Column:
    """Which of the users a row names in any of its text columns.

    An id counts only as a whole: no letter, digit or underscore may touch it.
    """
    ids = sorted({i for i in user_ids if i})
    text = F.concat_ws("\n", *(name for name, kind in table.dtypes if kind == "string"))
    plain = [i for i in ids if re.fullmatch(r"\w+", i)]
    words = F.split(text, _WORD.replace("[", "[^", 1) + "+")
    found = F.array_intersect(words, F.array(*map(F.lit, plain)).cast("array<string>"))
    # Ids with other characters span several words and are looked up one by one.
    whole = lambda i: text.rlike(rf"(?<!{_WORD})\Q{i}\E(?!{_WORD})")
    return F.concat(found, *(F.when(whole(i), F.array(F.lit(i))).otherwise(F.array().cast("array<string>")) for i in ids if i not in plain))


def erase_users(spark: SparkSession, data_dir: str, user_ids: Iterable[str], store_dir: str) -> DataFrame:
    """Store every dataset without the rows that name one of the users.

    Each run writes new versions under ``store_dir`` from the last ones (first from the
    input tables), then one row for each table to ``audit``, which names the versions in
    force and holds no user id.  Earlier versions still hold the erased rows: delete
    them from storage afterwards.
    """
    use_utc(spark)
    ids = list(user_ids)
    latest = latest_versions(spark, f"{store_dir}/audit", _AUDIT, "table_name")
    records = []
    for name in USER_TABLES:
        version, source = latest.get(name) or (0, None)
        table = read_table(spark, data_dir, name) if source is None else spark.read.parquet(source)
        named = named_users(table, ids)
        users = table.select(F.explode(named).alias("id")).agg(F.count_distinct("id")).first()[0]
        seen, kept = (Observation(f"{side}_{uuid.uuid4().hex[:8]}") for side in ("seen", "kept"))
        path = f"{store_dir}/{name}/{version + 1}-{uuid.uuid4().hex[:8]}"
        rows = F.count(F.lit(1)).alias("rows")
        table.observe(seen, rows).where(F.size(named) == 0).observe(kept, rows).write.parquet(path)
        records.append((name, seen.get["rows"] - kept.get["rows"], kept.get["rows"], users, version + 1, path))
    audit = spark.createDataFrame(records, _AUDIT)
    audit.coalesce(1).write.mode("append").parquet(f"{store_dir}/audit")
    return audit


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    user_ids: Iterable[str] = ("user_000000001", "user_000000002", "user_000000003"),
    store_dir: str | None = None,
) -> DataFrame:
    """Rows removed from and kept in each stored dataset when the users are erased."""
    audit = erase_users(spark, data_dir, user_ids, store_dir or work_dir(spark, "erasure"))
    return audit.select("table_name", "rows_removed", "rows_kept", "users_found")
