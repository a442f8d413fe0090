"""Session helpers: time zone, reference-time literals and working folders."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewcraft.settings import DEFAULT_AS_OF


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    The tables hold zone-less timestamps; a few built-ins (``date_trunc``,
    epoch conversion) pass through the session zone, so every job pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_text(value) -> str:
    """Render a date, datetime or string as ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat() + " 00:00:00"
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    return text


def ts_lit(value=None) -> Column:
    """A zone-less timestamp literal (``timestamp_ntz``) for ``value``."""
    return F.to_timestamp_ntz(F.lit(as_text(value)))


def date_lit(value) -> Column:
    """A date literal for a date, datetime or ``YYYY-MM-DD`` text."""
    return F.to_date(F.lit(as_text(value)[:10]))


def day_start(as_of=None) -> Column:
    """Midnight of the reference time's date, as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.lit(as_text(as_of)[:10] + " 00:00:00"))


def days_before_midnight(as_of, days: int) -> Column:
    """Midnight of ``as_of``'s date minus ``days`` days."""
    return F.timestamp_add("DAY", F.lit(-int(days)), day_start(as_of))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a folder under the
    system temporary directory; it then becomes the session's checkpoint
    folder so that later ``checkpoint()`` calls share it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; give the job a shared output folder")
    root = tempfile.mkdtemp(prefix="viewcraft-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for a job's written tables.

    Uses ``base`` when given, else the shared folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    gets a folder under the system temporary directory, and the setting is
    then filled in so that later ``checkpoint()`` calls share it.
    """
    root = base or shared_dir(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def stored(df: DataFrame, name: str = "stable") -> tuple[DataFrame, int]:
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and read it back; also return its row count.

    Used before a table is read several times in one plan: every read then
    sees the same stored rows, the plan downstream starts from the stored
    copy, and a lost executor cannot lose it.  The row count is observed
    while writing, so it costs no extra pass.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    seen = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), int(seen.get["rows"])


def stored_slices(df: DataFrame, order, parts: int | None = None) -> DataFrame:
    """``df`` cut into consecutive ranges of ``order``, numbered in ``_part``.

    The slices are stored, because Spark samples new range limits each time it
    plans the cut: readers of a stored slice all see the same rows in it.
    """
    parts = int(parts or df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return stable(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "slices")


def stable(df: DataFrame, name: str = "stable") -> DataFrame:
    """``df`` stored in the shared checkpoint folder (see :func:`stored`)."""
    return stored(df, name)[0]
