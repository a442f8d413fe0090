"""Reading the corpus tables and cutting lineage through shared storage."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import viewcraft
from viewcraft.session import work_dir


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed.

    Spark sends the zipped sources to every executor, once per application.
    """
    context = spark.sparkContext
    name = f"viewcraft-{context.applicationId}.zip"
    if any(str(path).endswith(name) for path in context.listFiles):
        return
    package = Path(viewcraft.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="viewcraft-code-"), name)
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``labels``, ...) under ``data_dir``."""
    share_code(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_hash() -> Column:
    """A short stand-in for column ``text``, for joins; null texts count as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and
    read it back, so that several later reads see the same rows and a lost
    executor costs nothing."""
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
