"""Column selection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_star(df: DataFrame, except_: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but ``except_`` (compared without case), renamed with a
    prefix and suffix."""
    skip = {c.lower() for c in except_}
    keep = [c for c in df.columns if c.lower() not in skip]
    return df.select(*keep).withColumnsRenamed({c: f"{prefix}{c}{suffix}" for c in keep})
