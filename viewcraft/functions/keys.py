"""Hashed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of

# Text that stands for a null field inside a surrogate key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(fields: Sequence, null_token: str = NULL_KEY_TOKEN) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', a null field
    replaced by ``null_token``.  Timestamps render as
    'YYYY-MM-DD HH:MM:SS[.fraction]' with trailing zeros of the fraction
    dropped, which is Spark's text form of a timestamp."""
    parts = [F.coalesce(col_of(f).cast("string"), F.lit(null_token)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def show_id(show_name) -> Column:
    """Stable show identifier: MD5 of the show name."""
    return F.md5(F.coalesce(col_of(show_name), F.lit(NULL_KEY_TOKEN)))
