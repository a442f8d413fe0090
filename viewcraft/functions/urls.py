"""URL parts as column expressions.

Unlike ``parse_url``, these accept URLs without a scheme, keep the port in
the host and return the path without its leading slash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewcraft.functions.text import col_of

# Scheme prefixes removed before the host is read.
URL_SCHEMES = ("android-app://", "http://", "https://")


def _strip_schemes(c) -> Column:
    out = col_of(c)
    for scheme in URL_SCHEMES:
        out = F.replace(out, F.lit(scheme), F.lit(""))
    return out


def url_host(c) -> Column:
    """Text before the first '/', then before the first '?', of the URL
    without its scheme; the port and letter case are kept."""
    rest = _strip_schemes(c)
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c) -> Column:
    """Text after the first '/' of the URL without its scheme, cut at the
    first '?'; empty when there is no '/'."""
    rest = _strip_schemes(c)
    slash = F.instr(rest, "/")
    after = F.when(slash > 0, F.substring(rest, slash + 1, 1 << 30)).otherwise(F.lit(""))
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(c, name: str) -> Column:
    """Value of query parameter ``name`` (up to the next '&'); null when the
    parameter is absent or empty."""
    value = F.regexp_extract(col_of(c), name.replace(".", r"\.") + "=([^&]*)", 1)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)
