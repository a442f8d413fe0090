"""Finding credentials in documents, and telling live ones from examples.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Other long tokens and base64 runs are candidates: their hashes are
counted over the whole corpus by distinct repositories and owners.  A token
that many owners have is a copied example; one that a single owner has looks
live and is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep, read_corpus, text_hash
from viewcraft.llm.spans import SPAN, count_kind, describe, find_spans, replace_spans

KINDS = ("assign", "access", "hex", "token")
_NAMES = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGN = _NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of 20 and more letters, digits, ``_`` and ``-`` that hold a digit.
_TOKEN = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"
#: Runs of 20 and more base64 characters that hold ``+`` or ``/``, both letter cases and a
#: digit.  Names with dots, as in links and files, aren't base64; other paths are left to
#: the count of owners.
_BASE64 = (
    r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9]*+[+/])(?=[a-z0-9+/]*+[A-Z])(?=[A-Z0-9+/]*+[a-z])(?=[A-Za-z+/]*+[0-9])"
    r"[A-Za-z0-9+/]{20,}+={0,2}+(?![A-Za-z0-9_-]|\.[A-Za-z0-9])"
)
#: A token looks live if no more owners and repositories than this have it.
LIVE_OWNERS, LIVE_REPOSITORIES = 1, 2
MARK = "<secret>"


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then kind."""
    named = find_spans(text, _ASSIGN, 0, text.rlike(_NAMES))
    named = F.filter(named, lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 1)) >= 6)
    access = find_spans(text, "AKIA[A-Z0-9]{16,}+", 1, text.contains("AKIA"))
    digits = find_spans(text, "[0-9a-f]{24,}+", 2, text.rlike("[0-9a-f]{24}"))
    return _by_start(F.concat(named, access, digits))


def _by_start(spans: Column) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"]))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"])).cast(SPAN)


def scan_secrets(documents: DataFrame, owner: Column | None = None, repository: Column | None = None) -> DataFrame:
    """Secrets of each row of ``documents``.

    Returns ``doc_id``, ``text_hash`` (see :func:`~viewcraft.llm.corpus.text_hash`), ``fixed`` and ``spans`` (arrays of spans, the latter with
    live-looking tokens added) and ``n_live``, the number of spans whose value no
    other owner has.  ``owner`` defaults to ``source`` and ``repository`` to source
    and language; null owners count as one owner.  A null or empty text has no
    spans.  Repeated rows are reported one by one.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.struct("source", "lang") if repository is None else repository
    text = F.coalesce("text", F.lit(""))
    tokens = F.filter(find_spans(text, _TOKEN, 3, text.rlike(_TOKEN)), lambda s: s["value"].rlike("[A-Za-z]"))
    tokens = F.concat(tokens, find_spans(text, _BASE64, 3, text.rlike(_BASE64)))
    # A token inside a fixed span is already reported.
    clear = lambda t: ~F.exists("fixed", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    hashed = F.xxhash64(owner.cast("string")).alias("owner"), F.xxhash64(repository).alias("repository")
    found = documents.select("doc_id", text_hash().alias("text_hash"), *hashed, fixed_spans(text).alias("fixed"), tokens.alias("tokens"))
    found = found.withColumn("tokens", F.filter("tokens", clear))
    found = keep(found.withColumn("row", F.monotonically_increasing_id()), "secret-spans")

    spans = found.select("row", "owner", "repository", F.explode(F.concat("fixed", "tokens")).alias("span"))
    assigned = F.when(F.col("span.kind") == 0, F.regexp_extract("span.value", _ASSIGN, 1))
    value = F.xxhash64(F.coalesce(assigned, "span.value")).alias("value")
    spans = spans.select("row", "owner", "repository", "span", value)
    # Copies of one value by one owner are merged before they are shuffled.
    held = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    spread = held.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    judged = spans.join(spread, "value").withColumn("live", live)
    added = F.collect_list(F.when(F.col("live") & (F.col("span.kind") == 3), F.col("span")))
    judged = judged.groupBy("row").agg(added.alias("added"), F.count_if(F.col("live") & (F.col("span.kind") != 3)).alias("n_live"))
    # Of a base64 run and a token inside it, the run is reported.
    inside = lambda s: F.exists("added", lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"]) & (o["end"] - o["start"] > s["end"] - s["start"]))
    judged = judged.withColumn("added", F.filter("added", lambda s: ~inside(s)))
    judged = judged.withColumn("n_live", F.col("n_live") + F.size("added"))

    whole = found.join(judged, "row", "left")
    return whole.select(
        "doc_id", "text_hash", "fixed", _by_start(F.concat("fixed", F.coalesce("added", F.array().cast(SPAN)))).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live")
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with all secrets in ``text`` replaced by a mark.

    ``n_chars``, if there is one, is set to the new length where a text changes.
    All rows and columns stay.  Each row gets the spans of its own text, also
    where ids are missing or shared; a null or empty text stays as it is.
    """
    found = scan_secrets(documents).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"), "spans")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash().alias("hash"))
    rows = rows.join(found, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash")), "left")
    clean = F.when(F.col("spans").isNotNull(), replace_spans(F.col("row.text"), F.col("spans"), MARK))
    rows = rows.select("row", clean.alias("clean"))
    new = {"text": F.coalesce("clean", "row.text")}
    if "n_chars" in documents.columns:
        size = F.length("clean").cast(documents.schema["n_chars"].dataType)
        new["n_chars"] = F.coalesce(size, "row.n_chars")
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in documents.columns))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = scan_secrets(read_corpus(spark, data_dir, "documents"))
    counts = [count_kind(F.col("fixed"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    digest = F.sha2(describe(F.col("fixed"), KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, describe(F.col("spans"), KINDS).alias("spans"), "n_live")
