"""Finding personal data in documents with rules and a learnt second opinion.

Strict rules find e-mail addresses, IP addresses, card numbers and phone
numbers.  Looser patterns propose further spans, which may overlap.  Boosted
trees judge those by their format and by the words before them.  The trees
learn from e-mail addresses and phone numbers that a strict rule confirms,
rewritten into the loose forms that the rules miss (``ann (at) example.org``, a
number without ``+``), and from proposals that no rule of their kind confirms.
A span is added if its probability reaches a threshold at which proposals, judged
by trees that haven't seen them, are mostly such rewritten ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep, read_corpus
from viewcraft.llm.spans import SPAN, count_kind, describe, find_spans

KINDS = ("email", "ip", "card", "phone")
#: At the threshold, this share of the proposals must be rewritten confirmed spans.
PRECISION = 0.95

# A match can begin only at the start of a run of its first characters or where
# the last match ended, which keeps long runs from being tried at every place.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: What the trees' features look for in the 24 characters before a span.
_CONTEXT = ("mail|write|contact", "phone|call|tel|fax|mobile", "card|visa|pay|credit", "ip|host|server|address")
_LOOSE = (
    (
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@|\(at\)|\[at\]",
    ),
    (r"(?<![0-9.])[0-9]++(?:\.[0-9]++){3,}+", r"[0-9]\.[0-9]+\.[0-9]"),
    (r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+", r"[0-9](?:[\x20-]?[0-9]){11}"),
    (r"(?<![0-9(+])\+?[(]?[0-9][\x20().0-9-]{6,}[0-9]", r"[0-9][\x20().0-9-]{6}"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's check digit is right."""
    reverse = F.reverse(_digits(value))

    def digit(i: Column) -> Column:
        d = F.substr(reverse, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    places = F.sequence(F.lit(1), F.length(reverse))
    return F.aggregate(F.transform(places, digit), F.lit(0), lambda a, d: a + d) % 10 == 0


def fixed_spans(text: Column) -> Column:
    """Spans of the strict rules, by kind and then start."""
    size = lambda s: F.length(_digits(s["value"]))
    email = find_spans(text, _EMAIL, 0, text.contains("@"))
    ip = F.filter(find_spans(text, _IP, 1, text.rlike(_LOOSE[1][1])), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
    card = find_spans(text, _CARD, 2, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"))
    card = F.filter(F.filter(card, lambda s: size(s).between(16, 19)), lambda s: _luhn(s["value"]))
    phone = F.filter(find_spans(text, _PHONE, 3, text.contains("+")), lambda s: size(s).between(8, 15))
    return F.concat(email, ip, card, phone)


def _loose_forms(span: Column) -> Column:
    """A confirmed span as people write it where the strict rules miss it.

    IP addresses and card numbers have no such form.
    """
    value = span["value"]
    address = F.array(F.regexp_replace(value, "@", " (at) "), F.regexp_replace(value, "@", "[at]"))
    national = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]", "0")
    phone = F.array(F.regexp_replace(value, r"^\+", ""), F.regexp_replace(national, r"^\+", ""))
    return F.when(span["kind"] == 0, address).when(span["kind"] == 3, phone).otherwise(F.array().cast("array<string>"))


def _proposals(found: DataFrame) -> DataFrame:
    """Rows of features for each proposed span.

    ``label`` is 1 for the loose forms of a span that a rule of its kind confirms;
    ``known`` tells whether any strict span overlaps.
    """
    rows = found.select("row", "fixed", F.explode("loose").alias("p"))
    same = lambda s: (s["kind"] == F.col("p.span.kind")) & (s["start"] < F.col("p.span.end")) & (F.col("p.span.start") < s["end"])
    overlap = lambda s: (s["start"] < F.col("p.span.end")) & (F.col("p.span.start") < s["end"])
    forms = F.when(F.exists("fixed", same), _loose_forms(F.col("p.span"))).otherwise(F.array("p.span.value"))
    rows = rows.select("*", F.explode(forms).alias("form"))
    value, before = F.col("form"), F.lower("p.before")
    features = {
        "size": F.length(value),
        "digits": F.length(_digits(value)),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "spaces": F.length(F.regexp_replace(value, r"[^\x20]", "")),
        "dots": F.length(F.regexp_replace(value, "[^.]", "")),
        "dashes": F.length(F.regexp_replace(value, "[^-]", "")),
        "plus": value.startswith("+"),
        "at": value.contains("@"),
        **{f"kind_{k}": F.col("p.span.kind") == k for k in range(4)},
        **{f"context_{k}": before.rlike(words) for k, words in enumerate(_CONTEXT)},
    }
    return rows.select(
        "row",
        F.col("p.span").alias("span"),
        F.exists("fixed", same).cast("int").alias("label"),
        F.exists("fixed", overlap).alias("known"),
        *(c.cast("double").alias(n) for n, c in features.items()),
    )


def _judge(proposals: DataFrame) -> tuple[PipelineModel, float] | None:
    """Fit the trees to all proposals and choose the threshold, or None without both labels."""
    plain = [n for n, kind in proposals.dtypes if kind == "double"]
    half = F.pmod(F.xxhash64("row", "span.start", "span.kind"), F.lit(2)).alias("half")
    examples = keep(proposals.select("label", *plain, half), "proposals")
    if examples.select("half", "label").distinct().count() < 4:
        return None
    assembler = VectorAssembler(inputCols=plain, outputCol="features")
    # Leaves of several rows: real but unconfirmed spans also stand among the negatives, and
    # the trees mustn't single those out.
    trees = GBTClassifier(maxIter=8, maxDepth=3, maxBins=32, minInstancesPerNode=10, seed=1, checkpointInterval=-1)
    fit = lambda rows: PipelineModel([assembler, trees.fit(assembler.transform(rows))])
    # Calibrate: each half is judged by trees fitted to the other one.  How many are real from each level up?
    unseen = [fit(examples.where(F.col("half") != h)).transform(examples.where(F.col("half") == h)) for h in (0, 1)]
    level = F.floor(vector_to_array("probability")[1] * 20).alias("level")
    judged = unseen[0].unionByName(unseen[1]).groupBy(level).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    right = total = 0
    threshold = 2.0
    for row in sorted(judged.collect(), reverse=True):
        right, total = right + row["right"], total + row["all"]
        if right < PRECISION * total:
            if threshold <= 1:  # midway between the last good level and this one
                threshold = (threshold + (row["level"] + 1) / 20) / 2
            break
        threshold = row["level"] / 20
    return fit(examples), threshold


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of each row: ``doc_id`` and the arrays ``fixed`` and ``spans``.

    ``spans`` holds the spans of the strict rules and the added ones, by kind and
    start.  A null or empty text has none.  Repeated rows are reported one by
    one; columns other than ``doc_id`` and ``text`` are not read.  Without
    proposals of both labels nothing is added.
    """
    text = F.coalesce("text", F.lit(""))
    loose = F.concat(*(find_spans(text, p, k, text.rlike(test)) for k, (p, test) in enumerate(_LOOSE)))

    def in_context(span: Column) -> Column:
        begin = F.greatest(span["start"] - 24, F.lit(0))
        return F.struct(span.alias("span"), F.substr(text, begin + 1, span["start"] - begin).alias("before"))

    found = documents.select("doc_id", fixed_spans(text).alias("fixed"), F.transform(loose, in_context).alias("loose"))
    found = keep(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    proposals = _proposals(found)
    judged = _judge(proposals)
    if judged is None:
        return found.select("doc_id", "fixed", F.col("fixed").alias("spans"))
    model, threshold = judged
    # Only kinds with a loose form are added, and no phone number has more than 15 digits.
    open_kind = (F.col("span.kind") == 0) | ((F.col("span.kind") == 3) & (F.col("digits") <= 15))
    likely = model.transform(proposals.where(~F.col("known") & open_kind)).where(vector_to_array("probability")[1] >= threshold)
    added = likely.groupBy("row").agg(F.collect_list("span").alias("added"))
    keyed = F.transform(F.concat("fixed", F.coalesce("added", F.array().cast(SPAN))), lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"]))
    return found.join(added, "row", "left").select("doc_id", "fixed", F.array_sort(keyed).cast(SPAN).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = scan_personal_data(read_corpus(spark, data_dir, "documents"))
    counts = [count_kind(F.col("fixed"), k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    digest = F.sha2(describe(F.col("fixed"), KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, describe(F.col("spans"), KINDS).alias("spans"))
