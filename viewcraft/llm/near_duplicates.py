"""Near-duplicate documents from an inverted join of MinHash signatures.

Two texts are linked if they share enough of their five-word shingles.  Each
distinct set of shingles gets a signature of ``COORDINATES`` smallest hashes; the
share of equal coordinates of two signatures estimates the similarity of the
sets.  A set is posted under its rarest coordinate values only: if two
signatures agree in ``MATCHES`` places, they share one of the
``COORDINATES - MATCHES + 1`` rarest values of either.  Values that occur once are
skipped.  Passages that many documents quote give frequent values, which are
posted last and so hardly ever.

Sets that meet under a value fall into one candidate group.  Inside a group,
equal coordinates are counted, and pairs above the threshold are compared shingle
by shingle.  A group gives links that join its similar texts, not all of its
pairs, and a large group is compared in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.llm.components import components
from viewcraft.llm.corpus import keep, read_corpus, share_code, text_hash
from viewcraft.llm.words import Words, mix, repeated, text_pieces

SHINGLE_WORDS = 5
#: Texts are linked from this similarity, in percent.
SIMILARITY = 85
#: Signatures of linked texts agree in fewer than ``MATCHES`` of the coordinates
#: about once in a million pairs.
COORDINATES, MATCHES = 64, 40
#: A group is compared in blocks of about this many texts or bytes of text.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 16 << 20

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def _shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, text by text, and where each text's begin."""
    rows, hashes = words.shingles(SHINGLE_WORDS)
    _, again = repeated(rows, hashes)
    rows, hashes = rows[~again], hashes[~again]
    order = np.argsort(rows, kind="stable")
    return hashes[order], np.searchsorted(rows[order], np.arange(words.rows + 1))


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash over each text's shingles."""
    out = np.zeros((len(bounds) - 1, COORDINATES), dtype=np.uint32)
    some = np.flatnonzero(np.diff(bounds))
    for k in range(COORDINATES if len(some) else 0):
        values = ((hashes ^ _SHIFTS[k]) * _FACTORS[k] >> np.uint64(32)).astype(np.uint32)
        out[some, k] = np.minimum.reduceat(values, bounds[some])
    return out


def sketch(text: Column) -> Column:
    """A text's shingle set as a struct of ``key`` (equal for equal sets),
    ``n_shingles`` and ``signature``."""

    def of(texts: pa.Array) -> pa.Array:
        keys, counts, signatures = [], [], []
        for _, _, data, offsets in text_pieces(texts):
            hashes, bounds = _shingle_sets(Words(data, offsets, fold=True))
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64))
            keys.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            counts.append(np.diff(bounds))
            signatures.append(_signatures(hashes, bounds).view(np.int32).ravel())
        join = lambda parts, kind: np.concatenate([*parts, np.empty(0, dtype=kind)])
        values = pa.array(join(signatures, np.int32))
        lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * COORDINATES, values)
        columns = [pa.array(join(keys, np.int64)), pa.array(join(counts, np.int64)), lists]
        return pa.StructArray.from_arrays(columns, ["key", "n_shingles", "signature"])

    return F.arrow_udf(of, "key long, n_shingles long, signature array<int>")(text)


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Group sets that share a rare coordinate value, as (node, root) of keys."""
    value = F.shiftleft(F.col("pos").cast("long"), 32).bitwiseOR(F.col("col").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    values = sets.select("key", F.posexplode("signature")).select("key", value.alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = values.join(frequent, "value")
    own = Window.partitionBy("key")
    # Values that only this set has come first in its order.
    place = F.row_number().over(own.orderBy("sets", "value")) + COORDINATES - F.count("*").over(own)
    posted = shared.withColumn("place", place).where(F.col("place") <= COORDINATES - MATCHES + 1)
    posted = keep(posted.select("value", "key"), "postings")
    first = posted.groupBy("value").agg(F.min("key").alias("first"))
    return components(posted.join(first, "value").where("key <> first").select("key", "first"))


def _spanning_links(keys: np.ndarray, texts: pa.Array, similarity: int) -> Iterator[tuple[int, int]]:
    """Links that join all texts which a chain of similar pairs joins."""
    parts = [_shingle_sets(Words(d, o, fold=True)) for _, _, d, o in text_pieces(texts)]
    hashes = np.concatenate([h for h, _ in parts])
    size = np.concatenate([np.diff(b) for _, b in parts])
    bounds = np.append(0, np.cumsum(size))
    signatures = _signatures(hashes, bounds)
    codes = np.unique(hashes, return_inverse=True)[1]
    mine = np.zeros(int(codes.max(initial=0)) + 1, dtype=bool)
    left = np.arange(len(keys))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = left[(signatures[left] == signatures[i]).sum(axis=1) >= MATCHES]
            mine[codes[bounds[i] : bounds[i + 1]]] = True
            both = np.array([np.count_nonzero(mine[codes[bounds[j] : bounds[j + 1]]]) for j in near], dtype=np.int64)
            mine[codes[bounds[i] : bounds[i + 1]]] = False
            linked = near[100 * both >= similarity * (size[i] + size[near] - both)]
            yield from ((int(keys[i]), int(keys[j])) for j in linked)
            left = np.setdiff1d(left, linked, assume_unique=True)
            reached.extend(linked.tolist())


def confirmed_links(members: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Compare the texts of each group; ``members`` has root, key and text.

    Texts of a group are dealt into blocks, and each pair of blocks is compared
    by itself, so a group of any size fits into tasks of bounded memory.
    """

    def compare(batches):
        pair, keys, texts = None, [], []

        def links():
            found = list(_spanning_links(np.concatenate(keys), pa.concat_arrays(texts), similarity))
            a, b = zip(*found, strict=True) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("root", "i", "j")], axis=1)
            cuts = [0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1).tolist(), len(groups)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if begin == end:
                    continue
                if pair is not None and tuple(groups[begin]) != pair:
                    yield links()
                    keys, texts = [], []
                pair = tuple(groups[begin])
                keys.append(batch.column("key").slice(begin, end - begin).to_numpy())
                texts.append(batch.column("text").slice(begin, end - begin))
        if pair is not None:
            yield links()

    share_code(members.sparkSession)
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int")
    counts = members.groupBy("root").agg(blocks.alias("blocks"))
    dealt = members.join(counts, "root").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.select("root", "key", "text", "block", other)
    pairs = pairs.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "key", "text")
    ordered = pairs.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j")
    return ordered.mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of similar texts each document belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that a
    chain of links leads to) and ``kept``, true for that document.  Texts without
    words, null ones included, are linked with nothing and kept.  Shorter texts
    than a shingle count as one shingle.  Rows that share an id are kept or
    dropped together; a row without id is kept only if its whole group has
    none.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    share_code(documents.sparkSession)
    rows = keep(documents.select("doc_id", sketch(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches")
    sets = keep(
        rows.where("n_shingles > 0")
        .groupBy("key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("signature").alias("signature")),
        "shingle-sets",
    )
    groups = candidate_groups(sets)
    groups = keep(groups.unionAll(groups.select("root", "root").distinct()), "groups").join(sets, F.col("node") == F.col("key"))
    wanted = groups.where("first_id IS NOT NULL").select("root", "key", F.col("first_id").alias("doc_id"))
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    members = keep(texts.join(wanted, "doc_id").select("root", "key", "text").dropDuplicates(["key"]), "candidates")
    linked = components(confirmed_links(members, similarity))
    named = sets.join(linked, F.col("key") == F.col("node"), "left").where(
        "node IS NOT NULL OR copies > 1"
    ).select("key", F.coalesce("root", "key").alias("root"), "first_id")
    roots = linked.select("root").distinct().join(sets, F.col("root") == F.col("key")).select("key", "root", "first_id")
    named = keep(named.unionAll(roots).distinct(), "named-sets")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = rows.drop("signature").join(named.join(least, "root").select("key", "component_id"), "key", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of similar texts, that with the smallest id.

    Rows without id stay, and so do texts without words.  Of repeated rows, which
    agree in id and text, one stays.
    """
    copies = near_duplicates(documents).where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    left = documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    repeated = documents.groupBy("doc_id", text_hash().alias("hash")).agg(F.count("*").alias("rows")).where("rows > 1")
    return left if repeated.isEmpty() else left.dropDuplicates(["doc_id", "text"])


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal text."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
