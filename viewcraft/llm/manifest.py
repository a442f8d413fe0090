"""A Merkle tree over a corpus, with a proof for every document.

Documents are the leaves of one tree for each source, and the roots of these
trees are the leaves of the tree of the whole corpus.  Sixteen neighbours at a
time get a common parent, whose digest covers theirs.  The digits of a leaf's
rank in base 16 say which parents it has, so grouping by one digit less at a
time nests nodes inside their parents.  This stops at blocks of ``BLOCK``
leaves, whose parents are built in the same way from one row for each block.
Proofs come from exploding the nested blocks again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep

#: A block nests this many levels of parents.
LEVELS = 2
BLOCK = 16**LEVELS
#: Columns that a leaf's digest covers.
SEALED = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: str | Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(text: str = "text") -> Column:
    """Digest of a document whose text stands in column ``text``.

    Each value is preceded by its length in bytes, so that no two rows give the
    same string; a null is a dash.
    """
    values = [F.col(text if c == "text" else c).cast("string") for c in SEALED]
    return _digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 (``rank``) and count them (``size``).

    Nodes are sorted in range partitions, so a large tree takes many tasks; each
    run of a tree in a partition then adds the lengths of the tree's earlier runs.
    """
    nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    nodes = keep(nodes.withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    nodes = nodes.withColumn("part", F.shiftright("at", 33))
    runs = nodes.groupBy("tree", "part").agg(F.min("at").alias("begin"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("begin")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    placed = nodes.join(runs, ["tree", "part"])
    return placed.select("tree", (F.col("at") + F.col("shift")).alias("rank"), "size", "digest", "item")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row for each block of a tree, its nodes nested in their parents.

    A tree needs as many levels of parents as the rank of its last leaf has
    digits, and none for a lone leaf.  Above that a single node stands for itself.
    """
    height = F.when(F.col("size") > 1, F.length(F.hex(F.col("size") - 1))).otherwise(0)
    place = [F.shiftright("rank", 4 * k).bitwiseAND(15).cast("int").alias(f"digit{k}") for k in range(LEVELS)]
    nodes = nodes.select("tree", "size", F.shiftright("rank", 4 * LEVELS).alias("block"), height.alias("height"), *place, "digest", "item")
    # Every grouping below finds its rows in one partition.
    nodes = nodes.repartition("tree", "block")
    inner = "item"
    for level in range(LEVELS):
        digits = [f"digit{k}" for k in range(level + 1, LEVELS)]
        node = F.struct(f"digit{level}", "digest", inner)
        nodes = nodes.groupBy("tree", "block", "size", "height", *digits).agg(F.array_sort(F.collect_list(node)).alias("nodes"))
        digests = F.col("nodes.digest")
        parent = F.when(F.col("height") > level, _digest(F.array_join(digests, ""))).otherwise(digests[0])
        nodes, inner = nodes.withColumn("digest", parent), "nodes"
    return nodes


def _folded(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of all trees, those of the leaves first and one for each tree last."""
    tables = []
    while True:
        blocks = keep(_nested(nodes), "manifest-blocks")
        tables.append(blocks)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tables
        above = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = blocks.select("tree", F.col("block").alias("rank"), above, "digest", F.struct("tree", "block").alias("item"))


def _opened(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """The nodes inside blocks, each with the siblings of itself and its parents.

    ``path`` lists them as the digests before and after, nearest level first.
    """
    for level in reversed(range(LEVELS)):
        inner = "nodes" if level else "item"
        digests = F.col("nodes.digest")
        blocks = blocks.select("height", "path", *carried, digests.alias("digests"), F.posexplode("nodes").alias("at", "node"))
        before = F.array_join(F.slice("digests", F.lit(1), F.col("at")), "").alias("before")
        after = F.array_join(F.slice("digests", F.col("at") + 2, F.lit(16)), "").alias("after")
        path = F.when(F.col("height") > level, F.concat(F.array(F.struct(before, after)), "path")).otherwise(F.col("path"))
        blocks = blocks.select("height", path.alias("path"), *carried, "node.digest", F.col("node")[inner].alias(inner))
    return blocks.drop("height")


def _below(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Give blocks the paths that start at their own digests."""
    paths = paths.select("item.tree", "item.block", *(c for c in paths.columns if c != "item"))
    return blocks.join(paths, ["tree", "block"])


def _unfolded(tables: list[DataFrame], top: DataFrame, carried: list[str]) -> DataFrame:
    """The leaves of trees, given their last blocks with ``path`` and ``carried`` columns."""
    for lower in reversed(tables[:-1]):
        top = _below(lower, _opened(top, carried).drop("digest"))
    return _opened(top, carried)


def add_proofs(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and add each one's proof.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (its digest) and any other
    columns, which are kept.  Added are ``subroot`` (of its source), ``root`` and
    ``path``: the siblings on the way to the root, level by level, as the joined
    digests ``before`` and ``after`` it.  Leaves of a source are ordered by
    ``doc_id``, nulls first and equal ids by digest; sources by their bytes, null
    first.  An empty table gives no rows.
    """
    source = F.when(F.col("source").isNull(), "0").otherwise(F.concat(F.lit("1"), "source"))
    nodes = leaves.select(source.alias("tree"), F.col("leaf").alias("digest"), F.struct("*").alias("item"))
    own = _folded(_ranked(nodes, ["item.doc_id", "digest"]))
    # The last blocks of the sources' trees hold one root each.
    roots = own[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree", "block").alias("item"))
    corpus = _folded(_ranked(roots, ["item.tree"]))
    top = corpus[-1].withColumns({"path": F.array().cast("array<struct<before:string,after:string>>"), "root": F.col("digest")})
    sources = _unfolded(corpus, top, ["root"]).withColumnRenamed("digest", "subroot")
    paths = _unfolded(own, _below(own[-1], sources), ["root", "subroot"])
    return paths.select("item.*", "subroot", "root", "path")


def folded_root(leaf: str | Column, path: str = "path") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, level: _digest(level["before"], node, level["after"]))


def check_copies(documents: DataFrame, copy: str) -> DataFrame:
    """Test the texts in column ``copy`` against the manifest of ``documents``.

    Returns ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (a digest of all siblings in its proof), the ``folded_root``
    that follows from the copied text, and ``verified``: whether this is the root.
    Nulls in any column have a digest of their own.  Repeated rows are leaves of
    their own.  Columns other than these and those in ``SEALED`` are not read.
    """
    leaves = documents.select(
        "doc_id",
        "source",
        leaf_digest().alias("leaf"),
        F.when(~F.col(copy).eqNullSafe(F.col("text")), leaf_digest(copy)).alias("changed"),
    )
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    proofs = add_proofs(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded_root(F.coalesce("changed", "leaf")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
