"""Digests and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from viewcraft.llm.manifest import BLOCK, add_proofs, check_copies

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, copy string, node string, rank int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for each leaf, the joined digests before and after it on every level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 16):
            run = [node for node, _ in nodes[first : first + 16]]
            for at, (_, below) in enumerate(nodes[first : first + 16]):
                for i in below:
                    paths[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append((digest("".join(run)), [i for _, below in nodes[first : first + 16] for i in below]))
        nodes = above
    return nodes[0][0], paths


def expected(leaves: list[tuple]) -> dict[str, tuple]:
    """(subroot, root, path) of each leaf digest, given (doc_id, source, digest) rows."""
    sources = defaultdict(list)
    for doc_id, source, leaf in leaves:
        sources[source].append((doc_id is not None, doc_id, leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: ([leaf for _, _, leaf in sorted(sources[s])]) for s in order}
    roots = {s: tree(own[s]) for s in order}
    root, above = tree([roots[s][0] for s in order])
    return {
        leaf: (roots[s][0], root, path + up)
        for s, up in zip(order, above)
        for leaf, path in zip(own[s], roots[s][1])
    }


@pytest.mark.parametrize(
    "sizes",
    [[1], [16], [17, 1], [BLOCK, BLOCK + 1, 3], [17 * BLOCK + 5, 2], [1] * (BLOCK + 4)],
    ids=["lone", "one run", "last run of one", "full block", "three levels of blocks", "many sources"],
)
def test_proofs_of_trees_of_any_size(spark, sizes):
    names = [None, "", "é", "Z", *(f"s{k}" for k in range(len(sizes)))]
    leaves = [(i, names[k], digest(f"{k} {i}")) for k, size in enumerate(sizes) for i in range(size)]
    found = add_proofs(spark.createDataFrame(leaves, "doc_id long, source string, leaf string").repartition(5)).collect()
    assert {r.leaf: (r.subroot, r.root, [tuple(level) for level in r.path]) for r in found} == expected(leaves)
    assert len(found) == len(leaves)


def test_changed_copies_fail(spark):
    # Made-up rows: nulls everywhere, repeated rows, a long text, and copies that were changed.
    rows = [
        (1, "a", "en", 3, "one", "one", "x", 1),
        (1, "a", "en", 3, "one", "one", "x", 1),
        (2, "a", None, None, "Two", "two", "x", 1),
        (3, None, None, None, None, None, None, None),
        (None, "b", "en", 0, "", None, "x", 1),
        (None, "b", "en", 0, "é" * 100_000, "é" * 100_000, "x", 1),
    ]
    found = check_copies(spark.createDataFrame(rows, COLUMNS), "copy")
    plain = lambda row: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))
    assert sorted(r.leaf for r in found.collect()) == sorted(map(plain, rows))
    kept = found.join(spark.createDataFrame([(plain(r), r[4] == r[5]) for r in set(rows)], "leaf string, same boolean"), "leaf")
    assert kept.where(F.col("verified") != F.col("same")).count() == 0 and kept.where("verified").count() == 4


def test_empty_table(spark):
    assert check_copies(spark.createDataFrame([], COLUMNS), "copy").count() == 0
