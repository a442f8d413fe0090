"""Shared lines against a plain Python replay."""

from __future__ import annotations

from collections import defaultdict

from viewcraft.llm.line_dedup import MARGIN, drop_shared_lines

SHARED = "All rights reserved"
# Made-up texts with shared, short, blank and repeated lines.
TEXTS = [
    f"first text\n{SHARED}\n\n{SHARED}\nshort",
    f"  {SHARED.upper()}\t\nown words of the second text\nshort\n",
    None,
    "",
    "\n\n",
    f"{SHARED}",
    "only here, but twice\nonly here, but twice",
    "ÄÖÜ are not lowered",
    "äöü are not lowered",
    "\n".join([f"line number {i % 700} of a long text" for i in range(20_000)]),
    "line number 5 of a long text\nlast",
]


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def expected(rows: list[tuple[int | None, str | None]], min_documents: int) -> list[tuple]:
    holders = defaultdict(set)
    order = lambda i: (i is None, i)
    split = [(i, [(line, ascii_lower(line.strip(MARGIN))) for line in (text or "").split("\n")]) for i, text in rows]
    for i, lines in split:
        for _, key in lines:
            holders[key].add(i)
    out = []
    for i, lines in split:
        kept = [
            line
            for line, key in lines
            if len(key) < 10 or len(holders[key]) < min_documents or min(holders[key], key=order) == i
        ]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def dropped(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_shared_lines(frame, **options).select("doc_id", "text", "n_lines", "n_dropped").collect()
    return sorted((tuple(r) for r in found), key=str)


def test_lines_stay_in_their_first_document(spark):
    rows = list(enumerate(TEXTS))
    assert dropped(spark, rows) == expected(rows, 2)
    assert dropped(spark, rows, min_documents=3) == expected(rows, 3)


def test_repeated_and_missing_ids(spark):
    rows = [(3, TEXTS[1]), (3, TEXTS[1]), (3, TEXTS[0]), (None, TEXTS[0]), (None, TEXTS[5]), (None, TEXTS[5])]
    assert dropped(spark, rows) == expected(rows, 2)
    assert dropped(spark, rows[3:]) == expected(rows[3:], 2)


def test_other_columns_stay(spark):
    columns = "doc_id long, text string, n_chars int, line string, row string, dropped int, n_lines int, id string"
    rows = [(i, SHARED, 0, "a", "b", 7, -1, "c") for i in range(2)]
    found = {r.doc_id: r.asDict() for r in drop_shared_lines(spark.createDataFrame(rows, columns)).collect()}
    assert found[0] | {"doc_id": 1, "text": "", "n_chars": 0, "n_dropped": 1} == found[1]
    assert found[0]["n_chars"] == len(SHARED) and found[0]["n_lines"] == 1 and found[0]["dropped"] == 7


def test_empty_table(spark):
    assert dropped(spark, []) == []
