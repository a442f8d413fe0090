"""Finding benchmark items inside documents.

A benchmark item is looked for with SimHash fingerprints of word windows.  A
passage that is similar enough to count still has a run of the item's words
without any edit.  Each item is indexed by windows so short and so close
together that every such run holds a whole one.  Fingerprints have four blocks of 16 bits.  Two fingerprints that
differ in at most ``RADIUS`` bits differ in at most one bit of some block, so
looking up each block with up to one flipped bit finds all of them.  The
passage at a found place is then compared with the item, by five-word
shingles that weigh as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import read_corpus
from viewcraft.llm.words import Words, text_pieces

SHINGLE_WORDS = 5
WINDOWS = (5, 6, 7, 8, 10, 12, 16, 20, 24)
RADIUS = 7
SIMILARITY = 0.8
#: The index that tasks get holds at most this many items; more take more passes.
ITEMS_PER_PASS = 20_000

#: Texts are searched in pieces of about this many bytes, which fit a core's cache.
PIECE_BYTES = 1 << 18

_ONES = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class ItemIndex:
    """Fingerprints by window length, and each item's words and id."""

    ids: list[int]
    words: list[np.ndarray]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # fingerprints, items, first words


def _bit_sums(words: Words) -> list[np.ndarray]:
    """Running counts of set hash bits, eight 8-bit counters to an integer."""
    out = []
    for k in range(8):
        sums = np.zeros(len(words.hash) + 1, dtype=np.uint64)
        np.cumsum(words.hash >> np.uint64(k) & _ONES, out=sums[1:])
        out.append(sums)
    return out


def _fingerprints(sums: list[np.ndarray], size: int) -> np.ndarray:
    """SimHash of each window of ``size`` words: the bits that most words have."""
    out = np.zeros(max(len(sums[0]) - size, 0), dtype=np.uint64)
    lift = _ONES * np.uint64(127 - size // 2)
    for k, total in enumerate(sums):
        # Counters of at most 127 with this added reach 128 above half the size.
        out |= ((total[size:] - total[:-size] + lift) >> np.uint64(7) & _ONES) << np.uint64(k)
    return out


def _intact_run(count: int) -> int:
    """Words that stay together in any passage similar enough to an item of ``count`` words.

    A word missing at an edge costs one shingle.  An edit further inside costs all
    shingles around a word and brings in new ones, but splits the words in two.
    """
    spare = (1 - SIMILARITY) * (count - SHINGLE_WORDS + 1) + 1e-9
    inside = SHINGLE_WORDS + SIMILARITY * (SHINGLE_WORDS - 1)
    return min(-(-(count - k - int(spare - k * inside)) // (k + 1)) for k in range(int(spare / inside) + 1))


def _item_windows(count: int) -> tuple[int, list[int]]:
    """Length and first words of the windows that index an item of ``count`` words."""
    run = _intact_run(count)
    size = max(w for w in WINDOWS if w <= max(3 * run // 4, WINDOWS[0]))
    return size, [*range(0, count - size, run - size + 1), count - size]


def build_index(items: list[tuple[int, str | None]]) -> ItemIndex:
    """Index (id, lower-case text) items; those of fewer than five words can't be told from
    ordinary prose and are left out."""
    ids, kept, windows = [], [], {}
    for item, text in items:
        for _, _, data, offsets in text_pieces(pa.array([text or ""])):
            words = Words(data, offsets)
        count = len(words.hash)
        if item is None or count < SHINGLE_WORDS:
            continue
        size, firsts = _item_windows(count)
        prints = _fingerprints(_bit_sums(words), size)
        windows.setdefault(size, []).extend((prints[at], len(ids), at) for at in firsts)
        ids.append(item)
        kept.append(words.hash)
    columns = lambda rows: tuple(np.array(c, dtype=t) for c, t in zip(zip(*rows), (np.uint64, int, int), strict=True))
    return ItemIndex(ids, kept, {size: columns(rows) for size, rows in windows.items()})


def _block_table(prints: np.ndarray, block: int) -> np.ndarray:
    """Which 16-bit values are within one bit of a fingerprint's block."""
    values = (prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)
    table = np.zeros(1 << 16, dtype=bool)
    table[values] = True
    for bit in range(16):
        table[values ^ (1 << bit)] = True
    return table


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two texts' shingles, counted as often as they occur."""
    x, y = (Counter(zip(*(w[k : len(w) - SHINGLE_WORDS + 1 + k].tolist() for k in range(SHINGLE_WORDS)))) for w in (a, b))
    return (x & y).total() / max((x | y).total(), 1)


def _find(words: Words, index: ItemIndex, tables: dict[int, list[np.ndarray]]) -> dict[tuple[int, int], tuple[float, int]]:
    """Best similarity and place of each (text, item) that is found."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    sums = _bit_sums(words)
    for size, (prints, items, firsts) in index.windows.items():
        own = _fingerprints(sums, size)
        near = np.zeros(len(own), dtype=bool)
        for block, table in enumerate(tables[size]):
            near |= table[(own >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.uint16)]
        near = np.flatnonzero(near)
        near = near[words.row[near] == words.row[near + size - 1]]
        here = own[near]
        for value, item, first in zip(prints, items.tolist(), firsts.tolist(), strict=True):
            for at in near[np.bitwise_count(here ^ value) <= RADIUS].tolist():
                row = int(words.row[at])
                begin = max(at - first, int(words.first[row]))
                end = min(at - first + len(index.words[item]), int(words.first[row + 1]))
                alike = _similarity(words.hash[begin:end], index.words[item])
                if alike >= SIMILARITY and alike > best.get((row, item), (0, 0))[0]:
                    best[row, item] = alike, begin - int(words.first[row])
    return best


def benchmark_hits(text: Column, index: ItemIndex) -> Column:
    """Items found in each text, whatever their letter case, as structs of ``item_id``, ``similarity`` and
    ``first_word``; none for null and empty texts."""

    def find(texts: pa.Array) -> pa.Array:
        tables = {size: [_block_table(prints, b) for b in range(4)] for size, (prints, _, _) in index.windows.items()}
        found = [[] for _ in range(len(texts))]
        for first, _, data, offsets in text_pieces(texts, PIECE_BYTES):
            for (row, item), (alike, at) in sorted(_find(Words(data, offsets), index, tables).items()):
                found[first + row].append({"item_id": index.ids[item], "similarity": alike, "first_word": at})
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())])
        return pa.array(found, pa.list_(kind))

    return F.arrow_udf(find, "array<struct<item_id:long,similarity:double,first_word:long>>")(F.lower(text))


def item_indexes(benchmark: DataFrame) -> list[ItemIndex]:
    """Indexes over all items of ``benchmark``, of bounded size each."""
    items = benchmark.select("item_id", F.lower("text").alias("text")).distinct()
    passes = -(-items.count() // ITEMS_PER_PASS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1)))
    return [build_index([tuple(r) for r in items.where(part == p).collect()]) for p in range(passes)]


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document.

    Every text is searched as a whole.  Repeated rows are reported one by one,
    and columns other than ``doc_id`` and ``text`` are not read.
    """
    hit = lambda index: documents.select("doc_id", F.explode(benchmark_hits(F.col("text"), index)).alias("hit"))
    parts = [hit(index) for index in item_indexes(benchmark) or [build_index([])]]
    return reduce(DataFrame.unionAll, parts).select("doc_id", "hit.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item."""
    for index in item_indexes(benchmark):
        documents = documents.where(F.size(benchmark_hits(F.col("text"), index)) == 0)
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
