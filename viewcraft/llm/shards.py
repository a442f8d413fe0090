"""Cutting a corpus into shards of nearly equal size.

Groups that must stay together (equal texts) are put in the order of their
hashes, and the ordered groups are cut into consecutive runs so that the
largest run is as small as possible.  That size is found by binary search: a
capacity is feasible if filling one shard after the other needs no more than
the wanted number of shards.

The driver never holds the groups.  It sums sizes over equal ranges of hashes,
searches on those sums, and looks closer only at the few ranges in which the
best cuts can lie, until each of them is a single group.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep, read_corpus

SHARDS = 8
#: Each look splits a range of hashes into 2**FAN_BITS ranges.
FAN_BITS = 10

Cell = tuple[int, int, int, bool]  # first hash, hash bits below the range, size, whether it's one group


def _cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Fill shards up to ``capacity`` one by one; where each begins, as cell
    numbers, or None if they don't suffice."""
    begins, at, filled = [], 0, 0
    for _ in range(shards):
        begins.append(at)
        at = bisect_right(ends, filled + capacity)
        filled = ends[at - 1] if at else 0
    return begins if at == len(ends) else None


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The smallest shard size that ordered groups can be cut to, and the group
    each shard begins with (the number of groups for an empty shard)."""
    ends = list(accumulate(sizes))
    low, high = max([0, *sizes, -(-sum(sizes) // shards)]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low, _cuts(ends, low, shards) or [0] * shards


def _near_cuts(cells: list[Cell], shards: int) -> list[Cell]:
    """The cells, not yet single groups, in which the best cuts can lie.

    The best capacity lies between an even share (or the largest single group)
    and what is feasible when cells stay whole.  So the end of shard ``j`` lies
    between ``j`` times the one, less what shards may leave free, and ``j`` times
    the other.
    """
    sizes = [size for _, _, size, _ in cells]
    most, total = smallest_capacity(sizes, shards)[0], sum(sizes)
    out, end = [], 0
    for cell in cells:
        begin, end = end, end + cell[2]
        # Shard j ends at most j * most from the start and, as the later shards
        # hold the rest, at least total - (shards - j) * most.
        if not cell[3] and any(total - (shards - j) * most <= end and begin <= j * most for j in range(1, shards)):
            out.append(cell)
    return out


def shard_limits(groups: DataFrame, shards: int) -> list[int]:
    """First group hashes of shards 1 and up, for ``groups`` of (key, size).

    Keys are longs.  Shards without groups begin after the last key.
    """

    def look(into: list[Cell]) -> list[Cell]:
        """Split ranges of keys, all of the same width, into smaller ones."""
        below = max(into[0][1] - FAN_BITS, 0)
        start = F.shiftright("key", into[0][1]) if into[0][1] < 64 else F.lit(0)
        inside = start.isin([first >> into[0][1] for first, *_ in into]) if into[0][1] < 64 else F.lit(True)
        ranges = groups.where(inside).groupBy(F.shiftright("key", below).alias("range"))
        found = ranges.agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        return [(r["low"] if r["low"] == r["high"] else r["range"] << below, below, r["size"], r["low"] == r["high"]) for r in found]

    cells = sorted(look([(0, 64, 0, False)]))
    while cells and (unclear := _near_cuts(cells, shards)):
        widest = max(bits for _, bits, _, _ in unclear)
        split = [cell for cell in unclear if cell[1] == widest]
        cells = sorted([*(cell for cell in cells if cell not in set(split)), *look(split)])
    begins = smallest_capacity([size for _, _, size, _ in cells], shards)[1]
    return [cells[b][0] if b < len(cells) else None for b in begins[1:]]


def shard_of(key: Column, limits: list[int | None]) -> Column:
    """The shard of a group by its hash."""
    return sum((F.when(key >= F.lit(x), 1).otherwise(0) for x in limits if x is not None), F.lit(0)).cast("int")


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give each document a shard and a slot in it.

    A document's size is its text's UTF-8 bytes plus 1; a null text has none.
    Equal texts share a shard, null texts too.  Slots count from 0 without gaps
    in a fixed order; rows that are equal in id and text may trade places.
    Only ``doc_id`` and ``text`` are read, and only hashes and sizes are
    shuffled.  A text repeated in a third of all rows is summed up where it is
    read, and its rows are numbered in as many parts as the others.
    """
    rows = keep(
        documents.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        ),
        "shard-rows",
    )
    groups = keep(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    placed = rows.withColumn("shard", shard_of(F.col("key"), shard_limits(groups, shards)))
    # Slots are counted in parts of each shard; the parts' totals are few.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "key"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    totals = totals.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "key"))
    numbered = placed.withColumn("within", within).join(totals, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within") - 1).alias("slot"))


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of eight shards of nearly equal bytes."""
    placed = assign_shards(read_corpus(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
