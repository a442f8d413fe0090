"""A file format for tokenised corpora with compressed document boundaries.

A store is a Parquet table whose rows are segments: runs of documents in
ascending ``doc_id`` order.  A segment holds the ids of its documents one after
another and the places where documents end as an Elias-Fano sequence, which
takes about two bits for each document plus the logarithm of its mean length,
and still gives any single end without reading the others.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep, read_corpus, share_code
from viewcraft.llm.tokens import encoded_pieces, tokenizer_file

#: Ends every document.
END_ID = 2
#: The place of every 256th upper bit that is set is stored.
SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of ``count`` integers.

    The lowest ``low_bits`` bits of each value are stored as they are; the rest
    of value ``i`` is the number of zeros before the ``i``-th one in ``high``.
    """

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode ascending non-negative integers."""
        count = len(values)
        low_bits = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        low = values[:, None] >> np.arange(low_bits) & 1
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=bool)
        high[ones] = True
        pack = lambda bits: np.packbits(bits, bitorder="little").tobytes()
        return cls(count, low_bits, pack(low.astype(bool).ravel()), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, end: int) -> np.ndarray:
        begin, stop = first * self.low_bits, end * self.low_bits
        raw = np.frombuffer(self.low, dtype=np.uint8)[begin // 8 : -(-stop // 8)]
        bits = np.unpackbits(raw, bitorder="little")[begin % 8 :][: stop - begin].astype(np.int64)
        return bits.reshape(end - first, self.low_bits) @ (1 << np.arange(self.low_bits))

    def select(self, i: int) -> int:
        """Value ``i``, found from the nearest stored place before it."""
        place = int(np.frombuffer(self.samples, dtype="<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, place // 8
        bits = np.frombuffer(self.high, dtype=np.uint8)
        step = SAMPLE // 4
        skip = place % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(bits[byte : byte + step], bitorder="little")[skip:]) + skip
            if left < len(ones):
                high = 8 * byte + int(ones[left]) - i
                return high << self.low_bits | int(self._low(i, i + 1)[0])
            left, byte, skip = left - len(ones), byte + step, 0

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, dtype=np.uint8), bitorder="little"))
        return (ones - np.arange(self.count)) << self.low_bits | self._low(0, self.count)


_SEGMENT = "part int, segment int, before long, n_ids long, doc_ids array<{}>, ids binary, count int, low_bits int, low binary, high binary, samples binary"


def write_store(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise ``documents``, write a store and return its segments.

    The store lies in a fresh folder under the shared checkpoint folder.  A
    null or empty text gives its end id only; null ids come first, and rows
    with equal ids lie next to each other.  Columns other than ``doc_id`` and
    ``text`` are not read.
    """

    def segments(batches):
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for first, end, ids, bounds in encoded_pieces(batch.column("text"), tokenizer):
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                ends = EliasFano.of((bounds + np.arange(len(bounds)))[1:])
                own = batch.column("doc_id").slice(first, end - first).to_pylist()
                row = (part, segment, before, len(ids), own, ids.tobytes(), *vars(ends).values())
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, arrow, strict=True)], schema=arrow)
                segment, before = segment + 1, before + len(ids)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(_SEGMENT.format(documents.schema["doc_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)
    share_code(documents.sparkSession)
    # Range partitions are numbered in the order of their ids.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return keep(ordered.mapInArrow(segments, schema), "token-store")


def partition_starts(store: DataFrame) -> DataFrame:
    """The number of ids (``base``) before each partition of a store.

    Segments say how many ids come before them in their partition, so only one
    row for each partition meets in one task.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("total"))
    return parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))


def read_documents(store: DataFrame) -> DataFrame:
    """Each document's place in a store and the checksum of its ids."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(*(row[k] for k in ("count", "low_bits", "low", "high", "samples"))).values()
                bounds = np.append(0, ends)
                raw = memoryview(row["ids"])
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], kind), pa.array(bounds[:-1] + row["base"] + row["before"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    from pyspark.sql.pandas.types import to_arrow_type

    own = store.schema["doc_ids"].dataType.elementType
    kind = to_arrow_type(own)
    # One row for each partition; broadcasting it leaves the ids where they are.
    placed = store.join(F.broadcast(partition_starts(store)), "part")
    return placed.mapInArrow(read, f"doc_id {own.simpleString()}, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write every document's ids to a store and read their places back."""
    documents = read_corpus(spark, data_dir, "documents")
    return read_documents(write_store(documents, tokenizer_file(tokenizer_path)))
