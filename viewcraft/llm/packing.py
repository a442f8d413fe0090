"""Packing tokenised documents into training windows of several sizes.

Each document is cut into whole windows of the longest size.  What is left of
it goes to the tier of the shortest window that holds it.  Tiers are packed
from long to short; gaps in a long window are filled with the largest fitting
rests of shorter tiers, and a last small gap with a part cut off another rest.
So every window but the last of a batch is full.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import read_corpus, share_code
from viewcraft.llm.tokens import encoded_pieces, tokenizer_file

#: Window sizes in tokens, longest first.
TIERS = (2048, 1024, 512, 256)
#: Windows are dealt into training steps of about this many tokens.
STEP_TOKENS = 1 << 16
#: Ends every document.
END_ID = 1

Piece = tuple[int, int, int]  # document, first token, tokens


def pack_windows(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Pack documents of the given sizes into (window size, pieces) windows."""
    longest, windows, rests = tiers[0], [], []
    for doc, size in enumerate(sizes):
        whole = size - size % longest
        windows += [(longest, [(doc, at, longest)]) for at in range(0, whole, longest)]
        if size > whole:
            rests.append((size - whole, doc, whole))
    rests.sort()
    while rests:
        size, doc, at = rests.pop()
        window = min(t for t in tiers if t >= size)
        pieces, gap = [(doc, at, size)], window - size
        while gap and rests:
            fits = bisect_right(rests, (gap, len(sizes), 0))
            size, doc, at = rests.pop(max(fits - 1, 0))
            take = min(size, gap)
            pieces.append((doc, at, take))
            gap -= take
            if size > take:
                insort(rests, (size - take, doc, at + take))
        windows += [(window, pieces)] if not gap else _cut_down(pieces, tiers)
    return windows


def _cut_down(pieces: list[Piece], tiers: tuple[int, ...]) -> list[tuple[int, list[Piece]]]:
    """Cut the pieces of the last window into full shorter ones and one rest."""
    left, windows = sum(size for _, _, size in pieces), []
    while left:
        window = next((t for t in tiers if t <= left), tiers[0])
        gap, own = min(window, left), []
        left -= gap
        while gap:
            doc, at, size = pieces.pop(0)
            take = min(size, gap)
            own.append((doc, at, take))
            gap -= take
            if size > take:
                pieces.insert(0, (doc, at + take, size - take))
        windows.append((window, own))
    return windows


def deal_steps(count: int, before: int, window: int) -> list[int]:
    """Steps of ``count`` windows of one size that follow ``before`` earlier ones.

    Every step gets ``STEP_TOKENS`` tokens before a later one is begun by the
    next call; within a call, neighbouring windows go to different steps.
    """
    place, size = np.arange(before, before + count), max(1, STEP_TOKENS // window)
    return (place // size)[np.argsort(place % size, kind="stable")].tolist()


def pack_documents(documents: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Tokenise ``documents`` and pack all of their ids into windows.

    Returns one row for each piece of a document: ``doc_id``, ``start`` and
    ``length`` in the document's ids, ``doc_tokens`` (its ids, end id
    included), the ``sequence_id`` and ``offset`` where the piece lies, the
    ``window`` size, the training ``step`` (windows of one size, ``STEP_TOKENS``
    tokens but for the last of each size and input partition) and the piece's ``ids`` as
    little-endian unsigned 32-bit integers.  A null or empty text is packed as
    its end id.  Repeated rows are packed once each; columns other than
    ``doc_id`` and ``text`` are not read.  Texts are packed where they are
    read, some megabytes at a time, without a shuffle; ``sequence_id`` joins
    the number of the input partition and a counter, and so does ``step``, so a
    repeated task gives the same ids.
    """

    def pack(batches):
        sequence = first_step = TaskContext.get().partitionId() << 40
        dealt = dict.fromkeys(tiers, 0)
        for batch in batches:
            for first, end, ids, bounds in encoded_pieces(batch.column("text"), tokenizer):
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                rows = []
                windows = pack_windows(sizes.tolist(), tiers)
                counts = {t: sum(w == t for w, _ in windows) for t in tiers}
                steps = {t: iter(deal_steps(counts[t], dealt[t], t)) for t in tiers}
                dealt = {t: dealt[t] + counts[t] for t in tiers}
                for window, pieces in windows:
                    offset, step = 0, first_step + next(steps[window]) * len(tiers) + tiers.index(window)
                    for doc, at, size in pieces:
                        rows.append((doc, at, size, sizes[doc], sequence, offset, window, step))
                        offset += size
                    sequence += 1
                doc, *columns = (np.array(c, dtype=np.int64) for c in zip(*rows, strict=True))
                begin = 4 * (bounds[doc] + columns[0])
                raw = memoryview(ids.tobytes())
                parts = [raw[a:b] for a, b in zip(begin.tolist(), (begin + 4 * columns[1]).tolist(), strict=True)]
                own = batch.column("doc_id").slice(first, end - first).take(pa.array(doc))
                columns = [pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays([own, *columns, pa.array(parts, pa.binary())], names)

    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, window long, step long, ids binary"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    share_code(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each part of every document lies in the packed training windows."""
    packed = pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file(tokenizer_path))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
