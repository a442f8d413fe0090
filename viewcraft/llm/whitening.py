"""Whitening embeddings with exact integer moments.

Entries are scaled to whole numbers.  Sums of their products come from bit
planes: bit ``a`` of one dimension over 64 vectors is one word, and the ones in
the AND of two such words, times ``2^(a+b)``, are their share of the sum.  So
the covariance is exact up to the last division, however rows are distributed.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcraft.llm.corpus import keep, read_corpus, share_code

#: One entry unit in whole numbers.
SCALE = 256
#: Entries of this size and more count as not finite.
LARGEST = float(2**45)
#: Bit planes are built for this many vectors at once.
PLANE_ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """Moments of distinct scaled vectors and their leading components."""

    n: int
    sums: list[int]
    axes: np.ndarray  # unit eigenvectors, one a row
    values: np.ndarray  # their eigenvalues
    explained: list[float | None]
    identity_error: float | None = None

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of scaled vectors; NaN on axes without variance."""
        mean = np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.values > 0, 1 / np.sqrt(self.values), np.nan)
        return (x - mean) @ self.axes.T * scale


def cross_products(y: np.ndarray) -> np.ndarray:
    """Exact sums of ``y[:, i] * y[:, j]`` for non-negative integers, as Python integers."""
    width = int(y.max(initial=0)).bit_length()
    padded = np.zeros((y.shape[1], -(-len(y) // 64) * 64), dtype=np.uint64)
    padded[:, : len(y)] = y.T
    one = np.uint64(1)
    planes = [np.packbits((padded >> np.uint64(a) & one).astype(bool), axis=1).view(np.uint64) for a in range(width)]
    total = np.zeros((y.shape[1], y.shape[1]), dtype=object)
    for a in range(width):
        for b in range(a, width):
            ones = np.bitwise_count(planes[a][:, None] & planes[b][None]).sum(axis=2, dtype=np.int64)
            total += (ones if a == b else ones + ones.T).astype(object) << (a + b)
    return total


def _vectors(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(batches):
    """Count, sums and sums of products of a task's vectors as (i, j, total) rows."""
    n, sums, products = 0, 0, 0
    for batch in batches:
        for first in range(0, batch.num_rows, PLANE_ROWS):
            x = _vectors(batch.column("x").slice(first, PLANE_ROWS))
            low = x.min(axis=0)
            y = x - low
            # Undo the shift to non-negative numbers.
            low, part = low.astype(object), y.sum(axis=0).astype(object)
            products = products + cross_products(y) + np.outer(low, part) + np.outer(part, low) + len(x) * np.outer(low, low)
            sums, n = sums + part + len(x) * low, n + len(x)
    if n:
        i, j = np.triu_indices(len(sums))
        cells = [(-1, -1, n), *((-1, k, s) for k, s in enumerate(sums)), *zip(i, j, products[i, j])]
        i, j, totals = zip(*cells, strict=True)
        totals = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), totals], ["i", "j", "total"])


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the whole-number vector ``x`` of each usable row.

    Rows whose vector is null or empty, holds a null or an entry that is not
    finite, or is shorter than the longest one, are left out.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size("embedding") > 0)
    rows = embeddings.select("vec_id", "embedding").where(usable)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0]
    return rows.where(F.size("embedding") == F.lit(longest)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x")
    )


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Find the leading principal components of the distinct vectors ``x``.

    The driver gets one number for each pair of dimensions.  Returns None if
    there are no vectors.
    """
    share_code(vectors.sparkSession)
    distinct = keep(vectors.select("x").distinct(), "distinct-vectors")
    cells = distinct.mapInArrow(_moments, "i int, j int, total decimal(38,0)")
    totals = {(r.i, r.j): int(r.total) for r in cells.groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    if not totals:
        return None
    n = totals.pop((-1, -1))
    sums = [totals.pop((-1, k)) for k in range(sum(i < 0 for i, _ in totals))]
    covariance = np.empty((len(sums), len(sums)))
    for (i, j), total in totals.items():
        covariance[i, j] = covariance[j, i] = (n * total - sums[i] * sums[j]) / n**2
    values, axes = np.linalg.eigh(covariance)
    values, axes, trace = values[::-1][:components], axes.T[::-1][:components], covariance.trace()
    # Rounding leaves something of eigenvalues that are zero.
    values = np.where(values > trace * len(sums) * np.finfo(float).eps, values, 0.0)
    explained = [float(v / trace) if trace > 0 else None for v in values]
    model = Whitening(n, sums, axes, values, explained)
    return Whitening(n, sums, axes, values, explained, _identity_error(distinct, model))


def _identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of whitened vectors is from the identity, measured on them."""
    used = int((model.values > 0).sum())
    if not used:
        return None

    def products(batches):
        total = np.zeros((used, used))
        for batch in batches:
            z = model.project(_vectors(batch.column("x")))[:, :used]
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(used**2, dtype=np.int32)), pa.array(total.ravel())], ["cell", "total"])

    cells = distinct.mapInArrow(products, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    covariance = np.zeros(used**2)
    for row in cells.collect():
        covariance[row.cell] = row.total / model.n
    return float(np.abs(covariance.reshape(used, used) - np.eye(used)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Whitened coordinates of each vector, one row for each component.

    ``deviation`` is the exact sum over dimensions of the squares of ``n * x``
    minus the dimension's sum.  ``whitened`` is null on an axis without variance.
    """
    k = len(model.values)

    def rows(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, PLANE_ROWS):
                part = batch.slice(first, PLANE_ROWS)
                x = _vectors(part.column("x"))
                largest = model.n * int(np.abs(x).max()) + max(map(abs, model.sums))
                kind = np.int64 if largest**2 * x.shape[1] < 2**63 else object
                far = x.astype(kind) * model.n - np.array(model.sums, dtype=kind)
                far = pa.array([Decimal(int(d)) for d in (far * far).sum(axis=1)], pa.decimal128(38, 0))
                z = model.project(x).ravel()
                owner = pa.array(np.repeat(np.arange(len(x)), k))
                component = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)))
                columns = [part.column("vec_id").take(owner), component, far.take(owner), pa.array(z, mask=np.isnan(z))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    share_code(vectors.sparkSession)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(rows, f"vec_id {kind}, component int, deviation decimal(38,0), whitened double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding.

    A ``deviation`` too large for a long is null.
    """
    vectors = scaled_vectors(read_corpus(spark, data_dir, "embeddings"))
    model = fit_whitening(vectors)
    if model is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    explained = F.array(*(F.lit(v).cast("double") for v in model.explained))
    return whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
