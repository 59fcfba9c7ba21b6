"""Embedding whitening from exact cross-products of bit-sliced vectors.

1. Entries become whole numbers, ``floor(scale * entry)``, and equal vectors are
   merged, so that copies carry no weight.
2. Each task shifts every dimension to begin at zero and packs its bit planes
   across rows into 64-bit words. The cross-product of two dimensions is the sum
   of the bits that two planes share, weighted by their powers of two.
3. The cross-products of all tasks are added up in Spark. They are centred while
   still whole numbers, so nothing is lost before the eigenvectors are found.

What reaches the driver grows with the number of dimensions, not with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import written

#: Rows per block of bit planes: 256 words for each plane, which stay in the processor's cache.
BLOCK_ROWS = 16_384
_LIMB = 40  # sums travel as digits of so many bits


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: exact ``sums`` over ``n`` distinct vectors, and the components.

    ``directions`` has a column per component, unit eigenvectors by falling ``variances``.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.trace).tolist()


def whole_numbers(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``scale`` rounded down.

    Vectors that are null or hold null or non-finite entries take no part, nor
    do those of another dimension than most have.
    """
    entries = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].alias("vec_id"), entries.alias("v")).where(
        F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    return rows.where(F.size("v") == (sizes[0].d if sizes else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x`` transposed times ``x`` in exact integers, from bit planes."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = x.view(np.uint64) - least.view(np.uint64)  # wraps around to the right difference
    depth = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, dims), np.uint64)
    padded[:rows] = shifted
    planes = np.concatenate([
        np.ascontiguousarray(np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0).T).view(np.uint64)
        for b in range(depth)])
    shared = np.zeros((depth * dims, depth * dims), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = np.bitwise_count(plane & planes[i:]).sum(axis=1)
    shared = (shared + np.triu(shared, 1).T).reshape(depth, dims, depth, dims)
    products = np.zeros((dims, dims), object)
    sums = np.zeros(dims, object)
    for a in range(depth):
        sums += shared[a, range(dims), a, range(dims)].astype(object) << a
        for b in range(depth):
            products += shared[a, :, b].astype(object) << (a + b)
    low = least.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cross-products of a task's vectors, each with a one added at its end.

    With that one, the last column holds the sums and the number of vectors.
    """
    total: np.ndarray | int = 0
    for batch in batches:
        x = _matrix(batch.column(0))
        x = np.column_stack([x, np.ones(len(x), np.int64)])
        for start in range(0, len(x), BLOCK_ROWS):
            total = total + cross_products(np.ascontiguousarray(x[start:start + BLOCK_ROWS]))
    if isinstance(total, int):
        return
    digits = [(i, j, k, (abs(v) >> _LIMB * k & (1 << _LIMB) - 1) * (1 if v > 0 else -1))
              for i, row in enumerate(total.tolist()) for j, v in enumerate(row) if i <= j
              for k in range(-(-abs(v).bit_length() // _LIMB))]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*digits, strict=True)], ["i", "j", "k", "value"])


def fit(x: DataFrame, components: int = 4) -> Whitening | None:
    """The whitening of the distinct vectors in column ``x``; None if there are none.

    Components whose variance is nothing but rounding are left out, since
    nothing can be scaled to one there. Equal vectors alone give no component.
    """
    distinct = written(x.select("x").distinct())
    parts = distinct.mapInArrow(_scatter, "i long, j long, k long, value long").groupBy("i", "j", "k").agg(
        F.sum("value").alias("value")).collect()
    if not parts:
        return None
    dims = max(p.i for p in parts)
    products = np.zeros((dims + 1, dims + 1), object)
    for p in parts:
        products[p.i, p.j] += p.value << _LIMB * p.k
    n, sums = products[dims, dims], products[:dims, dims]
    centred = n * products[:dims, :dims] - np.outer(sums, sums)
    upper = np.triu((centred / n ** 2).astype(float))
    covariance = upper + np.triu(upper, 1).T
    variances, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    kept = [i for i in range(dims - 1, -1, -1) if variances[i] > trace * dims * np.finfo(float).eps][:components]
    fitted = Whitening(n, sums.tolist(), directions[:, kept], variances[kept], trace, 0.0)
    if not kept:
        return fitted
    w = whiten(distinct, fitted)
    pairs = [(i, j) for i in range(len(kept)) for j in range(i + 1)]
    found = w.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    return Whitening(n, fitted.sums, fitted.directions, fitted.variances, trace, error)


def whiten(x: DataFrame, fitted: Whitening) -> DataFrame:
    """``x`` with ``whitened``, an array of a double per component, and ``deviation``.

    ``deviation`` is the exact squared length of n times a vector less the sums;
    null where it has over 38 digits.
    """
    columns = [c for c in x.columns if c != "x"]
    mean = np.array([s / fitted.n for s in fitted.sums])
    scaled = fitted.directions / np.sqrt(fitted.variances)
    decimal = pa.decimal128(38, 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("x"))
            w = (v - mean) @ scaled
            # Whole numbers of 64 bits where the sum of squares fits in them, of any size elsewhere.
            reach = fitted.n * max((abs(int(v.min())), abs(int(v.max()))), default=0) if v.size else 0
            reach += max(map(abs, fitted.sums), default=0)
            kind = np.int64 if reach ** 2 * max(1, v.shape[1]) < 2 ** 63 else object
            squares = ((fitted.n * v.astype(kind) - np.array(fitted.sums, kind)) ** 2).sum(axis=1)
            exact = (pa.array(squares).cast(decimal) if kind is np.int64 else
                     pa.array([Decimal(s) if s < 10 ** 38 else None for s in squares], decimal))
            lists = pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1], w.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), lists, exact],
                                             [*columns, "whitened", "deviation"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in x.schema if f.name != "x")
    return x.mapInArrow(project, kept + "whitened array<double>, deviation decimal(38,0)")


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on each of the leading whitened components.

    One row per vector and ``component`` (from 1, by falling variance), with
    ``whitened``, the ``deviation`` of the vector, the number ``n`` of distinct
    vectors, the share of all variance ``explained`` and the ``identity_error``,
    the largest entry by which the whitened covariance differs from the identity.
    An empty table, or one whose vectors are all equal, gives no rows. Rows that
    repeat are whitened each.
    """
    x = whole_numbers(vectors, scale, id_col, vector_col)
    fitted = fit(x, components)
    if fitted is None or not len(fitted.variances):
        fitted = Whitening(1, [], np.empty((0, 0)), np.empty(0), 1.0, 0.0)
        x = x.where(F.lit(False))
    explained = F.array(*map(F.lit, fitted.explained)).cast("array<double>")
    return whiten(x, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
