"""Whitening of embeddings by exact integer cross-products.

Vectors become whole numbers on a fixed grid. Each distinct one counts once. The bits of a
dimension's values, less its smallest value, are packed across rows into 64-bit words; the
cross-product of two dimensions is then the number of common bits of each pair of bit planes,
weighted by their powers of two. Sums stay whole numbers until the covariance is centred, so
that it's exact whatever the order or number of tasks. Its eigenvectors give the components.

Each task holds two small tables of dimensions by dimensions for every power of two, however
many rows it reads. The driver gets their sums.

Edge cases: rows whose vector is missing or holds a missing, infinite or undefined entry are
left out; of vectors of several lengths those of the most frequent length count (the longer
on a tie), others are left out; components without variance are left out, so that one distinct
vector or none gives no rows. Repeated rows each get their values. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written

# Steps of the grid to a unit, and what is added to make small numbers positive.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Components with less than this share of the greatest variance are rounding errors.
LEAST_VARIANCE = 1e-12
EXACT = pa.decimal128(38, 0)


def on_grid(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and the whole-number vector ``x`` of every usable row."""
    entry = F.col(column)
    odd = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    return vectors.where(entry.isNotNull()).where(~odd).select(key, whole.alias("x"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = vectors.flatten().to_numpy()
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bits of non-negative whole numbers (rows by dimensions): planes by dimensions by 64-row words."""
    shifts = np.arange(bits, dtype=np.uint64)[:, None, None]
    packed = np.packbits(((values.T.astype(np.uint64)[None] >> shifts) & np.uint64(1)).astype(np.uint8), axis=2)
    return np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(np.uint64)


def add_common_bits(planes: np.ndarray, totals: np.ndarray) -> None:
    """Add the common bits of all pairs of planes to ``totals`` (power of two by dimension by dimension)."""
    bits, dimensions, _ = planes.shape
    for low in range(bits):
        for i in range(dimensions):
            common = np.bitwise_count(planes[low:] & planes[low, i]).sum(axis=2, dtype=np.int64)
            totals[2 * low:low + bits, i] += common
            # A pair of different planes counts again with its dimensions swapped.
            totals[2 * low + 1:low + bits, :, i] += common[1:]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest and greatest value and sum of each dimension over a task's rows."""
    rows, least, most, total = 0, None, None, None
    for batch in batches:
        x = matrix(batch.column("x"))
        if len(x):
            low, high, added = x.min(axis=0), x.max(axis=0), x.astype(object).sum(axis=0)
            least, most, total = (low, high, added) if least is None else (np.minimum(least, low), np.maximum(most, high), total + added)
            rows += len(x)
    if rows:
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(least), dtype=np.int32), "least": least, "most": most,
                                          "total": pa.array(list(map(str, total))), "n": np.full(len(least), rows, np.int64)})


def _products(least: np.ndarray, bits: int):
    """Common bits of each power of two and pair of dimensions, over a task's rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((max(2 * bits - 1, 0), len(least), len(least)), np.int64)
        for batch in batches:
            add_common_bits(bit_planes(matrix(batch.column("x")) - least, bits), totals)
        power, i, j = np.nonzero(totals * np.tri(len(least), dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"power": power.astype(np.int32), "i": i.astype(np.int32), "j": j.astype(np.int32),
                                          "n": totals[power, i, j]})

    return count


class Whitening:
    """What :func:`fit` learns from the distinct vectors: their number ``n``, sums and components."""

    def __init__(self, n: int, sums: list[int], products: np.ndarray):
        self.n, self.sums = n, sums
        scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))
        # Python divides whole numbers of any size with one rounding.
        covariance = np.array([[v / n ** 2 for v in row] for row in scatter], float)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values)[:COMPONENTS]
        order = order[values[order] > max(values.max(), 0) * LEAST_VARIANCE]
        self.projection = vectors[:, order] / np.sqrt(values[order])
        self.explained = (values[order] / max(np.trace(covariance), np.finfo(float).tiny)).tolist()

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the sums, as whole numbers of 64 bits or, where they need it, of any size."""
        reach = max(self.n * max(abs(int(x.max())), abs(int(x.min()))), *map(abs, self.sums)) if x.size else 0
        return (x if reach < 1 << 62 else x.astype(object)) * self.n - np.array(self.sums, np.int64 if reach < 1 << 62 else object)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.n).astype(float) @ self.projection


def squares(deviations: np.ndarray) -> pa.Array:
    """Sum of squares of each row, exact."""
    if not deviations.size or float(np.abs(deviations).max()) ** 2 * deviations.shape[1] < 2 ** 62:
        return pa.array((deviations * deviations).sum(axis=1).astype(np.int64)).cast(EXACT)
    return pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in deviations], EXACT)


def fit(distinct: DataFrame) -> Whitening | None:
    """Learn from distinct vectors ``x`` of equal length; None if there are none."""
    ranges = distinct.select("x").mapInArrow(_ranges, "i int, least long, most long, total string, n long").groupBy("i") \
        .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
             F.sum("n").alias("n")).orderBy("i").collect()
    if not ranges:
        return None
    n, least, sums = ranges[0]["n"], [r["least"] for r in ranges], [int(r["total"]) for r in ranges]
    bits = max(r["most"] - r["least"] for r in ranges).bit_length()
    counts = distinct.select("x").mapInArrow(_products(np.array(least, np.int64), bits), "power int, i int, j int, n long") \
        .groupBy("power", "i", "j").agg(F.sum("n").alias("n")).collect()
    products = np.zeros((len(least),) * 2, object)
    for r in counts:
        products[r["i"], r["j"]] += r["n"] << r["power"]
    products += np.tril(products, -1).T
    # Back from values less the smallest to the values themselves.
    low, moved = np.array(least, object), np.array(sums, object) - n * np.array(least, object)
    return Whitening(n, sums, products + np.outer(low, moved) + np.outer(moved, low) + n * np.outer(low, low))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, at most."""
    size = len(model.explained)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = model.whitened(matrix(batch.column("x")))
            total += values.T @ values
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    sums = distinct.select("x").mapInArrow(scatter, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    off = F.abs(F.col("total") / model.n - (F.col("i") == F.col("j")).cast("double"))
    return sums.agg(F.max(off)).first()[0]


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Whitened values of every row, one row per component.

    Returns ``key``, ``component`` from 1 by falling variance, the number ``n`` of distinct
    vectors, the exact ``deviation`` (squared distance of ``n`` times the vector from the sum of
    all), the ``whitened`` value, the share of variance ``explained`` by the component and the
    ``identity_error`` of the whole fit.
    """
    rows = on_grid(vectors, key, column)
    none = f"`{key}` {dict(vectors.dtypes)[key]}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    with written(rows.select("x").distinct(), "vectors") as distinct:
        lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
        length = lengths["length"] if lengths else 0
        chosen = distinct.where(F.size("x") == length)
        model = fit(chosen) if length else None
        if model is None or not model.explained:
            return vectors.sparkSession.createDataFrame([], none)
        error = identity_error(chosen, model)

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(x: pa.Array) -> pa.Array:
        values = matrix(x)
        whitened = model.whitened(values)
        offsets = np.arange(len(values) + 1, dtype=np.int32) * whitened.shape[1]
        return pa.StructArray.from_arrays([squares(model.deviations(values)), pa.ListArray.from_arrays(offsets, whitened.ravel())],
                                          ["deviation", "whitened"])

    found = rows.where(F.size("x") == length).select(key, project("x").alias("found"))
    each = found.select(key, "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.get(F.array(*map(F.lit, model.explained)), F.col("place"))
    return each.select(key, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(error).alias("identity_error"))
