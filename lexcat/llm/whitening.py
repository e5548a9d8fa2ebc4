"""Whiten embeddings: uncorrelated directions of unit variance, from exact sums.

Vectors become whole numbers first.  The covariance of two dimensions follows
from the variances of each and of their sum, and those from sums of squares that
Spark adds up exactly, in any order and on any number of executors alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir

SCALE, OFFSET = 64, 1_000_000
LONG = (1 << 63) - 1
# Eigenvalues below this share of the total variance, for each dimension, are rounding errors.
NO_VARIANCE = 1e-14


def whole_numbers(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`vectors` as (vec_id, x): every entry c as floor(64 * c) + 1,000,000.

    Rows go if their vector is null or empty, holds a null, an infinite or an
    undefined entry or one too large for 64 bits, or is not of the table's most
    frequent length (the greater one of a tie).  Repeated rows and ids stay.
    """
    entry = F.col(vector).cast("array<double>")
    # Beyond 2**62 a double times 64 no longer leaves room for the offset.
    usable = F.forall(entry, lambda c: c.isNotNull() & (F.abs(c * SCALE) < float(1 << 62)))
    rows = vectors.filter(F.coalesce(usable & (F.size(vector) > 0), F.lit(False))).select(
        F.col(vec_id).alias("vec_id"), F.transform(entry, lambda c: F.floor(c * SCALE) + OFFSET).alias("x")
    )
    length = rows.groupBy(F.size("x").alias("length")).count().agg(F.max_by("length", F.struct("count", "length")).alias("length"))
    return rows.join(F.broadcast(length), F.size("x") == F.col("length")).select("vec_id", "x")


@dataclass
class Whitening:
    """How to whiten: `components` are rows, by falling variance."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """`values` in a type that holds whole numbers up to `most`."""
    return values if most <= LONG else values.astype(object)


def _largest(values: np.ndarray) -> int:
    return max(abs(int(values.min())), abs(int(values.max())), 1)


def pair_squares(points: DataFrame, centre: list[int]) -> DataFrame:
    """Exact sums of (xi - ci + xj - cj) squared over `points(x)`, for every pair i <= j of dimensions.

    Each task adds up its rows and gives one row per pair.  Returns i, j, total.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, totals = len(centre), None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(0))
            near = _exact(x, 2 * _largest(x)) - np.array(centre)
            near = _exact(near, 4 * _largest(near) ** 2 * len(near))
            sums = np.concatenate([((near[:, i:] + near[:, i : i + 1]) ** 2).sum(0) for i in range(size)]).astype(object)
            totals = sums if totals is None else totals + sums
        if totals is not None:
            i, j = np.triu_indices(size)
            decimals = pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), decimals], ["i", "j", "total"])

    return points.select("x").mapInArrow(each, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))


def fit_whitening(points: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on every different vector of `points(x)` once; None if there is no vector.

    The driver gets one number per pair of dimensions, however many rows there
    are.  Directions without variance have no component, so there may be fewer
    than `components`; of each, the largest entry is positive.
    """
    checkpoint_dir(points.sparkSession)
    fit = points.select("x").distinct().checkpoint()
    sums = {
        row["pos"]: (row["n"], int(row["total"]))
        for row in fit.select(F.posexplode("x")).groupBy("pos").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")
        ).collect()
    }
    if not sums:
        return None
    size, n = len(sums), sums[0][0]
    total = [sums[i][1] for i in range(size)]
    # Squares are taken around the whole number next to each mean; what is left of the mean comes off exactly.
    centre = [round(t / n) for t in total]
    rest = [t - n * c for t, c in zip(total, centre)]
    spread = {(r["i"], r["j"]): n * int(r["total"]) - (rest[r["i"]] + rest[r["j"]]) ** 2 for r in pair_squares(fit, centre).collect()}
    # spread[i, j] is n * n times the variance of xi + xj, and spread[i, i] four times that of xi.
    covariance = np.empty((size, size))
    for (i, j), both in spread.items():
        covariance[i, j] = covariance[j, i] = (4 * both - spread[i, i] - spread[j, j]) / (8 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1].T
    trace = float(np.trace(covariance))
    kept = np.flatnonzero(values > NO_VARIANCE * size * trace)[:components]
    values, vectors = values[kept], vectors[kept]
    if len(kept):
        vectors = vectors * np.sign(np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1))
    scaled = vectors / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, total, vectors, values, values / trace if trace else values, float(error))


def whiten(points: DataFrame, model: Whitening | None) -> DataFrame:
    """`points(vec_id, x)` along the model's components: one row per vector and component, numbered from 1.

    Returns vec_id, component, n (vectors of the fit), deviation (the exact sum of
    (n * x - sum) squared over all dimensions; null beyond 64 bits), whitened,
    explained (the component's share of all variance) and identity_error (how far
    the whitened covariance is from the identity at most).  Without a model or
    components the result is empty.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, names = len(model.components), ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        scaled = (model.components / np.sqrt(model.variances)[:, None]).T
        most = max(map(abs, model.sums))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            apart = _exact(x, model.count * _largest(x) + most) * model.count - np.array(model.sums)
            squares = (_exact(apart, _largest(apart) ** 2 * apart.shape[1]) ** 2).sum(1)
            deviation = pa.array([int(s) if s <= LONG else None for s in squares], pa.int64())
            whitened = (apart / model.count).astype(float) @ scaled
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), model.count)), deviation.take(pa.array(rows)), pa.array(whitened.ravel()),
                pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(rows), model.identity_error)),
            ], names)

    kind = dict(points.dtypes)["vec_id"]
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.components):
        return points.sparkSession.createDataFrame([], schema)
    return points.select("vec_id", "x").mapInArrow(each, schema)
