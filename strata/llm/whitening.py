"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

Entries are first rounded down to whole numbers, ``SCALE`` steps to a unit, so that sums
are exact and equal vectors stay equal. Copies count once in the fit.

1. Tasks add up the products of centred vectors; Spark adds the tasks' matrices.
2. A pivoted Cholesky factorisation takes that scatter matrix apart, largest remaining
   variance first, and stops where only rounding errors are left.
3. One-sided Jacobi rotations make the columns of the triangular factor orthogonal. Their
   squared norms are the eigenvalues, and the normalised columns are the components.

Only sums and matrices of the vectors' length reach Spark's driver.

A vector that is null, empty, or has a null, non-finite or huge entry (from 2**40) is
left out, and so are vectors whose length isn't the most frequent one. Directions without
variance yield no component; with fewer than two different vectors there is none at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import map_groups
from strata.operators.iterate import materialize, release

SCALE, SHIFT = 64, 1_000_000


@dataclass
class Whitening:
    """What a fit found. ``components`` holds a unit vector in each column, by falling ``eigenvalues``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float = 0.0


def whole_numbers(vector: Column) -> Column:
    """The entries as whole numbers, or null if the vector can't be used."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= 2.0**40))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return F.when((F.size(vector) > 0) & ~bad, steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, subtracting the whole part of the mean before anything is rounded."""
    whole = sums // n
    return (x - whole) - (sums - n * whole) / n


def _products(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """The sum of outer products of all centred vectors, projected on ``basis`` if one is given."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                y = _centred(_matrix(batch.column(0)), n, sums)
                y = y if basis is None else y @ basis
                total = total + y.T @ y
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "cells": [r.tobytes() for r in total]})

    def add(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        cells = np.stack([np.frombuffer(c) for c in table["cells"].to_pylist()])
        return pa.table({"row": table["row"].to_numpy()[bounds[:-1]], "cells": [r.tobytes() for r in np.add.reduceat(cells, bounds[:-1])]})

    schema = "row bigint, cells binary"
    rows = map_groups(vectors.mapInArrow(multiply, schema), "row", add, schema).orderBy("row").collect()
    return np.stack([np.frombuffer(r.cells) for r in rows])


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Columns ``g`` with ``g @ g.T == scatter``: a triangle, but for the order of its rows."""
    left = np.diag(scatter).copy()
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    g, open_rows = np.zeros_like(scatter), np.ones(len(left), bool)
    for k in range(len(left)):
        pivot = int(np.argmax(np.where(open_rows, left, -1)))
        if left[pivot] <= least:
            return g[:, :k]
        column = (scatter[:, pivot] - g[:, :k] @ g[pivot, :k]) / np.sqrt(left[pivot])
        g[:, k] = np.where(open_rows, column, 0)
        left -= g[:, k] ** 2
        open_rows[pivot] = False
    return g


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Each turn of a sweep rotates disjoint pairs at once."""
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(factor.shape[0])])
    seats = np.arange(len(columns))
    for _ in range(sweeps):
        settled = True
        for _ in range(len(columns) - 1):
            i, j = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turn = np.abs(ab) > len(columns) * np.finfo(float).eps * np.sqrt(aa * bb)
            if turn.any():
                settled = False
                slope = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[i[turn]], columns[j[turn]] = cosine * a[turn] - sine * b[turn], sine * a[turn] + cosine * b[turn]
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if settled:
            return columns[:factor.shape[1]].T
    raise ArithmeticError(f"columns are not orthogonal after {sweeps} sweeps")


def fit_whitening(embeddings: DataFrame, n_components: int) -> Whitening | None:
    """Fit the components of greatest variance to ``embeddings(embedding)``, or return None if no vector can be used."""
    distinct = materialize(embeddings.select(whole_numbers(F.col("embedding")).alias("x")).where("x is not null").distinct()
                           .withColumn("size", F.size("x")))
    lengths = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths
    vectors = distinct.where(F.col("size") == size).select("x")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((_matrix(b.column(0)).sum(0) for b in batches if b.num_rows), np.zeros(size, np.int64))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size), "total": total})

    sums = np.array([r[1] for r in vectors.mapInArrow(add, "place bigint, total bigint").groupBy("place").agg(F.sum("total"))
                     .orderBy("place").collect()])
    scatter = _products(vectors, n, sums)
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    best = np.argsort(-norms, kind="stable")[:n_components]
    fit = Whitening(n, sums, columns[:, best] / norms[best], norms[best] ** 2 / n, float(np.trace(scatter)) / n)
    if len(best):
        covariance = _products(vectors, n, sums, fit.components / np.sqrt(fit.eigenvalues)) / n
        fit.identity_error = float(np.abs(covariance - np.eye(len(best))).max())
    release(embeddings.sparkSession, distinct)
    return fit


def whiten(embeddings: DataFrame, fit: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` of every usable vector of ``embeddings(vec_id, embedding)``.

    ``deviation`` is the exact sum over entries of ``(n * x - sums)**2``, or null where that exceeds a bigint.
    """
    scaled = fit.components / np.sqrt(fit.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(fit.sums)), np.int64)
            centred = _centred(x, fit.n, fit.sums)
            exact = ((fit.n * x - fit.sums) ** 2).sum(1)  # right modulo 2**64, so right wherever it fits
            fits = ((fit.n * centred) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column(0), "deviation": pa.array(exact, mask=~fits),
                                              "whitened": pa.array(list(centred @ scaled), pa.list_(pa.float64()))})

    x = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") == len(fit.sums))
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return x.mapInArrow(run, f"vec_id {kind}, deviation bigint, whitened array<double>")


def whitened_components(embeddings: DataFrame, n_components: int) -> DataFrame:
    """Fit and whiten: a row for each usable vector and component, with the quality of the fit."""
    fit = fit_whitening(embeddings, n_components)
    if fit is None:
        fit = Whitening(0, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 0.0)
        embeddings = embeddings.limit(0)
    shares = F.array(*(F.lit(float(e / fit.total_variance)) for e in fit.eigenvalues)).cast("array<double>")
    rows = whiten(embeddings, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
