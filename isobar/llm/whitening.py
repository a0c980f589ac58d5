"""Whitening of embeddings: decorrelated components of unit variance.

Spark gathers the sums and the centred cross products of all vectors as exact
integers.  What is left is one matrix as wide as a vector.  Its eigenvectors are
found in float32 and then corrected by the matrix-multiplication iteration of
Ogita and Aishima, first in float64 and last in extended precision.  Where
eigenvalues lie too close together for that, the iteration only separates their
common subspace from the rest, and a small eigenproblem inside it settles the
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.documents import written
from isobar.sources.tables import read_table

CHUNK = 4096  # vectors multiplied at once
EXACT = 1 << 53  # integers below this are exact as float64


def fixed_point_vectors(vectors: DataFrame, factor: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, each component c turned into floor(``factor`` * c) + ``offset``.

    Left out are rows without an id, and vectors that are missing, empty or hold a
    missing or non-finite component.  Rows that share an id count once, with the
    smallest of their vectors.  All vectors must have one length.
    """
    whole = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform("embedding", lambda c: F.floor(F.lit(factor) * c.cast("double")) + F.lit(offset))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & whole)
            .select(F.col("vec_id").cast("long"), x.alias("x")))
    if rows.groupBy("vec_id").count().where("count > 1").limit(1).count():
        return rows.groupBy("vec_id").agg(F.min("x").alias("x"))
    return rows


def _total(partial: DataFrame, *keys: str) -> dict[tuple[int, ...], int]:
    """Exact sums of ``value`` for each combination of ``keys``; there are as many as cells in the matrix."""
    summed = partial.groupBy(*keys).agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return {tuple(row[:-1]): int(row[-1]) for row in summed.collect()}


def _length(vectors: DataFrame) -> int:
    """How many components every vector has; 0 without vectors."""
    least, most = vectors.select(F.min(F.size("x")), F.max(F.size("x"))).first()
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components")
    return most or 0


def moments(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums S, and n**2 times their covariance, all exact.

    Vectors are centred at their rounded mean before they are multiplied; what
    rounding leaves is taken off the products afterwards.
    """
    sums = [F.sum(F.get("x", F.lit(k)).cast("decimal(38,0)")) for k in range(width)]
    n, *sums = vectors.select(F.count("*"), *sums).first()
    sums = [int(s) for s in sums]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width), object)
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                y = np.stack(batch["x"].iloc[start : start + CHUNK]) - centre
                largest = int(np.abs(y).max())
                y = y.astype(float if largest * largest * len(y) < EXACT else object)
                part = y.T @ y
                total = total + (part.astype(np.int64) if part.dtype == float else part)
        i, j = np.triu_indices(width)
        if total.any():
            yield pd.DataFrame({"i": i, "j": j, "value": [str(v) for v in total[i, j]]})

    # A partition gives one row for each cell, however many vectors it holds.
    products = np.zeros((width, width), object)
    for (i, j), value in _total(vectors.select("x").mapInPandas(multiply, "i int, j int, value string"), "i", "j").items():
        products[i, j] = products[j, i] = value
    left = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)
    return n, sums, n * products - np.outer(left, left)


def _refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of the approximate eigenvectors ``x`` of ``a``, in the precision of both.

    Returns new vectors, eigenvalues and the gap below which eigenvalues count as clustered.
    """
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ (a @ x)
    values = np.diag(s) / (1 - np.diag(r))
    gap = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.abs(values).max() * np.linalg.norm(r.astype(float)))
    apart = values[None, :] - values[:, None]
    near = np.abs(apart) <= gap
    e = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, apart))
    x = x + x @ e
    # Divisions by small gaps magnify rounding errors; this takes them out of the angles again.
    return x + x @ (np.eye(len(a), dtype=a.dtype) - x.T @ x) / 2, values, gap


def eigenvectors(a: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of the symmetric matrix ``a``, to double precision.

    ``a`` may hold extended-precision values.
    """
    scale = np.abs(a).max() or 1
    a = (a / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1]
    for kind in [np.float64] * (rounds - 3) + [np.longdouble] * 3:
        exact, x = a.astype(kind), x.astype(kind)
        x, values, gap = _refined(exact, x)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Runs of eigenvalues without a clear gap: solve them inside their own subspace.
        edges = np.flatnonzero(np.r_[True, values[:-1] - values[1:] > gap, True])
        for start, end in zip(edges[:-1], edges[1:]):
            if end - start > 1:
                basis = x[:, start:end]
                inner = basis.T @ (exact @ basis) - values[start] * (basis.T @ basis)
                size = np.abs(inner).max()
                if size > 0:
                    x[:, start:end] = basis @ np.linalg.eigh((inner / size).astype(np.float64))[1][:, ::-1].astype(kind)
    x, values, _ = _refined(a, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


@dataclass
class Whitening:
    """Fitted components: how to turn vectors into uncorrelated values of unit variance."""

    n: int
    sums: list[int]
    projection: np.ndarray  # one column for each component, divided by its standard deviation
    explained: np.ndarray  # share of the total variance

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors (rows)."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - rest) @ self.projection

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The exact sum of (n * x - S)**2 over the dimensions; missing where 64 bits can't hold it."""
        whole = np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)
        rest = np.array([s - self.n * int(c) for s, c in zip(self.sums, whole)], object)
        y = x - whole
        largest = (int(np.abs(y).max(initial=0)) + 1) * self.n
        kind = np.int64 if x.shape[1] * largest * largest < 1 << 63 else object
        squares = ((y.astype(kind) * self.n - rest.astype(kind)) ** 2).sum(1)
        return [int(v) if v < 1 << 63 else None for v in squares]


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all ``vectors`` (``x``, integer arrays of one length); None if there are none.

    Directions in which the vectors don't vary can't be whitened and give no component.
    """
    width = _length(vectors)
    if not width:
        return None
    n, sums, scaled = moments(vectors, width)
    total = sum(int(scaled[k, k]) for k in range(width))
    if not total:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0))
    # Shares of the trace: exact integers divided once.
    high = np.array([[np.longdouble(v) for v in row] for row in scaled], np.longdouble) / np.longdouble(total)
    values, x = eigenvectors(high)
    keep = np.flatnonzero(values > width * np.finfo(float).eps * values[0])[:components]
    spread = np.sqrt(values[keep] * np.longdouble(total)) / n
    return Whitening(n, sums, (x[:, keep] / spread).astype(float), values[keep].astype(float))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity, from all vectors."""
    width = len(model.explained)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, plain = np.zeros((width, width)), np.zeros(width)
        for batch in batches:
            if len(batch):
                z = model.apply(np.stack(batch["x"]))
                total, plain = total + z.T @ z, plain + z.sum(0)
        i, j = np.triu_indices(width)
        yield pd.DataFrame({"i": np.r_[i, np.full(width, -1)], "j": np.r_[j, np.arange(width)], "value": np.r_[total[i, j], plain]})

    cells = vectors.select("x").mapInPandas(multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value"))
    found = {(i, j): v / model.n for i, j, v in cells.collect()}
    return max((abs(v - found[-1, i] * found[-1, j] - (i == j)) for (i, j), v in found.items() if i >= 0), default=0.0)


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whiten ``vectors`` (``vec_id`` and integer ``x``), fitted on all of them.

    Returns a row for each vector and component, numbered from 1 by falling
    variance: ``vec_id``, ``component``, ``n`` (vectors fitted), ``deviation``
    (the exact sum of (n * x - S)**2, where S are the sums of all vectors),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, one value that measures the fit.  Without vectors, or
    where all are equal, there are no rows.
    """
    model = fit_whitening(vectors, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.explained):
        return vectors.sparkSession.createDataFrame([], schema)
    error, count = identity_error(vectors, model), len(model.explained)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                x = np.stack(part["x"])
                yield pd.DataFrame({
                    "vec_id": np.repeat(part["vec_id"].to_numpy(), count), "component": np.tile(np.arange(1, count + 1), len(x)),
                    "n": model.n, "deviation": pd.array(model.deviation(x), "Int64").repeat(count),
                    "whitened": model.apply(x).ravel(), "explained": np.tile(model.explained, len(x)), "identity_error": error})

    return vectors.select("vec_id", "x").mapInPandas(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitened_components(written(fixed_point_vectors(read_table(spark, tables_dir, "embeddings")), "vectors"))
