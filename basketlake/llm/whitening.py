"""Whiten embeddings: project them on their leading principal components, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.words import flat_lists
from basketlake.session import materialize

# Vectors become whole numbers of this fraction, so that equal vectors are found and sums are exact.
STEPS = 256
MOST_LONG = 2.0 ** 63


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of the tridiagonal form of a symmetric matrix, by Householder reflections."""
    work, size = np.array(matrix, float), len(matrix)
    basis = np.eye(size)
    for k in range(size - 2):
        column = work[k + 1:, k].copy()
        length = np.linalg.norm(column)
        if not np.any(column[1:]):
            continue
        column[0] += np.copysign(length, column[0])
        column /= np.linalg.norm(column)
        work[k + 1:] -= 2 * np.outer(column, column @ work[k + 1:])
        work[:, k + 1:] -= 2 * np.outer(work[:, k + 1:] @ column, column)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ column, column)
    return np.diag(work).copy(), np.diag(work, -1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound: sign changes of its Sturm sequence."""
    tiny = np.finfo(float).tiny * 1e16
    pivot = diagonal[0] - bounds
    below = (pivot < 0).astype(int)
    for value, edge in zip(diagonal[1:], beside, strict=True):
        pivot = value - bounds - edge ** 2 / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The greatest eigenvalues of a tridiagonal matrix, falling, each bisected until doubles end."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    places = len(diagonal) - 1 - np.arange(count)
    low = np.full(count, (diagonal - reach).min() - 1e-300)
    high = np.full(count, (diagonal + reach).max() * (1 + 1e-15) + 1e-300)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        under = count_below(diagonal, beside, middle) > places
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T, by elimination with row exchanges."""
    size, least = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), 1e-300)
    rows = np.zeros((size, 3))  # each row's entries from the diagonal on
    rows[:, 0] = diagonal - shift
    rows[:-1, 1] = beside
    result = right.copy()
    for k in range(size - 1):
        below = np.array([beside[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            result[[k, k + 1]] = result[[k + 1, k]]
        rows[k, 0] = rows[k, 0] or least
        factor = below[0] / rows[k, 0]
        rows[k + 1] = [below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0]
        result[k + 1] -= factor * result[k]
    rows[-1, 0] = rows[-1, 0] or least
    for k in range(size - 1, -1, -1):
        after = result[k + 1:k + 3]
        result[k] = (result[k] - rows[k, 1:1 + len(after)] @ after) / rows[k, 0]
    return result


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as rows) of a covariance matrix.

    Directions without variance are left out, so there can be fewer than ``count``. Inverse iteration finds
    each vector of the tridiagonal form; vectors of eigenvalues close together are kept at right angles to
    those before them, so equal eigenvalues get distinct components.
    """
    diagonal, beside, basis = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    scale = max(np.abs(values).max(), 1e-300)
    values = values[values > len(diagonal) * np.finfo(float).eps * scale]
    draws, found = np.random.default_rng(5), []
    for place, value in enumerate(values):
        close = [found[k] for k in range(place) if values[k] - value < 1e-3 * scale]
        vector = draws.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_shifted(diagonal, beside, value, vector / np.linalg.norm(vector))
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in close:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    return values, np.array(found).reshape(len(found), len(diagonal)) @ basis.T


def whole_steps(vector: Column) -> Column:
    """A vector as whole numbers of 1/256, rounded down; null for one that is null or holds a null or non-finite entry."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def totals(steps: DataFrame, width: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum a table of numbers made from batches of vectors over all rows.

    ``terms`` turns a batch (rows by dimensions) into the table of its sum. A task adds up its batches, then
    tables are added place by place in a shuffle, so the driver gets one table however many tasks there are.
    """
    whole = terms(np.zeros((0, width), np.int64))

    def add(batches):
        total = np.zeros_like(whole)
        for batch in batches:
            values, _ = flat_lists(batch.column(0))
            total += terms(values.reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    kind = "long" if whole.dtype.kind == "i" else "double"
    found = steps.select("steps").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    result = np.zeros_like(whole).ravel()
    for place, value in found:
        result[place] = value
    return result.reshape(whole.shape)


def whiten(vectors: DataFrame, components: int = 4, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Whitened coordinates of every vector: one row per vector and component.

    Returns ``key``, component (from 1, by falling variance), n (distinct vectors), deviation (exact squared
    distance from the mean, times n squared; null where a long can't hold it), whitened, explained (the
    component's share of all variance) and identity_error (how far the whitened coordinates' covariance is
    from the identity, at most).

    Mean and covariance are taken over the distinct vectors, each once, so copies don't pull the components.
    Vectors that are null, or hold a null or non-finite entry, are left out; so are those of another length than
    most distinct vectors (of equally common lengths, the greatest counts). Repeated rows come back as often as they are there. An
    empty table, or one whose vectors are all equal, has no component and gives no row. Other columns are ignored.
    """
    spark = vectors.sparkSession
    out = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = materialize(vectors.select(F.col(key).alias("key"), whole_steps(F.col(vector)).alias("steps"))
                       .filter("size(steps) > 0"), "whitening-rows")
    fit = materialize(rows.select("steps").distinct(), "whitening-fit")
    common = fit.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    empty = spark.createDataFrame([], out).select(F.lit(None).cast(rows.schema["key"].dataType).alias(key), "*")
    if common is None:
        return empty
    width, n = common["width"], common["count"]
    fit, rows = (x.filter(F.size("steps") == width) for x in (fit, rows))
    sums = totals(fit, width, lambda x: x.sum(axis=0))
    mean = sums / n

    def squares(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = totals(fit, width, squares) / n
    values, found = leading_components(covariance, components)
    if not len(values):
        return empty
    projection = (found / np.sqrt(values)[:, None]).T

    def whitened_squares(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ projection
        return np.vstack([y.T @ y, y.sum(axis=0)])

    check = totals(fit, width, whitened_squares) / n
    error = float(np.abs(check[:-1] - np.outer(check[-1], check[-1]) - np.eye(len(values))).max())

    def project(steps: pa.Array) -> pa.Array:
        x = flat_lists(steps)[0].reshape(-1, width)
        y = (x - mean) @ projection
        far = (((x - mean) * n) ** 2).sum(axis=1) >= MOST_LONG * 0.999
        deviation = ((x * n - sums) ** 2).sum(axis=1)
        ends = np.arange(len(x) + 1, dtype=np.int32) * len(values)
        return pa.StructArray.from_arrays([pa.array(deviation, mask=far),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(y.ravel()))],
                                          ["deviation", "whitened"])

    place = F.arrow_udf(project, "deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return (rows.select("key", place("steps").alias("at"))
            .select("key", F.col("at.deviation").alias("deviation"), F.posexplode("at.whitened").alias("place", "whitened"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every stored embedding on the four leading components of the distinct ones."""
    return whiten(spark.read.parquet(f"{location}/embeddings.parquet"))
