"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are read as whole steps, so their sums and products add up exactly and do
not depend on the order of rows or tasks.  Only these sums, one number for each
pair of dimensions, reach the driver, which finds the leading eigenvectors of the
covariance (``spectrum``); each task then projects its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.spectrum import leading_eigenpairs
from dockwise.session import cut_lineage

STEPS, OFFSET = 1024, 100_000
EXACT = "decimal(38,0)"


def steps(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of whole steps from a column of vectors."""
    values = np.asarray(column.flatten(), np.float64).reshape(-1, dims)
    return np.floor(STEPS * values).astype(np.int64) + OFFSET


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    high = int(np.abs(rows).max(initial=0)) ** 2
    if high * len(rows) < 1 << 53:
        wide = rows.astype(np.float64)
        return (wide.T @ wide).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def exact_sums(vectors: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """Sums over all rows of what ``of`` gives for the rows of a batch, by place."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((of(steps(b.column("vector"), dims)).ravel() for b in batches if b.num_rows), 0)
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, map(int, total)), pa.decimal128(38))], ["place", "total"])

    parts = vectors.select("vector").mapInArrow(add, f"place int, total {EXACT}")
    return {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", count: int = 8) -> DataFrame:
    """One row for each vector and each of the first ``count`` components.

    ``component`` counts from 1 by falling variance; ``whitened`` is the vector's
    place on it, ``explained`` the component's share of all variance,
    ``deviation`` the squared distance from the mean times the square of ``n``.
    ``identity_error`` tells how far the covariance of the result is from the
    identity.  Vectors that are null, empty or hold null or non-finite entries take
    no part, nor do those of another length than most (of equally frequent lengths
    the longest counts).  Components without variance are left out, so equal
    vectors give no rows.  Repeated rows count, and come back, as often as they occur.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")).where(finite & (F.size(column) > 0))
    none = vectors.sparkSession.createDataFrame([], f"key long, component int, n long, deviation {EXACT}, whitened double, explained double, "
                                                "identity_error double").withColumnRenamed("key", key)
    common = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return none
    dims, n = common["dims"], common["count"]
    fit = usable.where(F.size("vector") == dims)
    sums = exact_sums(fit, dims, lambda x: x.sum(axis=0).astype(object))
    totals = [sums[i] for i in range(dims)]
    # Centred on the whole step next to the mean; ``left`` corrects for the rest.
    centre = np.array([s // n for s in totals], np.int64)
    left = [s - n * int(c) for s, c in zip(totals, centre)]
    raw = exact_sums(fit, dims, lambda x: products(x - centre))
    covariance = np.array([[(n * raw[i * dims + j] - left[i] * left[j]) / n ** 2 for j in range(dims)] for i in range(dims)])
    values, axes = leading_eigenpairs(covariance, count)
    real = values > 1e-13 * np.trace(covariance)
    values, axes = values[real], axes[:, real]
    if not len(values):
        return none
    scaled, rest, square = axes / np.sqrt(values), np.array(left, np.int64), sum(x * x for x in left)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = steps(batch.column("vector"), dims) - centre
            # sum((n x - rest)^2), term by term, in numbers that stay whole
            far = [Decimal(n * n * int(a) - 2 * n * int(b) + square) for a, b in zip((x * x).sum(axis=1), (x * rest).sum(axis=1))]
            places = (x - rest / n) @ scaled
            yield pa.record_batch([batch.column("key"), pa.array(far, pa.decimal128(38)), pa.array(list(places), pa.list_(pa.float64()))],
                                  ["key", "deviation", "places"])

    kind = fit.schema["key"].dataType.simpleString()
    placed = cut_lineage(fit.mapInArrow(project, f"key {kind}, deviation {EXACT}, places array<double>"))
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    off = [F.abs(F.covar_pop(F.col("places")[i], F.col("places")[j]) - float(i == j)) for i, j in pairs]
    error = placed.agg(F.array_max(F.array(*off))).first()[0]
    shares = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values))
    return (placed.select("key", "deviation", F.posexplode("places").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of all ``embeddings``; a ``deviation`` too large for a long is null."""
    found = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
