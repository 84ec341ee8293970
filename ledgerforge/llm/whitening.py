"""Whitened principal components of embeddings.

Vectors are put on a fixed-point grid, so that sums and distances are whole numbers and don't depend
on how the rows are partitioned. The covariance is taken over each distinct vector once: repeated
items would otherwise turn the components towards themselves. Spark sums it up in parts; only a
matrix of dimensions by dimensions reaches the driver, where ``contour_eigen`` solves it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.contour_eigen import largest_eigenpairs
from ledgerforge.llm.storage import read_table, stored

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
#: Entries from here on count as not finite; below, sums of many grid values fit a long.
TOO_LARGE = 2.0 ** 31
ROWS_AT_ONCE = 1 << 13


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(begin, ROWS_AT_ONCE)


def fixed_point_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x`` (array of long, floor(64 * entry) + 1,000,000) of all usable rows.

    Null and empty vectors, and those with a null, infinite, NaN or huge entry, are left out. So are
    vectors of another length than the most frequent one (the longest of several).
    """
    value = F.col("embedding")
    rows = stored(embeddings.where(
        (F.size(value) > 0) & F.forall(value, lambda c: c.isNotNull() & (F.abs(c) < TOO_LARGE))
    ).select("vec_id", F.transform(value, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x")), "fixed-point")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (lengths.length if lengths else 0))


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` (a flat array for a block of vectors) over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in _parts(batches):
            own = measure(_matrix(part.column("x")))
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = rows.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toArrow().column("value").to_numpy()


def _covariance(rows: DataFrame, features: Callable[[np.ndarray], np.ndarray], count: int) -> np.ndarray:
    """Covariance of ``features``, centred before multiplying, with divisor ``count``."""
    mean = _total(rows, lambda x: features(x).sum(axis=0), "double") / count

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = features(x) - mean
        return (centred.T @ centred).ravel()

    return (_total(rows, scatter, "double") / count).reshape(len(mean), len(mean))


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable row's whitened coordinates on the components with the largest variance.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored. One row for each
    vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (squared distance of n times the vector from the sum of all; null beyond
    a long), ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of all whitened vectors is from the identity). Rows that repeat a vector or a
    ``vec_id``, or have none, each get their own result. Directions without variance have no
    component, so an empty table or a single vector gives no rows.
    """
    vectors = fixed_point_vectors(embeddings)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if n == 0:
        return _long_form(vectors.withColumns({
            "deviation": F.lit(None).cast("long"), "whitened": F.array().cast("array<double>")}), n, np.zeros(0), 0.0)
    sums = _total(distinct, lambda x: x.sum(axis=0), "long")
    covariance = _covariance(distinct, lambda x: (n * x - sums) / n, n)
    variances, directions = largest_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs(_covariance(distinct, lambda x: (n * x - sums) / n @ scaled, n) - np.eye(len(variances))).max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            away = n * _matrix(part.column("x")) - sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            whitened = away / n @ scaled
            offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id"),
                "deviation": pa.array((away * away).sum(axis=1), mask=~fits),
                "whitened": pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    projected = vectors.mapInArrow(project, f"vec_id {id_type}, deviation long, whitened array<double>")
    return _long_form(projected, n, variances / np.trace(covariance), float(error))


def _long_form(projected: DataFrame, n: int, explained: np.ndarray, error: float) -> DataFrame:
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of all embeddings."""
    return whitened_components(read_table(spark, folder, "embeddings"))
