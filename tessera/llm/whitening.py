"""Whitening of embedding vectors: uncorrelated components of variance one.

Vectors are first put on a fixed grid of whole numbers, so that counts, sums and
distances from the mean are exact however Spark deals out the rows. Tasks reduce
their centred rows to a triangular matrix with QR decompositions; pairs of these
are reduced again until one is left, whose size depends on the number of
dimensions only. Its singular values and vectors give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bidiagonal import right_singular_vectors
from tessera.llm.components import written
from tessera.sources.tables import read_table

#: Triangular matrices that one task reduces to one.
FAN_IN = 16
#: Rows handled at once inside a task.
ROWS = 4096


def on_grid(vectors: DataFrame, key: str, vector: str, scale: int, shift: int) -> DataFrame:
    """``key`` and ``x``, the entries as whole numbers, for vectors whose entries are all finite.

    Vectors of another length than most are left out; of two lengths equally
    common the larger one counts.
    """
    v = F.col(vector)
    whole = F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is larger than infinity
    clean = vectors.select(F.col(key), v).where(v.isNotNull() & whole)
    length = clean.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return clean.where(F.size(vector) == (length.length if length else 0)).select(
        F.col(key), F.transform(v, lambda c: F.floor(c.cast("double") * scale) + shift).alias("x")
    )


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their array column as a matrix of one row each."""
    for batch in batches:
        for low in range(0, len(batch), ROWS):
            part = batch.slice(low, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _totals(rows: DataFrame, entries: str) -> np.ndarray:
    """Sum of every entry over the arrays in the only column of ``rows``, one array per task."""
    found = rows.select(F.posexplode(rows.columns[0])).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return np.array([r.total for r in found], entries)


def column_sums(rows: DataFrame) -> np.ndarray:
    """Exact sums of the entries of ``x``, per dimension."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(x.sum(axis=0) for _, x in _matrices(batches, 0))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    return _totals(rows.select("x").mapInArrow(work, "sums array<long>"), "int64")


def triangular_factor(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of the centred rows, from blocks of rows and then blocks of R."""
    spark, width = rows.sparkSession, len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["r"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced((x * n - sums) / n for _, x in _matrices(batches, 0))

    def of_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(np.array(r.as_py()).reshape(-1, width) for batch in batches for r in batch.column(0))

    factors = written(spark, rows.select("x").mapInArrow(of_rows, "r array<double>"), "factors")
    while (count := factors.count()) > 1:
        factors = written(spark, factors.repartition(-(-count // FAN_IN)).mapInArrow(of_factors, "r array<double>"), "factors")
    r = np.array(factors.first().r).reshape(-1, width)
    return np.vstack([r, np.zeros((max(width - len(r), 0), width))])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row per vector and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    An entry c becomes the whole number floor(scale * c) + shift. The components
    are the eigenvectors of the covariance of the ``n`` distinct vectors, each
    counted once, by falling variance. ``whitened`` is the centred vector along
    the component, divided by the standard deviation; ``explained`` the
    component's share of all variance. ``deviation`` is the squared distance
    from the mean times n squared, exact, or null beyond the range of a long.
    ``identity_error`` is one figure for the whole result: how far the covariance
    of the whitened vectors is from the identity at most.

    There are at most ``most`` components, fewer if the vectors vary in fewer
    directions, and no rows if they don't vary at all. Vectors that are null,
    hold null, NaN or infinite entries, or have another length than most, are
    left out. Repeated rows and null keys are kept as they are.
    """
    spark = vectors.sparkSession
    rows = written(spark, on_grid(vectors, key, vector, scale, shift), "grid-vectors")
    fitted = written(spark, rows.select("x").distinct(), "distinct-vectors")
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n = fitted.count()
    sums = column_sums(fitted) if n else np.zeros(0)
    if not len(sums):
        return spark.createDataFrame([], schema)
    factor = triangular_factor(fitted, n, sums)
    squares, directions = right_singular_vectors(factor, most)
    scaled, explained = directions / np.sqrt(squares / n), squares / (factor**2).sum()
    k = len(squares)
    if not k:
        return spark.createDataFrame([], schema)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the whitened vectors and of their products."""
        total = np.zeros((k + 1, k))
        for _, x in _matrices(batches, 0):
            w = (x * n - sums) / n @ scaled
            total += np.vstack([w.sum(axis=0), w.T @ w])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    measured = _totals(fitted.mapInArrow(moments, "sums array<double>"), "float").reshape(k + 1, k) / n
    error = float(np.abs(measured[1:] - np.outer(measured[0], measured[0]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, 1):
            away = x * n - sums
            if float(np.abs(away).max()) ** 2 * len(sums) < 2**63:
                deviation = (away**2).sum(axis=1).tolist()
            else:
                deviation = [d if (d := sum(a * a for a in row)) < 2**63 else None for row in away.tolist()]
            size = len(part)
            whitened = away / n @ scaled
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def run_whitening(spark: SparkSession, base: str) -> DataFrame:
    """Whiten all embeddings in ``base``."""
    return whiten(read_table(spark, base, "embeddings"))
