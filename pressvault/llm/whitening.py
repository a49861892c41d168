"""Whitened embeddings.

Equal vectors are grouped first.  The covariance of the distinct ones, each weighted
by one or by its number of copies, is summed from centred matrix products of the
tasks; every distinct vector is projected and scaled once, and the result is joined
back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.session import work_dir

# Vector entries are compared and summed as whole numbers of this fraction.
STEPS = 256
COMPONENTS = 4
# At most this many tasks send partial sums, each as large as the covariance matrix.
MOST_TASKS = 10_000
# A vector on more than one in this many rows is joined by broadcast; there are fewer of those.
COMMON_SHARE = 1000

_DECIMAL = pa.decimal128(38, 0)


def whole_steps(vector: str) -> F.Column:
    """A vector's entries rounded down to whole steps; null for a null vector or one
    with null or non-finite entries.  Entries beyond a long take the nearest one."""
    values = F.col(vector).cast("array<double>")
    sound = ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(sound, F.transform(values, lambda v: F.floor(v * F.lit(float(STEPS))).cast("long")))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size)


def _weighted_sums(size: int):
    """Exact sum of weights and of weighted entries, by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, weight = _matrix(batch["x"], size), np.asarray(batch["weight"])
            if float(np.abs(x.astype(float)).max(initial=0)) * float(weight.sum()) >= 2.0 ** 62:
                x, weight = x.astype(object), weight.astype(object)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(size), pa.int32()), pa.array([int(weight.sum())] * size, _DECIMAL),
                 pa.array([int(s) for s in weight @ x], _DECIMAL)], names=["at", "n", "total"])

    return run


def _centred(x: np.ndarray, n: int, totals: list[int]) -> np.ndarray:
    """``x`` minus the mean ``totals / n``, whose whole part is taken off in whole numbers."""
    whole = np.array([t // n for t in totals], np.int64)
    rest = np.array([t % n / n for t in totals])
    if np.abs(x.astype(float)).max(initial=0) < 2.0 ** 61:
        return (x - whole).astype(float) - rest
    return x.astype(float) - whole - rest


def _scatter(size: int, n: int, totals: list[int]):
    """Weighted products of all pairs of centred entries, summed over a task; a row for each matrix row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            c = _centred(_matrix(batch["x"], size), n, totals)
            products += c.T @ (c * np.asarray(batch["weight"])[:, None])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))], names=["at", "products"])

    return run


def _row_sum(rows: pa.Table) -> pa.Table:
    total = np.sum(np.stack(rows["products"].to_numpy()), axis=0)
    return pa.table({"at": rows["at"][:1], "products": pa.array([total], pa.list_(pa.float64()))})


def _deviations(x: np.ndarray, n: int, totals: list[int]) -> list[int | None]:
    """Exact sum over dimensions of ``(n * x - total) ** 2``; null beyond 38 digits."""
    largest = max(float(np.abs(x.astype(float)).max(initial=0)) * n, *(abs(float(t)) for t in totals))
    kind = np.int64 if (2 * largest) ** 2 * x.shape[1] < 2.0 ** 62 else object
    off = x.astype(kind) * n - np.array(totals, dtype=kind)
    return [s if s < 10 ** 38 else None for s in map(int, (off * off).sum(axis=1))]


def _whiten(size: int, n: int, totals: list[int], scaled: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], size)
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["copies"], batch["weight"], pa.array(_deviations(x, n, totals), _DECIMAL),
                 pa.array(list(_centred(x, n, totals) @ scaled), pa.list_(pa.float64()))],
                names=["x", "copies", "weight", "deviation", "whitened"])

    return run


def _identity_error(whitened: DataFrame, n: int, k: int) -> float:
    """Largest difference between the whitened vectors' weighted covariance and the identity matrix."""
    part = [F.col("whitened")[i] for i in range(k)]
    means = whitened.agg(*[F.sum(F.col("weight") * p) / n for p in part]).first()
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = whitened.agg(*[F.sum(F.col("weight") * (part[i] - means[i]) * (part[j] - means[j])) / n for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def _whiten_length(rows: DataFrame, distinct: DataFrame, size: int, components: int) -> DataFrame | None:
    """Whitened rows of the vectors with ``size`` entries; none if they don't vary."""
    spark = rows.sparkSession
    fit = distinct.where(F.size("x") == size)
    sums = (fit.select("x", "weight").mapInArrow(_weighted_sums(size), "at int, n decimal(38,0), total decimal(38,0)")
            .groupBy("at").agg(F.sum("n"), F.sum("total")).orderBy("at").collect())
    n, totals = int(sums[0][1]), [int(r[2]) for r in sums]
    products = (fit.select("x", "weight").coalesce(MOST_TASKS)
                .mapInArrow(_scatter(size, n, totals), "at int, products array<double>")
                .groupBy("at").applyInArrow(_row_sum, "at int, products array<double>").orderBy("at").collect())
    covariance = np.array([r["products"] for r in products]) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    values, vectors = values[::-1], vectors[:, ::-1]
    # Beyond these, a value is only the rounding error of a direction without variance.
    k = min(components, int((values > size * np.finfo(float).eps * values[0]).sum()) if values[0] > 0 else 0)
    if not k:
        return None
    folder = work_dir(spark, "whitened-vectors")
    fit.mapInArrow(_whiten(size, n, totals, vectors[:, :k] / np.sqrt(values[:k])),
                   "x array<long>, copies long, weight long, deviation decimal(38,0), whitened array<double>"
                   ).write.parquet(folder)
    whitened = spark.read.schema("x array<long>, copies long, weight long, deviation decimal(38,0), "
                                 "whitened array<double>").parquet(folder)
    error = _identity_error(whitened, n, k)
    n_rows = whitened.agg(F.sum("copies")).first()[0]
    common = F.broadcast(whitened.where(F.col("copies") * COMMON_SHARE > n_rows).select("x", "deviation", "whitened"))
    mine = rows.where(F.size("x") == size)
    joined = mine.join(common, "x").unionByName(
        mine.join(common.select("x"), "x", "left_anti").join(whitened.select("x", "deviation", "whitened"), "x"))
    explained = F.array(*[F.lit(float(v / values.sum())) for v in values[:k]])
    return (joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def whiten_vectors(embeddings: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Whitened coordinates of ``(vec_id, embedding)`` along the directions of most variance.

    Entries are first rounded down to whole 256ths.  Mean and covariance are those of the
    distinct vectors; with ``weigh_copies`` each counts as often as it occurs.  The result
    has one row for each input row and component, numbered from 1 by falling variance:
    ``n`` is the sum of the weights, ``deviation`` the exact square of the distance from
    the mean times ``n`` squared, ``whitened`` the coordinate divided by its standard
    deviation, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of all whitened vectors is from the identity.

    Null vectors and those with null or non-finite entries give no rows.  Directions without
    variance are no components, so a table of equal vectors gives no rows.  Vectors of
    different lengths are fitted apart.  Rows with a null or repeated ``vec_id`` are kept.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), whole_steps("embedding").alias("x")).where(F.size("x") > 0)
    folder = work_dir(spark, "distinct-vectors")
    copies = F.count(F.lit(1))
    rows.groupBy("x").agg(copies.alias("copies"), (copies if weigh_copies else F.lit(1).cast("long")).alias("weight")
                          ).write.parquet(folder)
    distinct = spark.read.schema("x array<long>, copies long, weight long").parquet(folder)
    lengths = [r[0] for r in distinct.select(F.size("x").alias("size")).distinct().orderBy("size").collect()]
    found = [_whiten_length(rows, distinct, size, components) for size in lengths]
    none = spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                     "explained double, identity_error double")
    return reduce(DataFrame.unionByName, [f for f in found if f is not None] or [none])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of the whole embedding table.  A deviation beyond a long is null."""
    found = whiten_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
