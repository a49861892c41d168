"""Near-duplicate embeddings with product quantisation.

Vectors are dealt over inverted lists by their nearest coarse centre, and the
rest of each is coded by subspace.  A vector searches every list whose border is
near enough for a linked vector to lie behind it, compares itself with the codes
by table lookup, and confirms what the coding error can't rule out by exact
cosine.  Tasks count links and return a few that keep groups together, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.operators.graph import connected_components
from pressvault.session import work_dir

LEAST_COSINE = 0.95
# Centres and codes are learned from this many distinct vectors at most.
SAMPLE_VECTORS = 20_000
# One list for about this many vectors, within bounds.
LIST_VECTORS = 200
MOST_LISTS = 2048
SUBSPACES = 8
CODES = 256
# The difference of two linked vectors points anywhere, so its part across a border
# has a standard deviation of its length over the root of the dimension; a list is
# searched if the border is within this many of them.
BORDER_DEVIATIONS = 5.0
# Vectors on either side of one task.
BLOCK_VECTORS = 2048


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means centres from a fixed start."""
    centres = points[np.random.default_rng(0).choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


class Quantizer:
    """Coarse centres, and codebooks for what is left of a vector in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, lists)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_centres(rest[:, p], CODES) for p in self.parts]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        own = _nearest(vectors, self.centres)
        rest = vectors - self.centres[own]
        codes = np.stack([_nearest(rest[:, p], book) for p, book in zip(self.parts, self.books)], axis=1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return own, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def lists_to_search(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """``(vector, list)`` numbers: lists whose border is at most ``reach`` away.

        A pair from two lists is compared once, in the list with the higher number.
        """
        distance = (vectors ** 2).sum(axis=1)[:, None] + (self.centres ** 2).sum(axis=1) - 2 * vectors @ self.centres.T
        own = np.argmin(distance, axis=1)
        products = self.centres @ self.centres.T
        squares = np.diag(products)
        gaps = np.sqrt(np.maximum(0, squares[own][:, None] + squares - 2 * products[own]))
        near = distance - distance[np.arange(len(own)), own][:, None] <= 2 * reach * gaps
        return np.nonzero(near & (np.arange(len(self.centres)) >= own[:, None]))

    def tables(self, vectors: np.ndarray, number: int) -> list[np.ndarray]:
        """Squared distances from each vector to every code of a list, by subspace."""
        rest = vectors - self.centres[number]
        return [(rest[:, p] ** 2).sum(axis=1)[:, None] + (book ** 2).sum(axis=1) - 2 * rest[:, p] @ book.T
                for p, book in zip(self.parts, self.books)]


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1.  A power of two is taken out first, so that no square leaves the range of doubles."""
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
    return rows / np.sqrt((rows ** 2).sum(axis=1))[:, None]


def _unit(vectors: pa.Array) -> np.ndarray:
    return _scaled(np.frombuffer(b"".join(v.as_py() for v in vectors), np.float64).reshape(len(vectors), -1))


def _place(shared, reach: float):
    """One row for each vector in its own list, and one for each list it searches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                vectors = _unit(some["vector"])
                own = _nearest(vectors, shared.value.centres)
                who, where = shared.value.lists_to_search(vectors, reach)
                n = len(own)
                rows = np.concatenate([np.arange(n), who])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, where]), pa.int32()), pa.array(np.arange(len(rows)) >= n),
                     pa.array(np.concatenate([np.zeros(n, bool), own[who] != where])),
                     *(some[c].take(pa.array(rows)) for c in ("vec_id", "copies", "vector"))],
                    names=["list", "searches", "away", "vec_id", "copies", "vector"])

    return run


def _compare(shared, least_cosine: float):
    """Links between the searching and the listed vectors of one block."""

    def run(rows: pa.Table) -> pa.Table:
        searches = np.asarray(rows["searches"])
        ids, copies = np.asarray(rows["vec_id"]), np.asarray(rows["copies"])
        q, m = np.flatnonzero(searches), np.flatnonzero(~searches)
        found, met = np.zeros(len(q), np.int64), np.zeros(len(m), np.int64)
        away = np.asarray(rows["away"])[q]
        groups: dict[int, int] = {}
        edges = set()

        def least(x: int) -> int:
            while groups.setdefault(x, x) != x:
                groups[x] = x = groups[groups[x]]
            return x

        if len(q) and len(m):
            vectors = _unit(rows["vector"].combine_chunks())
            number = rows["list"][0].as_py()
            group_of = ids[m]
            _, codes, error = shared.value.encode(vectors[m])
            reach = ((2 - 2 * least_cosine) ** 0.5 + error + 1e-9) ** 2
            for at in range(0, len(q), 256):
                some = q[at:at + 256]
                tables = shared.value.tables(vectors[some], number)
                distance = sum(table[:, codes[:, i]] for i, table in enumerate(tables))
                a, b = np.nonzero(distance <= reach)
                exact = np.einsum("ij,ij->i", vectors[some[a]], vectors[m[b]])
                linked = (exact >= least_cosine) & (ids[some[a]] != ids[m[b]])
                a, b = a[linked], b[linked]
                found[at:at + len(some)] = np.bincount(a, copies[m[b]], len(some))
                # A vector from another list is not searched for in turn.
                guest = away[at + a]
                met += np.bincount(b[guest], copies[some[a[guest]]], len(m)).astype(np.int64)
                # One link for each vector and group of members is enough to join them.
                for x, y in np.unique(np.stack([ids[some[a]], group_of[b]]), axis=1).T.tolist():
                    x, y = least(x), least(y)
                    if x != y:
                        groups[max(x, y)] = min(x, y)
                        edges.add((x, y))
                group_of = np.array([least(x) for x in group_of.tolist()])
        src, dst = map(list, zip(*edges)) if edges else ([], [])
        linked = np.concatenate([ids[q][found > 0], ids[m][met > 0]]).tolist()
        links = np.concatenate([found[found > 0], met[met > 0]]).tolist()
        return pa.table({"src": pa.array(linked + src, pa.int64()), "dst": pa.array(linked + dst, pa.int64()),
                         "links": pa.array(links + [0] * len(src), pa.int64())})

    return run


def _write_groups(distinct: DataFrame, size: int, n: int, least_cosine: float) -> str:
    """Search ``n`` distinct vectors of length ``size``; the folder with each one's links and group."""
    spark = distinct.sparkSession
    sample = distinct.select("values").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toArrow()["values"]
    sample = _scaled(np.asarray(sample.combine_chunks().flatten()).reshape(-1, size))
    shared = spark.sparkContext.broadcast(Quantizer(sample, min(MOST_LISTS, 1 + n // LIST_VECTORS)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["values"].flatten()).reshape(-1, size)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["copies"], pa.array([v.tobytes() for v in values], pa.binary())],
                names=["vec_id", "copies", "vector"])

    reach = BORDER_DEVIATIONS * (2 - 2 * least_cosine) ** 0.5 / size ** 0.5
    placed = (distinct.mapInArrow(packed, "vec_id long, copies long, vector binary").mapInArrow(
        _place(shared, reach), "list int, searches boolean, away boolean, vec_id long, copies long, vector binary"))
    # A crowded list is cut into blocks; every searching vector meets each of them.
    sizes = placed.groupBy("list").agg(F.count_if("searches").alias("q"), F.count_if(~F.col("searches")).alias("m"))
    blocks = sizes.select("list", F.ceil(F.col("m") / BLOCK_VECTORS).cast("int").alias("blocks"),
                          F.ceil(F.col("q") / (4 * BLOCK_VECTORS)).cast("int").alias("chunks")).where("blocks > 0")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    dealt = (placed.join(F.broadcast(blocks), "list")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("searches"), F.col("blocks"))
                                                       .otherwise(F.col("chunks")) - 1)))
             .withColumn("block", F.when(F.col("searches"), F.col("other")).otherwise(own("blocks")))
             .withColumn("chunk", F.when(F.col("searches"), own("chunks")).otherwise(F.col("other"))))
    folder = work_dir(spark, "vector-links")
    (dealt.groupBy("list", "block", "chunk").applyInArrow(_compare(shared, least_cosine), "src long, dst long, links long")
     .write.parquet(folder))
    links = spark.read.schema("src long, dst long, links long").parquet(folder)
    groups = connected_components(links.select("src", "dst").where("src != dst"))
    counts = links.groupBy(F.col("src").alias("vec_id")).agg(F.sum("links").alias("links"))
    folder = work_dir(spark, "vector-groups")
    (distinct.withColumnRenamed("vec_id", "first_copy")
     .join(counts.withColumnRenamed("vec_id", "first_copy"), "first_copy", "left")
     .join(groups.withColumnRenamed("node", "first_copy"), "first_copy", "left")
     .select("values", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
             F.coalesce("component", "first_copy").alias("component")).write.parquet(folder))
    return folder


def near_duplicate_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding)``.

    Vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``.  ``component_id`` is the smallest id that links reach and
    ``kept`` marks its row.  Null, zero and empty vectors and those with null or
    non-finite components link with nothing, nor do rows with a null ``vec_id``.  Vectors of different lengths don't link;
    each length is searched by itself.  Equal vectors are compared once, whatever
    their number.
    """
    spark = embeddings.sparkSession
    doubles = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long"), doubles.alias("values"))
    sound = ~F.exists("values", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists(
        "values", lambda v: v != 0)
    # Minus zero equals zero.
    key = F.when(sound & F.col("vec_id").isNotNull(), F.transform("values", lambda v: v + F.lit(0.0)))
    folder = work_dir(spark, "vectors")
    rows.where(key.isNotNull()).groupBy(key.alias("values")).agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).write.parquet(folder)
    distinct = spark.read.schema("values array<double>, vec_id long, copies long").parquet(folder)
    lengths = distinct.groupBy(F.size("values").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy("size").collect()
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    folders = [_write_groups(distinct.where(F.size("values") == r["size"]), r["size"], r["n"], least_cosine) for r in lengths]
    found = spark.read.schema("values array<double>, n_links long, component long").parquet(*folders)
    return (rows.select("vec_id", key.alias("values")).join(found, "values", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors over the whole embedding table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
