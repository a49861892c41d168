"""Groups of articles in which different outlets tell the same story."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressvault.operators.graph import connected_components
from pressvault.operators.names import name_keys
from pressvault.session import written

# Names on more than one in this many (article, name) links are common; there are fewer of them.
COMMON_SHARE = 1000


def _numbering(counts: DataFrame) -> Callable[[str | Column], Column]:
    """A hash under which all names differ; numbers are smaller than names and faster to compare."""
    n_names, seed = counts.count(), 0
    while counts.select(F.xxhash64(F.lit(seed), "name")).distinct().count() < n_names:
        seed += 1
    return lambda name: F.xxhash64(F.lit(seed), name)


def _common_names(counts: DataFrame, number: Callable[[str | Column], Column]) -> list[int]:
    """Numbers of the most frequent names, rarest first; fewer than ``COMMON_SHARE``."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * COMMON_SHARE > total).orderBy("n", "name")
    return [r["number"] for r in common.select(number("name").alias("number")).collect()]


def _connecting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the links found by one task, those between nodes that the ones before did not connect.

    The links of many similar sets grow with the square of their number; what is
    kept of them are fewer links than nodes, and connects the same ones.
    """
    above: dict[str, str] = {}

    def top(node: str) -> str:
        while (up := above.get(node, node)) != node:
            above[node] = node = above.get(up, up)
        return node

    for batch in batches:
        kept = []
        for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist(), strict=True):
            a, b = top(src), top(dst)
            above[a] = b
            kept.append(a != b or src == dst)
        yield batch.filter(pa.array(kept, pa.bool_()))


def _linked_sets(sets: DataFrame, common: list[int], days: int, min_shared: int, similarity: float) -> DataFrame:
    """``(src, dst)`` connecting the sets that are near in time, similar, and not of one outlet alone.

    Sets can only be similar if they share one of the first names of each, so many that
    what follows is too little.  Names are ordered with the common ones last: those
    rarely decide, and the commonest name of a set never does.  Days are dealt over
    buckets as wide as two linked days can differ, so a set meets its own and the next one.
    """
    last = F.array(*map(F.lit, common)).cast("array<bigint>")
    needed = F.greatest(F.lit(min_shared), F.ceil(F.size("names") * similarity - 1e-9).cast("int"))
    bucket = F.floor(F.datediff("day", F.lit("1970-01-01").cast("date")) / max(days, 1)).cast("int")
    rows = written(
        sets.where("first is not null").withColumn("late", F.array_intersect(last, "names"))
        .withColumn("ordered", F.concat(F.array_except("names", "late"), "late"))
        # Sets of several outlets have none here: they can be linked with any other.
        .select("first", "day", "names", F.when(F.col("lowest") == F.col("highest"), F.col("lowest")).alias("outlet"),
                bucket.alias("bucket"), F.slice("ordered", F.lit(1), F.size("names") - needed + 1).alias("leading"))
        .where(F.size("leading") > 0), "story-sets")
    sides = ["first", "day", "names", "outlet"]
    a = rows.select(*sides, F.col("bucket").alias("meets"), F.explode("leading").alias("name"))
    b = rows.select(*[F.col(c).alias(f"{c}_b") for c in sides], "bucket", F.explode("leading").alias("name"))
    b = b.withColumn("meets", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1))).drop("bucket")
    shared = F.size(F.array_intersect("names", "names_b"))
    met = a.join(b, ["name", "meets"]).where(
        # One order for two sets of the same bucket.
        ((F.col("day_b") < F.col("day")) | (F.col("day_b") == F.col("day")) & (F.col("first_b") < F.col("first")))
        & (F.datediff("day", "day_b") <= days)
        & F.coalesce(F.col("outlet") != F.col("outlet_b"), F.lit(True))
        & (shared >= min_shared)
        & (shared >= similarity * (F.size("names") + F.size("names_b") - shared)))
    return (met.select(F.col("first").alias("src"), F.col("first_b").alias("dst"))
            .mapInArrow(_connecting, "src string, dst string"))


def story_groups(articles: DataFrame, days: int = 2, min_shared: int = 2, similarity: float = 0.5) -> DataFrame:
    """Articles of different outlets about the same names at about the same time.

    Two articles are linked if their outlets differ, their dates are at most ``days``
    apart, and they share at least ``min_shared`` organizations and persons that are at
    least the fraction ``similarity`` of all those of the two.  A story is what links
    connect, named by its smallest id; articles without links are left out.

    Articles of one day with the same names are compared as one.  All of them have a link as
    soon as they, or they and a similar set, come from two outlets.
    """
    if min_shared < 1:
        raise ValueError("linked articles share at least one name")
    dated = articles.where(F.col("published_at").isNotNull() & F.col("media_outlet").isNotNull())
    named = written(dated.select("gkg_record_id", "media_outlet", F.to_date("published_at").alias("day"),
                                 name_keys("organization_names", "person_names").alias("names")), "story-names")
    named = named.where(F.size("names") >= min_shared)
    counts = written(named.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n")),
                     "story-names")
    number = _numbering(counts)
    named = named.withColumn("names", F.transform("names", number))
    sets = written(named.groupBy("day", "names").agg(
        F.min("gkg_record_id").alias("first"),
        F.min("media_outlet").alias("lowest"), F.max("media_outlet").alias("highest")), "story-sets")
    links = written(_linked_sets(sets, _common_names(counts, number), days, min_shared, similarity).union(
        sets.where("lowest != highest").select("first", F.col("first").alias("dst"))), "story-links")
    stories = connected_components(links)
    grouped = written(sets.join(stories.withColumnRenamed("node", "first"), "first")
                      .select("day", "names", F.col("component").alias("story_id")), "story-sets")
    members = written(named.join(grouped, ["day", "names"]).select("gkg_record_id", "media_outlet", "story_id"), "stories")
    sizes = written(members.groupBy("story_id", "media_outlet").agg(F.count(F.lit(1)).alias("n")).groupBy("story_id").agg(
        F.sum("n").alias("n_articles"), F.count(F.lit(1)).alias("n_outlets")), "story-sizes")
    return members.join(sizes, "story_id").select("gkg_record_id", "story_id", "n_articles", "n_outlets")
