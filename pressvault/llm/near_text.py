"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles.  Documents with equal sets are one
node from the start.  Each tree of the forest sorts the nodes by its own order
of the signature's hashes, and a node's candidates are the neighbours it shares
the longest prefix with; so the depth at which two texts meet adapts to how
crowded their region is, and work grows with the number of nodes, not with the
square of a group of copies.  Candidates are confirmed on the full sets.

A text that differs from most of a large family may have none of its few links
among its neighbours.  So families that are still in several parts after the
first pass are searched again, each part against texts of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.llm.words import U64, mix, pieces, split_words, window_hashes
from pressvault.operators.graph import connected_components
from pressvault.session import work_dir

HASHES = 64
TREES = 12
# Leading hashes that two texts must share in a tree to be candidates.
LEAST_DEPTH = 2
# Candidates of each node among those that follow it in a tree.
NEIGHBOURS = 3
# A region with more than this share of a tree's nodes is cut at a deeper prefix.
REGION_SHARE = 1 / 200

# Texts on either side of one task when a family is compared in full.
BLOCK_TEXTS = 1000

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=U64)) | U64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = split_words(texts, fold_case=True)
    windows = window_hashes(words.hashes, size)
    first = words.first.tolist()
    for at, end in zip(first, first[1:]):
        if end - at >= size:
            yield np.unique(windows[at:end - size + 1])
        elif end > at:
            yield window_hashes(words.hashes[at:end], end - at)
        else:
            yield words.hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the least value of each hash function over a set."""
    least = np.empty(HASHES, U64)
    for k, m in enumerate(_MULTIPLIERS):
        least[k] = (shingles * m).min()
    return (mix(least) >> U64(48)).astype(">u2")


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4 << 20):
            counts, keys, signatures = [], [], []
            for shingles in shingle_sets(batch["text"], size):
                counts.append(len(shingles))
                if len(shingles):
                    # Two sums of mixed hashes tell sets apart like a 128-bit digest.
                    keys.append(b"".join(int(mix(shingles * m).sum()).to_bytes(8, "little")
                                         for m in _MULTIPLIERS[:2]))
                    signatures.append(_signature(shingles).tobytes())
                else:
                    keys.append(None)
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "signature"])

    return run


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _forest(nodes: DataFrame) -> DataFrame:
    """One row per node and tree, with the hashes in the tree's order."""
    step = 2 * (HASHES // TREES)
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    return nodes.select("doc_id", "signature", trees).withColumn("label", F.expr(
        f"concat(substring(signature, {step} * tree + 1), substring(signature, 1, {step} * tree))"))


def _regions(forest: DataFrame) -> DataFrame:
    """Add ``region``: the prefix that keeps neighbours in one task.

    It is two hashes long, and twice as long again wherever more than
    ``REGION_SHARE`` of the tree's nodes share it; at most 1 / REGION_SHARE
    regions of a tree can be that large, so their list is broadcast.
    """
    depth, region = LEAST_DEPTH, F.substring("label", 1, 2 * LEAST_DEPTH)
    forest = forest.withColumn("region", region)
    total = forest.where("tree = 0").count()
    while depth < HASHES:
        large = (forest.where(F.length("region") == 2 * depth).groupBy("tree", "region").count()
                 .where(F.col("count") > max(1000, total * REGION_SHARE))
                 .select("tree", "region").collect())
        if not large:
            break
        depth *= 2
        large = forest.sparkSession.createDataFrame(large, "tree int, region binary").withColumn("deep", F.lit(True))
        forest = (forest.join(F.broadcast(large), ["tree", "region"], "left")
                  .withColumn("region", F.when(F.col("deep"), F.substring("label", 1, 2 * depth))
                              .otherwise(F.col("region"))).drop("deep"))
    return forest


def _neighbours(least_alike: float):
    """Candidates among rows sorted by tree and label, with memory for a few rows only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.asarray(batch["doc_id"])
            tree = np.asarray(batch["tree"]).astype(np.int64)
            label = np.frombuffer(b"".join(batch["label"].to_pylist()), np.uint16).reshape(-1, HASHES)
            if last is not None:
                ids, tree, label = (np.concatenate(x) for x in zip(last, (ids, tree, label)))
            start = 0 if last is None else len(last[0])
            for k in range(1, NEIGHBOURS + 1):
                b = np.arange(max(start, k), len(ids))
                a = b - k
                near = (tree[a] == tree[b]) & (label[a, :LEAST_DEPTH] == label[b, :LEAST_DEPTH]).all(axis=1)
                a, b = a[near], b[near]
                alike = (label[a] == label[b]).mean(axis=1) >= least_alike
                a, b = ids[a[alike]], ids[b[alike]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            last = tuple(x[-NEIGHBOURS:] for x in (ids, tree, label))

    return run


def _candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: neighbours in some tree whose signatures don't rule out a link.

    The share of equal hashes estimates the similarity with a standard error of
    sqrt(t (1 - t) / HASHES); pairs four of them below the threshold are left out.
    """
    least = threshold - 4 * (threshold * (1 - threshold) / HASHES) ** 0.5
    return (_regions(_forest(nodes)).repartition("tree", "region")
            .sortWithinPartitions("tree", "label")
            .select("doc_id", "tree", "label")
            .mapInArrow(_neighbours(least), "a long, b long").distinct())


def _shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return run


def _confirm(percent: int):
    """Keep pairs whose full sets are alike enough, in whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "x"):
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold."""
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(_confirm(percent), "a long, b long"))


def _bridges(percent: int):
    """Compare the texts outside a family's main part with a block of the family."""

    def run(rows: pa.Table) -> pa.Table:
        ids, parts = np.asarray(rows["doc_id"]), np.asarray(rows["part"])
        sets = [np.frombuffer(x.as_buffer(), U64) for x in rows["shingles"]]
        stray = np.asarray(rows["stray"])
        members = np.flatnonzero(~stray)
        found = set()
        if len(members) and stray.any():
            sizes = np.array([len(sets[m]) for m in members])
            owner = np.repeat(np.arange(len(members)), sizes)
            shingles = np.concatenate([sets[m] for m in members])
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            for i in np.flatnonzero(stray).tolist():
                low = np.searchsorted(shingles, sets[i])
                n = np.searchsorted(shingles, sets[i], "right") - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                both = np.bincount(owner[at], minlength=len(members))
                linked = 100 * both >= percent * (sizes + len(sets[i]) - both)
                found.update((int(parts[i]), int(p)) for p in np.unique(parts[members[linked]]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"src": pa.array(a, pa.int64()), "dst": pa.array(b, pa.int64())})

    return run


def _missed_links(pairs: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: parts that full comparison links although no candidate pair did.

    A family is what candidate pairs hold together.  Each text outside the
    family's largest part meets the whole family, in blocks of about
    ``BLOCK_TEXTS`` texts on either side.
    """
    part_of = parts.select("node", F.col("component").alias("part"))
    apart = (pairs.join(part_of.select(F.col("node").alias("a"), F.col("part").alias("src")), "a")
             .join(part_of.select(F.col("node").alias("b"), F.col("part").alias("dst")), "b")
             .where("src != dst").select("src", "dst").distinct())
    families = connected_components(_written(apart, "apart"))
    sizes = _written(part_of.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
                     .join(families.withColumnRenamed("node", "part"), "part"), "sizes")
    main = sizes.groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("strays"))
    placed = (part_of.join(sizes.select("part", "component"), "part")
              .join(_written(main, "main"), "component")
              .withColumn("blocks", F.ceil(F.col("members") / BLOCK_TEXTS).cast("int"))
              .withColumn("chunks", F.ceil(F.col("strays") / BLOCK_TEXTS).cast("int")))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    members = placed.select("node", "part", "component", F.lit(False).alias("stray"),
                            own("blocks").alias("block"), each("chunks").alias("chunk"))
    strays = (placed.where("part != main").select(
        "node", "part", "component", F.lit(True).alias("stray"), "blocks", own("chunks").alias("chunk"))
        .withColumn("block", each("blocks"))
        .select("node", "part", "component", "stray", "block", "chunk"))
    return (members.union(strays).withColumnRenamed("node", "doc_id").join(sets, "doc_id")
            .groupBy("component", "block", "chunk")
            .applyInArrow(_bridges(percent), "src long, dst long").where("src != dst").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: groups of near-duplicate documents.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles share at least ``percent`` percent of their union.  A group is what
    links connect; ``component_id`` is its smallest ``doc_id`` and ``kept`` marks
    that document.  Words are runs of characters other than ASCII blanks, with
    A-Z read as a-z.  A text with fewer words is one shingle; null and blank
    texts have none and are linked with nothing.  So are texts without a
    ``doc_id``, which are kept and have no component; rows that share a
    ``doc_id`` count as one document.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    signed = _written(docs.mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, set_key binary, signature binary"), "signed")
    nodes = _written(signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "nodes")
    pairs = _written(_candidates(nodes, percent / 100), "pairs")
    paired = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = _written(docs.join(paired.hint("shuffle_hash"), "doc_id", "left_semi")
                    .mapInArrow(_shingles(shingle_words), "doc_id long, shingles binary"), "sets")
    links = _links(pairs, sets, percent).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    alone = paired.select(F.col("doc_id").alias("src"), F.col("doc_id").alias("dst"))
    parts = _written(connected_components(links.union(alone)), "parts")
    joined = connected_components(_missed_links(pairs, parts, sets, percent))
    groups = (parts.join(joined.select(F.col("node").alias("component"), F.col("component").alias("least")),
                         "component", "left")
              .select(F.col("node").alias("first_copy"), F.coalesce("least", "component").alias("group")))
    groups = _written(nodes.select("set_key", F.col("doc_id").alias("first_copy"))
                      .join(groups, "first_copy", "left")
                      .select("set_key", F.coalesce("group", "first_copy").alias("group")), "groups")
    return (signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose three-word shingles agree to 85 percent, as groups."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 85)
