"""Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

Rows are leaves in order, every eight neighbours become their common digest, and so on up
to one root for each tree; the roots of all trees are the leaves of one more tree.  A task
appends the leaves of one aligned block.  A new leaf gets the siblings before it as its
partial witness, and each sibling completed later extends it.  The roots of the blocks are
appended in the same way, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressvault.operators.joins import broadcast_if_small
from pressvault.session import written

ARITY = 8
# Levels that one task builds at a time, so it holds 4,096 leaves at most.
BLOCK_LEVELS = 4

# One pair for each level: the joined digests of the siblings before and after.
WITNESS = "array<struct<before string, after string>>"
_NODE = "tree string, rank long, size long, digest string"


def digest(*parts: Column) -> Column:
    """SHA-256 of texts joined without a separator, as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values, each ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, witness: str) -> Column:
    """The root that a leaf digest and its witness lead to."""
    return F.aggregate(F.col(witness), leaf, lambda under, level: digest(level["before"], under, level["after"]))


class Subtree:
    """Append-only tree over one block, with a witness for each leaf.

    ``runs[level]`` holds the nodes still open at a level, as digest, later siblings
    and the leaves below it.
    """

    def __init__(self, levels: int):
        self.levels = levels
        self.runs: list[list[tuple[str, list[str], list[int]]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[tuple[str, list[str]]]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._attach(0, leaf, [len(self.witnesses) - 1])

    def _attach(self, level: int, node: str, leaves: list[int]) -> None:
        run = self.runs[level]
        later: list[str] = []
        if level < self.levels:
            partial = ("".join(d for d, _, _ in run), later)
            for leaf in leaves:
                self.witnesses[leaf].append(partial)
            for _, siblings, _ in run:
                siblings.append(node)
        run.append((node, later, leaves))
        if level < self.levels and len(run) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        joined = hashlib.sha256("".join(d for d, _, _ in run).encode()).hexdigest()
        self._attach(level + 1, joined, [leaf for _, _, leaves in run for leaf in leaves])

    def root(self) -> str:
        """Close what is open, from the leaves up, and return the digest of all leaves."""
        for level in range(self.levels):
            if self.runs[level]:
                self._complete(level)
        return self.runs[self.levels][0][0]


def _grown(rows: pa.Table, most_levels: int) -> Subtree:
    """The subtree over a block's leaves; a tree of one block ends at its root, others at full height."""
    size = rows["size"][0].as_py()
    tree = Subtree(next((n for n in range(most_levels) if ARITY ** n >= size), most_levels))
    for leaf in rows["digest"].to_pylist():
        tree.append(leaf)
    return tree


def _block_root(block_levels: int):
    """The root of one block, as a leaf of the next tree up."""
    block = ARITY ** block_levels

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        return pa.table({"tree": rows["tree"][:1], "rank": pa.array([rows["rank"][0].as_py() // block], pa.int64()),
                         "size": pa.array([-(-rows["size"][0].as_py() // block)], pa.int64()),
                         "digest": pa.array([_grown(rows, block_levels).root()], pa.string())})

    return run


def _extend(block_levels: int):
    """Witnesses of a block's leaves, each extended by the witness of the block's own root."""
    pairs = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        tree = _grown(rows, block_levels)
        tree.root()
        rest = above["witness"][0].as_py()
        whole = [[{"before": b, "after": "".join(a)} for b, a in w] + rest for w in tree.witnesses]
        rows = rows.append_column("witness", pa.array(whole, pairs))
        for name in ("subroot", "root"):
            rows = rows.append_column(name, pa.array(above[name].to_pylist() * rows.num_rows, pa.string()))
        return rows

    return run


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` in its tree, from 0, and the tree's ``size``.

    Rows are sorted over all tasks by ranges of their keys and written with their place;
    what stands in earlier ranges is then added from one count for each range and tree.
    """
    place = F.monotonically_increasing_id()
    placed = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("place", place).withColumn("range", F.shiftright("place", 33)), "manifest-leaves")
    counts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = written(counts.select("tree", "range", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
                                   F.sum("n").over(whole).alias("size")), "manifest-ranges")
    return (placed.join(broadcast_if_small(starts, 100_000), ["tree", "range"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "range", "shift"))


def _block(block_levels: int) -> Column:
    return F.floor(F.col("rank") / ARITY ** block_levels).alias("block")


def _levels(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """The leaves, the roots of their blocks, the roots of those, up to one for each tree."""
    levels = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = levels[-1].select("tree", "rank", "size", "digest")
        roots = nodes.groupBy("tree", _block(block_levels)).applyInArrow(_block_root(block_levels), _NODE)
        levels.append(written(roots, "manifest-roots"))
        most = -(-most // ARITY ** block_levels)
        if most <= 1:
            return levels


def _descend(levels: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """Witnesses of the lowest level, from those of the roots in ``above``."""
    for nodes in reversed(levels[:-1]):
        schema = nodes.withColumns({"witness": F.array().cast(WITNESS), "subroot": F.lit(""), "root": F.lit("")}).schema
        above = (nodes.groupBy("tree", _block(block_levels)).cogroup(above.groupBy("tree", "rank"))
                 .applyInArrow(_extend(block_levels), schema))
    return above


def prove_membership(leaves: DataFrame, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``witness``, ``subroot`` and ``root`` to rows with a ``tree`` and a ``digest``.

    Rows with the same ``tree``, a text that is never null, are its leaves in the order of
    the columns ``order``, nulls first, and then of their digests.  ``subroot`` is the
    tree's own root; ``root`` is that of the tree over all subroots, ordered by ``tree``
    byte by byte.  ``fold`` leads from a digest and its witness to the root.  Equal rows
    get places of their own.  A table without rows has no root and gives no rows.
    The result doesn't depend on ``block_levels``, the levels that one task builds at a time.
    """
    low = _levels(_ranked(leaves, [*order, "digest"]), block_levels)
    high = _levels(_ranked(low[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]),
                   block_levels)
    top = high[-1].withColumns({"witness": F.array().cast(WITNESS), "subroot": F.lit(""), "root": F.col("digest")})
    trees = _descend(high, top, block_levels)
    return _descend(low, trees.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), "witness",
                                      F.col("digest").alias("subroot"), "root"), block_levels).drop("rank", "size")


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against a copy with some texts changed.

    The copy, made up here to show that changes are found, has the letters A-Z of about
    every third text in lower case.  ``verified`` tells whether a document of the copy still leads
    to the root of the originals.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    values = lambda text: leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("v"), "lang"), F.lit("-")).alias("tree"), values(F.col("text")).alias("digest"),
        F.when(changed, values(F.translate("text", capitals, capitals.lower()))).alias("copy"))
    siblings = F.array_join(F.transform("witness", lambda level: F.concat(level["before"], level["after"])), "")
    return (prove_membership(leaves, ["doc_id"])
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    fold(F.coalesce("copy", "digest"), "witness").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
