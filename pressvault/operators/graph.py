"""Graph analytics on co-mention networks, as iterative DataFrame jobs.

Nodes are names, edges co-mention pairs (see ``cooccurrence``).  Each
iteration is one distributed join and aggregation; lineage is cut every few
iterations with ``checkpoint()`` into ``spark.checkpoint.dir``, so long runs
neither grow their plans nor recompute from the archive after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressvault.operators.cooccurrence import value_pairs
from pressvault.session import remove_written_folder, written

def _source_folder(df: DataFrame) -> str | None:
    """The folder a DataFrame written by ``written`` was read from."""
    files = df.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else None


def _drop(*written: DataFrame) -> None:
    """Delete written tables whose readers are all written out."""
    for df in written:
        remove_written_folder(df.sparkSession, _source_folder(df))


def _state(links: DataFrame) -> tuple:
    """Count and hash sum of a set of links; equal for equal sets."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node of each connected component.

    Alternates large-star and small-star steps over an undirected edge list
    ``(src, dst)`` until nothing changes: every node ends up linked to the
    smallest node it can reach, after O(log^2 n) steps whatever the diameter.
    Loops only say that a node exists; null ends are ignored.

    Each step joins links with the least neighbour of every node.  Those are
    written first, so that both sides of the join are plain shuffles and
    adaptive execution can split a node that very many links share.
    """
    edges = edges.select("src", "dst").where("src is not null and dst is not null")
    nodes = written(edges.select(F.col("src").alias("node"))
                         .union(edges.select(F.col("dst").alias("node"))).distinct(), "graph")
    links = written(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(), "graph")
    before, state = None, _state(links)
    while state != before:
        # Large star: the greater end of a link moves to the least neighbour of the other.
        low = written(links.union(links.select("b", "a")).groupBy(F.col("a").alias("b"))
                           .agg(F.min("b").alias("low")).where("low < b"), "graph")
        large = written(links.join(low, "b", "left")
                             .select("a", F.coalesce("low", "b").alias("b")).distinct(), "graph")
        # Small star: a node and its smaller neighbours move to the least of them.
        least = written(large.groupBy("a").agg(F.min("b").alias("low")), "graph")
        small = written(large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .union(least.select("a", F.col("low").alias("b"))).distinct(), "graph")
        _drop(links, low, large, least)
        links = small
        before, state = state, _state(links)
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def comention_components(articles: DataFrame, column: str, min_articles: int) -> DataFrame:
    """Names linked by >= min_articles shared articles, grouped into components."""
    pairs = value_pairs(articles, column, min_articles).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    # Written first, so that adaptive execution can split a component that holds most names.
    comp = written(connected_components(pairs), "components")
    sizes = written(comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "components")
    return comp.join(sizes, "component").select(F.col("node"), "component", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iterations: int = 600, check_every: int = 10) -> DataFrame:
    """Weighted PageRank over an undirected weighted edge list ``(src, dst, w)``.

    rank(a) = (1 - d) / N + d * sum_b rank(b) * w(a, b) / W(b), where W(b) is the
    total weight at b.  Every node has a link, so ranks sum to 1.

    Iterations are chained lazily and materialized (checkpointed) every
    ``check_every`` steps; the run stops when the L1 distance between two
    consecutive checkpoints falls below ``tol``.
    """
    edges = written(edges.select("src", "dst", "w"), "graph")
    both = edges.union(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    out_w = written(both.groupBy("src").agg(F.sum("w").alias("total_w"),
                                    F.count(F.lit(1)).alias("degree")), "graph")
    trans = (both.join(out_w.select("src", "total_w"), "src")
             .select("src", "dst", (F.col("w") / F.col("total_w")).alias("p")))
    trans = written(trans, "graph")
    _drop(edges)
    n = out_w.count()
    if n == 0:
        return out_w.select(F.col("src").alias("node"), F.lit(0.0).alias("rank"), "degree")
    ranks = written(out_w.select(F.col("src").alias("node"), F.lit(1.0 / n).alias("rank")), "graph")
    last_checked = ranks
    for i in range(1, max_iterations + 1):
        contrib = (trans.join(ranks.withColumnRenamed("node", "src"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("s")))
        ranks = contrib.select("node", (F.lit((1 - damping) / n) + damping * F.col("s")).alias("rank"))
        if i % check_every == 0 or i == max_iterations:
            ranks = written(ranks, "graph")
            delta = (ranks.join(last_checked.withColumnRenamed("rank", "old"), "node")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).collect()[0][0])
            # The previous written ranks fed only the chain now written out.
            remove_written_folder(ranks.sparkSession, _source_folder(last_checked))
            last_checked = ranks
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    _drop(trans)
    return ranks.join(out_w.select(F.col("src").alias("node"), "degree"), "node")


def comention_centrality(articles: DataFrame, column: str, min_articles: int) -> DataFrame:
    """PageRank of names in the co-mention network (edge weight = shared articles)."""
    pairs = value_pairs(articles, column, min_articles).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.col("n_both").cast("double").alias("w"))
    return pagerank(pairs)
