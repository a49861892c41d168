"""Approximate aggregates and sampling: cheap at any archive size.

Distinct outlets use a DataSketches HLL sketch (``hll_sketch_agg``), tone
percentiles a Greenwald-Khanna summary (``percentile_approx``); both are
mergeable aggregation buffers, so months of any size combine map-side.

The HLL sketch is chosen over ``approx_count_distinct`` because it keeps
exact coupon lists while a month has few distinct values, so small months get
exact counts; large months get about 1% relative error at the default size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressvault.operators.reports import month_of

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8%
# relative standard error, at most 16 KB per group.
HLL_LG_K = 14
# Percentile accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_outlets_monthly(articles: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per publication month: exact articles, approximate distinct outlets."""
    return (articles.where(F.col("published_at").isNotNull())
            .groupBy(month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("media_outlet", lg_k))
                 .cast("bigint").alias("approx_outlets")))


def approx_tone_quantiles_monthly(articles: DataFrame,
                                  accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per publication month: 10th, 50th and 90th tone percentiles (approximate)."""
    q = F.percentile_approx("tone_avg", [0.1, 0.5, 0.9], accuracy)
    return (articles.where(F.col("published_at").isNotNull() & F.col("tone_avg").isNotNull())
            .groupBy(month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def sample_per_month(articles: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """Exactly min(k, n) articles of each publication month, drawn uniformly
    without replacement; the same seed and input give the same sample.

    Each article gets a seeded hash of its id as a random key and the k
    smallest keys per month win.  The rank filter becomes a partial group limit
    before the shuffle, so a month of any size forwards only k rows per task.
    """
    key = F.xxhash64(F.lit(seed), F.col("gkg_record_id"))
    w = Window.partitionBy("_month").orderBy(key, F.col("gkg_record_id"))
    return (articles.where(F.col("published_at").isNotNull())
            .withColumn("_month", month_of())
            .withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k)
            .drop("_month", "_r"))
