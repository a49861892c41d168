"""Themes and organizations that recur together in articles, in combinations of any size."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressvault.operators.reports import generic_themes
from pressvault.session import written

COLUMNS = "theme_codes array<string>, organization_names array<string>, n_articles long, share double"


def _items(column: str, kind: str) -> Column:
    """The distinct values of a list, marked with their kind."""
    values = F.coalesce(F.array_distinct(F.array_compact(column)), F.array().cast("array<string>"))
    return F.transform(values, lambda v: F.concat(F.lit(kind), v))


def _of_kind(kind: str) -> Column:
    found = F.filter("items", lambda i: F.substring(i, 1, 1) == kind)
    return F.array_sort(F.transform(found, lambda i: i.substr(F.lit(2), F.length(i))))


def frequent_combinations(articles: DataFrame, min_articles: int = 10, min_share: float = 0.01,
                          generic: float = 0.25) -> DataFrame:
    """Combinations of two or more themes and organizations that enough articles carry.

    Enough are ``min_articles`` and the share ``min_share`` of all articles.  Themes
    carried by at least the share ``generic`` are left out, as they combine with everything.
    The result holds every subset of a combination too, so it can grow large where
    articles repeat long lists; a higher ``min_share`` then helps.

    Combinations are mined by parallel FP-growth: each task grows the prefix trees of
    its own items, so no task holds all articles.  With a given ``min_share`` the
    frequent items, which Spark ranks on the driver, don't grow with the archive.
    """
    spark = articles.sparkSession
    total = articles.count()
    share = (Decimal(str(min_share)) * total).to_integral_value(ROUND_CEILING)
    least = max(min_articles, int(share), 1)
    if least > total:
        return spark.createDataFrame([], COLUMNS)
    # At most (mean number of codes of an article) / generic codes are that common.
    common = [f"T{r['theme_code']}" for r in generic_themes(articles, generic).select("theme_code").collect()]
    themes = F.array_except(_items("theme_codes", "T"), F.array(*map(F.lit, common)).cast("array<string>"))
    baskets = written(articles.select(F.concat(themes, _items("organization_names", "O")).alias("items")), "baskets")
    # Half an article below the count, so that rounding the share can't move it.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets)
    found = written(model.freqItemsets.where(F.size("items") > 1), "combinations")
    return found.select(_of_kind("T").alias("theme_codes"), _of_kind("O").alias("organization_names"),
                        F.col("freq").alias("n_articles"), (F.col("freq") / F.lit(total)).alias("share"))
