"""Co-occurrence of values carried by the same archived articles.

Pairs are formed inside each article from its own value lists, so the work
per article is bounded by that article's text; counting the pairs is an
aggregation with map-side combining, which absorbs very common pairs.  Values
too rare to reach the threshold are pruned before pairing: a pair can never be
held by more articles than either of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressvault.session import written


def _frequent_values(articles: DataFrame, column: str, min_articles: int,
                     extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(links, frequent)``: (article, value) links of values held by at least
    ``min_articles`` articles, and those values with their article counts."""
    links = articles.select("gkg_record_id", *extra, F.explode(F.array_distinct(column)).alias("v"))
    # Written first: both sides of the join are then plain shuffles, and adaptive
    # execution can split a value that most articles carry.
    frequent = written(links.groupBy("v").agg(F.count(F.lit(1)).alias("n_v"))
                       .where(F.col("n_v") >= min_articles), "frequent-values")
    return links.join(frequent.select("v"), "v"), frequent


def _frequent_links(articles: DataFrame, column: str, min_articles: int,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """(article, value) links of values held by at least ``min_articles`` articles."""
    return _frequent_values(articles, column, min_articles, extra)[0]


def value_pairs(articles: DataFrame, column: str, min_articles: int) -> DataFrame:
    """``(a, b, n_both, n_a, n_b)`` for pairs held together by >= min_articles articles."""
    links, counts = _frequent_values(articles, column, min_articles)
    per_article = (links.groupBy("gkg_record_id")
                   .agg(F.array_sort(F.collect_list("v")).alias("vs"))
                   .where(F.size("vs") >= 2))
    # Two steps, so that no row ever holds all pairs of an article.
    pairs = (per_article.select("vs", F.posexplode("vs").alias("i", "a"))
             .select("a", F.explode(F.slice("vs", F.col("i") + 2, F.size("vs"))).alias("b"))
             .groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("n_both"))
             .where(F.col("n_both") >= min_articles))
    return (pairs.join(counts.select(F.col("v").alias("a"), F.col("n_v").alias("n_a")), "a")
            .join(counts.select(F.col("v").alias("b"), F.col("n_v").alias("n_b")), "b")
            .select("a", "b", "n_both", "n_a", "n_b"))


def theme_cooccurrence(articles: DataFrame, min_articles: int = 20) -> DataFrame:
    """Theme pairs with counts and lift = n_both * N / (n_a * n_b)."""
    n_total = articles.count()
    p = value_pairs(articles, "theme_codes", min_articles)
    return p.select(F.col("a").alias("theme_a"), F.col("b").alias("theme_b"), "n_both", "n_a",
                    "n_b", (F.col("n_both") * F.lit(float(n_total))
                            / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def organization_cooccurrence(articles: DataFrame, min_articles: int = 5) -> DataFrame:
    """Organization pairs named together by at least ``min_articles`` articles."""
    p = value_pairs(articles, "organization_names", min_articles)
    return p.select(F.col("a").alias("org_a"), F.col("b").alias("org_b"), "n_both")


def person_organization_links(articles: DataFrame, min_articles: int = 5) -> DataFrame:
    """(person, organization) held together by at least ``min_articles`` articles,
    with the earliest publication among them."""
    persons = _frequent_links(articles, "person_names", min_articles).select(
        "gkg_record_id", F.col("v").alias("person_name"))
    orgs = _frequent_links(articles, "organization_names", min_articles, ("published_at",)).select(
        "gkg_record_id", "published_at", F.col("v").alias("organization_name"))
    per_article = (persons.groupBy("gkg_record_id").agg(F.collect_list("person_name").alias("ps"))
                   .join(orgs.groupBy("gkg_record_id")
                         .agg(F.collect_list("organization_name").alias("os"),
                              F.first("published_at").alias("published_at")), "gkg_record_id"))
    pairs = (per_article.select("published_at", "os", F.explode("ps").alias("person_name"))
             .select("published_at", "person_name", F.explode("os").alias("organization_name")))
    return (pairs.groupBy("person_name", "organization_name")
            .agg(F.count(F.lit(1)).alias("n_both"), F.min("published_at").alias("first_seen"))
            .where(F.col("n_both") >= min_articles))
