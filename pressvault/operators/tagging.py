"""Thematic views: tag archived articles with research categories.

Rules are a small curated table ``(rule_id, category, kind, term)``: a 'theme'
rule matches an article whose ``theme_codes`` hold the term, an
'organization' rule one whose ``organization_names`` hold it.  Matching is an
equi-join of the exploded article values with the rules, never a scan per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressvault.operators.joins import broadcast_if_small

KIND_COLUMNS = {"theme": "theme_codes", "organization": "organization_names"}

# Rule tables are curated by hand (about a hundred rows); up to this many
# rules are broadcast, a larger table is joined by shuffle.
RULES_BROADCAST_LIMIT = 100_000


def _rules(rules: DataFrame) -> DataFrame:
    return (rules.where(F.col("kind").isin(list(KIND_COLUMNS)))
                 .select("kind", "term", "category").distinct())


def _article_terms() -> F.Column:
    """An article's themes and organizations as (kind, term) pairs, to explode in one pass."""
    def tagged_with(kind: str):
        return lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("term"))

    return F.concat(*[
        F.transform(F.coalesce(F.array_distinct(column), F.array().cast("array<string>")),
                    tagged_with(kind))
        for kind, column in KIND_COLUMNS.items()])


def thematic_tags(articles: DataFrame, rules: DataFrame, carry: tuple = ()) -> DataFrame:
    """One row per (article, category) with the distinct matching terms.

    ``carry`` names scalar article columns (or aliased expressions) kept on
    each output row, so reports need not join the tags back to the archive.

    The rule table is curated and small: it is broadcast after its size is
    checked, so the exploded article values are matched map-side without a
    shuffle.  A rule table past ``RULES_BROADCAST_LIMIT`` is joined by shuffle.
    """
    carried = articles.select("gkg_record_id", *carry, F.explode(_article_terms()).alias("p"))
    extra = [c for c in carried.columns if c not in ("gkg_record_id", "p")]
    values = carried.select("gkg_record_id", *extra, "p.kind", "p.term")
    matched = values.join(broadcast_if_small(_rules(rules), RULES_BROADCAST_LIMIT),
                          ["kind", "term"])
    return (matched.groupBy("gkg_record_id", "category")
            .agg(F.array_sort(F.collect_set("term")).alias("matched_terms"),
                 *[F.first(c).alias(c) for c in extra]))


def category_view(articles: DataFrame, rules: DataFrame, category: str) -> DataFrame:
    """The archive rows tagged with ``category``, whole and once each."""
    tagged = thematic_tags(articles, rules.where(F.col("category") == F.lit(category)))
    ids = tagged.select("gkg_record_id").distinct()
    return articles.join(ids, "gkg_record_id", "left_semi")


def thematic_views(articles: DataFrame, rules: DataFrame,
                   view_prefix: str = "category_") -> dict[str, DataFrame]:
    """One DataFrame per category, each also registered as a temporary view.

    The view of category ``c`` holds the archive rows tagged with ``c`` (as
    ``category_view``) and is named ``view_prefix + c`` with characters other
    than letters, digits and '_' replaced by '_', so SQL users can query
    ``SELECT ... FROM category_mining``.  Only the category names reach the
    driver; they come from the curated rule table.
    """
    categories = sorted(r["category"] for r in
                        _rules(rules).select("category").distinct().collect())
    views = {}
    for category in categories:
        view = category_view(articles, rules, category)
        name = view_prefix + "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in category)
        view.createOrReplaceTempView(name)
        views[category] = view
    return views


def category_monthly(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Per category and publication month: tagged articles, mean tone, share.

    Month and tone travel with the tags (no join back to the archive); the
    month totals, one row per month, are aggregated once and broadcast.
    """
    spark = articles.sparkSession
    dated = articles.where(F.col("published_at").isNotNull())
    month = F.trunc(F.to_date("published_at"), "month").alias("month")
    totals = [(r["month"], r["n_month"]) for r in
              dated.groupBy(month).agg(F.count(F.lit(1)).alias("n_month")).collect()]
    per_month = spark.createDataFrame(totals, "month date, n_month bigint")
    tags = thematic_tags(dated, rules, carry=("tone_avg", month))
    return (tags.groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("n_articles"), F.avg("tone_avg").alias("mean_tone"))
            .join(F.broadcast(per_month), "month")
            .select("category", "month", "n_articles", "mean_tone",
                    (F.col("n_articles") / F.col("n_month")).alias("share")))


def category_theme_lift(articles: DataFrame, rules: DataFrame, min_articles: int = 10) -> DataFrame:
    """Themes over-represented among a category's tagged articles.

    lift = (n_both / n_tagged) / (n_theme / N); ``in_rules`` marks themes the
    category already lists.
    """
    n_total = articles.count()
    tags = thematic_tags(articles, rules).select("gkg_record_id", "category")
    n_tagged = tags.groupBy("category").agg(F.count(F.lit(1)).alias("n_tagged"))
    themes = articles.select("gkg_record_id", F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
    n_theme = themes.groupBy("theme_code").agg(F.count(F.lit(1)).alias("n_theme"))
    both = (tags.join(themes, "gkg_record_id")
            .groupBy("category", "theme_code").agg(F.count(F.lit(1)).alias("n_both"))
            .where(F.col("n_both") >= min_articles))
    listed = (rules.where(F.col("kind") == "theme")
              .select("category", F.col("term").alias("theme_code")).distinct()
              .withColumn("in_rules", F.lit(True)))
    return (both.join(n_tagged, "category").join(n_theme, "theme_code")
            .join(broadcast_if_small(listed, RULES_BROADCAST_LIMIT), ["category", "theme_code"],
                  "left")
            .select("category", "theme_code", "n_both", "n_tagged", "n_theme",
                    ((F.col("n_both") / F.col("n_tagged"))
                     / (F.col("n_theme") / F.lit(n_total))).alias("lift"),
                    F.coalesce("in_rules", F.lit(False)).alias("in_rules")))


def review_rules(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """What each rule adds to its category, to prune or extend the curated table.

    ``n_articles`` are those the rule matches, ``n_only`` those of them that its category
    would lose without it, ``n_shared`` those also tagged with another category, and
    ``n_tagged`` all articles of the category.  A repeated rule is no other rule.  Rules that
    match nothing are listed with zeros.
    """
    matched = (articles.select("gkg_record_id", F.explode(_article_terms()).alias("v")).select("gkg_record_id", "v.kind", "v.term")
               .join(broadcast_if_small(_rules(rules), RULES_BROADCAST_LIMIT), ["kind", "term"]))
    # An article's rules: no more than it has values.
    hits = matched.groupBy("gkg_record_id").agg(F.collect_list(F.struct("category", "kind", "term")).alias("hits"))
    in_category = lambda test: F.size(F.filter("hits", test))
    each = hits.select("hits", F.explode("hits").alias("hit")).select(
        "hit.*", (in_category(lambda h: h["category"] == F.col("hit.category")) == 1).cast("int").alias("only"),
        (in_category(lambda h: h["category"] != F.col("hit.category")) > 0).cast("int").alias("shared"))
    counts = each.groupBy("category", "kind", "term").agg(
        F.count(F.lit(1)).alias("n_articles"), F.sum("only").alias("n_only"), F.sum("shared").alias("n_shared"))
    tagged = (hits.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["category"]))).alias("category"))
              .groupBy("category").agg(F.count(F.lit(1)).alias("n_tagged")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rules.join(counts, ["category", "kind", "term"], "left").join(tagged, "category", "left").select(
        "rule_id", "category", "kind", "term", *map(zero, ("n_articles", "n_only", "n_shared", "n_tagged")))
