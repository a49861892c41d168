"""News attention over time that allows for changing coverage.

The archive's outlets come and go and its volume grows.  These reports compare what is
comparable: a fixed panel of outlets, a theme with its own past, an organization
with all its articles, an outlet with its own rhythm.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressvault.operators.joins import broadcast_if_small
from pressvault.operators.names import name_keys
from pressvault.operators.tagging import thematic_tags
from pressvault.session import written

# Outlets of a panel up to this many are broadcast.
PANEL_BROADCAST_LIMIT = 1_000_000


def _month() -> F.Column:
    return F.trunc(F.to_date("published_at"), "month")


def theme_bursts(articles: DataFrame, min_articles: int = 5, factor: float = 3) -> DataFrame:
    """Months in which a theme's share is at least ``factor`` times that of the year before.

    ``baseline`` is the theme's share of all articles of the twelve calendar months before,
    taken together, so empty months weigh nothing.  It is 0 for a theme without
    articles there, which then always qualifies, with a null ``ratio``.  The archive's first
    twelve months, and months after twelve empty ones, have nothing to compare with.

    Counts are small after the first aggregation: one for each theme and month.
    """
    number = F.year("month") * 12 + F.month("month")
    dated = articles.where(F.col("published_at").isNotNull())
    year_before = lambda w: w.orderBy("number").rangeBetween(-12, -1)
    # One row for each month of the calendar; its window needs no partitions.
    months = (dated.groupBy(_month().alias("month")).agg(F.count(F.lit(1)).alias("n_all"))
              .withColumn("number", number).withColumn("of", F.lit(0)))
    months = (months.withColumn("n_all_before", F.sum("n_all").over(year_before(Window.partitionBy("of"))))
              .withColumn("start", F.min("number").over(Window.partitionBy("of")))
              .where("number - start >= 12 and n_all_before > 0").select("month", "n_all", "n_all_before"))
    counts = (dated.select(_month().alias("month"), F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
              .groupBy("theme_code", "month").agg(F.count(F.lit(1)).alias("n_articles")).withColumn("number", number)
              .withColumn("n_before", F.coalesce(F.sum("n_articles").over(year_before(Window.partitionBy("theme_code"))), F.lit(0))))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    # share >= factor * baseline, without rounding.
    burst = (exact("n_articles") * exact("n_all_before")
             >= (exact("n_before") * exact("n_all")) * F.lit(Decimal(str(factor))))
    found = (counts.where(F.col("n_articles") >= min_articles).join(F.broadcast(months), "month").where(burst)
             .withColumn("share", F.col("n_articles") / F.col("n_all"))
             .withColumn("baseline", F.col("n_before") / F.col("n_all_before")))
    return found.select("theme_code", "month", "n_articles", "share", "baseline",
                        F.when(F.col("n_before") > 0, F.col("share") / F.col("baseline")).alias("ratio"))


def category_panel_share(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Monthly share of each category among the outlets present in every year.

    The panel is every outlet with an article in each calendar year that has any, so a
    change of its share isn't one of coverage; ``all_share`` is that of all outlets.
    """
    dated = articles.where(F.col("published_at").isNotNull()).withColumn("month", _month())
    present = written(dated.select("media_outlet", F.year("month").alias("year")).distinct(), "outlet-years")
    n_years = present.select("year").distinct().count()
    panel = (present.where(F.col("media_outlet").isNotNull()).groupBy("media_outlet").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") == n_years).select("media_outlet", F.lit(1).alias("in_panel")))
    dated = (dated.join(broadcast_if_small(panel, PANEL_BROADCAST_LIMIT), "media_outlet", "left")
             .withColumn("in_panel", F.coalesce("in_panel", F.lit(0))))
    counts = lambda rows, prefix: rows.agg(F.sum("in_panel").alias(f"{prefix}_panel"), F.count(F.lit(1)).alias(f"{prefix}_all"))
    tagged = counts(thematic_tags(dated, rules, carry=("month", "in_panel")).groupBy("category", "month"), "tagged")
    # Rules are curated by hand, so their categories are few.
    categories = F.array(*[F.lit(r[0]) for r in rules.select("category").distinct().orderBy("category").collect()])
    months = (counts(dated.groupBy("month"), "month").where("month_panel > 0")
              .withColumn("category", F.explode(categories.cast("array<string>"))))
    n_tagged = F.coalesce("tagged_panel", F.lit(0))
    return months.join(tagged, ["category", "month"], "left").select(
        "category", "month", F.col("month_panel").alias("n_panel"), n_tagged.alias("n_tagged"),
        (n_tagged / F.col("month_panel")).alias("panel_share"),
        (F.coalesce("tagged_all", F.lit(0)) / F.col("month_all")).alias("all_share"))


def organization_category_exposure(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Yearly share of an organization's articles in each category, and their mean tone.

    Spellings are unified and count once an article.  Only theme rules make a category
    here: by an organization rule, an organization would be exposed to its own name.
    """
    dated = written(articles.where(F.col("published_at").isNotNull()).select(
        "gkg_record_id", F.year("published_at").alias("year"), "tone_avg", "theme_codes", "organization_names",
        name_keys("organization_names").alias("names")), "named-articles")
    totals = (dated.select("year", F.explode("names").alias("name_key"))
              .groupBy("name_key", "year").agg(F.count(F.lit(1)).alias("n_articles")))
    tags = thematic_tags(dated, rules.where(F.col("kind") == "theme"), carry=("year", "tone_avg", "names"))
    tagged = (tags.select("category", "year", "tone_avg", F.explode("names").alias("name_key"))
              .groupBy("name_key", "year", "category")
              .agg(F.count(F.lit(1)).alias("n_tagged"), F.avg("tone_avg").alias("mean_tone")))
    return tagged.join(totals, ["name_key", "year"]).select(
        "name_key", "year", "category", "n_articles", "n_tagged", (F.col("n_tagged") / F.col("n_articles")).alias("share"), "mean_tone")


def organization_tone_events(articles: DataFrame, window: int = 365, min_history: int = 10,
                             min_articles: int = 2, threshold: float = 2) -> DataFrame:
    """Dates on which an organization's news is unusually negative or positive for it.

    The mean tone of a date's articles is compared with the organization's articles of the
    ``window`` days before.  ``deviation`` is the difference in standard errors: the sample
    deviation of those tones over the square root of the date's number of articles.
    Organizations without variation in that time have no events.  Spellings are
    unified and count once an article.

    After the first aggregation an organization has one row for each date at most, so even the
    most mentioned is sorted within the length of the calendar.
    """
    toned = (articles.where("published_at is not null and tone_avg is not null and not isnan(tone_avg)")
             .select(F.to_date("published_at").alias("date"), F.col("tone_avg").alias("tone"),
                     F.explode(name_keys("organization_names")).alias("name_key")))
    organization = Window.partitionBy("name_key")
    past = organization.orderBy("day").rangeBetween(-window, -1)
    # Sums are taken around the organization's usual tone, as those of raw squares lose small variations.
    dates = (toned.groupBy("name_key", "date").agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("tone").alias("mean_tone"), F.var_pop("tone").alias("variance"),
        F.min("tone").alias("low"), F.max("tone").alias("high"))
        .withColumn("day", F.datediff("date", F.lit("1970-01-01").cast("date")))
        .withColumn("usual", F.avg("mean_tone").over(organization)).withColumn("off", F.col("mean_tone") - F.col("usual")))
    compared = (dates.withColumn("n_history", F.sum("n_articles").over(past))
                .withColumn("offs", F.sum(F.col("n_articles") * F.col("off")).over(past))
                .withColumn("squares", F.sum(F.col("n_articles") * (F.col("variance") + F.col("off") * F.col("off"))).over(past))
                .withColumn("varies", F.min("low").over(past) < F.max("high").over(past))
                .where((F.col("n_articles") >= min_articles) & (F.col("n_history") >= max(min_history, 2)) & F.col("varies")))
    variance = (F.col("squares") - F.col("offs") * F.col("offs") / F.col("n_history")) / (F.col("n_history") - 1)
    return (compared.withColumn("expected_tone", F.col("usual") + F.col("offs") / F.col("n_history"))
            .withColumn("deviation", (F.col("mean_tone") - F.col("expected_tone")) / F.sqrt(variance / F.col("n_articles")))
            .where(F.abs("deviation") >= threshold)
            .select("name_key", "date", "n_articles", "mean_tone", "n_history", "expected_tone", "deviation"))


def outlet_silences(articles: DataFrame, factor: float = 5) -> DataFrame:
    """Active periods of each outlet, and the silence after each.

    An outlet's usual gap is the median number of days between the dates on which it published; a
    gap more than ``factor`` times as long ends a period.  The last period's silence
    lasts until the archive's newest date.

    After the first aggregation an outlet has one row for each date at most, so even the
    largest is sorted within the length of the calendar.
    """
    dates = written(articles.where(F.col("published_at").isNotNull() & F.col("media_outlet").isNotNull())
                    .groupBy(F.col("media_outlet").alias("outlet"), F.to_date("published_at").alias("date"))
                    .agg(F.count(F.lit(1)).alias("n")), "outlet-dates")
    newest = dates.agg(F.max("date")).first()[0]
    outlet = Window.partitionBy("outlet")
    in_order = outlet.orderBy("date")
    periods = (dates.withColumn("gap", F.datediff("date", F.lag("date").over(in_order)))
               .withColumn("usual_gap", F.median("gap").over(outlet))
               .withColumn("period", F.count_if(F.col("gap") > factor * F.col("usual_gap")).over(in_order))
               .groupBy("outlet", "usual_gap", "period")
               .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n").alias("n_articles")))
    after = F.lead("first_date").over(outlet.orderBy("period"))
    return (periods.withColumn("after", after).select(
        "outlet", "first_date", "last_date", "n_articles", "usual_gap",
        F.datediff(F.coalesce("after", F.lit(newest)), "last_date").alias("silent_days"), F.col("after").isNotNull().alias("resumed")))
