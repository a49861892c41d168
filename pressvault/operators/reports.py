"""Coverage, tone and volume reports over the curated archive.

All are aggregations.  Where a report needs an archive-wide total (a share),
the total is computed as a separate scalar aggregate and used as a literal,
never by joining every row to a one-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_of(c: str = "published_at") -> Column:
    """First day of the month of a timestamp or date column."""
    return F.trunc(F.to_date(c), "month")


def corpus_summary(articles: DataFrame) -> DataFrame:
    """One row: articles, time span, undated articles and distinct outlets."""
    return articles.agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.count(F.when(F.col("published_at").isNull(), 1)).alias("n_undated"),
        F.countDistinct("media_outlet").alias("n_outlets"))


def yearly_coverage(articles: DataFrame) -> DataFrame:
    """Articles and distinct outlets per publication year."""
    per_outlet = (articles.where(F.col("published_at").isNotNull())
                  .groupBy(F.year("published_at").cast("int").alias("year"), "media_outlet")
                  .agg(F.count(F.lit(1)).alias("n")))
    return per_outlet.groupBy("year").agg(F.sum("n").alias("n_articles"),
                                          F.count("media_outlet").alias("n_outlets"))


def coverage_correlation(articles: DataFrame) -> DataFrame:
    """Pearson correlation across years of article volume and outlet count.

    NULL with fewer than two years or when either series is constant.
    """
    # A constant series has no variance to divide by, which F.corr reports as an error.
    volume, outlets = F.col("n_articles").cast("double"), F.col("n_outlets").cast("double")
    return yearly_coverage(articles).agg(
        F.count(F.lit(1)).alias("n_years"), F.covar_pop(volume, outlets).alias("both"),
        F.var_pop(volume).alias("va"), F.var_pop(outlets).alias("vo"),
    ).select("n_years", F.try_divide("both", F.sqrt(F.col("va") * F.col("vo"))).alias("correlation"))


def theme_frequency(articles: DataFrame) -> DataFrame:
    """Share of articles carrying each theme code ('' included)."""
    n_total = articles.count()
    counts = (articles.select(F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
              .groupBy("theme_code").agg(F.count(F.lit(1)).alias("n_articles")))
    return counts.withColumn("share", F.col("n_articles") / F.lit(n_total))


def generic_themes(articles: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Theme codes carried by at least ``threshold`` of all articles."""
    return theme_frequency(articles).where(F.col("share") >= F.lit(threshold))


def theme_tone(articles: DataFrame) -> DataFrame:
    """Mean tone per theme code beside the archive's overall mean tone."""
    toned = articles.where(F.col("tone_avg").isNotNull())
    overall = toned.agg(F.avg("tone_avg")).collect()[0][0]
    per_theme = (toned.select("tone_avg", F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
                 .groupBy("theme_code").agg(F.count(F.lit(1)).alias("n_articles"),
                                            F.avg("tone_avg").alias("mean_tone")))
    return per_theme.withColumn("tone_gap", F.col("mean_tone") - F.lit(overall).cast("double"))


def outlet_monthly_volume(articles: DataFrame) -> DataFrame:
    """Articles per outlet (NULL is its own group) and publication month."""
    return (articles.where(F.col("published_at").isNotNull())
            .groupBy(F.col("media_outlet").alias("outlet"), month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_articles")))


def outlet_tone_monthly(articles: DataFrame) -> DataFrame:
    """Tone count, mean, sample deviation, least and greatest per outlet and month."""
    return (articles.where(F.col("published_at").isNotNull() & F.col("media_outlet").isNotNull()
                           & F.col("tone_avg").isNotNull())
            .groupBy(F.col("media_outlet").alias("outlet"), month_of().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_articles"), F.avg("tone_avg").alias("mean_tone"),
                 F.stddev_samp("tone_avg").alias("sd_tone"), F.min("tone_avg").alias("min_tone"),
                 F.max("tone_avg").alias("max_tone")))


def outlet_lifespan(articles: DataFrame) -> DataFrame:
    """First and last publication, articles and active months per outlet."""
    per_month = (articles.where(F.col("media_outlet").isNotNull())
                 .groupBy(F.col("media_outlet").alias("outlet"), month_of().alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("published_at").alias("lo"),
                      F.max("published_at").alias("hi")))
    return per_month.groupBy("outlet").agg(
        F.min("lo").alias("first_published"), F.max("hi").alias("last_published"),
        F.sum("n").alias("n_articles"), F.count("month").alias("n_months"))


def new_outlets_yearly(articles: DataFrame) -> DataFrame:
    """Per year: outlets active, appearing for the first time, seen for the last time.

    One aggregation per outlet collects its set of active years (at most one
    entry per calendar year, combined map-side, so a dominant outlet costs no
    more than a small one); each outlet then contributes one fact per active
    year, flagged first or last, and one aggregation per year counts them.
    """
    years = (articles.where(F.col("media_outlet").isNotNull() & F.col("published_at").isNotNull())
             .groupBy("media_outlet")
             .agg(F.array_sort(F.collect_set(F.year("published_at").cast("int"))).alias("ys")))
    facts = years.select(F.explode("ys").alias("year"),
                         (F.col("year") == F.col("ys")[0]).alias("first"),
                         (F.col("year") == F.element_at("ys", -1)).alias("last"))
    return facts.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(F.col("first"), 1)).alias("n_new"),
        F.count(F.when(F.col("last"), 1)).alias("n_last"))


def country_mentions_monthly(articles: DataFrame) -> DataFrame:
    """Location mentions per country code and month: mentions and articles."""
    per_article = (articles.where(F.col("published_at").isNotNull())
                   .select("gkg_record_id", month_of().alias("month"),
                           F.explode("location_mentions").alias("m"))
                   .groupBy(F.col("m.country_code").alias("country_code"), "month", "gkg_record_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_article.groupBy("country_code", "month").agg(
        F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_articles"))


def geo_grid_counts(articles: DataFrame, country: str | None = "CI") -> DataFrame:
    """Location mentions binned into one-degree cells (optionally one country)."""
    m = articles.select("gkg_record_id", F.explode("location_mentions").alias("m"))
    cond = (F.col("m.lat").isNotNull() & F.col("m.long").isNotNull()
            & F.col("m.lat").between(-90.0, 90.0) & F.col("m.long").between(-180.0, 180.0))
    if country is not None:
        cond = cond & (F.col("m.country_code") == F.lit(country))
    per_article = (m.where(cond)
                   .groupBy(F.floor("m.lat").cast("int").alias("lat_cell"),
                            F.floor("m.long").cast("int").alias("lon_cell"), "gkg_record_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_article.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_articles"))


def amounts_by_object(articles: DataFrame) -> DataFrame:
    """Totals of mentioned quantities per counted object (lower-cased, trimmed)."""
    amount = F.col("a.amount")
    per_article = (articles.select("gkg_record_id", F.explode("mentioned_amounts").alias("a"))
                   .where(amount.isNotNull() & F.col("a.object").isNotNull())
                   .groupBy(F.lower(F.trim(F.col("a.object"))).alias("object_key"), "gkg_record_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s"), F.max(amount).alias("mx")))
    return per_article.groupBy("object_key").agg(
        F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_articles"),
        F.sum("s").alias("total_amount"), F.max("mx").alias("max_amount"))


def outlet_theme_profile(articles: DataFrame, min_articles: int = 10) -> DataFrame:
    """Themes that an outlet carries more often than the archive as a whole.

    ``lift`` is the theme's share of the outlet's articles over its share of all
    articles.  Only pairs held by at least ``min_articles`` articles are listed.
    Both joins are between counts, so a large outlet or a common theme is one row.
    """
    n_total = articles.count()
    links = articles.select(F.col("media_outlet").alias("outlet"),
                            F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
    pairs = (links.where(F.col("outlet").isNotNull()).groupBy("outlet", "theme_code")
             .agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_articles))
    outlets = articles.groupBy(F.col("media_outlet").alias("outlet")).agg(F.count(F.lit(1)).alias("n_outlet"))
    themes = links.groupBy("theme_code").agg(F.count(F.lit(1)).alias("n_theme"))
    # Whole numbers decide whether the lift exceeds 1, as the quotient is rounded.
    whole = lambda c: c.cast("decimal(19,0)")
    above = whole(F.col("n_both")) * whole(F.lit(n_total)) > whole(F.col("n_outlet")) * whole(F.col("n_theme"))
    return pairs.join(outlets, "outlet").join(themes, "theme_code").where(above).select(
        "outlet", "theme_code", "n_both", "n_outlet", "n_theme",
        ((F.col("n_both") / F.col("n_outlet")) / (F.col("n_theme") / F.lit(n_total))).alias("lift"))


def theme_share_trend(articles: DataFrame) -> DataFrame:
    """Monthly share of articles per theme, change from the previous month and
    the mean over the month and the two before it that have articles.

    Built from the sparse (theme, month) counts alone: each count contributes
    to its own month and the next two, so no theme x month grid is formed.
    Only rows where the theme appears that month or the one before are kept.
    The month totals hold one row per month with articles (a dozen per year):
    they are aggregated once, the month calendar (which earlier months have
    articles) is built from them on the driver, and it is broadcast.
    """
    import datetime as dt

    spark = articles.sparkSession
    dated = articles.where(F.col("published_at").isNotNull())
    totals = {r["month"]: r["n_month"] for r in
              dated.groupBy(month_of().alias("month"))
                   .agg(F.count(F.lit(1)).alias("n_month")).collect()}

    def back(m: dt.date, k: int) -> dt.date:
        y, mo = divmod(m.year * 12 + m.month - 1 - k, 12)
        return dt.date(y, mo + 1, 1)

    cal = spark.createDataFrame(
        [(m, n, back(m, 1) in totals, back(m, 2) in totals) for m, n in totals.items()],
        "month date, n_month bigint, has1 boolean, has2 boolean")
    counts = (dated.select(month_of().alias("month"),
                           F.explode(F.array_distinct("theme_codes")).alias("theme_code"))
              .groupBy("theme_code", "month").agg(F.count(F.lit(1)).alias("n")))
    shares = counts.join(F.broadcast(cal.select("month", "n_month")), "month").select(
        "theme_code", "month", (F.col("n") / F.col("n_month")).alias("s"))
    spread = shares.select("theme_code", "s", F.explode(F.array(
        F.struct(F.lit(0).alias("lag"), F.col("month").alias("target")),
        F.struct(F.lit(1).alias("lag"), F.add_months("month", 1).alias("target")),
        F.struct(F.lit(2).alias("lag"), F.add_months("month", 2).alias("target")))).alias("t"))
    by_target = (spread.groupBy("theme_code", F.col("t.target").alias("month"))
                 .agg(F.max(F.when(F.col("t.lag") == 0, F.col("s"))).alias("s0"),
                      F.max(F.when(F.col("t.lag") == 1, F.col("s"))).alias("s1"),
                      F.max(F.when(F.col("t.lag") == 2, F.col("s"))).alias("s2"))
                 .where(F.col("s0").isNotNull() | F.col("s1").isNotNull()))
    j = by_target.join(F.broadcast(cal.select("month", "has1", "has2")), "month")
    s0 = F.coalesce("s0", F.lit(0.0))
    s1 = F.coalesce("s1", F.lit(0.0))
    s2 = F.coalesce("s2", F.lit(0.0))
    n = 1 + F.col("has1").cast("int") + F.col("has2").cast("int")
    total = s0 + F.when(F.col("has1"), s1).otherwise(0.0) + F.when(F.col("has2"), s2).otherwise(0.0)
    return j.select("theme_code", "month", s0.alias("share"),
                    F.when(F.col("has1"), s0 - s1).alias("change"),
                    (total / n).alias("avg3"))


def verify_load(ledger: DataFrame, articles: DataFrame, key: str = "month_start") -> DataFrame:
    """Ledger status and counts beside the archive's articles per month.

    Undated articles are counted in one extra row with a NULL month.
    """
    per_month = articles.groupBy(month_of().alias(key)).agg(F.count(F.lit(1)).alias("n_articles"))
    led = ledger.select(key, "status", "rows_loaded")
    return (led.join(per_month, key, "full_outer")
            .select(key, "status", "rows_loaded",
                    F.coalesce("n_articles", F.lit(0)).alias("n_articles")))


def attribute_amounts(articles: DataFrame) -> DataFrame:
    """Each mentioned amount with the name mentioned closest to it, before or after.

    Of two names as close, the one with the smaller offset is taken, then the smaller text.
    Amounts without a value or an offset are left out; without any named place in the
    article, ``name`` and ``distance`` are null.  One projection: nothing is shuffled.
    """
    named = F.filter("additional_names", lambda n: n["char_offset"].isNotNull() & (n["name"] != ""))

    def nearest(at: F.Column) -> F.Column:
        return F.array_min(F.transform("named", lambda n: F.struct(
            F.abs(n["char_offset"].cast("long") - at).alias("distance"), n["char_offset"], n["name"].alias("name"))))

    amounts = (articles.select("gkg_record_id", named.alias("named"), F.posexplode("mentioned_amounts").alias("at", "m"))
               .where("m.amount is not null and m.char_offset is not null"))
    return amounts.withColumn("nearest", nearest(F.col("m.char_offset"))).select(
        "gkg_record_id", (F.col("at") + 1).cast("int").alias("amount_no"), "m.amount", "m.object", "m.char_offset",
        "nearest.name", "nearest.distance")
