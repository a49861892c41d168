"""Catalogs, link tables, spelling variants and top-k reports over the archive.

The archive keeps multi-valued attributes inside the row.  The link tables
flatten them (one row per article and value) and double as inverted indexes;
the catalogs aggregate them.  Counts of distinct articles per value are done
in two steps, (value, article) then value, so a value carried by most
articles is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressvault.functions.names import name_key_of
from pressvault.session import work_dir

LOCATION_PLACE_FIELDS = ["location_type", "name", "country_code", "adm1_code", "adm2_code",
                         "feature_id"]
LOCATION_FIELDS = ["location_type", "name", "country_code", "adm1_code", "adm2_code", "lat",
                   "long", "feature_id", "char_offset"]


def value_links(articles: DataFrame, column: str, value_name: str) -> DataFrame:
    """One row per article and distinct element of an array column."""
    return articles.select("gkg_record_id",
                           F.explode(F.array_distinct(column)).alias(value_name))


def value_catalog(articles: DataFrame, column: str, value_name: str) -> DataFrame:
    """Distinct values of an array column: article count, first and last seen."""
    links = articles.select("published_at",
                            F.explode(F.array_distinct(column)).alias(value_name))
    return links.groupBy(value_name).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"))


def location_links(articles: DataFrame) -> DataFrame:
    """One row per location mention, with its 1-based position in the article."""
    return (articles.select("gkg_record_id", F.posexplode("location_mentions").alias("pos", "m"))
            .select("gkg_record_id", (F.col("pos") + 1).cast("int").alias("position"),
                    *[F.col("m")[f].alias(f) for f in LOCATION_FIELDS]))


def location_catalog(articles: DataFrame) -> DataFrame:
    """Distinct places (NULL equal to NULL) with mention and article counts."""
    mentions = articles.select("gkg_record_id", F.explode("location_mentions").alias("m")).select(
        "gkg_record_id", *[F.col("m")[f].alias(f) for f in LOCATION_PLACE_FIELDS])
    per_article = mentions.groupBy(*LOCATION_PLACE_FIELDS, "gkg_record_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_article.groupBy(*LOCATION_PLACE_FIELDS).agg(
        F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_articles"))


def _natural_id(*cols) -> F.Column:
    """Stable id of a natural key: SHA-256 of its fields, NULL kept apart from ''."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("-")) for c in cols]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def entity_tables(articles: DataFrame) -> dict[str, DataFrame]:
    """The archive as normalized tables: four catalogs and four link tables.

    Catalogs (``themes``, ``organizations``, ``persons``, ``locations``) hold
    one row per distinct value with a stable id (a SHA-256 of the natural key,
    so independent runs and appends agree without a global sequence) and its
    article counts; link tables (``article_themes``, ``article_organizations``,
    ``article_persons``, ``article_locations``) join articles to those ids and
    double as inverted indexes.  Everything is derived lazily from the nested
    archive; nothing is collected.
    """
    tables = {}
    for column, value, plural in (("theme_codes", "theme_code", "themes"),
                                  ("organization_names", "organization_name", "organizations"),
                                  ("person_names", "person_name", "persons")):
        id_col = f"{value}_id"
        tables[plural] = (value_catalog(articles, column, value)
                          .select(_natural_id(value).alias(id_col), "*"))
        tables[f"article_{plural}"] = (value_links(articles, column, value)
                                       .select("gkg_record_id", _natural_id(value).alias(id_col)))
    tables["locations"] = (location_catalog(articles)
                           .select(_natural_id(*LOCATION_PLACE_FIELDS).alias("location_id"), "*"))
    links = location_links(articles)
    tables["article_locations"] = links.select(
        "gkg_record_id", "position", _natural_id(*LOCATION_PLACE_FIELDS).alias("location_id"),
        "lat", "long", "char_offset")
    return tables


@F.pandas_udf(T.StringType())
def name_key(values: pd.Series) -> pd.Series:
    """Spelling-insensitive key of a name: NFC, lower case, trimmed, single spaces.

    Unicode normalization has no built-in Spark function, so this small helper
    runs vectorized over Arrow batches; callers apply it to distinct values.
    """
    return values.map(name_key_of)


def _spellings(articles: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Names with two or more spellings, and all distinct values with their keys.

    The key function runs once per distinct value: the catalog of distinct
    values with their keys is written under the checkpoint folder and every
    later step reads it.  Left lazy, the optimizer would push filters inferred
    from the joins below the per-value aggregation and run the Python key on
    every (article, value) link instead.
    """
    spark = articles.sparkSession
    links = value_links(articles, column, "value")
    per_value = links.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    keyed_path = work_dir(spark, "name-keys")
    per_value.withColumn("name_key", name_key("value")).write.parquet(keyed_path)
    keyed = spark.read.schema("value string, n bigint, name_key string").parquet(keyed_path)
    multi = (keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg_n"),
                                             F.col("value").alias("value"))))[0]["value"]
        .alias("canonical"))
        .where(F.size("variants") >= 2))
    return multi, keyed


def canonical_spellings(articles: DataFrame, column: str) -> DataFrame:
    """``(value, canonical)`` for each value that is not its name's commonest spelling."""
    multi, _ = _spellings(articles, column)
    return multi.select(F.explode("variants").alias("value"), "canonical").where("value != canonical")


def name_variants(articles: DataFrame, column: str) -> DataFrame:
    """Group spellings of one name; the canonical form is the commonest variant.

    Keys with at least two distinct spellings are reported; articles per key are
    counted in two steps, (key, article) then key, so a very common name is
    combined map-side.
    """
    links = value_links(articles, column, "value")
    multi, keyed = _spellings(articles, column)
    multi_values = keyed.join(multi.select("name_key"), "name_key", "left_semi").select(
        "value", "name_key")
    article_keys = (links.join(multi_values, "value")
                    .select("name_key", "gkg_record_id").distinct()
                    .groupBy("name_key").agg(F.count(F.lit(1)).alias("n_articles")))
    return multi.join(article_keys, "name_key").select("name_key", "canonical", "variants",
                                                       "n_articles")


def monthly_top_values(articles: DataFrame, column: str, value_name: str, k: int) -> DataFrame:
    """Per publication month, values of an array column ranked by articles (dense
    rank, ties included), keeping ranks up to ``k``.

    The rank filter lets Spark apply a partial group limit before the shuffle,
    so a month with millions of distinct values forwards only its top ranks.
    """
    counts = (articles.where(F.col("published_at").isNotNull())
              .select(F.trunc(F.to_date("published_at"), "month").alias("month"),
                      F.explode(F.array_distinct(column)).alias(value_name))
              .groupBy("month", value_name).agg(F.count(F.lit(1)).alias("n_articles")))
    w = Window.partitionBy("month").orderBy(F.desc("n_articles"))
    return (counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", value_name, "n_articles", "rank"))


def yearly_top_outlets(articles: DataFrame, k: int) -> DataFrame:
    """Per publication year, outlets ranked by articles (dense), ranks up to ``k``."""
    counts = (articles.where(F.col("published_at").isNotNull() & F.col("media_outlet").isNotNull())
              .select(F.year("published_at").alias("year"), F.col("media_outlet").alias("outlet"))
              .groupBy("year", "outlet").agg(F.count(F.lit(1)).alias("n_articles")))
    w = Window.partitionBy("year").orderBy(F.desc("n_articles"))
    return (counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("year", "outlet", "n_articles", "rank"))
