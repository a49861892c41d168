"""Repairs of the stored archive: whole months are rewritten, and only those that change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.operators.catalogs import canonical_spellings, value_links
from pressvault.operators.dedup import keep_most_complete
from pressvault.operators.extract import curate_rows
from pressvault.operators.joins import BROADCAST_KEY_LIMIT, broadcast_if_small
from pressvault.operators.relevance import filter_relevant
from pressvault.schema import ARTICLE_COLUMNS, DEFAULT_BATCH_ID
from pressvault.session import written
from pressvault.sources.archive import read_archive, replace_months


def _month() -> F.Column:
    return F.trunc(F.to_date("published_at"), "month").alias("month")


def refresh_incomplete(spark: SparkSession, raw: DataFrame, archive_path: str, loaded_at=None,
                       batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Replace articles stored without themes by the complete copy that the feed holds.

    The first copy of an id to arrive is stored, even if a fuller one follows in a later
    batch.  This job looks up the stored ids without themes in the whole feed and
    takes, as a whole, the most complete relevant copy of each, if that has themes and a valid
    time.  Other articles stay as they are, and no id comes or goes.  A second run finds
    nothing to replace and writes nothing.

    Only the months that lose or gain an article are rewritten; they are switched in one
    step at the end.  Returns the replacing rows.
    """
    stored = read_archive(spark, archive_path)
    incomplete = written(stored.where(F.size("theme_codes") == 0).select(
        F.col("gkg_record_id").alias("gkgrecordid"), _month()), "incomplete-articles")
    copies = filter_relevant(raw).join(
        broadcast_if_small(incomplete.select("gkgrecordid"), BROADCAST_KEY_LIMIT), "gkgrecordid", "left_semi")
    complete = written(curate_rows(keep_most_complete(copies), loaded_at, batch_id)
                       .where((F.size("theme_codes") > 0) & F.col("published_at").isNotNull()), "complete-articles")
    ids = complete.select("gkg_record_id")
    left = incomplete.join(ids.withColumnRenamed("gkg_record_id", "gkgrecordid"), "gkgrecordid", "left_semi")
    # One row for each month of the calendar at most.
    months = [r["month"] for r in left.select("month").union(complete.select(_month())).distinct().collect()]
    if months:
        touched = F.coalesce(_month().isin([m for m in months if m]), F.lit(None in months))
        rest = stored.where(touched).join(broadcast_if_small(ids, BROADCAST_KEY_LIMIT), "gkg_record_id", "left_anti")
        replace_months(rest.select(*ARTICLE_COLUMNS).unionByName(complete), archive_path, months)
    return complete


def unify_names(spark: SparkSession, archive_path: str, columns: tuple[str, ...] = ("organization_names", "person_names")) -> list:
    """Store each organization and person under its commonest spelling, so that exact lookups
    find all articles.

    Spellings differ in case, white space and composed accents.  Lists come out sorted and
    without repeats; each column is unified by itself, and all others stay.  Only months
    with a changed article are rewritten, and they are switched in one step.  Returns
    those months; a second run finds none.
    """
    stored = read_archive(spark, archive_path)
    unified = stored
    for column in columns:
        other = written(canonical_spellings(stored, column), "canonical-names")
        links = value_links(stored, column, "value")
        # Only articles with a spelling to replace are taken apart.
        touched = written(links.join(broadcast_if_small(other, BROADCAST_KEY_LIMIT), "value")
                          .groupBy("gkg_record_id").agg(F.collect_set("value").alias("gone"), F.collect_set("canonical").alias("come")),
                          "respelled-articles")
        unified = unified.join(broadcast_if_small(touched, BROADCAST_KEY_LIMIT), "gkg_record_id", "left").withColumn(
            column, F.array_sort(F.array_distinct(F.array_compact(F.when(F.col("gone").isNull(), F.col(column)).otherwise(
                F.concat(F.array_except(column, "gone"), "come")))))).drop("gone", "come")
    before = stored.select("gkg_record_id", _month(), *[F.col(c).alias(f"{c}_before") for c in columns])
    changed = [r["month"] for r in unified.select("gkg_record_id", *columns).join(before, "gkg_record_id").where(
        " or ".join(f"not ({c} <=> {c}_before)" for c in columns)).select("month").distinct().collect()]
    if changed:
        touched = F.coalesce(_month().isin([m for m in changed if m]), F.lit(None in changed))
        replace_months(unified.where(touched).select(*ARTICLE_COLUMNS), archive_path, changed)
    return changed
