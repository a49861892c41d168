"""What a new version of the archive would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressvault.schema import ARTICLE_COLUMNS

KEY = "gkg_record_id"
# Every load sets these anew, so they say nothing about the article.
LOAD_COLUMNS = ("loaded_at", "extraction_batch_id")
# Lists in which neither order nor repeats matter.
SET_COLUMNS = ("theme_codes", "organization_names", "person_names")


def archive_changes(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``(gkg_record_id, status, changed_columns)``: articles that differ between two archives.

    ``status`` is 'lost' for an article that only ``stored`` holds, 'added' for one that only
    ``rebuilt`` holds, and 'changed' if values differ; ``changed_columns`` then names their
    columns in the archive's order.  A null equals a null only, not an empty text or list.

    Values are compared as they are, so each side is shuffled once by its ids, which are unique.
    """
    columns = [c for c in ARTICLE_COLUMNS if c != KEY and c not in LOAD_COLUMNS]

    def comparable(name: str) -> Column:
        return F.array_sort(F.array_distinct(name)).alias(name) if name in SET_COLUMNS else F.col(name)

    def packed(articles: DataFrame, side: str) -> DataFrame:
        return articles.select(KEY, F.struct(*map(comparable, columns)).alias(side))

    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    status = (F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "added")
              .when(F.size("differing") > 0, "changed"))
    return (packed(stored, "old").join(packed(rebuilt, "new"), KEY, "full")
            .withColumn("differing", differing).withColumn("status", status).where("status is not null")
            .select(KEY, "status", F.when(F.col("status") == "changed", F.col("differing"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))
