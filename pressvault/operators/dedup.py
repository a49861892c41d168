"""Keep the most complete copy of each record.

The feed delivers the same record id several times: exact repeats, a same-day
copy lacking themes, a fuller copy weeks later.  The winner per id is a whole
input row (never a merge), chosen by:

1. a copy with themes (``v2themes`` neither NULL nor '') first;
2. then the greatest combined length, in characters, of themes,
   organizations, persons and locations (NULL read as '');
3. then, so that reruns and any partitioning agree, the copy that sorts first
   on all columns in schema order, ascending, NULLs last.

Tone, amounts, quotations and names never count.  NULL ids form one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKED_FIELDS = ("v2themes", "v2organizations", "v2persons", "v2locations")


def completeness_order(columns: list[str]) -> list[Column]:
    """Sort order that puts the most complete copy first."""
    has_themes = (F.col("v2themes").isNotNull() & (F.col("v2themes") != F.lit(""))).cast("int")
    length = sum((F.length(F.coalesce(F.col(c), F.lit(""))) for c in RANKED_FIELDS), F.lit(0))
    return ([has_themes.desc(), length.desc()]
            + [F.col(c).asc_nulls_last() for c in columns])


def keep_most_complete(raw: DataFrame, key: str = "gkgrecordid",
                       partition_by: tuple[str, ...] = ()) -> DataFrame:
    """One winner per ``key`` (within ``partition_by`` groups, e.g. a period).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle (WindowGroupLimit), so every map task forwards at most one row per
    key: a record id delivered millions of times, or the group of NULL ids,
    costs one row per task in the exchange, not all its copies.
    """
    cols = [c for c in raw.columns]
    w = Window.partitionBy(*partition_by, key).orderBy(*completeness_order(cols))
    return (raw.withColumn("_copy_rank", F.row_number().over(w))
               .where(F.col("_copy_rank") == 1)
               .drop("_copy_rank"))
