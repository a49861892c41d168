"""Lookups over the curated archive: time, outlet, set containment, location.

The archive's Parquet files are partitioned by publication month and sorted by
outlet and time, so time bounds prune month folders and outlet/time filters
skip row groups.  Containment on array columns has no index in Parquet; it is
a single-column scan with ``arrays_overlap`` / ``array_contains``, and
``article_*_links`` tables serve as inverted indexes when a lookup is repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressvault.schema import ARCHIVE_PARTITION_COLUMN


def _ts(value):
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def _month_floor(value) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return dt.date(value.year, value.month, 1)


def time_range(start=None, end=None, partitioned: bool = False) -> Column:
    """``start <= published_at < end``; NULL published_at fails a given bound.

    With ``partitioned=True`` the matching month-partition bounds are added,
    which Catalyst cannot infer from the timestamp filter itself.

    The condition is a plain conjunction of comparisons on bare columns (a
    NULL result drops the row in a filter), so Catalyst pushes it to the
    Parquet scan and prunes partitions; wrapping it in a function would not.
    """
    parts = []
    if start is not None:
        parts.append(F.col("published_at") >= _ts(start))
        if partitioned:
            parts.append(F.col(ARCHIVE_PARTITION_COLUMN) >= F.lit(_month_floor(start)))
    if end is not None:
        parts.append(F.col("published_at") < _ts(end))
        if partitioned:
            parts.append(F.col(ARCHIVE_PARTITION_COLUMN) <= F.lit(_month_floor(end)))
    cond = F.lit(True)
    for p in parts:
        cond = cond & p
    return cond


def _string_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def find_by_period_outlet(articles: DataFrame, start, end, outlets) -> DataFrame:
    """Articles published in ``[start, end)`` by one of ``outlets`` (exact)."""
    return articles.where(time_range(start, end) & F.col("media_outlet").isin(list(outlets)))


def find_by_themes(articles: DataFrame, themes, match: str = "any", start=None,
                   end=None) -> DataFrame:
    """Articles carrying any (or all) of ``themes``, optionally in a time range.

    ``any`` with an empty list matches nothing; ``all`` with an empty list
    matches every row.
    """
    themes = list(dict.fromkeys(themes))
    if match == "any":
        cond = (F.coalesce(F.arrays_overlap("theme_codes", _string_array(themes)), F.lit(False))
                if themes else F.lit(False))
    elif match == "all":
        cond = F.lit(True)
        for t in themes:
            cond = cond & F.coalesce(F.array_contains("theme_codes", F.lit(t)), F.lit(False))
    else:
        raise ValueError("match must be 'any' or 'all'")
    return articles.where(cond & time_range(start, end))


def find_by_names(articles: DataFrame, column: str, names) -> DataFrame:
    """Articles whose ``column`` (an array of names) holds any of ``names`` exactly."""
    names = list(dict.fromkeys(names))
    if not names:
        return articles.where(F.lit(False))
    return articles.where(F.coalesce(F.arrays_overlap(column, _string_array(names)), F.lit(False)))


def find_by_location(articles: DataFrame, country_code=None, adm1_code=None, adm2_code=None,
                     name=None, location_type=None) -> DataFrame:
    """Articles with one location mention matching every given field at once."""
    given = {k: v for k, v in dict(country_code=country_code, adm1_code=adm1_code,
                                   adm2_code=adm2_code, name=name,
                                   location_type=location_type).items() if v is not None}

    def one(m: Column) -> Column:
        cond = F.lit(True)
        for k, v in given.items():
            cond = cond & F.coalesce(m[k] == F.lit(v), F.lit(False))
        return cond

    return articles.where(F.coalesce(F.exists("location_mentions", one), F.lit(False)))


def search_quotes(articles: DataFrame, pattern: str) -> DataFrame:
    """Articles whose raw quotations match a pattern (case-sensitive), in which only
    '%' and '_' are special; a backslash is an ordinary character."""
    return (articles.where(F.col("mentioned_quotes").like(pattern.replace("\\", "\\\\")))
            .select("gkg_record_id", "published_at", "media_outlet", "mentioned_quotes"))


def most_frequent_values(articles: DataFrame, column: str, n: int) -> list[str]:
    """The ``n`` values held by most articles in an array column (ties by code
    point).  A top-n report: the aggregate is distributed and only n values
    reach the driver."""
    counts = (articles.select(F.explode(F.array_distinct(column)).alias("v"))
              .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    return [r["v"] for r in counts.orderBy(F.desc("n"), F.asc("v")).limit(n).collect()]


def find_articles(articles: DataFrame, start=None, end=None, outlets=None, themes=None,
                  organizations=None, persons=None, location: dict | None = None,
                  match: str = "any") -> DataFrame:
    """Archive rows meeting every given criterion; ``None`` leaves one out.

    - ``start``/``end``: ``start <= published_at < end``;
    - ``outlets``: ``media_outlet`` is one of them, exactly;
    - ``themes``, ``organizations``, ``persons``: the article's set holds any
      (``match="any"``) or all (``match="all"``) of the listed values;
    - ``location``: a dict of location fields (``country_code``, ``adm1_code``,
      ``adm2_code``, ``name``, ``location_type``) that one single mention must
      match together.

    When the archive is read with its month partition column, the time bounds
    also prune month folders.
    """
    if match not in ("any", "all"):
        raise ValueError("match must be 'any' or 'all'")
    partitioned = ARCHIVE_PARTITION_COLUMN in articles.columns
    out = articles.where(time_range(start, end, partitioned=partitioned))
    if outlets is not None:
        out = out.where(F.col("media_outlet").isin(list(outlets)))
    if themes is not None:
        out = find_by_themes(out, themes, match)
    for column, values in (("organization_names", organizations), ("person_names", persons)):
        if values is None:
            continue
        if match == "any":
            out = find_by_names(out, column, values)
        else:
            for v in dict.fromkeys(values):
                out = out.where(F.coalesce(F.array_contains(column, F.lit(v)), F.lit(False)))
    if location:
        out = find_by_location(out, **location)
    return out
