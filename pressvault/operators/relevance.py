"""Relevance: which feed rows concern the country.

The loose test is the one the archive was built with: a case-sensitive
substring test on the raw text, ``#CI#`` anywhere in the locations or ``.cl``
anywhere in the outlet domain.  It admits look-alikes (``x.club``, a feature
id ``CI``) on purpose, as off-topic stories from national outlets are wanted.
The strict test reads the country field of each location block and the end of
the domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressvault.functions.fields import blocks

DEFAULT_COUNTRY = "CI"
DEFAULT_TLD = "cl"


def location_test(country: str = DEFAULT_COUNTRY) -> Column:
    """Locations mention the country code between '#' separators (NULL fails)."""
    return F.coalesce(F.col("v2locations").contains(f"#{country}#"), F.lit(False))


def outlet_test(tld: str = DEFAULT_TLD) -> Column:
    """The outlet domain contains '.tld' (NULL fails)."""
    return F.coalesce(F.col("sourcecommonname").contains(f".{tld}"), F.lit(False))


def strict_location_test(country: str = DEFAULT_COUNTRY) -> Column:
    """Some location block's third '#'-field equals the country code exactly."""
    return F.exists(blocks("v2locations"),
                    lambda b: F.split_part(b, F.lit("#"), F.lit(3)) == F.lit(country))


def strict_outlet_test(tld: str = DEFAULT_TLD) -> Column:
    """The outlet domain ends with '.tld' (NULL fails)."""
    return F.coalesce(F.col("sourcecommonname").endswith(f".{tld}"), F.lit(False))


def relevance_condition(country: str = DEFAULT_COUNTRY, tld: str = DEFAULT_TLD,
                        strict: bool = False) -> Column:
    """The relevance test as a filter condition.

    The loose form is a bare OR of two substring tests: a NULL side is unknown
    and the other side decides, exactly as a WHERE clause wants, and the bare
    form is what Spark pushes to the Parquet reader as StringContains filters.
    """
    if strict:
        return strict_outlet_test(tld) | strict_location_test(country)
    return (F.col("v2locations").contains(f"#{country}#")
            | F.col("sourcecommonname").contains(f".{tld}"))


def filter_relevant(raw: DataFrame, country: str = DEFAULT_COUNTRY, tld: str = DEFAULT_TLD,
                    strict: bool = False) -> DataFrame:
    """Keep feed rows that mention the country or come from a national outlet.

    The loose form compiles to Parquet ``StringContains`` filters, so it is
    evaluated at the scan, before any shuffle.  NULL-safe: a row passes when
    either test is true.
    """
    return raw.where(relevance_condition(country, tld, strict))


def relevance_breakdown(raw: DataFrame, country: str = DEFAULT_COUNTRY,
                        tld: str = DEFAULT_TLD) -> DataFrame:
    """Per delivery month: rows admitted by location only, outlet only, both, neither."""
    a, b = location_test(country), outlet_test(tld)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return (raw.select(F.trunc("partition_date", "month").alias("month"),
                       a.alias("a"), b.alias("b"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 n(F.col("a") & ~F.col("b")).alias("n_location_only"),
                 n(F.col("b") & ~F.col("a")).alias("n_outlet_only"),
                 n(F.col("a") & F.col("b")).alias("n_both"),
                 n(~F.col("a") & ~F.col("b")).alias("n_neither")))


def outlet_relevance_mix(raw: DataFrame, country: str = DEFAULT_COUNTRY,
                         tld: str = DEFAULT_TLD) -> DataFrame:
    """Per outlet with at least one relevant row: how its rows are admitted.

    Counts rows admitted by the location test only, by the outlet test only,
    by both, and rows not admitted; ``domain_match`` tells whether the outlet
    really ends in ``.tld`` and ``look_alike`` whether it only contains it
    (``x.club``), which makes every row of that outlet relevant by accident.
    Outlets compare exactly; a NULL outlet is one group.  A partial
    aggregation per outlet, so an outlet holding a large share of the feed is
    combined map-side.
    """
    a, b = location_test(country), outlet_test(tld)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    outlet = F.col("outlet")
    contains = F.coalesce(outlet.contains(f".{tld}"), F.lit(False))
    domain = F.coalesce(outlet.endswith(f".{tld}"), F.lit(False))
    counts = (raw.select(F.col("sourcecommonname").alias("outlet"), a.alias("a"), b.alias("b"))
              .groupBy("outlet")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   n(F.col("a") & ~F.col("b")).alias("n_location_only"),
                   n(F.col("b") & ~F.col("a")).alias("n_outlet_only"),
                   n(F.col("a") & F.col("b")).alias("n_both"),
                   n(~F.col("a") & ~F.col("b")).alias("n_neither")))
    return (counts.where(F.col("n_rows") > F.col("n_neither"))
            .select("outlet", "n_rows", "n_location_only", "n_outlet_only", "n_both", "n_neither",
                    domain.alias("domain_match"), (contains & ~domain).alias("look_alike")))
