"""Field extraction: typed archive columns from the feed's raw text.

Each ``extract_*`` function adds typed columns beside the raw ones with one
projection of built-in expressions (no shuffle, no Python).  ``curate_rows``
applies all of them to deduplicated winners and yields archive rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressvault.functions.casts import parse_feed_timestamp, safe_double, safe_int
from pressvault.functions.fields import (
    distinct_codes,
    parse_amounts,
    parse_locations,
    parse_names,
    parse_quotes,
    parse_tone,
)
from pressvault.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA, DEFAULT_BATCH_ID


def extract_header(raw: DataFrame) -> DataFrame:
    """Id, raw and parsed publication time, validity flag, source type, outlet, URL."""
    published = parse_feed_timestamp("date")
    return raw.select(
        F.col("gkgrecordid").alias("gkg_record_id"),
        F.col("date"),
        published.alias("published_at"),
        (F.col("date").isNotNull() & published.isNull()).alias("date_invalid"),
        F.col("sourcecollectionidentifier").alias("media_type"),
        F.col("sourcecommonname").alias("media_outlet"),
        F.col("documentidentifier").alias("url"),
    )


def extract_tone(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", F.col("v2tone").alias("tone_raw"),
                      parse_tone("v2tone").alias("tone_avg"))


def extract_themes(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", "v2themes", distinct_codes("v2themes").alias("theme_codes"))


def extract_organizations(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", "v2organizations",
                      distinct_codes("v2organizations").alias("organization_names"))


def extract_persons(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", "v2persons", distinct_codes("v2persons").alias("person_names"))


def extract_locations(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", "v2locations",
                      parse_locations("v2locations").alias("location_mentions"))


def extract_amounts(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", "amounts", parse_amounts("amounts").alias("mentioned_amounts"))


def extract_quotes(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", parse_quotes("quotations").alias("mentioned_quotes"))


def extract_names(raw: DataFrame) -> DataFrame:
    return raw.select("gkgrecordid", "allnames", parse_names("allnames").alias("additional_names"))


def coerce_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type dirty text columns as int or double: a bad value becomes NULL, its row stays.

    ``lost`` names the columns, in the order given, whose text was not empty but
    did not convert.
    """
    casters = {"int": safe_int, "double": safe_double}
    lost = F.array_compact(F.array(*(
        F.when((F.col(c) != "") & casters[t](c).isNull(), F.lit(c)) for c, t in types.items())))
    return df.withColumns({**{c: casters[t](c) for c, t in types.items()}, "lost": lost})


def _timestamp_literal(value) -> F.Column:
    if value is None:
        return F.localtimestamp()
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def article_columns(loaded_at=None, batch_id: str = DEFAULT_BATCH_ID) -> list:
    """The 17 archive columns as expressions over one feed row."""
    exprs = {
        "gkg_record_id": F.col("gkgrecordid"),
        "published_at": parse_feed_timestamp("date"),
        "media_type": F.col("sourcecollectionidentifier"),
        "media_outlet": F.col("sourcecommonname"),
        "url": F.col("documentidentifier"),
        "title": F.lit(None).cast("string"),
        "tone_avg": parse_tone("v2tone"),
        "tone_raw": F.col("v2tone"),
        "theme_codes": distinct_codes("v2themes"),
        "organization_names": distinct_codes("v2organizations"),
        "person_names": distinct_codes("v2persons"),
        "location_mentions": parse_locations("v2locations"),
        "mentioned_amounts": parse_amounts("amounts"),
        "mentioned_quotes": parse_quotes("quotations"),
        "additional_names": parse_names("allnames"),
        "loaded_at": _timestamp_literal(loaded_at),
        "extraction_batch_id": F.lit(batch_id).cast("string"),
    }
    return [exprs[c].cast(ARTICLE_SCHEMA[c].dataType).alias(c) for c in ARTICLE_COLUMNS]


def curate_rows(winners: DataFrame, loaded_at=None, batch_id: str = DEFAULT_BATCH_ID) -> DataFrame:
    """Archive rows from deduplicated winners: one projection, no shuffle."""
    return winners.select(*article_columns(loaded_at, batch_id))
