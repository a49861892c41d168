"""Data-quality audits of the raw feed.

They report and never repair: malformed location blocks, repeated ids and
whether their copies differ, rows that would fail a load, late deliveries,
ids split across monthly batches, and the archive-versus-feed reconciliation.
Distinct counts over a possibly hot id are done in two aggregation steps so
no single task receives all copies of one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressvault.functions.casts import parse_feed_timestamp
from pressvault.functions.fields import blocks
from pressvault.operators.extract import coerce_columns
from pressvault.operators.relevance import filter_relevant, relevance_condition
from pressvault.schema import FEED_COLUMNS, FEED_TEXT_COLUMNS, LOCATION_TYPE

# Numeric fields of a location block: place in the block and type.
LOCATION_NUMBERS = {"location_type": (1, "int"), "lat": (6, "double"), "long": (7, "double"), "char_offset": (9, "int")}

LOCATION_ARRAY_TYPE = "array<" + LOCATION_TYPE.simpleString() + ">"


def typed_location_blocks(raw: DataFrame) -> DataFrame:
    """Every location block with its numbers typed by position, and the names of those lost.

    A missing field is empty, and a block with an extra field shows its shifted values.
    """
    fields = F.split("block", "#", -1)
    text = [F.coalesce(F.get(fields, F.lit(at - 1)), F.lit("")).alias(name) for name, (at, _) in LOCATION_NUMBERS.items()]
    found = raw.select("gkgrecordid", F.posexplode(blocks("v2locations")).alias("at", "block"))
    return coerce_columns(found.select("gkgrecordid", (F.col("at") + 1).alias("block_no"), *text),
                          {name: kind for name, (_, kind) in LOCATION_NUMBERS.items()})


def audit_location_blocks(raw: DataFrame) -> DataFrame:
    """Location blocks by number of '#'-fields: blocks and rows holding one."""
    sizes = F.transform(blocks("v2locations"), lambda b: F.size(F.split(b, "#", -1)))
    exploded = raw.select(sizes.alias("sizes")).select(
        "sizes", F.posexplode("sizes").alias("pos", "n_fields"))
    first_in_row = F.array_position("sizes", F.col("n_fields")) == F.col("pos") + 1
    return (exploded.groupBy(F.col("n_fields").cast("int").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("n_blocks"),
                 F.count(F.when(first_in_row, 1)).alias("n_rows")))


def row_fingerprint(columns) -> F.Column:
    """A 32-byte SHA-256 fingerprint of text columns, NULL distinct from ''.

    Each value is written with its length in front (``V<len>:<text>``, or
    ``N`` for NULL) before hashing, so the encoding is injective and two rows
    share a fingerprint only if they are equal column by column (barring a
    SHA-256 collision).  Grouping by the fingerprint moves 32 bytes per row
    through the shuffle instead of every text column.
    """
    parts = [F.when(F.col(c).isNull(), F.lit("N"))
              .otherwise(F.concat(F.lit("V"), F.length(c).cast("string"), F.lit(":"), F.col(c)))
             for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def location_block_repairs(raw: DataFrame) -> DataFrame:
    """Every location block that does not have nine fields, with what the
    positional reading stores for it, for review.

    One row per such block of every feed row (repeats kept): the id, delivery
    day, 1-based position among the row's non-blank blocks, field count, the
    raw block, and the parsed type, name, country, latitude, longitude,
    feature id and offset exactly as the archive stores them.  An extra field
    shifts the later values (a ten-field block can store its feature id as
    the longitude); a missing field leaves them blank or NULL.  Row-local: no
    shuffle.
    """
    from pressvault.functions.fields import parse_locations

    parsed = raw.select(
        "gkgrecordid", "partition_date",
        F.arrays_zip(blocks("v2locations").alias("block"),
                     F.coalesce(parse_locations("v2locations"),
                                F.array().cast(LOCATION_ARRAY_TYPE)).alias("m")).alias("z"))
    exploded = parsed.select("gkgrecordid", "partition_date",
                             F.posexplode("z").alias("pos", "e"))
    n_fields = F.size(F.split(F.col("e.block"), "#", -1))
    return (exploded.where(n_fields != 9)
            .select("gkgrecordid", "partition_date",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    n_fields.cast("int").alias("n_fields"),
                    F.col("e.block").alias("block"),
                    *[F.col(f"e.m.{f}").alias(f) for f in
                      ("location_type", "name", "country_code", "lat", "long", "feature_id",
                       "char_offset")]))


def audit_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions, distinct days.

    One pass over the feed.  Versions are compared by fingerprint
    (``row_fingerprint``).  Spark runs the two distinct counts as two
    aggregation steps, (id, value) then id, so an id delivered millions of
    times is combined map-side rather than collected in one task.
    """
    keyed = raw.where(F.col("gkgrecordid").isNotNull()).select(
        "gkgrecordid", row_fingerprint(FEED_TEXT_COLUMNS).alias("version"), "partition_date")
    return (keyed.groupBy("gkgrecordid")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.countDistinct("version").alias("n_versions"),
                 F.countDistinct("partition_date").alias("n_partitions"))
            .where(F.col("n_copies") >= 2)
            .select("gkgrecordid", "n_copies", "n_versions", "n_partitions",
                    (F.col("n_versions") > 1).alias("differs")))


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Rows that would make a load batch fail, with the reason."""
    null_id = F.col("gkgrecordid").isNull()
    bad_date = F.col("date").isNotNull() & parse_feed_timestamp("date").isNull()
    return (raw.where(null_id | bad_date)
            .select(*FEED_COLUMNS,
                    F.when(null_id, F.lit("null_id")).otherwise(F.lit("bad_date")).alias("reason")))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per delivery month: rows, late rows, late rows of another month, max delay."""
    pub_day = F.to_date(parse_feed_timestamp("date"))
    d = raw.select(F.trunc("partition_date", "month").alias("month"),
                   F.col("partition_date").alias("pd"), pub_day.alias("pub"))
    late = F.col("pd") > F.col("pub")
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(late & (F.trunc("pub", "month") != F.col("month")), 1)).alias("n_other_month"),
        F.max(F.when(late, F.datediff("pd", "pub"))).cast("int").alias("max_delay_days"))


def cross_month_duplicates(raw: DataFrame) -> DataFrame:
    """Relevant ids whose copies arrive in partitions of two or more months."""
    per_month = (filter_relevant(raw).where(F.col("gkgrecordid").isNotNull())
                 .groupBy("gkgrecordid", F.trunc("partition_date", "month").alias("m"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_month.groupBy("gkgrecordid")
            .agg(F.min("m").alias("first_month"), F.max("m").alias("last_month"),
                 F.count(F.lit(1)).alias("n_months"), F.sum("n").alias("n_copies"))
            .where(F.col("n_months") >= 2))


def reconcile_archive(raw: DataFrame, articles: DataFrame) -> DataFrame:
    """Per publication month: stored ids gone from the feed, relevant feed ids
    missing from the archive.

    One pass over each table: the feed is aggregated once per id (does the id
    occur at all, and the earliest valid date among its relevant rows), the
    archive contributes (id, month); a full outer join on the id answers both
    questions, and one aggregation per month counts them.
    """
    ts = parse_feed_timestamp("date")
    relevant = relevance_condition()
    feed = (raw.where(F.col("gkgrecordid").isNotNull())
            .groupBy(F.col("gkgrecordid").alias("gkg_record_id"))
            .agg(F.min(F.when(relevant & ts.isNotNull(), ts)).alias("ts"))
            .select("gkg_record_id", F.lit(True).alias("in_feed"),
                    F.trunc(F.to_date("ts"), "month").alias("feed_month")))
    stored = articles.select("gkg_record_id", F.lit(True).alias("stored"),
                             F.trunc(F.to_date("published_at"), "month").alias("stored_month"))
    j = stored.join(feed, "gkg_record_id", "full_outer")
    one, zero = F.lit(1), F.lit(0)
    sides = F.array(
        F.when(F.col("stored_month").isNotNull(), F.struct(
            F.col("stored_month").alias("month"), one.alias("s"),
            F.when(F.col("in_feed").isNull(), one).otherwise(zero).alias("s_gone"),
            zero.alias("f"), zero.alias("f_missing"))),
        F.when(F.col("feed_month").isNotNull(), F.struct(
            F.col("feed_month").alias("month"), zero.alias("s"), zero.alias("s_gone"),
            one.alias("f"),
            F.when(F.col("stored").isNull(), one).otherwise(zero).alias("f_missing"))))
    facts = j.select(F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("x"))
    return (facts.groupBy(F.col("x.month").alias("month"))
            .agg(F.sum("x.s").cast("bigint").alias("n_stored"),
                 F.sum("x.s_gone").cast("bigint").alias("n_stored_not_in_feed"),
                 F.sum("x.f").cast("bigint").alias("n_feed_ids"),
                 F.sum("x.f_missing").cast("bigint").alias("n_feed_not_stored")))
