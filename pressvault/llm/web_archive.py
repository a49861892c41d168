"""WARC archives of web pages: writing with revisit records, and safe reading.

Archives are plain text files with one record after the other.  Reading splits
them over many tasks at every occurrence of the line that opens a record, also
inside payloads.  Each piece then proposes a record with a successor, from its
own length fields; only records that pointer jumping reaches from the start of
the file are real, so a record pasted into a payload is read as payload.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.session import work_dir

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 0
# Rows of up to about 100 bytes that may be sent to every task.
BROADCAST_ROWS = 200_000


def payload_digest(payload: Column) -> Column:
    """Bare base32 SHA-1 of a binary column, as WARC headers give it."""
    hexed = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back; with a broadcast
    hint if it has at most ``BROADCAST_ROWS`` rows."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def write_archive(pages: DataFrame, path: str, least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``(page_id, url, html)`` to the folder ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest ``page_id`` is a response record; the others are revisit records
    without payload that refer to it.  A null payload is an empty one.  Line
    breaks in an address are left out, as they would end its header.  A null
    ``page_id`` is written as an empty one, to which no record refers; if all
    rows with a payload lack an id, each is a response record.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    digest = payload_digest(F.col("html").cast("binary"))
    latest = _written(rows.where(F.octet_length("html") >= least_bytes).groupBy(digest.alias("digest"))
                      .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").select("digest", "response"), "responses")
    again = F.col("response").isNotNull() & ~F.col("response").eqNullSafe(F.col("page_id"))
    size = F.octet_length("html")
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), size.cast("string"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("response").cast("string"), F.lit(">")))
        .otherwise(""),
        F.lit("\r\nContent-Length: "), F.when(again, "0").otherwise(size.cast("string")), F.lit(RECORD_END))
    (rows.withColumn("digest", digest).join(latest, "digest", "left")
     .select(F.concat(header, F.when(again, "").otherwise(F.col("html"))).alias("value"))
     .write.option("lineSep", RECORD_END).text(path))


def _chains(pieces: pd.DataFrame) -> pd.DataFrame:
    """Number the real records of one file and say to which one each piece belongs.

    ``span`` is the distance from a piece to where its record's successor would
    start, null if the piece opens no record.
    """
    pieces = pieces.sort_values(["split", "row"])
    sizes = pieces["size"].to_numpy() + len(MAGIC)
    start = np.cumsum(sizes) - sizes
    n = len(start)
    following = start + pieces["span"].fillna(-1).to_numpy()
    after = np.searchsorted(start, following)
    # n stands for the end of the file, and for successors where no piece starts.
    after[start[np.minimum(after, n - 1)] != following] = n
    after = np.append(after, n)
    reached = np.zeros(n + 1, bool)
    # The first piece is what lies before the opening line: nothing.
    reached[1 if n > 1 and sizes[0] == len(MAGIC) else n] = True
    for _ in range(n.bit_length() + 1):
        reached[after[reached]] = True
        after = after[after]
    record = np.cumsum(reached[:n])
    parts = np.bincount(record, minlength=1)[record]
    return pieces[["file", "split", "row"]].assign(record=record, opens=reached[:n], parts=parts)[record > 0]


def read_archive(spark: SparkSession, path: str, keep: Callable[[Column], Column] = lambda payload: payload
                 ) -> DataFrame:
    """``(record_id, record_type, refers_to, digest, length, payload)`` of each record.

    ``digest`` and ``length`` are those of the full payload by the header, and
    ``payload`` is what the record itself holds.  ``keep`` says what to make of
    the payload, a binary column, where it is read; so a digest or a size can be
    had without moving payloads.  Only the lengths of a file's pieces meet in one
    task.  A file that doesn't start with a record has none; a record cut off at
    the end of a file keeps what is there.
    """
    header = F.substring_index("value", RECORD_END, 1)
    field = lambda name: F.regexp_extract(F.col("header"), rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    place = ["file", "split", "row"]
    # Row numbers grow within a task, and a task reads a split from front to back.
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), "value", header.alias("header"))
    head = F.octet_length("header") + len(RECORD_END)
    span = head + field("Content-Length").try_cast("long") + len(RECORD_END) + len(MAGIC)
    index = pieces.select(*place, F.octet_length("value").cast("long").alias("size"), span.alias("span"))
    marks = index.groupBy("file").applyInPandas(
        _chains, "file string, split long, row long, record long, opens boolean, parts long")
    folder = work_dir(spark, "records")
    marks.write.parquet(folder)
    marks = spark.read.schema(marks.schema).parquet(folder)

    def described(records: DataFrame) -> DataFrame:
        body = F.substring(F.col("value").cast("binary"), head + 1, field("Content-Length").try_cast("int"))
        return records.select(
            field("WARC-Record-ID").alias("record_id"), field("WARC-Type").alias("record_type"),
            F.nullif(field("WARC-Refers-To"), F.lit("")).alias("refers_to"),
            F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
            field("WARC-Payload-Length").try_cast("long").alias("length"), keep(body).alias("payload"), *place)

    # The list of records grows with the archive, so it is never broadcast.
    single = described(pieces).join(marks.where("parts = 1").select(*place).hint("merge"), place)
    several = _written(marks.where("parts > 1").select(*place, "record"), "split-records")
    joined = (pieces.join(several, place).groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("split", "row", "value"))).alias("parts"))
              .select("file", F.col("parts")[0]["split"].alias("split"), F.col("parts")[0]["row"].alias("row"),
                      F.array_join("parts.value", MAGIC).alias("value"))
              .withColumn("header", header))
    return single.unionByName(described(joined)).drop(*place)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each page's record."""
    path = work_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    measured = read_archive(spark, path, lambda p: F.struct(payload_digest(p).alias("digest"),
                                                            F.octet_length(p).cast("long").alias("bytes")))
    # A revisit record holds no payload; its header describes the one it refers to.
    own = F.col("record_type") == "response"
    return measured.select(
        page("record_id").alias("page_id"), F.when(own, F.col("payload.bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(own, F.col("payload.digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
