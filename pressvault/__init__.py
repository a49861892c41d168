"""pressvault: a Spark-native archive of country-relevant news metadata.

The package turns a date-partitioned feed of news-metadata records into a
curated, typed archive (one row per record id), loads it idempotently through
monthly backfills, daily catch-ups or a file stream, and answers research
questions over the archive with plain DataFrame operations.

Layout:

- ``schema``      explicit StructTypes of the feed, the archive and the ledgers
- ``functions``   column expressions: tolerant casts and the field parsers
- ``sources``     readers and writers: feed, archive, ledgers, staging, export
- ``operators``   DataFrame -> DataFrame building blocks (filters, dedup,
                  extraction, lookups, tagging, catalogs, reports, graphs)
- ``plans``       load jobs (range load, backfill, catch-up, rebuild) and the
                  ready-to-run jobs over a folder of tables
- ``streaming``   Structured Streaming ingestion and running counts
"""

__version__ = "0.1.0"
