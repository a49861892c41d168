"""Readers and writers: the feed, the archive, the ledgers, staging and export."""

from pressvault.sources.archive import adopt_archive, append_articles, read_archive
from pressvault.sources.export import export_json_lines
from pressvault.sources.feed import filter_partition_range, read_feed, scan_records
from pressvault.sources.ledger import read_ledger, write_ledger
from pressvault.sources.staging import stage_batch

__all__ = [
    "adopt_archive",
    "append_articles",
    "export_json_lines",
    "filter_partition_range",
    "read_archive",
    "read_feed",
    "read_ledger",
    "scan_records",
    "stage_batch",
    "write_ledger",
]
