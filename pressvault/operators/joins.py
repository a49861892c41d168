"""Join helpers: broadcasts behind a measured size bound, and the key probe
that keeps the archive insert-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Batch keys up to this many are broadcast to pre-filter the stored keys
# before the anti-join; larger batches use a plain shuffled anti-join.
BROADCAST_KEY_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The size is measured, not assumed: a bounded count (``limit(max_rows + 1)``)
    decides.  Beyond the bound the plain DataFrame is returned and the join
    stays a shuffle join, so a table that outgrows its expected size costs
    a shuffle instead of exhausting executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def new_records(batch: DataFrame, stored: DataFrame, key: str = "gkgrecordid",
                stored_key: str = "gkg_record_id", max_keys: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose key no stored row holds (first writer wins).

    Every stored key is checked, whatever month it was stored under.  When the
    batch is known to hold at most ``max_keys`` keys (a bound the caller has
    measured) within ``BROADCAST_KEY_LIMIT``, the batch keys are broadcast to
    cut the stored keys down with a map-side semi-join first, so the archive's
    key column is scanned but never shuffled whole.  Without such a bound, a
    shuffled anti-join handles any size.
    """
    stored_keys = stored.select(F.col(stored_key).alias(key))
    if max_keys is not None and max_keys <= BROADCAST_KEY_LIMIT:
        batch_keys = F.broadcast(batch.select(key))
        stored_keys = stored_keys.join(batch_keys, key, "left_semi")
    return batch.join(stored_keys, key, "left_anti")
