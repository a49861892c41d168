"""Tolerant casts: a failure gives NULL instead of failing the batch.

The guards spell out exactly which text is accepted, so the result does not
depend on how lenient the engine's own cast happens to be (Spark, for example,
reads '1d' as a double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional white space, optional sign, ASCII digits.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"

# Decimal text: optional white space and sign, digits with an optional
# fraction or a bare fraction, an optional exponent.  'NaN', 'Infinity',
# '1d' and '' do not match.
DOUBLE_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Feed timestamps: exactly 14 ASCII digits yyyyMMddHHmmss with a valid clock.
TIMESTAMP_PATTERN = r"^[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c) -> Column:
    """32-bit int of integer text; NULL for anything else or on overflow."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), F.trim(c).try_cast("int"))


def safe_double(c) -> Column:
    """Double of plain decimal or exponent text; NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_PATTERN), F.trim(c).try_cast("double"))


def parse_feed_timestamp(c) -> Column:
    """Wall-clock TIMESTAMP_NTZ of ``yyyyMMddHHmmss`` text, with no zone shift.

    Impossible calendar dates (30 February, month 13) and anything that is not
    exactly 14 digits give NULL.
    """
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2),
                                 part(9, 2), part(11, 2), part(13, 2)),
    )
