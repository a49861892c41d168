"""Column expressions: tolerant casts and the parsers of the feed's delimited fields.

Everything here returns a pyspark Column built from built-in functions, so it
runs inside the JVM (no Python UDFs) and never raises on dirty text under ANSI
mode: a value that does not parse becomes NULL and the row survives.
"""

from pressvault.functions.casts import parse_feed_timestamp, safe_double, safe_int
from pressvault.functions.fields import (
    blocks,
    distinct_codes,
    parse_amounts,
    parse_locations,
    parse_names,
    parse_quotes,
    parse_tone,
)

__all__ = [
    "blocks",
    "distinct_codes",
    "parse_amounts",
    "parse_feed_timestamp",
    "parse_locations",
    "parse_names",
    "parse_quotes",
    "parse_tone",
    "safe_double",
    "safe_int",
]
