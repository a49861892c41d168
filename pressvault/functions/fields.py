"""Parsers for the feed's delimited multi-valued fields.

Each parser is a single projection built from higher-order array functions
(``filter``/``transform``), so parsing a row never explodes and regroups it:
no shuffle, no Python.

Formats (blocks are separated by ';'):

- themes, organizations, persons: ``value,offset``
- locations: ``type#name#country#adm1#adm2#lat#long#featureid#offset``
- amounts: ``amount,object,offset`` where the object may hold commas
- additional names: ``name,offset`` where the name may hold commas
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressvault.functions.casts import safe_double, safe_int
from pressvault.schema import AMOUNT_TYPE, LOCATION_TYPE, NAME_TYPE

# One trailing ',digits' position offset at the very end of a block.
OFFSET_SUFFIX = r",[0-9]+\z"

# amount (digits and dots), object (any text, commas and newlines allowed),
# offset (digits at the very end).
AMOUNT_BLOCK = r"(?s)^([0-9.]+),(.*),([0-9]+)\z"

# name (any text, commas allowed), offset (digits at the very end).
NAME_BLOCK = r"(?s)^(.*),([0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blocks(c) -> Column:
    """The non-blank ';'-separated blocks of a text column; [] for NULL."""
    return F.filter(F.split(F.coalesce(_col(c), F.lit("")), ";", -1), lambda b: b != F.lit(""))


def distinct_codes(c) -> Column:
    """Distinct block values with one final ',digits' removed, sorted by code point.

    No trimming, case folding or Unicode normalization; a block ',12' yields ''.
    Never NULL: no blocks give [].

    Each non-blank block is stripped on its own with one anchored regular
    expression (compiled once per task); on long theme lists this is several
    times faster than rewriting the whole string with a look-ahead pattern.
    """
    stripped = F.transform(blocks(c), lambda b: F.regexp_replace(b, OFFSET_SUFFIX, ""))
    return F.array_sort(F.array_distinct(stripped))


def _null_when_empty(arr: Column, parsed: Column) -> Column:
    return F.when(F.size(arr) > 0, parsed)


def parse_locations(c) -> Column:
    """One nine-field struct per location block, positional and unrepaired.

    A missing field reads as ''; fields after the ninth are ignored; the two
    administrative codes turn '' into NULL; numbers go through tolerant casts.
    No blocks give NULL.
    """
    bl = blocks(c)
    fields = F.transform(bl, lambda b: F.split(b, "#", -1))

    def to_struct(p: Column) -> Column:
        def f(i: int) -> Column:
            return F.coalesce(F.get(p, i), F.lit(""))

        return F.struct(
            safe_int(f(0)).alias("location_type"),
            f(1).alias("name"),
            f(2).alias("country_code"),
            F.nullif(f(3), F.lit("")).alias("adm1_code"),
            F.nullif(f(4), F.lit("")).alias("adm2_code"),
            safe_double(f(5)).alias("lat"),
            safe_double(f(6)).alias("long"),
            f(7).alias("feature_id"),
            safe_int(f(8)).alias("char_offset"),
        ).cast(LOCATION_TYPE)

    return _null_when_empty(bl, F.transform(fields, to_struct))


def parse_amounts(c) -> Column:
    """``(amount, object, char_offset)`` per amounts block.

    A block that does not match the format (a negative amount, junk) becomes a
    struct of three NULLs and is kept.  No blocks give NULL.
    """
    bl = blocks(c)

    def to_struct(b: Column) -> Column:
        offset = F.regexp_extract(b, AMOUNT_BLOCK, 3)
        matched = offset != F.lit("")
        return F.struct(
            F.when(matched, safe_double(F.regexp_extract(b, AMOUNT_BLOCK, 1))).alias("amount"),
            F.when(matched, F.regexp_extract(b, AMOUNT_BLOCK, 2)).alias("object"),
            F.when(matched, safe_int(offset)).alias("char_offset"),
        ).cast(AMOUNT_TYPE)

    return _null_when_empty(bl, F.transform(bl, to_struct))


def parse_names(c) -> Column:
    """``(name, char_offset)`` per name block, split at the last comma.

    A block without a final ',digits' becomes a struct of two NULLs and is kept;
    repeats are kept.  No blocks give NULL.
    """
    bl = blocks(c)

    def to_struct(b: Column) -> Column:
        offset = F.regexp_extract(b, NAME_BLOCK, 2)
        matched = offset != F.lit("")
        return F.struct(
            F.when(matched, F.regexp_extract(b, NAME_BLOCK, 1)).alias("name"),
            F.when(matched, safe_int(offset)).alias("char_offset"),
        ).cast(NAME_TYPE)

    return _null_when_empty(bl, F.transform(bl, to_struct))


def parse_tone(c) -> Column:
    """Mean tone: the first comma item of the tone list as a double."""
    return safe_double(F.substring_index(_col(c), ",", 1))


def parse_quotes(c) -> Column:
    """Quotations kept whole and unparsed; only '' becomes NULL."""
    return F.nullif(_col(c), F.lit(""))
