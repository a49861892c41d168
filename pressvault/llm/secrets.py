"""Credentials in texts: known formats, and strings too random for language.

Known formats are found by pattern.  Other long strings over an encoding's
alphabet pass a battery of tests against the hypothesis that they are language
or an identifier: how evenly they use the alphabet (chi-squared), how often the
kind of character changes (runs), and whether vowels and consonants alternate
(serial correlation).  Strings are reported as long as the expected share of
false ones among strings of their length stays below ``FALSE_SHARE``.

Everything is a column expression over the text; nothing leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of known formats in order: pattern, group whose length counts, least length.
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# A cheap test for texts that can hold a match; a hexadecimal one is always a long run.
HINTS = {"assign": r"(?i)passw|secret|token|api_?key", "access": "AKIA", "hex": r"[0-9a-f]{32}"}
RANDOM = "random"
LEAST_LENGTH = 20
STRING = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}"
FALSE_SHARE = 0.001

# What language and identifiers look like: chance that two letters of a word are
# equal, that the kind of character changes, and correlation of neighbouring vowels.
EQUAL_LETTERS = 0.07
KIND_CHANGES = 0.10
VOWEL_CORRELATION = -0.3

_MARK, _OTHER = "\x01", "\x02"


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """``(start, end, match)`` of leftmost matches that don't overlap, in code points."""
    # Texts with the mark itself get another character there; no pattern holds either.
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, _OTHER), f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK, -1)
    empty = "cast(array() as array<struct<start: int, end: int, match: string>>)"
    scanned = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.expr(empty).alias("found")),
        lambda done, part: F.struct(
            (done.at + F.char_length(part)).alias("at"), (~done.inside).alias("inside"),
            F.when(done.inside, F.concat(done.found, F.array(F.struct(
                done.at.alias("start"), (done.at + F.char_length(part)).alias("end"), part.alias("match")))))
            .otherwise(done.found).alias("found")),
        lambda done: done.found)
    return F.when(text.rlike(hint), scanned).otherwise(F.expr(empty))


def _known(text: Column, kind: str) -> Column:
    """Spans of one known format, as ``(start, kind, end)``."""
    pattern, group, least = FORMATS[kind]
    long_enough = lambda m: F.char_length(F.regexp_extract(m.match, pattern, group)) >= least
    number = F.lit(list(FORMATS).index(kind))
    return F.transform(F.filter(_matches(text, pattern, HINTS[kind]), long_enough), lambda m: F.struct(
        m.start.alias("start"), number.alias("kind"), m.end.alias("end")))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about one percent of itself."""
    x = F.abs(z)
    upper = F.exp(-x * x / 2) / (2.5066 * (0.6817 * x + 0.3183 * F.sqrt(x * x + 6.2832)))
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _chance(s: Column) -> Column:
    """How likely language or an identifier gives a string as random as ``s``."""
    n = F.char_length(s).cast("double")
    letters = F.split(s, "")
    # Pairs of equal characters: the chi-squared sum over the alphabet, up to a constant factor.
    equal = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.char_length(F.replace(s, c, F.lit(""))), F.lit(2.0)), lambda total: (total - n) / 2)
    expected = n * (n - 1) / 2 * EQUAL_LETTERS
    uneven = (expected - equal) / F.sqrt(expected)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(s, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    # A capital that opens a word in mixed case is no change of its own.
    changes = F.char_length(F.regexp_replace(kinds, "(?<=a)ba|^ba", "a")) - 1.0
    runs = (changes - 0.5 - (n - 1) * KIND_CHANGES) / F.sqrt((n - 1) * KIND_CHANGES * (1 - KIND_CHANGES))
    vowels = F.translate(F.regexp_replace(F.lower(s), "[^aeiou]", "0"), "aeiou", "11111")
    share = F.char_length(F.replace(vowels, F.lit("0"), F.lit(""))) / n
    both = F.char_length(F.regexp_replace(vowels, "1(?!1)|0", "")) / (n - 1)
    spread = share * (1 - share)
    serial = (F.when(spread > 0, (both - share * share) / spread).otherwise(0.0) - VOWEL_CORRELATION) * F.sqrt(n)
    return _tail((uneven + runs + serial) / 3 ** 0.5)


def _encoding(s: Column) -> Column:
    """The smallest alphabet that a string fits into."""
    return (F.when(s.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(s.rlike("^[A-Z2-7]+$"), 32).otherwise(64))


def _strings(text: Column) -> Column:
    """Long strings with their test class (encoding and length) and chance."""
    return F.transform(_matches(text, STRING, STRING), lambda m: F.struct(
        m.start.alias("start"), m.end.alias("end"),
        (_encoding(m.match) * 100 + F.floor(2 * F.log2(F.char_length(m.match)))).cast("int").alias("class"),
        F.floor(-4 * F.log10(F.greatest(_chance(m.match), F.lit(1e-75)))).cast("int").alias("rarity")))


def _limits(documents: DataFrame) -> dict[int, int]:
    """For each class the least rarity at which few enough false strings are expected.

    Of m strings m * p are expected to reach a chance of p by accident; that number
    must stay below ``FALSE_SHARE`` of those that do.  Only counts by class and
    rarity, some thousands at most, reach the driver.
    """
    strings = documents.select(F.explode(_strings(F.coalesce("text", F.lit("")))).alias("s")).select("s.class", "s.rarity")
    counts: dict[int, dict[int, int]] = {}
    for row in strings.groupBy("class", "rarity").count().collect():
        counts.setdefault(row["class"], {})[row["rarity"]] = row["count"]
    limits = {}
    for kind, by_rarity in counts.items():
        total, reached = sum(by_rarity.values()), 0
        for rarity in sorted(by_rarity, reverse=True):
            reached += by_rarity[rarity]
            if total * 10 ** (-rarity / 4) <= FALSE_SHARE * reached:
                limits[kind] = rarity
    return limits


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of ``(start, kind, end)`` in order, to the documents.

    Places are code points, end exclusive.  Kinds are numbered: those of
    ``FORMATS`` in order, then random strings; a random string that overlaps a
    known format is left out.  Null and empty texts have none.  A column
    ``secrets`` of the input is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    limits = _limits(documents)
    # A generated column is computed once a row, however often later ones use it.
    once = lambda docs, spans: docs.select(*[c for c in docs.columns if c != "secrets"], F.explode(F.array(spans)).alias("secrets"))
    documents = once(documents, F.array_sort(F.concat(*(_known(text, kind) for kind in FORMATS))))
    if not limits:
        return documents
    least = lambda s: reduce(lambda c, kv: c.when(s["class"] == kv[0], kv[1]), limits.items(), F.when(F.lit(False), 0))
    strings = F.filter(_strings(text), lambda s: (s.rarity >= least(s)) & ~F.exists(
        "secrets", lambda k: (k.start < s.end) & (s.start < k.end)))
    return once(documents, F.array_sort(F.concat("secrets", F.transform(strings, lambda s: F.struct(
        s.start.alias("start"), F.lit(len(FORMATS)).alias("kind"), s.end.alias("end"))))))


def redact_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """The documents with each secret in ``text`` replaced by ``mask``; other columns stay."""
    found = find_secrets(documents)
    cut = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s.start >= a.at, F.concat(a.done, F.col("text").substr(a.at + 1, s.start - a.at), F.lit(mask)))
            .otherwise(a.done).alias("done"), F.greatest(a.at, s.end).alias("at")),
        lambda a: F.concat(a.done, F.col("text").substr(a.at + 1, F.char_length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text"))).drop("secrets")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by known format, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    names = F.array(*map(F.lit, [*FORMATS, RANDOM]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(FORMATS)),
                        F.sha2(listed(F.filter("secrets", lambda s: s.kind < len(FORMATS))), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
