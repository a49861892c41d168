"""Licence notices in texts, found by ordered rules.

Rules are regular expressions over a text's words, each tied to one keyword.  Only texts
with a keyword are looked at, and only around it.  A match that lies within that of a
stronger rule is suppressed.  Everything runs in Spark's own functions, row by row:
no shuffle and no Python workers.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are cut here after A-Z became a-z, so they hold a-z, 0-9 and all other alphabets.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose every place is reported, whatever other rules find there.
PHRASES = [
    ("mit", "mit @license"),
    ("apache", "apache @license"),
    ("gpl", "general public @license"),
]

# Licences by their public short identifiers, with the names that texts give them.
# "@" stands before the keyword of a rule.
LICENCES = [
    ("AFL-3.0", "academic free @license(?: version| v)? 3 0"),
    ("AGPL-3.0", "(?:gnu )?affero general public @license(?:(?: version| v)? ?v?3(?: 0)?)?"),
    ("Apache-1.1", "apache software @license(?: version)? v?1 1"),
    ("Apache-2.0", "apache @license(?: version)? v?2(?: 0)?"),
    ("APSL-2.0", "apple public source @license(?: version)? 2 0"),
    ("Artistic-1.0", "artistic @license(?: version)? 1 0"),
    ("Artistic-2.0", "artistic @license(?: version)? 2 0"),
    ("BlueOak-1.0.0", "blue oak model @license(?: 1 0 0)?"),
    ("BSD-1-Clause", "(?:bsd 1|1|one) clause (?:bsd )?@license"),
    ("BSD-2-Clause", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) @license"),
    ("BSD-3-Clause", "(?:new bsd|revised bsd|modified bsd|bsd 3 clause|3 clause bsd|three clause bsd) @license"),
    ("BSD-4-Clause", "(?:original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd) @license"),
    ("BSL-1.0", "boost software @license(?: version)?(?: 1 0)?"),
    ("BUSL-1.1", "business source @license(?: version)?(?: 1 1)?"),
    ("CC0-1.0", "(?:creative commons )?@cc0(?: 1 0)?(?: universal)?"),
    ("CC-BY-3.0", "@cc by 3 0"),
    ("CC-BY-3.0", "creative @commons attribution 3 0"),
    ("CC-BY-4.0", "@cc by 4 0"),
    ("CC-BY-4.0", "creative @commons attribution 4 0"),
    ("CC-BY-NC-3.0", "@cc by nc 3 0"),
    ("CC-BY-NC-3.0", "creative @commons attribution non ?commercial 3 0"),
    ("CC-BY-NC-4.0", "@cc by nc 4 0"),
    ("CC-BY-NC-4.0", "creative @commons attribution non ?commercial 4 0"),
    ("CC-BY-NC-ND-4.0", "@cc by nc nd 4 0"),
    ("CC-BY-NC-ND-4.0", "creative @commons attribution non ?commercial no ?deriv(?:ative)?s 4 0"),
    ("CC-BY-NC-SA-4.0", "@cc by nc sa 4 0"),
    ("CC-BY-NC-SA-4.0", "creative @commons attribution non ?commercial share ?alike 4 0"),
    ("CC-BY-ND-4.0", "@cc by nd 4 0"),
    ("CC-BY-ND-4.0", "creative @commons attribution no ?deriv(?:ative)?s 4 0"),
    ("CC-BY-SA-3.0", "@cc by sa 3 0"),
    ("CC-BY-SA-3.0", "creative @commons attribution share ?alike 3 0"),
    ("CC-BY-SA-4.0", "@cc by sa 4 0"),
    ("CC-BY-SA-4.0", "creative @commons attribution share ?alike 4 0"),
    ("CDDL-1.0", "common development and distribution @license(?: version)?(?: 1 0)?"),
    ("CECILL-2.1", "@cecill(?: free software license agreement)?(?: version| v)? ?2 1"),
    ("CPL-1.0", "common public @license(?: version)?(?: 1 0)?"),
    ("ECL-2.0", "educational community @license(?: version)?(?: 2 0)?"),
    ("EPL-1.0", "eclipse public @license(?: version| v)? ?v?1(?: 0)?"),
    ("EPL-2.0", "eclipse public @license(?: version| v)? ?v?2(?: 0)?"),
    ("Elastic-2.0", "elastic @license(?: version)?(?: 2 0)?"),
    ("EUPL-1.2", "european union public @licence(?: version| v)? ?v?1 2"),
    ("GFDL-1.3", "(?:gnu )?free documentation @license(?: version)?(?: 1 3)?"),
    ("GPL-1.0", "(?:gnu )?general public @license(?: version| v)? ?v?1(?: 0)?"),
    ("GPL-2.0", "(?:gnu )?general public @license(?: version| v)? ?v?2(?: 0)?"),
    ("GPL-3.0", "(?:gnu )?general public @license(?: version| v)? ?v?3(?: 0)?"),
    ("IPL-1.0", "ibm public @license(?: version)?(?: 1 0)?"),
    ("ISC", "isc @license"),
    ("LGPL-2.1", "(?:gnu )?lesser general public @license(?: version| v)? ?v?2 1"),
    ("LGPL-3.0", "(?:gnu )?lesser general public @license(?: version| v)? ?v?3(?: 0)?"),
    ("LPPL-1.3c", "latex project public @license(?: version)?(?: 1 3c?)?"),
    ("MIT", "(?:mit|expat|x11) @license"),
    ("MIT-0", "mit no attribution @license"),
    ("MPL-1.1", "mozilla public @license(?: version| v)? ?v?1 1"),
    ("MPL-2.0", "mozilla public @license(?: version| v)? ?v?2(?: 0)?"),
    ("MS-PL", "microsoft public @license"),
    ("MS-RL", "microsoft reciprocal @license"),
    ("MulanPSL-2.0", "mulan permissive software @license(?: version)?(?: v?2)?"),
    ("NCSA", "(?:university of illinois )?ncsa open source @license"),
    ("ODbL-1.0", "open (?:data commons )?(?:open )?database @license(?: v?1 0)?"),
    ("ODC-By-1.0", "open data commons attribution @license(?: v?1 0)?"),
    ("OFL-1.1", "(?:sil )?open font @license(?: version)?(?: 1 1)?"),
    ("OSL-3.0", "open software @license(?: version| v)?(?: 3 0)?"),
    ("PDDL-1.0", "public domain dedication and @license(?: v?1 0)?"),
    ("PHP-3.01", "php @license(?: version)?(?: 3 01)?"),
    ("PostgreSQL", "postgresql @license"),
    ("PSF-2.0", "python software foundation @license(?: version)?(?: 2)?"),
    ("QPL-1.0", "q public @license(?: version)?(?: 1 0)?"),
    ("SSPL-1.0", "server side public @license(?: version)?(?: v?1)?"),
    ("Unlicense", "(?:the )?@unlicense"),
    ("UPL-1.0", "universal permissive @license(?: version)?(?: v?1 0)?"),
    ("W3C", "w3c software (?:notice and )?@license"),
    ("WTFPL", "@wtfpl"),
    ("Zlib", "(?:zlib|zlib libpng) @license"),
    ("ZPL-2.1", "zope public @license(?: version)?(?: 2 1)?"),
]

# How a text refers to a licence, strongest first: the words around its name or identifier
# and how sure the reference is.  A rule is made for each licence and form.
FORMS = [
    (1.0, "spdx license @identifier {id}"),
    (0.9, "(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{name}"),
    (0.8, "(?:opensource|spdx) org @licenses (?:by name )?{id}"),
    (0.6, "{name}"),
]

# Words that a rule may cover on either side of its keyword.
REACH = 16


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float
    always: bool


def rule(label: str, text: str, confidence: float, always: bool = False) -> Rule:
    """A rule from a regular expression over lower-case words with one blank between them
    and ``@`` before the one that is its keyword."""
    return Rule(label, re.search(r"@(\w+)", text)[1], f"(?<= )(?:{text.replace('@', '[|]')})(?= )", confidence, always)


def license_rules() -> list[Rule]:
    """All rules, strongest first."""
    rules = {rule(label, phrase, 0.5, True) for label, phrase in PHRASES}
    for confidence, form in FORMS:
        for label, name in LICENCES:
            short = re.sub(r"[^a-z0-9]+", " ", label.lower())
            rules.add(rule(label, form.format(id=short, name=name), confidence))
    return sorted(rules, key=lambda r: (-r.confidence, r.label, r.pattern))


def _once(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row, however often later ones use it."""
    return docs.select("*", F.explode(F.array(value)).alias(name))


def _rule_table(rules: list[Rule]) -> Column:
    """Rules by keyword, as a constant map."""
    by_keyword: dict[str, list[Column]] = {}
    for r in rules:
        by_keyword.setdefault(r.keyword, []).append(F.struct(
            F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"), F.lit(r.confidence).alias("confidence"),
            F.lit(r.always).alias("always")))
    return F.create_map(*[c for word, found in by_keyword.items() for c in (F.lit(word), F.array(*found))])


def find_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``notices`` to documents with a ``text``.

    ``notices`` lists what rules match as ``(label, first_word, n_words, confidence, always)``,
    by position, words counted from 0.  A match within that of a surer rule, or within a
    longer one of an equally sure rule, is left out, but for rules marked ``always``.  Null
    and empty texts have no words and no notices.  Other columns and repeated rows are kept;
    columns with the names of the new ones are replaced.
    """
    rules = license_rules() if rules is None else rules
    keywords = sorted({r.keyword for r in rules})
    kept = [c for c in docs.columns if c not in ("n_words", "notices")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text"))
    # Lower case changes other alphabets too, but neither where words end nor a rule's letters.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    rows = _once(rows, "words", words).drop("text")

    def passage(at: Column) -> Column:
        """A keyword with its neighbours, marked by a bar and closed by blanks."""
        before = F.slice("words", F.greatest(at - REACH, F.lit(0)) + 1, F.least(at, F.lit(REACH)))
        return F.struct(at.alias("at"), F.get("words", at).alias("word"), F.concat(
            F.lit(" "), F.concat_ws(" ", before), F.when(at > 0, " ").otherwise(""), F.lit("|"),
            F.concat_ws(" ", F.slice("words", at + 1, REACH)), F.lit(" ")).alias("passage"))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: F.get("words", at).isin(keywords))
    has_keyword = F.arrays_overlap("words", F.array(*map(F.lit, keywords)))
    rows = _once(rows.withColumn("n_words", F.size("words").cast("long")), "passages",
                 F.when(has_keyword, F.transform(places, passage))).drop("words")

    def matches(place: Column) -> Column:
        """What the keyword's rules match around it."""
        def match(entry: Column) -> Column:
            found = F.regexp_substr(place["passage"], entry["pattern"])
            blanks = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
            return F.struct(entry["label"].alias("label"),
                            (place["at"] - blanks(F.substring_index(found, "|", 1))).cast("long").alias("first_word"),
                            (blanks(found) + 1).cast("long").alias("n_words"),
                            entry["confidence"].alias("confidence"), entry["always"].alias("always"))

        return F.filter(F.transform(F.element_at(_rule_table(rules), place["word"]), match), lambda m: m["n_words"].isNotNull())

    rows = _once(rows, "found", F.transform("passages", matches)).drop("passages")

    def covered(notice: Column, other: Column) -> Column:
        """``other`` holds all of ``notice`` and is surer, or as sure and longer."""
        end = lambda n: n["first_word"] + n["n_words"]
        return ((other["first_word"] <= notice["first_word"]) & (end(other) >= end(notice))
                & ((other["confidence"] > notice["confidence"])
                   | (other["confidence"] == notice["confidence"]) & (other["n_words"] > notice["n_words"])))

    def strongest(notices: Column, at: Column) -> Column:
        # Matches around keywords further away can't overlap.
        near = F.flatten(F.slice("found", F.greatest(at - 2 * REACH, F.lit(0)) + 1, 4 * REACH + 1))
        return F.filter(notices, lambda n: n["always"] | ~F.exists(near, lambda other: covered(n, other)))

    notices = F.flatten(F.transform("found", strongest))
    empty = F.array().cast("array<struct<label:string,first_word:bigint,n_words:bigint,confidence:double,always:boolean>>")
    return rows.select("row.*", "n_words", F.coalesce(notices, empty).alias("notices"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document: where three common phrases stand, and all labels found."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs).drop("text")
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    phrases = F.filter("notices", lambda n: n["always"])
    places = F.transform("phrases", lambda n: n["first_word"])
    return _once(found, "phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["confidence"])), F.lit(0.0)).alias("score"))
