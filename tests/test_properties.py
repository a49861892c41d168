"""Property tests: parsers against small Python models on generated text,
results independent of partitioning, and loads that are idempotent.

All generated text is made up for the tests.
"""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressvault.functions import (
    distinct_codes,
    parse_amounts,
    parse_locations,
    parse_names,
    parse_tone,
)
from pressvault.plans import load as loads
from pressvault.plans import tables as tb
from pressvault.plans.jobs import curate

INT = re.compile(r"\s*[+-]?[0-9]+\s*")
DOUBLE = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
ALPHABET = "ab;,#.-+ 019é\n"
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=40)), min_size=20, max_size=60)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def m_int(s):
    if not INT.fullmatch(s):
        return None
    v = int(s.strip())
    return v if -2**31 <= v < 2**31 else None


def m_double(s):
    return float(s.strip()) if DOUBLE.fullmatch(s) else None


def blocks(s):
    return [b for b in (s or "").split(";") if b != ""]


def m_codes(s):
    return sorted({re.sub(r",[0-9]+\Z", "", b) for b in blocks(s)})


def m_locations(s):
    out = []
    for b in blocks(s):
        f = b.split("#")
        g = [f[i] if i < len(f) else "" for i in range(9)]
        out.append((m_int(g[0]), g[1], g[2], g[3] or None, g[4] or None, m_double(g[5]),
                    m_double(g[6]), g[7], m_int(g[8])))
    return out or None


def m_amounts(s):
    out = []
    for b in blocks(s):
        m = re.fullmatch(r"([0-9.]+),(.*),([0-9]+)", b, re.S)
        out.append((m_double(m.group(1)), m.group(2), m_int(m.group(3))) if m
                   else (None, None, None))
    return out or None


def m_names(s):
    out = []
    for b in blocks(s):
        m = re.fullmatch(r"(.*),([0-9]+)", b, re.S)
        out.append((m.group(1), m_int(m.group(2))) if m else (None, None))
    return out or None


def m_tone(s):
    return None if s is None else m_double(s.split(",")[0])


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def run(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(expr(F.col("c")).alias("v")).collect()

    def plain(v):
        if v is None:
            return None
        if isinstance(v, list):
            return [plain(x) for x in v]
        if hasattr(v, "asDict"):
            return tuple(v)
        return v

    return [plain(r["v"]) for r in rows]


@SETTINGS
@given(texts=TEXTS)
def test_codes_match_model(spark, texts):
    for t, got in zip(texts, run(spark, distinct_codes, texts)):
        assert got == m_codes(t), t


@SETTINGS
@given(texts=TEXTS)
def test_locations_match_model(spark, texts):
    for t, got in zip(texts, run(spark, parse_locations, texts)):
        assert same(got, m_locations(t)), t


@SETTINGS
@given(texts=TEXTS)
def test_amounts_match_model(spark, texts):
    for t, got in zip(texts, run(spark, parse_amounts, texts)):
        assert same(got, m_amounts(t)), t


@SETTINGS
@given(texts=TEXTS)
def test_names_match_model(spark, texts):
    for t, got in zip(texts, run(spark, parse_names, texts)):
        assert same(got, m_names(t)), t


@SETTINGS
@given(texts=TEXTS)
def test_tone_matches_model(spark, texts):
    for t, got in zip(texts, run(spark, parse_tone, texts)):
        assert same(got, m_tone(t)), t


def test_curation_does_not_depend_on_partitioning(spark, odd_dir):
    feed = tb.feed(spark, odd_dir)
    loaded_at = dt.datetime(2027, 1, 1)

    def rows(df):
        return sorted(tuple(str(x) for x in r) for r in df.collect())

    one = rows(curate(feed.repartition(1), loaded_at))
    many = rows(curate(feed.repartition(7, "v2tone"), loaded_at))
    assert one == many


def test_loading_twice_equals_loading_once(spark, odd_dir, tmp_path):
    feed = tb.feed(spark, odd_dir)
    archive = str(tmp_path / "archive")
    base = tb.table_path(odd_dir, tb.ARCHIVE)
    kwargs = dict(loaded_at=dt.datetime(2027, 1, 1), base_path=base)
    first, n1 = loads.load_range(feed, archive, "2016-01-01", "2016-03-31",
                                 run_dir=str(tmp_path / "r1"), **kwargs)
    added = first.count()
    second, n2 = loads.load_range(feed, archive, "2016-01-01", "2016-03-31",
                                  run_dir=str(tmp_path / "r2"), **kwargs)
    assert second.count() == 0
    assert n1 == n2
    from pressvault.sources.archive import read_archive

    stored = read_archive(spark, archive, base)
    assert stored.count() == spark.read.parquet(base).count() + added
    assert stored.select("gkg_record_id").distinct().count() == stored.count()
