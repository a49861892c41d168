"""Field parsers on single values, including malformed ones.

The inputs are made up for the tests, some deliberately corrupted to exercise
the tolerant parsing; the ten-field place is a row of the test tables.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pressvault.functions import (
    distinct_codes,
    parse_amounts,
    parse_feed_timestamp,
    parse_locations,
    parse_names,
    parse_quotes,
    parse_tone,
    safe_double,
    safe_int,
)


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "c string")
    return df.select(expr(F.col("c")).alias("v")).collect()[0]["v"]


def as_lists(v):
    if v is None:
        return None
    return [list(x) if x is not None else None for x in v]


@pytest.mark.parametrize("text,expected", [
    ("B,10;A,20;B,99;", ["A", "B"]),
    (None, []),
    (";;", []),
    ("", []),
    (",12;A", ["", "A"]),
    ("Acme, Inc,5;A,1,2", ["A,1", "Acme, Inc"]),
    ("Acme,1;ACME,2", ["ACME", "Acme"]),
    (";;X,1;;;Y;", ["X", "Y"]),
    ("Ñu,3;Nu,4;Ñu", ["Nu", "Ñu"]),
])
def test_distinct_codes(spark, text, expected):
    assert one(spark, distinct_codes, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1#Chile#CI#CI##-30#-71#CI#12;", [[1, "Chile", "CI", "CI", None, -30.0, -71.0, "CI", 12]]),
    ("4#Town", [[4, "Town", "", None, None, None, None, "", None]]),
    ("", None),
    (None, None),
    ("4#Alto Marhotel, , Alto Marhotel#CI#CI#CI02#-26.5174#-71.3242#2463463#CI#5583",
     [[4, "Alto Marhotel, , Alto Marhotel", "CI", "CI", "CI02", -26.5174, -71.3242, "2463463", None]]),
    ("x#A#CI#B#C#n/a#NaN#F#99999999999", [[None, "A", "CI", "B", "C", None, None, "F", None]]),
])
def test_parse_locations(spark, text, expected):
    assert as_lists(one(spark, parse_locations, text)) == expected


@pytest.mark.parametrize("text,expected", [
    ("2.5,tons, of ore,40;3,,7", [[2.5, "tons, of ore", 40], [3.0, "", 7]]),
    ("-5,debt,9;junk", [[None, None, None], [None, None, None]]),
    ("1.2.3,x,99999999999", [[None, "x", None]]),
    (None, None),
    ("4,multi\nline,5", [[4.0, "multi\nline", 5]]),
])
def test_parse_amounts(spark, text, expected):
    assert as_lists(one(spark, parse_amounts, text)) == expected


@pytest.mark.parametrize("text,expected", [
    ("Doe, Jane,8;Doe, Jane,8", [["Doe, Jane", 8], ["Doe, Jane", 8]]),
    ("no offset", [[None, None]]),
    (";", None),
])
def test_parse_names(spark, text, expected):
    assert as_lists(one(spark, parse_names, text)) == expected


@pytest.mark.parametrize("text,expected", [
    ("-3.25,1,4.25", -3.25), ("1d,2", None), ("", None), (None, None), ("NaN", None),
    (" +7 ,x", 7.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("Infinity", None),
])
def test_parse_tone(spark, text, expected):
    assert one(spark, parse_tone, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" 7 ", 7), ("1.5", None), ("1e3", None), ("2147483648", None), ("-2147483648", -2147483648),
    ("+3", 3), ("", None), ("abc", None),
])
def test_safe_int(spark, text, expected):
    assert one(spark, safe_int, text) == expected


def test_safe_double_rejects_words(spark):
    assert one(spark, safe_double, "n/a") is None
    assert one(spark, safe_double, "-1.5E-2") == -0.015


@pytest.mark.parametrize("text,expected", [
    ("20240908003000", dt.datetime(2024, 9, 8, 0, 30)),
    ("20240230000000", None),
    ("20241301000000", None),
    ("20240101240000", None),
    ("20240101235960", None),
    ("2024010123595", None),
    ("20240101 23595", None),
    ("20240229235959", dt.datetime(2024, 2, 29, 23, 59, 59)),
    (None, None),
])
def test_parse_feed_timestamp(spark, text, expected):
    assert one(spark, parse_feed_timestamp, text) == expected


def test_parse_quotes(spark):
    assert one(spark, parse_quotes, "") is None
    assert one(spark, parse_quotes, "  ") == "  "
    assert one(spark, parse_quotes, "río “agua”") == "río “agua”"


def test_parsers_never_raise_on_junk(spark):
    junk = ["#;#;#", ";;;,,,", "\u0000", "#" * 40, "9" * 60, ",", "é,1;é,2", "a\nb,3"]
    df = spark.createDataFrame([(j,) for j in junk], "c string")
    out = df.select(distinct_codes("c"), parse_locations("c"), parse_amounts("c"),
                    parse_names("c"), parse_tone("c"), parse_feed_timestamp("c"))
    assert out.count() == len(junk)
