"""Parsing helpers against plain-Python definitions over generated text.

The text is generated for the tests, including deliberately malformed values.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellscope.functions import birth_date, code_int, text_timestamp

CODE_TEXT = st.text(alphabet=" \t0123456789+-.xN\\", max_size=8)


def python_code(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def python_birth(s):
    if s is None or s == "--":
        return None
    try:
        if re.search(r"-.* .*:", s):
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S").date() if re.fullmatch(
                r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s) else None
        head = s[:8]
        return dt.datetime.strptime(head, "%Y%m%d").date() if re.fullmatch(r"\d{8}", head) else None
    except ValueError:
        return None


def python_timestamp(s):
    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f")
    except ValueError:
        return None


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), CODE_TEXT), min_size=50, max_size=200))
def test_code_int_matches_definition(spark, values):
    assert _spark_values(spark, values, code_int) == [python_code(v) for v in values]


DATE_PIECES = st.builds(
    lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
    st.integers(1890, 2100), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", "-", "."]))
BIRTH_TEXT = st.one_of(
    st.none(), st.just("--"), st.just("0"), DATE_PIECES,
    st.builds(lambda d, t: f"{d} {t}", DATE_PIECES, st.sampled_from(["00:00:00", "12:30:45", "7:1:1"])),
    st.builds(lambda d, x: d + x, DATE_PIECES, st.sampled_from(["1234", "x", ""])))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(BIRTH_TEXT, min_size=50, max_size=200))
def test_birth_date_matches_definition(spark, values):
    assert _spark_values(spark, values, birth_date) == [python_birth(v) for v in values]


TIME_TEXT = st.one_of(
    st.none(), st.just(""),
    st.builds(lambda y, mo, d, h, mi, s, ms, tail: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}.{ms:03d}{tail}",
              st.integers(2017, 2019), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
              st.integers(0, 61), st.integers(0, 61), st.integers(0, 999),
              st.sampled_from(["", "000.123", " ", "x"])))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TIME_TEXT, min_size=50, max_size=200))
def test_text_timestamp_matches_definition(spark, values):
    assert _spark_values(spark, values, text_timestamp) == [python_timestamp(v) for v in values]
