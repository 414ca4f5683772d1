"""Hand-worked cases for code parsing, dates, rounding and categories.

All codes, birthdays and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from cellscope.functions import (
    age_years,
    arrival_hour,
    birth_date,
    code_int,
    is_blank,
    pct_points,
    text_timestamp,
    whole_hours_between,
)
from cellscope.operators.categories import CATEGORIES, CATEGORY_ORDER, category_flags


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_code_int(spark):
    vals = ["09", " 9", "9 ", "", "\\N", None, "9.5", "023", "+4", "-3", "abc", "99999999999"]
    assert one_col(spark, vals, code_int) == [9, 9, 9, None, None, None, None, 23, 4, -3, None, None]


def test_is_blank(spark):
    assert one_col(spark, ["", "  ", None, "a", " a "], is_blank) == [True, True, True, False, False]


def test_birth_date_forms(spark):
    vals = ["19850612", "1985-06-12 10:11:12", "1985-06-12", "--", None, "0", "19850231",
            "1985.06.12", "198506121234", "2099-01-01 00:00:00"]
    got = one_col(spark, vals, birth_date)
    assert got == [dt.date(1985, 6, 12), dt.date(1985, 6, 12), None, None, None, None, None, None,
                   dt.date(1985, 6, 12), dt.date(2099, 1, 1)]


def test_age_uses_365_day_years(spark):
    # 2018-06-01 minus 2000-06-05 is 6570 days = exactly 18 x 365: age 18 days before the birthday
    df = spark.createDataFrame([(dt.date(2000, 6, 5),), (dt.date(2000, 6, 6),),
                                (dt.date(2099, 1, 1),)], "b date")
    got = [r[0] for r in df.select(age_years(F.col("b"), "2018-06-01")).collect()]
    assert got == [18, 17, -81]


def test_text_timestamp(spark):
    vals = ["2018-03-01 10:00:00.123", "2018-02-31 10:00:00.123", "2018-03-01 10:00:00",
            "2018-03-01 10:00:00.123000.123", "", None]
    got = one_col(spark, vals, text_timestamp)
    assert got == [dt.datetime(2018, 3, 1, 10, 0, 0, 123000), None, None, None, None, None]


def test_arrival_and_delay(spark):
    df = spark.createDataFrame(
        [("20180301", "10", dt.datetime(2018, 3, 1, 8, 0, 0, 500000)),
         ("20180301", "10", dt.datetime(2018, 3, 1, 10, 30)),
         ("20180231", "10", dt.datetime(2018, 3, 1)), ("20180301", "24", dt.datetime(2018, 3, 1)),
         ("2018031", "1", dt.datetime(2018, 3, 1))],
        "ds string, hs string, t timestamp_ntz")
    a = arrival_hour("ds", "hs")
    rows = df.select(a.alias("a"), whole_hours_between(F.col("t"), a).alias("h")).collect()
    assert rows[0] == (dt.datetime(2018, 3, 1, 10), 1)
    assert rows[1] == (dt.datetime(2018, 3, 1, 10), -1)
    assert [r.a for r in rows[2:]] == [None, None, None]


def test_percentage_rounding_has_no_float_noise(spark):
    df = spark.createDataFrame([(0.07,), (0.12345,), (0.285,), (None,)], "r double")
    got = [r[0] for r in df.select(pct_points(F.col("r"))).collect()]
    assert got == [7.0, 12.35, 28.5, None]


def test_categories_disjoint_except_social_other_overlap(spark):
    grid = spark.createDataFrame(list(itertools.product(range(0, 22), range(0, 130))),
                                 "t int, st int")
    flags = grid.select("t", "st", *category_flags())
    total = sum((F.col(f"is_{c}").cast("int") for c in CATEGORY_ORDER[1:]),
                F.col(f"is_{CATEGORY_ORDER[0]}").cast("int"))
    multi = flags.select("t", "st", total.alias("n")).where("n > 1").collect()
    assert sorted((r.t, r.st) for r in multi) == [(19, 18), (19, 119)]
    excl = grid.select(*category_flags(exclusive=True))
    total_x = sum((F.col(f"is_{c}").cast("int") for c in CATEGORY_ORDER[1:]),
                  F.col(f"is_{CATEGORY_ORDER[0]}").cast("int"))
    assert excl.select(total_x.alias("n")).where("n > 1").count() == 0
    nowhere = flags.select("t", total.alias("n")).where("n = 0 and t between 1 and 19")
    assert nowhere.count() == 0


def test_null_subtype_counts_nowhere_unless_blank_reading(spark):
    df = spark.createDataFrame([(19, None), (2, None), (4, None)], "t int, st int")
    default = [r[0] for r in df.select(category_flags()[-1]).collect()]
    blank = [r[0] for r in df.select(category_flags(null_subtype_is_other=True)[-1]).collect()]
    assert default == [False, False, True]
    assert blank == [True, True, True]


def test_code_book_lists_are_ascending_and_distinct():
    for rules in CATEGORIES.values():
        for codes in rules.values():
            if codes is not None:
                assert list(codes) == sorted(set(codes))


def test_blank_reading_latency_mean_is_zero_when_every_term_is_missing(spark):
    import datetime as _dt
    from cellscope.operators.traffic import traffic_features
    from cellscope.sources.layouts import HTTP_RECORDS
    t = _dt.datetime(2018, 3, 1, 10)
    base = {f.name: None for f in HTTP_RECORDS.fields}
    base.update(starttime=t, endtime=t, ds="20180301", hs="10", app_type="9", http_status="200",
                first_packet_latency=100, last_content_latency=200, l4_protocol="1")
    # one payment record whose handshake terms are missing, and one record of another app
    rows = [dict(base, msisdn="1"), dict(base, msisdn="1", app_type="5")]
    df = spark.createDataFrame([tuple(r[f.name] for f in HTTP_RECORDS.fields) for r in rows],
                               HTTP_RECORDS)
    blank = traffic_features(df, missing="blank").first()
    null = traffic_features(df).first()
    assert blank.pay_response_latency == 0.0 and blank.pay_display_latency == 0.0
    assert null.pay_response_latency == 100.0 and null.pay_display_latency == 200.0
    assert blank.im_response_latency is None
