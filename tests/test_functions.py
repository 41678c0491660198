"""Scalar parsing and classification rules on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendspark.functions import classify, keys, parsing


def _one(spark, rows, schema, *cols):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*cols).collect()]


def test_employment_years_and_bucket(spark):
    raw = ["n/a", "< 1 year", "1 year", "3 years", "4 years", "6 years", "7 years", "10+ years",
           None, "abc", "12 years", "0 years", " 3 years", "N/A"]
    got = _one(spark, [(r,) for r in raw], "e string",
               classify.employment_years("e"), classify.employment_bucket("e"))
    assert got == [
        (None, "unknown"), (0, "0-1 years"), (1, "1-3 years"), (3, "1-3 years"), (4, "4-6 years"),
        (6, "4-6 years"), (7, "7-9 years"), (10, "10+ years"), (None, "7-9 years"), (None, "7-9 years"),
        (12, "7-9 years"), (0, "1-3 years"), (3, "1-3 years"), (None, "7-9 years"),
    ]


def test_missing_employment_can_be_unknown(spark):
    got = _one(spark, [(None,), ("n/a",)], "e string", classify.employment_bucket("e", missing_as_unknown=True))
    assert got == [("unknown",), ("unknown",)]


def test_dti_and_utilization_buckets(spark):
    got = _one(spark, [(None,), (-1.0,), (14.99,), (15.0,), (30.0,), (40.0,)], "d double", classify.dti_bucket("d"))
    assert [g[0] for g in got] == ["unknown", "low", "low", "moderate", "high", "very_high"]
    util = _one(spark, [(None,), ("29.9%",), ("30%",), ("60",), ("120%",)], "u string",
                classify.utilization_bucket(parsing.parse_percent("u")))
    assert [g[0] for g in util] == ["unknown", "low", "moderate", "high", "high"]


def test_credit_risk_tier(spark):
    got = _one(spark, [("B",), ("C",), ("G",), ("a",), (None,), (" A",)], "g string", classify.credit_risk_tier("g"))
    assert [g[0] for g in got] == ["low_risk", "moderate_risk", "high_risk", "unknown", "unknown", "unknown"]


def test_status_flags_and_risk_status(spark):
    legacy = "Does not meet the credit policy. Status:"
    statuses = ["Fully Paid", legacy + "Charged Off", "Late (16-30 days)", "In Grace Period", "Current",
                None, "Default", " Current", legacy + " Fully Paid"]
    got = _one(spark, [(s,) for s in statuses], "s string", *classify.status_flags("s"), classify.risk_status("s"))
    assert [g[-1] for g in got] == ["paid", "default", "late", "grace_period", "current",
                                    "unknown", "unknown", "unknown", "unknown"]
    for row in got:
        assert sum(row[:5]) <= 1 and None not in row[:5]


def test_term_number_and_month_parsing(spark):
    got = _one(spark, [(" 36 months",), ("60",), ("36 mo",), (None,), ("36.5 months",)], "t string",
               parsing.parse_term("t"))
    assert [g[0] for g in got] == [36, 60, None, None, 37]
    nums = _one(spark, [(" 13.49",), ("1d",), ("NaN",), ("Infinity",), ("abc",), ("-2.5",), ("1e3",), ("",)],
                "n string", parsing.safe_double("n"), parsing.safe_int("n"))
    assert nums == [(13.49, 13), (None, None), (None, None), (None, None), (None, None), (-2.5, -3),
                    (1000.0, 1000), (None, None)]
    months = _one(spark, [("Dec-2015",), ("dec-2015",), (" Dec-2015",), ("Mar-11",), ("2016-13",), ("n/a",),
                          ("Dec-2015\n",)], "m string", parsing.parse_month_date("m"))
    assert [m[0] for m in months] == [dt.date(2015, 12, 1), None, None, None, None, None, None]


def test_surrogate_key_null_and_separator_cases(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a-b", "c"), ("a", "b-c")]
    got = [r[0] for r in _one(spark, rows, "x string, y string", keys.surrogate_key("x", "y"))]
    assert len({got[0], got[1], got[2]}) == 3
    assert got[3] == got[4]
    import hashlib
    assert got[0] == hashlib.md5(b"_dbt_utils_surrogate_key_null_-a").hexdigest()


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 1),)], "d timestamp_ntz")
    row = df.select(*parsing.calendar_parts(F.col("d"))).first()
    assert tuple(row) == (2018, 12, 4, "December", "2018-12")
