"""Column readers and labels on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions.labels import day_part, descent_label, has_known_descent
from blotter.functions.parsing import decimal, report_date, strict_int, whole_dollars, zip5
from blotter.functions.predicates import code_family, valid_point


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_report_date_forms(spark):
    values = ["03/04/2015 12:00:00 AM", "3/4/2015 0:00", "03/04/2015", "02/30/2015 12:00:00 AM",
              "4/5/17 0:00", "2017-04-05", "N/A", "  ", "", None, "12/31/20155", " 03/04/2015"]
    d = dt.date(2015, 3, 4)
    assert one_column(spark, values, report_date) == [d, d, d] + [None] * 9


def test_strict_int(spark):
    values = ["07", "7", "0", "-1", "-2", "120", "12.7", "x", None, " 5", "+5", "99999999999", ""]
    assert one_column(spark, values, strict_int) == [7, 7, 0, -1, -2, 120] + [None] * 7


def test_decimal(spark):
    values = ["35.413", "35.4130", "-119.2", "0", "-0", ".5", "35.", None, "x", "NaN", "1e3", " 1.5", "Infinity"]
    assert one_column(spark, values, decimal) == [35.413, 35.413, -119.2, 0.0, 0.0, 0.5, 35.0] + [None] * 6


def test_whole_dollars_and_zip5(spark):
    assert one_column(spark, ["$33,887", "$250,000+", None, "$1,000,000", "12a"], whole_dollars) == [
        33887, None, None, 1000000, None]
    assert one_column(spark, ["96652-1234", "96652", None, ""], zip5) == ["96652", "96652", None, ""]


def test_day_part_compares_text(spark):
    values = ["0459", "0500", "1159", "1200", "1659", "1700", "2059", "2100", None, "930", "130", "0001", "2359"]
    expected = ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening",
                "night", "night", "night", "afternoon", "night", "night"]
    assert one_column(spark, values, day_part) == expected


def test_descent_label(spark):
    values = ["X", "H", "Q", "-", "", None, "h"]
    assert one_column(spark, values, descent_label) == [
        "Unknown", "Hispanic/Latin/Mexican", "Q", "-", "", None, "h"]
    assert one_column(spark, values, has_known_descent) == [True, True, True, True, False, False, True]


def test_firearm_family_and_points(spark):
    codes = ["102", "1A2", "109", "102.0", "10", "1020", "400", None, "2"]
    got = one_column(spark, codes, code_family)
    assert [bool(g) for g in got] == [True, True, True, False, False, False, False, False, False]
    pts = spark.createDataFrame(
        [(0.0, 0.0), (35.4, -119.1), (None, -119.1), (0.5, -0.5), (35.4, 119.1)], "lat double, lon double")
    assert [r[0] for r in pts.select(valid_point()).collect()] == [False, True, False, True, False]


def test_hour_of_time_text(spark):
    from blotter.plans.dayparts import hour_of

    df = spark.createDataFrame([(v,) for v in ["0930", "930", "0001", "1", "2359", "2400", "1260", "x", None, "12345"]],
                               "time_occ string")
    assert [r[0] for r in df.select(hour_of("time_occ")).collect()] == [9, 9, 0, 0, 23, None, None, None, None, None]
