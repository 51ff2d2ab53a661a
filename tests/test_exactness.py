"""Values that must come out exactly, and statistics held against other ways to compute them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlens.functions.parsing import epoch_ms_to_date, parse_amount, parse_bid_time, utc_date
from lendlens.plans.announcements import categories_of
from lendlens.sources.sinks import append_new_rows, read_csv, write_csv


def series(spark, **values):
    start = dt.date(2017, 1, 1)
    rows = [(name, start + dt.timedelta(days=i), float(x)) for name, xs in values.items() for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "series_id string, obs_date date, value double")


def test_dates_do_not_follow_the_session_time_zone(spark):
    rows = spark.createDataFrame([(1514764799000, "2017-12-31 23:30:00"), (1514764800000, "2018/01/01 00:10")], "ms long, text string")
    found = rows.select(epoch_ms_to_date(F.col("ms")), utc_date(parse_bid_time(F.col("text"))), F.unix_seconds(parse_bid_time(F.col("text"))))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(dt.date(2017, 12, 31), dt.date(2017, 12, 31), 1514763000), (dt.date(2018, 1, 1), dt.date(2018, 1, 1), 1514765400)]


def test_amounts_are_exact_to_the_fen(spark):
    row = spark.range(1).select(parse_amount(F.lit("1.123456789"), F.lit("亿元")).alias("x")).first()
    assert str(row.x) == "112345678.90"


def test_long_category_phrases_stay_whole(spark):
    tail = "x" * 1_100_000
    got = spark.range(1).select(F.length(categories_of(F.array(F.lit("产品类型: " + tail)))).alias("n")).first().n
    assert got >= len(tail)


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    # Made-up names that a CSV reader could mangle.
    names = [" outer blanks ", 'a "quoted" one', "two\nlines", "comma, inside"]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, n int")
    write_csv(rows, f"{tmp_path}/once")
    assert sorted(r[0] for r in read_csv(spark, f"{tmp_path}/once").collect()) == sorted(names)
    assert append_new_rows(spark, rows, f"{tmp_path}/more", ["name"], "name string, n int") == 4
    assert append_new_rows(spark, rows, f"{tmp_path}/more", ["name"], "name string, n int") == 0
