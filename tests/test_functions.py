"""Column functions on hand-traced inputs, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlens.functions import parsing as pa


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "number,unit,want",
    [("50,000.00", "元", Decimal("50000.00")), ("1.5", "亿元", Decimal("150000000.00")), ("500", "万元", Decimal("5000000.00")),
     ("1000,00000000.00", "元", None)],
)
def test_parse_amount_reads_the_written_unit(spark, number, unit, want):
    df = spark.createDataFrame([(number, unit)], "n string, u string")
    got = df.select(pa.parse_amount(F.col("n"), F.col("u")).alias("r")).first().r
    if want is None:  # not a valid thousands grouping: the digits are read as written
        assert got == Decimal("100000000000.00")
    else:
        assert got == want


def test_epoch_milliseconds_give_the_utc_date(spark):
    assert _one(spark, pa.epoch_ms_to_date, 1522281420000, "bigint") == dt.date(2018, 3, 28)


def test_date_sentence(spark):
    text = "融资方于 2018-03-01（融资方保证按照借款用途使用资金）。"
    assert _one(spark, pa.date_from_text, text) == dt.date(2018, 3, 1)
    assert _one(spark, pa.date_from_text, "no date") is None


@pytest.mark.parametrize("text,want", [("12.34%", 12.34), ("11.00%+1.00%", 11.0), ("--", None), (None, None), (" 8% ", 8.0)])
def test_parse_rate(spark, text, want):
    assert _one(spark, pa.parse_rate, text) == want


@pytest.mark.parametrize("text,want", [("12,300.00元", Decimal("12300.00")), ("元", None), ("7.5万", Decimal("7.50"))])
def test_parse_yuan(spark, text, want):
    assert _one(spark, pa.parse_yuan, text) == want


def test_number_maturity_affixes_whitespace_and_sentinels(spark):
    assert _one(spark, lambda c: pa.parse_number(c), " 1,234.5 ") == 1234.5
    assert _one(spark, lambda c: pa.parse_number(c), "abc") is None
    m = _one(spark, pa.parse_maturity, "30天")
    assert (m.value, m.unit) == (30, "day")
    assert _one(spark, lambda c: pa.trim_affixes(c, 4, 3), "发布日期2017-01-01 止了") == "2017-01-01"
    assert _one(spark, lambda c: pa.trim_affixes(c, 4, 3), "ab") == ""
    assert _one(spark, pa.strip_whitespace, "　a b c\n") == "abc"
    assert _one(spark, pa.sentinels_to_null, "Check by url later") is None
    assert _one(spark, pa.sentinels_to_null, "教育") == "教育"


@pytest.mark.parametrize(
    "text,want",
    [("2018-03-11 06:50:04", dt.datetime(2018, 3, 11, 6, 50, 4)), ("2017/11/05 14:18", dt.datetime(2017, 11, 5, 14, 18)),
     ("　 2018-05-13 23:15:37  ", dt.datetime(2018, 5, 13, 23, 15, 37)), ("2018-02-30 10:00", None), (None, None)],
)
def test_bid_times(spark, text, want):
    assert _one(spark, pa.parse_bid_time, text) == want
