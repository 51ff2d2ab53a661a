"""Rate-index jobs against their DuckDB SQL, plus hand-traced cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlens.functions.buckets import maturity_bucket
from lendlens.plans import rate_index as ri
from tests.conftest import assert_same

CASES = [
    (ri.rate_index, ri.RATE_INDEX_SQL),
    (ri.trend_table, ri.TREND_TABLE_SQL),
    (ri.weighted_rate, ri.WEIGHTED_RATE_SQL),
    (ri.index_vs_interbank, ri.INDEX_VS_INTERBANK_SQL),
    (ri.index_lag_correlation, ri.INDEX_LAG_CORRELATION_SQL),
    (ri.merged_rate_timeline, ri.MERGED_RATE_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_bucket_edges(spark):
    df = spark.createDataFrame([(m,) for m in [None, 0, 1, 2, 3, 4, 6, 7, 12, 13, 36]], "m int")
    got = [r.b for r in df.select(maturity_bucket(F.col("m")).alias("b")).collect()]
    assert got == [None, "1", "1", "2-3", "2-3", "4-6", "4-6", "7-12", "7-12", "13+", "13+"]


def test_weighted_mean_and_trailing_window(spark, tmp_path):
    # Two loans on one day: (rate 10, amount 100) and (rate 6, amount 300) give 7.0.
    rows = [("p", "1", dt.date(2017, 4, 1), Decimal(100), 10.0, 1), ("p", "2", dt.date(2017, 4, 1), Decimal(300), 6.0, 1)]
    rows += [("p", str(10 + d), dt.date(2017, 4, 1) + dt.timedelta(days=d), Decimal(100), float(d), 1) for d in range(1, 8)]
    schema = "platform string, loan_id string, issue_date date, amount decimal(20,2), rate double, maturity_months int"
    df = spark.createDataFrame(rows, schema).withColumn("title", F.lit(None).cast("string"))
    df = df.withColumn("use", F.lit(None).cast("string")).withColumn("crawled_at", F.current_timestamp())
    df.write.parquet(str(tmp_path / "loan_book.parquet"))
    out = ri.rate_index(spark, str(tmp_path)).filter("bucket = 'all'").orderBy("issue_date").collect()
    assert out[0].rate == pytest.approx(7.0)
    assert [r.ma7 for r in out[:6]] == [None] * 6
    assert out[6].ma7 == pytest.approx((7.0 + 1 + 2 + 3 + 4 + 5 + 6) / 7)


def test_date_window_is_open_below_closed_above(spark, tmp_path):
    days = [dt.date(2017, 3, 31), dt.date(2017, 4, 1), dt.date(2018, 3, 31)]
    schema = "platform string, loan_id string, issue_date date, amount decimal(20,2), rate double, maturity_months int"
    df = spark.createDataFrame([("p", str(i), d, Decimal(1), 5.0, 3) for i, d in enumerate(days)], schema)
    df = df.select("*", F.lit("t").alias("title"), F.lit("u").alias("use"), F.current_timestamp().alias("crawled_at"))
    df.write.parquet(str(tmp_path / "loan_book.parquet"))
    out = ri.rate_index(spark, str(tmp_path), lo="2017-03-31", hi="2018-03-31").filter("bucket = 'all'")
    assert sorted(r.issue_date for r in out.collect()) == days[1:]
