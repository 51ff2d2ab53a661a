"""Findings about the lending rate: how it follows the interbank rate, and whether it is stationary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators import stats
from lendlens.operators.windows import centered_mean, log_returns
from lendlens.plans.rate_index import beside_interbank, daily_bucket_rates, lag_correlation, priced_loans
from lendlens.session import checkpoint_dir
from lendlens.sources.tables import read_table


def rate_study(spark: SparkSession, tables: str) -> DataFrame:
    """Per maturity bucket: the lag at which the rate fits the interbank rate best, and unit-root tests of its level and return.

    The level is the 7-day mean of the daily rate, the return its log change.
    The loans are read once: their daily rates, a few rows per calendar day,
    are kept in the checkpoint folder for the correlation and the tests.
    """
    checkpoint_dir(spark)
    daily = daily_bucket_rates(priced_loans(read_table(spark, tables, "loan_book"))).checkpoint()
    fits = lag_correlation(beside_interbank(daily, read_table(spark, tables, "interbank_rates"))).where("corr is not null")
    best = fits.groupBy("bucket").agg(F.max_by(F.struct("lag", "corr"), F.struct("corr", F.negative("lag"))).alias("_best"))

    level = centered_mean(daily.where("rate is not null"), ["bucket"], "issue_date", "rate", out="x").select("bucket", "issue_date", "x")
    change = log_returns(level, ["bucket"], "issue_date", "x").where("log_return is not null")
    # Means of equal rates may differ in their last bits, which is no change.
    change = change.select("bucket", "issue_date", F.when(F.abs("log_return") > 1e-13, F.col("log_return")).otherwise(0.0).alias("x"))
    both = level.withColumn("of", F.lit("level")).unionByName(change.withColumn("of", F.lit("return")))
    tests = None
    for name, test in {"adf": stats.adf, "kpss": stats.kpss, "pp": stats.pp}.items():
        found = test(both, ["bucket", "of"], "issue_date", "x").select("bucket", F.concat_ws("_", "of", F.lit(name)).alias("test"), "statistic")
        tests = found if tests is None else tests.unionByName(found)
    names = [f"{of}_{name}" for of in ("level", "return") for name in ("adf", "kpss", "pp")]
    tested = tests.groupBy("bucket").pivot("test", names).agg(F.first("statistic"))

    buckets = daily.groupBy("bucket").agg(F.count("rate").alias("days"))
    joined = buckets.join(best, "bucket", "left").join(tested, "bucket", "left")
    return joined.select("bucket", "days", F.col("_best.lag").alias("best_lag"), F.col("_best.corr").alias("best_corr"), *names)
