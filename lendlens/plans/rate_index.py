"""The lending-rate index: daily amount-weighted rates by maturity bucket.

Plan shape: one scan of ``loan_book`` (only the needed columns), one
aggregation that keeps the latest crawl per loan (keyed by the loan, so hot
platforms spread over all tasks), one partial+final aggregation per
(bucket, day), then per-bucket windows over the daily rows, whose number is
bounded by calendar days rather than by loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.buckets import ALL_LOANS, MATURITY_BUCKET_SQL, bucket_tenor, maturity_bucket
from lendlens.operators.current import CURRENT_LOANS_SQL, current_loans
from lendlens.operators.positions import ordered_position
from lendlens.operators.windows import series_window, trailing_mean
from lendlens.sources.tables import read_table

LOAN_COLUMNS = ["platform", "loan_id", "issue_date", "amount", "rate", "maturity_months", "crawled_at"]


def priced_loans(loan_book: DataFrame, lo=None, hi=None) -> DataFrame:
    """Current loans with a date, rate and amount, optionally with ``lo < issue_date <= hi``."""
    loans = current_loans(loan_book.select(*LOAN_COLUMNS)).filter(
        F.col("issue_date").isNotNull() & F.col("rate").isNotNull() & F.col("amount").isNotNull()
    )
    if lo is not None:
        loans = loans.filter(F.col("issue_date") > F.lit(lo).cast("date"))
    if hi is not None:
        loans = loans.filter(F.col("issue_date") <= F.lit(hi).cast("date"))
    return loans


def weighted_daily(loans: DataFrame, keys: list[str]) -> DataFrame:
    """loans, volume and amount-weighted rate per ``keys``; rate null at zero volume."""
    amount = F.col("amount")
    return (
        loans.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(amount).alias("volume"),
            F.sum(F.col("rate") * amount.cast("double")).alias("_wsum"),
        )
        .withColumn(
            "rate",
            F.when(F.col("volume") != 0, F.try_divide(F.col("_wsum"), F.col("volume").cast("double"))),
        )
        .drop("_wsum")
    )


def daily_bucket_rates(loans: DataFrame) -> DataFrame:
    """Daily rows per bucket plus the 'all' index; null maturity only joins 'all'."""
    labelled = loans.select(
        "issue_date",
        "rate",
        "amount",
        F.explode(F.array_compact(F.array(maturity_bucket(F.col("maturity_months")), F.lit(ALL_LOANS)))).alias(
            "bucket"
        ),
    )
    return weighted_daily(labelled, ["bucket", "issue_date"])


def rate_index(spark: SparkSession, tables: str, lo=None, hi=None) -> DataFrame:
    """Daily index per bucket and for all loans, with 7/14/21-row trailing means."""
    loans = priced_loans(read_table(spark, tables, "loan_book"), lo, hi)
    daily = daily_bucket_rates(loans)
    w = series_window(["bucket"], "issue_date")
    return daily.select(
        "bucket",
        "issue_date",
        "loans",
        F.col("volume").cast("decimal(30,2)").alias("volume"),
        "rate",
        *[trailing_mean(F.col("rate"), w, n).alias(f"ma{n}") for n in (7, 14, 21)],
    )


def trend_table(spark: SparkSession, tables: str) -> DataFrame:
    """Long form of the index: one row per bucket, day and line with a value."""
    index = rate_index(spark, tables)
    long = index.unpivot(
        ["bucket", "issue_date"], ["rate", "ma7", "ma14", "ma21"], "line", "value"
    ).withColumn("line", F.when(F.col("line") == "rate", F.lit("daily")).otherwise(F.col("line")))
    return long.filter(F.col("value").isNotNull())


def weighted_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Amount-weighted rate per platform and day; every loan counts in ``loans``."""
    loans = current_loans(read_table(spark, tables, "loan_book", LOAN_COLUMNS)).filter(
        F.col("issue_date").isNotNull()
    )
    priced = F.col("rate").isNotNull() & F.col("amount").isNotNull()
    amount = F.when(priced, F.col("amount"))
    return (
        loans.groupBy("platform", "issue_date")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(amount).cast("decimal(30,2)").alias("volume"),
            F.sum(F.when(priced, F.col("rate") * F.col("amount").cast("double"))).alias("_wsum"),
        )
        .select(
            "platform",
            "issue_date",
            "loans",
            "volume",
            F.when(F.col("volume") != 0, F.try_divide(F.col("_wsum"), F.col("volume").cast("double"))).alias("rate"),
        )
    )


def interbank_long(interbank: DataFrame) -> DataFrame:
    """Interbank quotes as (quote_date, tenor, ref_rate)."""
    return interbank.unpivot(["quote_date"], ["m1", "m3", "m6", "y1"], "tenor", "ref_rate")


def index_vs_interbank(spark: SparkSession, tables: str) -> DataFrame:
    """Daily index beside its interbank tenor on common days; MA7 after the join."""
    daily = daily_bucket_rates(priced_loans(read_table(spark, tables, "loan_book")))
    return beside_interbank(daily, read_table(spark, tables, "interbank_rates"))


def beside_interbank(daily: DataFrame, interbank: DataFrame) -> DataFrame:
    quotes = interbank_long(interbank).withColumnRenamed("tenor", "_q_tenor")
    joined = daily.withColumn("tenor", bucket_tenor(F.col("bucket"))).join(
        quotes,
        (F.col("issue_date") == F.col("quote_date")) & (F.col("tenor") == F.col("_q_tenor")),
        "inner",
    )
    w = series_window(["bucket"], "quote_date")
    return joined.select(
        "bucket",
        "quote_date",
        "rate",
        trailing_mean(F.col("rate"), w, 7).alias("ma7"),
        "tenor",
        "ref_rate",
    )


def index_lag_correlation(spark: SparkSession, tables: str, max_lag: int = 9) -> DataFrame:
    """Pearson correlation of ref_rate(t) with ma7(t-k), k = 0..max_lag, per bucket."""
    return lag_correlation(index_vs_interbank(spark, tables), max_lag)


def lag_correlation(joined: DataFrame, max_lag: int = 9) -> DataFrame:
    w = series_window(["bucket"], "quote_date")
    lagged = joined.select(
        "bucket",
        "ref_rate",
        F.array(*[F.lag(F.col("ma7"), k).over(w) for k in range(max_lag + 1)]).alias("_ys"),
    )
    pairs = lagged.select("bucket", "ref_rate", F.posexplode("_ys").alias("lag", "y")).filter(
        F.col("ref_rate").isNotNull() & F.col("y").isNotNull()
    )
    stats = pairs.groupBy("bucket", "lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("ref_rate", "y").alias("_cov"),
        F.stddev_samp("ref_rate").alias("_sx"),
        F.stddev_samp("y").alias("_sy"),
    )
    grid = joined.select("bucket").distinct().select("bucket", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    return grid.join(stats, ["bucket", "lag"], "left").select(
        "bucket",
        F.col("lag").cast("int").alias("lag"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.when(
            (F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
            F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")),
        ).alias("corr"),
    )


def merged_rate_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """All-loan daily rate and 6-month quotes merged by date; the index wins ties."""
    loans = priced_loans(read_table(spark, tables, "loan_book"))
    left = weighted_daily(loans, ["issue_date"]).select(
        F.col("issue_date").alias("day"), F.lit("index").alias("side"), F.col("rate").alias("value"), F.lit(0).alias("_side")
    )
    right = (
        read_table(spark, tables, "interbank_rates", ["quote_date", "m6"])
        .filter(F.col("m6").isNotNull())
        .select(F.col("quote_date").alias("day"), F.lit("interbank").alias("side"), F.col("m6").alias("value"), F.lit(1).alias("_side"))
    )
    merged = ordered_position(left.unionByName(right), [], [F.col("day"), F.col("_side")], out="pos", start=0)
    return merged.select("pos", "day", "side", "value")


# DuckDB SQL (DuckDB) for the jobs above, over tables registered as views.
PRICED_LOANS_SQL = f"""WITH cur AS ({CURRENT_LOANS_SQL})
SELECT *, {MATURITY_BUCKET_SQL} AS bucket FROM cur
WHERE issue_date IS NOT NULL AND rate IS NOT NULL AND amount IS NOT NULL"""

DAILY_BUCKET_SQL = f"""WITH loans AS ({PRICED_LOANS_SQL}),
labelled AS (
  SELECT issue_date, rate, amount, bucket FROM loans WHERE bucket IS NOT NULL
  UNION ALL SELECT issue_date, rate, amount, 'all' FROM loans)
SELECT bucket, issue_date, count(*) AS loans, sum(amount) AS volume,
       CASE WHEN sum(amount) <> 0 THEN sum(rate * amount::DOUBLE) / sum(amount)::DOUBLE END AS rate
FROM labelled GROUP BY bucket, issue_date"""

RATE_INDEX_SQL = f"""WITH d AS ({DAILY_BUCKET_SQL})
SELECT bucket, issue_date, loans, volume::DECIMAL(30,2) AS volume, rate,
  CASE WHEN count(rate) OVER w7 = 7 THEN avg(rate) OVER w7 END AS ma7,
  CASE WHEN count(rate) OVER w14 = 14 THEN avg(rate) OVER w14 END AS ma14,
  CASE WHEN count(rate) OVER w21 = 21 THEN avg(rate) OVER w21 END AS ma21
FROM d
WINDOW w7 AS (PARTITION BY bucket ORDER BY issue_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY bucket ORDER BY issue_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w21 AS (PARTITION BY bucket ORDER BY issue_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"""

TREND_TABLE_SQL = f"""WITH r AS ({RATE_INDEX_SQL})
SELECT * FROM (
  SELECT bucket, issue_date, 'daily' AS line, rate AS value FROM r
  UNION ALL SELECT bucket, issue_date, 'ma7', ma7 FROM r
  UNION ALL SELECT bucket, issue_date, 'ma14', ma14 FROM r
  UNION ALL SELECT bucket, issue_date, 'ma21', ma21 FROM r) WHERE value IS NOT NULL"""

WEIGHTED_RATE_SQL = f"""WITH cur AS ({CURRENT_LOANS_SQL})
SELECT platform, issue_date, count(*) AS loans,
  sum(CASE WHEN rate IS NOT NULL AND amount IS NOT NULL THEN amount END)::DECIMAL(30,2) AS volume,
  CASE WHEN sum(CASE WHEN rate IS NOT NULL AND amount IS NOT NULL THEN amount END) <> 0 THEN
    sum(CASE WHEN rate IS NOT NULL AND amount IS NOT NULL THEN rate * amount::DOUBLE END)
    / sum(CASE WHEN rate IS NOT NULL AND amount IS NOT NULL THEN amount END)::DOUBLE END AS rate
FROM cur WHERE issue_date IS NOT NULL GROUP BY platform, issue_date"""

INDEX_VS_INTERBANK_SQL = f"""WITH d AS ({DAILY_BUCKET_SQL}),
q_all AS (SELECT i.quote_date, t.tenor, CASE t.tenor WHEN 'm1' THEN i.m1 WHEN 'm3' THEN i.m3
            WHEN 'm6' THEN i.m6 ELSE i.y1 END AS ref_rate
          FROM interbank_rates i, (VALUES ('m1'), ('m3'), ('m6'), ('y1')) t(tenor)),
j AS (SELECT d.bucket, q.quote_date, d.rate, q.tenor, q.ref_rate FROM d
      JOIN q_all q ON d.issue_date = q.quote_date
       AND q.tenor = CASE WHEN d.bucket IN ('7-12', '13+') THEN 'y1' ELSE 'm6' END)
SELECT bucket, quote_date, rate,
  CASE WHEN count(rate) OVER w = 7 THEN avg(rate) OVER w END AS ma7, tenor, ref_rate
FROM j WINDOW w AS (PARTITION BY bucket ORDER BY quote_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

INDEX_LAG_CORRELATION_SQL = f"""WITH j AS ({INDEX_VS_INTERBANK_SQL}),
lagged AS (SELECT bucket, quote_date, ref_rate, ma7, row_number() OVER (PARTITION BY bucket ORDER BY quote_date) AS rn FROM j),
lags AS (SELECT range::INT AS lag FROM range(10)),
pairs AS (SELECT a.bucket, l.lag, a.ref_rate AS x, b.ma7 AS y
          FROM lagged a CROSS JOIN lags l JOIN lagged b ON b.bucket = a.bucket AND b.rn = a.rn - l.lag
          WHERE a.ref_rate IS NOT NULL AND b.ma7 IS NOT NULL),
stats AS (SELECT bucket, lag, count(*) AS pairs, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
          FROM pairs GROUP BY bucket, lag)
SELECT b.bucket, l.lag, coalesce(s.pairs, 0)::BIGINT AS pairs,
  CASE WHEN s.pairs >= 2 AND s.sx > 0 AND s.sy > 0 THEN s.c / (s.sx * s.sy) END AS corr
FROM (SELECT DISTINCT bucket FROM j) b CROSS JOIN lags l
LEFT JOIN stats s ON s.bucket = b.bucket AND s.lag = l.lag"""

MERGED_RATE_TIMELINE_SQL = f"""WITH loans AS ({PRICED_LOANS_SQL}),
l AS (SELECT issue_date AS day, 'index' AS side,
        CASE WHEN sum(amount) <> 0 THEN sum(rate * amount::DOUBLE) / sum(amount)::DOUBLE END AS value, 0 AS s
      FROM loans GROUP BY issue_date),
r AS (SELECT quote_date AS day, 'interbank' AS side, m6 AS value, 1 AS s FROM interbank_rates WHERE m6 IS NOT NULL)
SELECT (row_number() OVER (ORDER BY day, s) - 1)::BIGINT AS pos, day, side, value
FROM (SELECT * FROM l UNION ALL SELECT * FROM r)"""
