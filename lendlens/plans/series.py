"""Jobs over ``rate_series``: windows, gaps, positions and stationarity tests.

Every job first reduces the table to one row per (series_id, obs_date): exact
repeats are dropped by a hash aggregation before any window, so a series is
bounded by its calendar days however often its rows repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.operators import stats
from lendlens.operators import windows as wn
from lendlens.operators.current import spread_groups
from lendlens.sources.tables import read_table

KEY = ["series_id"]


def series_points(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (series_id, obs_date); the value may be null.

    Repeats are dropped first, keyed by (series, day) and combined map-side,
    so even a series made mostly of repeated rows spreads over all tasks.
    The result (at most one row per series and day) is then hash-partitioned
    by series with an explicit partition count: every window and per-series
    fit reuses that partitioning, and adaptive execution cannot collapse the
    CPU-heavy per-series work into a single task.
    """
    return spread_groups(read_table(spark, tables, "rate_series").dropDuplicates(["series_id", "obs_date"]), KEY)


def series_values(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (series_id, obs_date) with a non-null value."""
    return series_points(spark, tables).filter(F.col("value").isNotNull())


def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing 7, 14 and 21 observation means of every series."""
    return wn.moving_averages(series_points(spark, tables), KEY, "obs_date", "value")


def centered_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Centred 7-observation mean, ends dropped."""
    return wn.centered_mean(series_values(spark, tables), KEY, "obs_date", "value").select("series_id", "obs_date", "mean7")


def seasonal_difference(spark: SparkSession, tables: str) -> DataFrame:
    """Value minus the value seven observations earlier."""
    return wn.lag_difference(series_values(spark, tables), KEY, "obs_date", "value", 7, "diff7").select(
        "series_id", "obs_date", "diff7"
    )


def log_return(spark: SparkSession, tables: str) -> DataFrame:
    """Log return between consecutive observations."""
    return wn.log_returns(series_values(spark, tables), KEY, "obs_date", "value").select("series_id", "obs_date", "log_return")


def sliding_max(spark: SparkSession, tables: str) -> DataFrame:
    """Maximum over each full window of 7 observations."""
    return wn.sliding_max(series_values(spark, tables), KEY, "obs_date", "value").select("series_id", "obs_date", "max7")


def best_trade(spark: SparkSession, tables: str) -> DataFrame:
    """Buy at the least earlier value, sell where the gain is largest."""
    return wn.best_trade(series_values(spark, tables), KEY, "obs_date", "value")


def max_run_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Largest total change over a run of consecutive observations."""
    return wn.max_run_sum(series_values(spark, tables), KEY, "obs_date", "value")


def nth_latest_observation(spark: SparkSession, tables: str, n: int = 7) -> DataFrame:
    """The n-th most recent observation of each series (nulls kept)."""
    return wn.nth_from_last(series_points(spark, tables), KEY, "obs_date", n).select("series_id", "obs_date", "value")


def series_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing calendar days between present dates of each series."""
    days = series_points(spark, tables).select("series_id", "obs_date")
    w = Window.partitionBy("series_id").orderBy("obs_date")
    nxt = days.withColumn("_next", F.lead("obs_date").over(w))
    gaps = nxt.filter(F.datediff("_next", "obs_date") > 1)
    return gaps.select(
        "series_id",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "obs_date") - 1).cast("int").alias("days"),
    )


def quote_day_positions(spark: SparkSession, tables: str) -> DataFrame:
    """First and last 0-based position of each interbank quote day in each series.

    Rows (repeats included) are counted per (series, day) first; positions are
    running sums over those day counts.  Probe days come from the interbank
    table, one per calendar day, so the probe list is bounded by the calendar
    and is expanded per series without a cross join.
    """
    raw = read_table(spark, tables, "rate_series", ["series_id", "obs_date"])
    per_day = raw.groupBy("series_id", "obs_date").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("series_id").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_day.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    quote_days = read_table(spark, tables, "interbank_rates", ["quote_date"]).select(
        F.sort_array(F.collect_set("quote_date"))
    ).scalar()
    probes = per_day.select("series_id").distinct().select("series_id", F.explode(quote_days).alias("quote_date"))
    joined = probes.join(
        placed.withColumnRenamed("obs_date", "quote_date"), ["series_id", "quote_date"], "left"
    )
    return joined.select(
        "series_id",
        "quote_date",
        F.coalesce(F.col("_before"), F.lit(-1)).cast("bigint").alias("first_pos"),
        F.coalesce(F.col("_before") + F.col("_c") - 1, F.lit(-1)).cast("bigint").alias("last_pos"),
    )


def acf(spark: SparkSession, tables: str, max_lag: int = 100) -> DataFrame:
    """Sample autocorrelation, lags 0..100, with the whole-series mean."""
    return stats.acf(series_values(spark, tables), KEY, "obs_date", "value", max_lag)


def pacf(spark: SparkSession, tables: str, max_lag: int = 100) -> DataFrame:
    """Partial autocorrelation, lags 1..100, by the Durbin-Levinson recursion."""
    return stats.pacf(acf(spark, tables, max_lag), KEY)


def adf_test(spark: SparkSession, tables: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic with constant and trend."""
    return stats.adf(series_values(spark, tables), KEY, "obs_date", "value")


def kpss_test(spark: SparkSession, tables: str) -> DataFrame:
    """KPSS level-stationarity statistic."""
    return stats.kpss(series_values(spark, tables), KEY, "obs_date", "value")


def pp_test(spark: SparkSession, tables: str) -> DataFrame:
    """Phillips-Perron Z(alpha) with constant and trend."""
    return stats.pp(series_values(spark, tables), KEY, "obs_date", "value")


def stationarity_report(spark: SparkSession, tables: str) -> DataFrame:
    """ADF, KPSS and PP on the centred 7-mean and on the log return, side by side."""
    values = series_values(spark, tables)
    smooth = wn.centered_mean(values, KEY, "obs_date", "value").select(
        "series_id", F.lit("centered_mean7").alias("transform"), "obs_date", F.col("mean7").alias("x")
    )
    returns = (
        wn.log_returns(values, KEY, "obs_date", "value")
        .filter(F.col("log_return").isNotNull())
        .select("series_id", F.lit("log_return").alias("transform"), "obs_date", F.col("log_return").alias("x"))
    )
    both = smooth.unionByName(returns)
    by = ["series_id", "transform"]
    a = stats.adf(both, by, "obs_date", "x").select(*by, "n", F.col("statistic").alias("adf_stat"), F.col("p_value").alias("adf_p"))
    k = stats.kpss(both, by, "obs_date", "x").select(*by, F.col("statistic").alias("kpss_stat"), F.col("p_value").alias("kpss_p"))
    p = stats.pp(both, by, "obs_date", "x").select(*by, F.col("statistic").alias("pp_stat"), F.col("p_value").alias("pp_p"))
    return a.join(k, by, "full").join(p, by, "full")


def smoothed_correlograms(spark: SparkSession, tables: str, max_lag: int = 100) -> DataFrame:
    """Autocorrelation and partial autocorrelation of each series' centred 7-mean and of its log return."""
    level = wn.centered_mean(series_values(spark, tables), KEY, "obs_date", "value").select("series_id", "obs_date", F.col("mean7").alias("x"))
    change = wn.log_returns(level, KEY, "obs_date", "x").where("log_return is not null")
    # Means of equal values may differ in their last bits, which is no return.
    change = change.select("series_id", "obs_date", F.when(F.abs("log_return") > 1e-13, F.col("log_return")).otherwise(0.0).alias("x"))
    by = ["series_id", "transform"]
    both = level.withColumn("transform", F.lit("level")).unionByName(change.withColumn("transform", F.lit("return")))
    found = stats.acf(both, by, "obs_date", "x", max_lag)
    return found.join(stats.pacf(found, by), [*by, "lag"], "left")


def return_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Tests of each series' log returns for normality, autocorrelation and volatility clustering."""
    returns = wn.log_returns(series_values(spark, tables), KEY, "obs_date", "value").where("log_return is not null")
    return stats.return_tests(returns, KEY, "obs_date", "log_return")


POINTS_SQL = "SELECT DISTINCT series_id, obs_date, value FROM rate_series"
VALUES_SQL = f"SELECT * FROM ({POINTS_SQL}) WHERE value IS NOT NULL"

MOVING_AVERAGE_SQL = f"""SELECT series_id, obs_date, value,
  CASE WHEN count(value) OVER w7 = 7 THEN avg(value) OVER w7 END AS ma7,
  CASE WHEN count(value) OVER w14 = 14 THEN avg(value) OVER w14 END AS ma14,
  CASE WHEN count(value) OVER w21 = 21 THEN avg(value) OVER w21 END AS ma21
FROM ({POINTS_SQL})
WINDOW w7 AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w21 AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"""

CENTERED_MEAN_SQL = f"""SELECT series_id, obs_date, mean7 FROM (
  SELECT series_id, obs_date, avg(value) OVER w AS mean7, count(*) OVER w AS c FROM ({VALUES_SQL})
  WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) WHERE c = 7"""

SEASONAL_DIFFERENCE_SQL = f"""SELECT series_id, obs_date, diff7 FROM (
  SELECT series_id, obs_date, value - lag(value, 7) OVER w AS diff7, row_number() OVER w AS rn FROM ({VALUES_SQL})
  WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)) WHERE rn > 7"""

LOG_RETURN_SQL = f"""SELECT series_id, obs_date,
  CASE WHEN p <> 0 AND value / p > 0 THEN ln(value / p) END AS log_return FROM (
  SELECT series_id, obs_date, value, lag(value) OVER w AS p, row_number() OVER w AS rn FROM ({VALUES_SQL})
  WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)) WHERE rn > 1"""

SLIDING_MAX_SQL = f"""SELECT series_id, obs_date, max7 FROM (
  SELECT series_id, obs_date, max(value) OVER (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS max7,
    row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS rn FROM ({VALUES_SQL})) WHERE rn >= 7"""

BEST_TRADE_SQL = f"""WITH s AS (SELECT series_id, obs_date, value,
    min(value) OVER (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS buy
  FROM ({VALUES_SQL}))
SELECT series_id, buy AS buy_value, obs_date AS sell_date, value AS sell_value, value - buy AS gain FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY value - buy DESC, obs_date) AS rn FROM s WHERE buy IS NOT NULL)
WHERE rn = 1"""

MAX_RUN_SUM_SQL = f"""SELECT series_id, max(value - buy) AS max_rise FROM (
  SELECT series_id, value, min(value) OVER (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS buy
  FROM ({VALUES_SQL})) WHERE buy IS NOT NULL GROUP BY series_id"""

NTH_LATEST_OBSERVATION_SQL = f"""SELECT series_id, obs_date, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS rn FROM ({POINTS_SQL})) WHERE rn = 7"""

SERIES_GAPS_SQL = f"""SELECT series_id, (obs_date + 1)::DATE AS gap_start, (nxt - 1)::DATE AS gap_end, (nxt - obs_date - 1)::INT AS days
FROM (SELECT series_id, obs_date, lead(obs_date) OVER (PARTITION BY series_id ORDER BY obs_date) AS nxt FROM ({POINTS_SQL}))
WHERE nxt - obs_date > 1"""

QUOTE_DAY_POSITIONS_SQL = """WITH p AS (SELECT series_id, obs_date, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) - 1 AS pos FROM rate_series),
f AS (SELECT series_id, obs_date, min(pos) AS first_pos, max(pos) AS last_pos FROM p GROUP BY series_id, obs_date)
SELECT s.series_id, q.quote_date, coalesce(f.first_pos, -1)::BIGINT AS first_pos, coalesce(f.last_pos, -1)::BIGINT AS last_pos
FROM (SELECT DISTINCT series_id FROM rate_series) s CROSS JOIN (SELECT quote_date FROM interbank_rates) q
LEFT JOIN f ON f.series_id = s.series_id AND f.obs_date = q.quote_date"""

ACF_SQL = f"""WITH v AS (SELECT series_id, obs_date, value, avg(value) OVER (PARTITION BY series_id) AS m,
    count(*) OVER (PARTITION BY series_id) AS n, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS t FROM ({VALUES_SQL})),
d AS (SELECT series_id, sum((value - m) * (value - m)) AS den FROM v GROUP BY series_id),
k AS (SELECT range::INT AS lag FROM range(101)),
prod AS (SELECT a.series_id, k.lag, sum((a.value - a.m) * (b.value - b.m)) AS num
         FROM v a JOIN k ON k.lag <= a.n - 1 JOIN v b ON b.series_id = a.series_id AND b.t = a.t - k.lag
         GROUP BY a.series_id, k.lag)
SELECT prod.series_id, prod.lag, CASE WHEN d.den <> 0 THEN prod.num / d.den END AS acf
FROM prod JOIN d ON d.series_id = prod.series_id"""

KPSS_TEST_SQL = f"""WITH v AS (SELECT series_id, obs_date, value - avg(value) OVER (PARTITION BY series_id) AS e,
    count(*) OVER (PARTITION BY series_id) AS n, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS t FROM ({VALUES_SQL})),
s AS (SELECT *, sum(e) OVER (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS S,
    trunc(4 * pow(n / 100.0, 0.25))::INT AS l FROM v),
base AS (SELECT series_id, max(n) AS n, max(l) AS l, sum(e * e) AS ee, sum(S * S) AS ss FROM s GROUP BY series_id),
ac AS (SELECT a.series_id, sum((1 - k.lag / (a.l + 1.0)) * a.e * b.e) AS acov
       FROM s a JOIN (SELECT range::INT AS lag FROM range(1, 101)) k ON k.lag <= a.l
       JOIN s b ON b.series_id = a.series_id AND b.t = a.t - k.lag GROUP BY a.series_id),
st AS (SELECT base.series_id, n, l, CASE WHEN ee / n + 2 * coalesce(acov, 0) / n <> 0
    THEN ss / (n * n * (ee / n + 2 * coalesce(acov, 0) / n)) END AS stat FROM base LEFT JOIN ac ON ac.series_id = base.series_id)
SELECT series_id, n::BIGINT AS n, l AS lags, stat AS statistic,
  CASE WHEN stat IS NULL THEN NULL WHEN stat <= 0.347 THEN 0.10
       WHEN stat <= 0.463 THEN 0.10 + (stat - 0.347) * (0.05 - 0.10) / (0.463 - 0.347)
       WHEN stat <= 0.574 THEN 0.05 + (stat - 0.463) * (0.025 - 0.05) / (0.574 - 0.463)
       WHEN stat <= 0.739 THEN 0.025 + (stat - 0.574) * (0.01 - 0.025) / (0.739 - 0.574)
       ELSE 0.01 END AS p_value
FROM st"""
