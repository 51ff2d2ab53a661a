"""Row-count window operators over keyed, ordered series.

Frames count rows, not calendar days.  Each operator takes the series keys
``by``, the ordering column and the value column, and is partitioned on the
keys so each series is sorted once by one task.  Callers apply these after the
rows have been reduced to one per (key, order) point, which bounds a series by
the number of distinct order values (days), not by raw row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(by: list[str], order: str | Column):
    order_col = F.col(order) if isinstance(order, str) else order
    return Window.partitionBy(*by).orderBy(order_col)


def trailing_mean(value: Column, w, size: int) -> Column:
    """Mean of this row and the ``size-1`` before; null unless all are non-null."""
    frame = w.rowsBetween(1 - size, 0)
    return F.when(F.count(value).over(frame) == size, F.avg(value).over(frame))


def moving_averages(df: DataFrame, by: list[str], order: str, value: str, sizes=(7, 14, 21), prefix="ma") -> DataFrame:
    """Trailing means of several sizes, one column ``{prefix}{n}`` each."""
    w = series_window(by, order)
    return df.select("*", *[trailing_mean(F.col(value), w, n).alias(f"{prefix}{n}") for n in sizes])


def centered_mean(df: DataFrame, by: list[str], order: str, value: str, size: int = 7, out: str = "mean7") -> DataFrame:
    """Centred mean of ``size`` rows (odd); rows without a full window are dropped."""
    half = size // 2
    w = series_window(by, order)
    frame = w.rowsBetween(-half, half)
    counted = df.select("*", F.count(F.lit(1)).over(frame).alias("_n"), F.avg(F.col(value)).over(frame).alias(out))
    return counted.filter(F.col("_n") == size).drop("_n")


def lag_difference(df: DataFrame, by: list[str], order: str, value: str, lag: int, out: str) -> DataFrame:
    """``value - value lag rows earlier``; the first ``lag`` rows are dropped."""
    w = series_window(by, order)
    prev = F.lag(F.col(value), lag).over(w)
    ranked = df.select("*", (F.col(value) - prev).alias(out), F.row_number().over(w).alias("_rn"))
    return ranked.filter(F.col("_rn") > lag).drop("_rn")


def log_returns(df: DataFrame, by: list[str], order: str, value: str, out: str = "log_return") -> DataFrame:
    """``ln(x_t / x_{t-1})``; null when the ratio is not positive.  First row dropped."""
    w = series_window(by, order)
    prev = F.lag(F.col(value), 1).over(w)
    ratio = F.try_divide(F.col(value), prev)
    ret = F.when(ratio > 0, F.ln(ratio))
    ranked = df.select("*", ret.alias(out), F.row_number().over(w).alias("_rn"))
    return ranked.filter(F.col("_rn") > 1).drop("_rn")


def sliding_max(df: DataFrame, by: list[str], order: str, value: str, size: int = 7, out: str = "max7") -> DataFrame:
    """Maximum over each full window of ``size`` consecutive rows."""
    w = series_window(by, order)
    frame = w.rowsBetween(1 - size, 0)
    ranked = df.select("*", F.max(F.col(value)).over(frame).alias(out), F.row_number().over(w).alias("_rn"))
    return ranked.filter(F.col("_rn") >= size).drop("_rn")


def nth_from_last(df: DataFrame, by: list[str], order: str, n: int) -> DataFrame:
    """The row ``n`` places back from the last (1 = latest); nothing if shorter."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == n).drop("_rn")


def best_trade(df: DataFrame, by: list[str], order: str, value: str) -> DataFrame:
    """Sale with the largest gain over the least earlier value; earliest sale wins ties.

    The gain of each row is computed with a running minimum over earlier rows,
    then one aggregation per series keeps the best row.
    """
    w = series_window(by, order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    scored = df.select(
        *by,
        F.col(order).alias("_at"),
        F.col(value).alias("_v"),
        F.min(F.col(value)).over(earlier).alias("_buy"),
    ).filter(F.col("_buy").isNotNull())
    gain = F.col("_v") - F.col("_buy")
    best = scored.groupBy(*by).agg(
        F.max_by(F.struct("_buy", "_at", "_v"), F.struct(gain, F.negative(F.unix_date(F.col("_at"))))).alias("b")
    )
    return best.select(
        *by,
        F.col("b._buy").alias("buy_value"),
        F.col("b._at").alias("sell_date"),
        F.col("b._v").alias("sell_value"),
        (F.col("b._v") - F.col("b._buy")).alias("gain"),
    )


def max_run_sum(df: DataFrame, by: list[str], order: str, value: str, out: str = "max_rise") -> DataFrame:
    """Largest ``value_j - value_i`` for ``i < j``: the best run of consecutive changes."""
    w = series_window(by, order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    scored = df.select(*by, (F.col(value) - F.min(F.col(value)).over(earlier)).alias("_rise"))
    return scored.groupBy(*by).agg(F.max("_rise").alias(out)).filter(F.col(out).isNotNull())
