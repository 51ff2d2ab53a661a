"""Current-state selection: one row per key from repeated crawls.

All selections here are aggregations keyed on the entity, so Spark
combines rows map-side before the shuffle and no single task ever holds a
whole platform: the shuffle key is the fine-grained entity key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: Column, chooser, extra: list[Column] | None = None) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in payload]).alias("_row")
    grouped = df.groupBy(*keys).agg(chooser(packed, order).alias("_row"), *(extra or []))
    extra_names = [c for c in grouped.columns if c not in keys and c != "_row"]
    return grouped.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload], *extra_names)


def latest_rows(df: DataFrame, keys: list[str], order_col: str, extra: list[Column] | None = None) -> DataFrame:
    """Row with the greatest ``order_col`` per key (ties must be identical rows)."""
    return _pick(df, keys, F.col(order_col), F.max_by, extra)


def earliest_rows(df: DataFrame, keys: list[str], order_col: str, extra: list[Column] | None = None) -> DataFrame:
    """Row with the least ``order_col`` per key (ties must be identical rows)."""
    return _pick(df, keys, F.col(order_col), F.min_by, extra)


def latest_by_struct(df: DataFrame, keys: list[str], order: list[str], extra: list[Column] | None = None) -> DataFrame:
    """Row with the greatest ``struct(order...)`` per key, for compound tie-breaks."""
    return _pick(df, keys, F.struct(*[F.col(c) for c in order]), F.max_by, extra)


def current_loans(loan_book: DataFrame) -> DataFrame:
    """Latest crawl of each loan, keyed by (platform, loan_id)."""
    return latest_rows(loan_book, ["platform", "loan_id"], "crawled_at")


def distinct_bids(tenders: DataFrame) -> DataFrame:
    """One row per tender_id; repeated rows of a bid are exact copies."""
    return tenders.dropDuplicates(["tender_id"])


CURRENT_LOANS_SQL = """SELECT * FROM loan_book
QUALIFY row_number() OVER (PARTITION BY platform, loan_id ORDER BY crawled_at DESC) = 1"""


def spread_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of partitions.

    Used before CPU-heavy per-group Python work (model fits): the input rows
    are few, so adaptive execution would otherwise coalesce the shuffle into
    one or two tasks and run every group serially.  An explicit partition
    count is kept as given, and the following grouping reuses this
    partitioning without another shuffle.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
