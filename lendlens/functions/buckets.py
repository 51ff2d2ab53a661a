"""Maturity buckets used by the rate index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels in index order, with the inclusive upper bound in months.
BUCKETS = ["1", "2-3", "4-6", "7-12", "13+"]
ALL_LOANS = "all"

# Interbank tenor each bucket is compared with: one year for the long terms,
# six months otherwise (including the all-loan index).
BUCKET_TENOR = {"1": "m6", "2-3": "m6", "4-6": "m6", "7-12": "y1", "13+": "y1", "all": "m6"}


def maturity_bucket(months: Column) -> Column:
    """Bucket label of a term in months; null stays null."""
    return (
        F.when(months.isNull(), F.lit(None).cast("string"))
        .when(months <= 1, F.lit("1"))
        .when(months <= 3, F.lit("2-3"))
        .when(months <= 6, F.lit("4-6"))
        .when(months <= 12, F.lit("7-12"))
        .otherwise(F.lit("13+"))
    )


def bucket_tenor(bucket: Column) -> Column:
    """Interbank tenor column name matched to a bucket label."""
    return F.when(bucket.isin("7-12", "13+"), F.lit("y1")).otherwise(F.lit("m6"))


MATURITY_BUCKET_SQL = """CASE WHEN maturity_months IS NULL THEN NULL
     WHEN maturity_months <= 1 THEN '1'
     WHEN maturity_months <= 3 THEN '2-3'
     WHEN maturity_months <= 6 THEN '4-6'
     WHEN maturity_months <= 12 THEN '7-12'
     ELSE '13+' END"""
