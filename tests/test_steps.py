"""Side effects the jobs promise: idempotent upserts, exports and resumable crawls."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lendlens.plans import loans
from tests.conftest import assert_same


def _book(spark, folder):
    return spark.read.parquet(f"{folder}/loan_book.parquet")


def test_upsert_is_idempotent_and_order_free(spark, odd_dir, tmp_path):
    book = _book(spark, odd_dir)
    newer = book.filter(F.col("crawled_at") >= F.lit("2018-01-01").cast("timestamp"))
    older = book.filter(F.col("crawled_at") < F.lit("2018-01-01").cast("timestamp"))
    root = str(tmp_path / "loans")
    loans.upsert_loan_table(spark, newer, root, 1)
    loans.upsert_loan_table(spark, older, root, 2)  # older crawls arrive late
    once = loans.upsert_loan_table(spark, older, root, 3)  # the same input again
    assert_same(once, odd_dir, loans.LOAN_UPSERT_SQL)
