"""Plan properties: balanced positions, no Python in native jobs, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlens.operators.current import latest_rows
from lendlens.operators.positions import ordered_position
from lendlens.plans import announcements, loans, rate_index, series, tenders

PYTHON_NODES = ("MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython")


def _skewed(spark):
    # Made-up rows: group "hot" holds a third of them, with tied sort values.
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", float(i % 11), f"id{i:05d}") for i in range(3000)]
    return spark.createDataFrame(rows, "grp string, v double, id string")


@pytest.mark.parametrize("parts", [1, 5, 16])
def test_positions_equal_row_number_under_any_partitioning(spark, parts):
    df = _skewed(spark).repartition(parts)
    got = ordered_position(df, ["grp"], [F.col("v"), F.col("id")], out="p", partitions=parts)
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("grp").orderBy("v", "id")))
    assert sorted(got.select("grp", "id", "p").collect()) == sorted(want.select("grp", "id", "p").collect())


def test_positions_without_groups_are_global_and_zero_based(spark):
    df = _skewed(spark)
    got = ordered_position(df, [], [F.col("id")], out="p", start=0).orderBy("id").select("p").collect()
    assert [r.p for r in got] == list(range(3000))


def test_latest_rows_ignore_input_order(spark):
    rows = [("p", "1", 1, "a"), ("p", "1", 3, "c"), ("p", "1", 2, "b"), ("q", "1", 1, "x")]
    df = spark.createDataFrame(rows, "platform string, loan_id string, t int, v string")
    for d in (df, df.repartition(3), df.orderBy(F.desc("t"))):
        got = {(r.platform, r.v) for r in latest_rows(d, ["platform", "loan_id"], "t").collect()}
        assert got == {("p", "c"), ("q", "x")}


NATIVE_JOBS = [
    rate_index.rate_index,
    rate_index.index_lag_correlation,
    loans.loan_upsert,
    loans.active_periods,
    loans.rate_ranking,
    tenders.latest_tenders,
    tenders.has_pair_sum,
    tenders.feed_tender_totals,
    series.moving_average,
    series.acf,
    series.kpss_test,
    announcements.extract_city,
    announcements.max_amount,
    announcements.mining_status_counts,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_native_jobs_have_no_python_stage(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def _read_schemas(df) -> list[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    return [part.split("]")[0] for part in text.split("ReadSchema: ")[1:]]


def test_scans_read_only_needed_columns(spark, small_dir):
    for schema in _read_schemas(loans.rate_ranking(spark, small_dir)):
        assert "title" not in schema and "use" not in schema
    for schema in _read_schemas(announcements.document_status(spark, small_dir)):
        assert "n_pages" not in schema and "fetched_at" not in schema
