"""Repair of exported loans, against DuckDB SQL and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendlens.plans import exports
from lendlens.sources.tables import SCHEMAS
from tests.conftest import assert_same


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_duckdb_sql(spark, request, tables):
    path = request.getfixturevalue(tables)
    assert_same(exports.repair_exports(spark, path), path, exports.REPAIR_EXPORTS_SQL)


# Made-up exports: url, pass, unit of the value, then the cells date, value, rate, title, use, maturity.
ROWS = [
    ("a", 1, "万元", "2018-01-02", "1.25", "11.00%+1.00%", " 甲　", "装修", "6个月"),
    ("b", 1, "元", " CHECK THEN ", "1,300.00", "9.5", "check by URL later", "　NA ", " 12"),
    ("b", 2, "元", "null", None, None, "乙", "check later", None),
    ("b", 3, "元", "2018-02-30", None, None, "后来", "教育", None),
    ("b", 3, "元", "2018-02-03", None, None, "更后", "医疗", None),
    ("c", 2, "元", "2018-03-04", None, None, "丙", "购车", None),
    ("c", 1, "元", "Check by url", "5", "8%", "NULL", "na", "3"),
]


def write(spark, rows, path):
    made = [
        (i, p, "s", url, unit, "month", "issue", date, value, rate, title, use, maturity)
        for i, (url, p, unit, date, value, rate, title, use, maturity) in enumerate(rows)
    ]
    spark.createDataFrame(made, SCHEMAS["loan_exports"]).write.parquet(f"{path}/loan_exports.parquet")
    return str(path)


def test_cells_take_their_first_usable_text(spark, tmp_path):
    folder = write(spark, ROWS, tmp_path)
    found = {r.url: (r.date, r.amount, r.rate, r.title, r.use, r.maturity, r.failed, r.status) for r in exports.repair_exports(spark, folder).collect()}
    assert found == {
        "a": (dt.date(2018, 1, 2), Decimal("12500.00"), 11.0, "甲", "装修", 6, [], "ok"),
        # the first usable date is no date of the calendar, so the cell still fails
        "b": (None, Decimal("1300.00"), 9.5, "乙", "教育", 12, ["date"], "failed"),
        "c": (dt.date(2018, 3, 4), Decimal("5.00"), 8.0, "丙", "购车", 3, [], "repaired"),
    }


def test_failed_loans_are_listed_for_the_next_pass(spark, tmp_path):
    folder = write(spark, ROWS, tmp_path)
    exports.write_repaired(spark, folder, f"{tmp_path}/loans", f"{tmp_path}/requests")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/requests").select("url", "failed", "next_pass").collect()] == [("b", ["date"], 4)]
    assert spark.read.parquet(f"{tmp_path}/loans").count() == 3


def test_no_exports_give_no_loans(spark, tmp_path):
    folder = write(spark, [], tmp_path)
    assert exports.repair_exports(spark, folder).count() == 0
