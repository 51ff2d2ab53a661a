"""Facts of listed announcements and purchases per city, on made-up texts worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from lendlens.plans import announcements as an
from lendlens.plans import facts
from lendlens.sources.tables import SCHEMAS, read_table

PAD = " 一 二 三 四 五 六 七 八"
# doc_id, path, hour of the fetch, text
TEXTS = [
    (1, "/a.pdf", 1, "上海甲股份有限公司" + PAD + " 使用不超过 500 万元"),
    (2, "/a.pdf", 2, "上海甲股份有限公司" + PAD + " 使用不超过 600 万元 收益率 4.5 % 产品类型：保本型"),
    (3, "/b.pdf", 1, "沪市乙股份有限公司" + PAD + " 总额： 1.5 亿元"),
    (4, "/c.pdf", 1, "没有公司" + PAD),
    (5, "/d.pdf", 1, None),
    (6, "/e.pdf", 1, "苏州丙股份有限公司" + PAD),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("facts"))
    when = [dt.datetime(2018, 1, 1, hour) for hour in range(3)]
    texts = [(i, file, when[hour], "ok" if text else "unreadable", 1, text) for i, file, hour, text in TEXTS]
    entries = [{"destFilePath": f, "publishDate": "2017-12-01", "companyName": n, "companyCd": "1"} for f, n in (("/a.pdf", "甲"), ("/x.pdf", "无"))]
    body = f"call({json.dumps([{'listInfo': {'content': entries, 'totalPages': 1}}])})"
    tables = {
        "announcement_texts": texts,
        "city_names": [(1, " 上海 ", "上海市"), (2, "沪市", "上海市")],
        "fetched_pages": [(1, "disclosure", "list", 0, "u", when[0], "ok", 1, body)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_facts_stand_beside_their_announcement(spark, folder):
    found = {r.file_path: r for r in facts.announcement_facts(spark, folder).collect()}
    row = found["/a.pdf"]
    assert (row.publish_date, row.firm, row.doc_id, row.city_full) == (dt.date(2017, 12, 1), "甲", 2, "上海市")
    assert (row.purchase_yuan, row.percents, row.categories) == (Decimal("6000000.00"), "4.5%", "保本型")
    assert found["/x.pdf"].doc_status == "NOT_FETCHED" and len(found) == 2


def test_purchases_per_city(spark, folder):
    found = {r.city: tuple(r)[1:] for r in facts.purchases_by_city(spark, folder).collect()}
    assert found == {
        "上海市": (2, 2, Decimal("156000000.00"), Decimal("150000000.00")),
        "苏州": (1, 0, Decimal("0.00"), None),
        "NA": (2, 0, Decimal("0.00"), None),
    }


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_purchases_add_up(spark, request, tables):
    path = request.getfixturevalue(tables)
    rows = facts.purchases_by_city(spark, path).collect()
    texts = read_table(spark, path, "announcement_texts")
    assert sum(r.announcements for r in rows) == texts.select("file_path").distinct().count()
    assert sum(r.with_amount for r in rows) <= an.extract_purchase(spark, path).where("amount_yuan is not null").count()
