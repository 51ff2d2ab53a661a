"""Loans and bids of the paged sites, against rows worked out by hand from made-up pages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from lendlens.plans import sites, tenders
from lendlens.sources.tables import SCHEMAS

DAY = dt.date


def bid_page(title, bids, pages=None):
    count = f'<p class="page_all">共{pages}页</p>' if pages else ""
    rows = "".join(
        f'<div class="bid"><span class="who">{who}</span><span class="amt">{amount}</span>'
        f'<span class="num">6个月</span><span class="num">{rate}</span></div>'
        for who, amount, rate in bids
    )
    return f'<script>var a = "</p>";</script><ul><li class="head">{title}</ul>{count}{rows}'


def bid_list(*loans):
    return "<table>" + "".join(
        f'<tr><td class="time">{title}</td><td><span class="amt">{amount}</span>元</td><td><a class="open" href="/loan/{loan}.html">x</a></td></tr>'
        for loan, title, amount in loans
    )


CELL_LIST = (
    '<table><tr><th>项目</th></tr><tr><td class="invest-title"><a title="甲&amp;乙" href="/detail/7">甲</a></td>'
    '<td class="ui-size14">11.00%+1.00%</td><td class="ui-size14"> 6个月</td></tr>'
    '<tr><td class="invest-title"><a title="丙" href="/detail/8">丙</a></td><td class="ui-size14">--</td><td class="ui-size14"> </td></tr>'
)
CELL_DETAIL = (
    '<p class="text">金额：<span class="span">9,200.50</span>元<p class="text mb10">融资方于 2017-\r\n  08-12 发布（说明）</p><ul>'
    + '<li class="item"><span class="span">见合同</span></li>' * 9
    + '<li class="item"><span class="name">用途</span><span class="span"> 装修</span></ul>'
)
PLAN_BOX = (
    '<div class="box"><div class="tit_w"><a href="/{0}/5.html"><p class="tit"> {0}五 </p></a></div><dl class="rate"><dt>9.50%</dt></dl>'
    '<dl class="date"><dt>6月</dt></dl><dl class="money"><dt>12.5000万元</dt></dl></div>'
)
PLAN_DETAIL = '<ul><li class="left_bottom">a<span>1</span><li class="left_bottom">b<span>2</span><li class="left_bottom">c<span>{}</span></ul>'
DUE_LIST = json.dumps({"project": [
    {"amount": "119,300", "apr": "8.80", "period": "180天", "name": '<a href="/project/3" target="_blank"> 丁 </a>'},
    {"amount": "5,000", "apr": None, "period": None, "name": '<a href="/project/4">戊</a>'},
    {"amount": "1", "apr": "1", "period": "1天", "name": None},
]})
DUE_DETAIL = '<title>丁贷</title><span class="option">方式<span>到期</span></span><span class="option">到期日<span>2018-05-24</span></span>'

# site, kind, URL, hour of the fetch, status, body
PAGES = [
    ("bidsite", "list", "/history?page=1", 1, "ok", bid_list((1, "稳盈2018-01-18-677期", "300.00"), (2, "新手专享", "19,300.00"))),
    ("bidsite", "detail", "/loan/1.html?page=1", 1, "ok", bid_page("旧2018-01-18", [("a", "1", "1%")], 4)),
    ("bidsite", "detail", "/loan/1.html?page=1", 2, "ok", bid_page("稳盈2018-01-18-677期", [("ann***1", "100.00", "--"), ("bo***2", "50.00", "5.96%")], 4)),
    ("bidsite", "detail", "/loan/1.html?page=2", 1, "http_502", None),
    ("bidsite", "detail", "/loan/1.html?page=3", 1, "ok", bid_page("稳盈2018-01-18-677期", [("cy***3", "150.00", "5.96%")], 4)),
    ("bidsite", "detail", "/loan/2.html?page=1", 1, "ok", bid_page("新手专享", [])),
    ("bidsite", "detail", "/loan/9.html?page=1", 1, "ok", bid_page("散标2018-02-01", [("dan***4", "7.00", "6.00%")], 1)),
    ("cellsite", "list", "/invest/data?pageNo=1", 1, "ok", CELL_LIST),
    ("cellsite", "detail", "/detail/7", 1, "ok", CELL_DETAIL),
    ("plansite", "list", "/invest/plan/p/1.html", 1, "ok", PLAN_BOX.format("plan")),
    ("plansite", "list", "/invest/monthly/p/1.html", 1, "ok", PLAN_BOX.format("monthly")),
    ("plansite", "detail", "/plan/5.html", 1, "ok", PLAN_DETAIL.format("2018-03-10 10:14")),
    ("plansite", "detail", "/monthly/5.html", 1, "ok", PLAN_DETAIL.format("待定")),
    ("duesite", "list", "/project/list?page=1&period_type=2", 1, "ok", DUE_LIST),
    ("duesite", "list", "/project/list?page=2&period_type=2", 1, "ok", "{cut"),
    ("duesite", "detail", "/project/3", 1, "ok", DUE_DETAIL),
    ("blocksite", "detail", "/loan/6.html", 1, "ok", '<div class="text">a</div><div class="text">头<br> 教育　<br> <br>1<br>2<br><b>3</b><br>4<br>5<br>6</div>'),
    ("blocksite", "detail", "/loan/7.html", 1, "ok", '<div class="text">a</div><div class="text">头<br>装 &amp; 修<br>1<br>2<br><b>3</b>b<br>4<br>5<br>6</div>'),
    ("blocksite", "detail", "/loan/8.html", 1, "ok", '<div class="text">a</div>'),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sites"))
    rows = [
        (i, site, kind, None, f"https://www.{site}.test{url}", dt.datetime(2018, 7, 1, hour), status, 1, body)
        for i, (site, kind, url, hour, status, body) in enumerate(PAGES)
    ]
    spark.createDataFrame(rows, SCHEMAS["site_pages"]).write.parquet(f"{path}/site_pages.parquet")
    for name in ("fetched_pages", "loan_book", "tenders"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_loans_without_bids_keep_a_row(spark, folder):
    assert rows(sites.feed_loan_summary(spark, folder)) == [
        ("1", DAY(2018, 1, 18), Decimal("300.00"), None, 6, "稳盈2018-01-18-677期", 4, "ok"),
        ("2", None, Decimal("19300.00"), None, None, "新手专享", None, "ok"),
    ]


def test_table_cells_and_details_give_loans(spark, folder):
    assert rows(sites.feed_table_listing(spark, folder)) == [
        ("7", DAY(2017, 8, 12), Decimal("9200.50"), 11.0, 6, "甲&乙", "装修", "ok"),
        ("8", None, None, None, None, "丙", None, "missing"),
    ]


def test_products_with_equal_loan_numbers_stay_apart(spark, folder):
    assert rows(sites.feed_plan_listing(spark, folder)) == [
        ("monthly", "5", None, Decimal("12.500000"), 9.5, 6, "monthly五", "ok"),
        ("plan", "5", DAY(2018, 3, 10), Decimal("12.500000"), 9.5, 6, "plan五", "ok"),
    ]


def test_loans_with_missing_terms_or_dates_stay(spark, folder):
    assert rows(sites.feed_due_date_listing(spark, folder)) == [
        ("2", "3", DAY(2018, 5, 24), Decimal("119300.00"), 8.8, 180, "丁贷", "ok"),
        ("2", "4", None, Decimal("5000.00"), None, None, "戊", "missing"),
    ]


@pytest.mark.parametrize("block", [1, 2, 200])
def test_bids_repeat_their_loans_header(spark, folder, monkeypatch, block):
    monkeypatch.setattr(sites, "PAGES_PER_BLOCK", block)
    head = (DAY(2018, 1, 18), "稳盈2018-01-18-677期")
    assert rows(sites.feed_investor_rows(spark, folder)) == [
        ("1", 1, 1, *head, "ann***1", Decimal("100.00"), 6, None),
        ("1", 1, 2, *head, "bo***2", Decimal("50.00"), 6, 5.96),
        ("1", 3, 1, *head, "cy***3", Decimal("150.00"), 6, 5.96),
        ("9", 1, 1, DAY(2018, 2, 1), "散标2018-02-01", "dan***4", Decimal("7.00"), 6, 6.0),
    ]


def test_a_loan_with_most_pages_is_spread_over_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sites, "PAGES_PER_BLOCK", 5)
    when = dt.datetime(2018, 7, 1)
    pages = [
        (n, "bidsite", "detail", n, f"https://b.test/loan/1.html?page={n}", when, "ok", 1, bid_page("甲", [(f"u{n}", "1", "1%")], 80))
        for n in range(1, 81)
    ] + [(99, "bidsite", "list", 1, "https://b.test/history?page=1", when, "ok", 1, bid_list((1, "甲2018-01-01", "80")))]
    spark.createDataFrame(pages, SCHEMAS["site_pages"]).write.parquet(f"{tmp_path}/site_pages.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        from pyspark.sql import functions as F

        counts = [r["count"] for r in sites.feed_investor_rows(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(counts) == 80 and len(counts) >= 4 and max(counts) <= 40


def test_pages_said_to_exist_but_not_fetched_are_listed(spark, folder):
    assert rows(sites.missing_bid_pages(spark, folder)) == [
        ("1", 2, "https://www.bidsite.test/loan/1.html?page=2"),
        ("1", 4, "https://www.bidsite.test/loan/1.html?page=4"),
    ]


def test_unlabelled_purpose_lines(spark, folder):
    found = {r.loan_id: r.purpose for r in sites.child_from_end(spark, folder).collect()}
    assert found == {"6": "教育", "7": "装 & 修", "8": None}


def test_market_table_brings_all_layouts_to_common_units(spark, folder):
    found = {(r.feed, r.site, r.loan_id): tuple(r)[3:] for r in sites.market_loan_table(spark, folder).collect()}
    assert len(found) == 8
    assert found["feed_plan_listing", "plan", "5"] == (DAY(2018, 3, 10), Decimal("125000.00"), 9.5, 6, "plan五", None)
    assert found["feed_due_date_listing", "2", "3"] == (DAY(2017, 11, 25), Decimal("119300.00"), 8.8, 6, "丁贷", None)
    assert found["feed_table_listing", "cellsite", "7"] == (DAY(2017, 8, 12), Decimal("9200.50"), 11.0, 6, "甲&乙", "装修")


def test_writing_one_feed_again_leaves_the_others(spark, folder, tmp_path):
    path = str(tmp_path / "market")
    loans = sites.market_loan_table(spark, folder)
    sites.write_market_loans(loans, path)
    sites.write_market_loans(loans.where("feed = 'feed_plan_listing' and site = 'plan'"), path)
    counts = {r.feed: r["count"] for r in spark.read.parquet(path).groupBy("feed").count().collect()}
    assert counts == {"feed_loan_summary": 2, "feed_table_listing": 2, "feed_plan_listing": 1, "feed_due_date_listing": 2}
