"""Announcement mining against DuckDB SQL and hand-traced token cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlens.functions.text import normalize_text, tokens
from lendlens.plans import announcements as an
from tests.conftest import assert_same

CASES = [
    (an.normalize_texts, an.NORMALIZE_TEXT_SQL),
    (an.tokenize, an.TOKENIZE_SQL),
    (an.split_sentences, an.SPLIT_SENTENCES_SQL),
    (an.document_status, an.DOCUMENT_STATUS_SQL),
    (an.extract_city, an.CITY_SQL),
    (an.extract_percents, an.EXTRACT_PERCENTS_SQL),
    (an.extract_category, an.EXTRACT_CATEGORY_SQL),
    (an.max_amount, an.MAX_AMOUNT_SQL),
    (an.city_lookup, an.CITY_LOOKUP_SQL),
    (an.mining_status_counts, an.MINING_STATUS_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _tok(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(tokens(normalize_text(F.col("t"))).alias("k")).first().k


def test_tokens_keep_numbers_whole_and_split_punctuation(spark):
    assert _tok(spark, "购买 1,000.00 元(上海)") == ["购买", "1,000.00", "元", "(", "上海", ")"]
    assert _tok(spark, "(cid:12)　收益率4.5%") == ["(", "cid", ":", "12", ")", "收益率", "4.5", "%"]
    assert _tok(spark, "a\n\nb\nc") == ["a", "b", "c"]


def _mine(spark, text, column):
    df = spark.createDataFrame([(text,)], "t string").select(tokens(normalize_text(F.col("t"))).alias("k"))
    return df.select(column(F.col("k")).alias("v")).first().v


def test_city_rules(spark):
    padding = " 一 二 三 四 五 六 七 八"
    assert _mine(spark, "北京某某股份有限公司" + padding, an.city_of) == "北京"
    assert _mine(spark, "某某（上海）股份有限公司" + padding, an.city_of) == "上海"
    assert _mine(spark, "某某 ( 广州 ) 股份有限公司" + padding, an.city_of) == "广州"
    assert _mine(spark, "没有 公司名称" + padding, an.city_of) is None


def test_percent_and_category_rules(spark):
    assert _mine(spark, "收益率 4.5 %", an.percents_of) == "4.5%"
    assert _mine(spark, "产品类型：保本型 品种 国债", an.categories_of) == "保本型, 国债"
    assert _mine(spark, "分类 其他类 品种", an.categories_of) == "分类"


def test_max_amount_units(spark, tmp_path):
    texts = [(1, "使用 1.5 亿元 与 500万元"), (2, "1000,00000000.00元的 和 500万元"), (3, "没有金额"), (4, None)]
    df = spark.createDataFrame(texts, "doc_id bigint, text string").select(
        "doc_id", F.lit("p").alias("file_path"), F.current_timestamp().alias("fetched_at"),
        F.lit("ok").alias("status"), F.lit(1).alias("n_pages"), "text",
    )
    df.write.parquet(str(tmp_path / "announcement_texts.parquet"))
    got = {r.doc_id: r for r in an.max_amount(spark, str(tmp_path)).collect()}
    assert got[1].amount_yuan == Decimal("150000000.00") and got[1].amount_text == "1.5 亿元"
    assert got[2].amount_yuan == Decimal("5000000.00") and got[2].status == "OK"
    assert got[3].status == "NO_MATCH" and got[4].status == "NR"


def test_purchase_takes_largest_cued_amount(spark):
    text = "投资额度： 5300 万元 ，公司拟使用不超过 10,600 万元 的闲置资金 共计 99999 万元"
    best = _mine(spark, text, lambda k: F.array_max(an.purchase_candidates(k)))
    assert best.yuan == Decimal("106000000.00")


@pytest.mark.parametrize(
    "text,amount,rule",
    [
        ("公司拟使用不超过 500 万元 购买", 5_000_000, "limit"),
        ("投资额度 合计 约 2 亿元 以内", 200_000_000, "limit"),
        ("总计不超过折合约 30 万元 产品", 300_000, "within"),
        ("超出 部分为 70 万元 的额度", 700_000, "excess of a quota"),
        ("投资总额： 1,200.50 元 整", Decimal("1200.50"), "labelled quota"),
        ("投资金额: 8 元 整", 8, "labelled quota"),
        ("认购金额：共计 9 万元 整", 90_000, "labelled quota in words"),
        ("额度超出原定 4 万元 整", 40_000, "quota exceeded"),
    ],
)
def test_each_purchase_rule(spark, text, amount, rule):
    (found,) = _mine(spark, text, an.purchase_candidates)
    assert (found.yuan, found.rule) == (amount, rule)


def test_amounts_without_a_cue_are_no_purchases(spark):
    assert _mine(spark, "注册资本 500 万元 共 3 人 ， 额外 7 次", an.purchase_candidates) == []
