"""Loan-book and bid jobs against DuckDB SQL, plus approximate-answer bounds."""

from __future__ import annotations

import math

import pytest

from lendlens.plans import loans as lo
from lendlens.plans import tenders as te
from tests.conftest import assert_same, duck

CASES = [
    (lo.loan_upsert, lo.LOAN_UPSERT_SQL),
    (lo.loan_validation, lo.LOAN_VALIDATION_SQL),
    (lo.active_periods, lo.ACTIVE_PERIODS_SQL),
    (lo.rate_ranking, lo.RATE_RANKING_SQL),
    (lo.first_common_day, lo.FIRST_COMMON_DAY_SQL),
    (te.dedupe_tenders, te.DEDUPE_TENDERS_SQL),
    (te.tender_bid_times, te.TENDER_BID_TIMES_SQL),
    (te.latest_tenders, te.LATEST_TENDERS_SQL),
    (te.has_pair_sum, te.HAS_PAIR_SUM_SQL),
    (te.purge_orphan_tenders, te.PURGE_ORPHAN_TENDERS_SQL),
    (te.investor_rows, te.INVESTOR_ROWS_SQL),
    (te.feed_tender_totals, te.FEED_TENDER_TOTALS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_distinct_accounts_within_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r.platform: (r.accounts, r.bids) for r in te.approx_distinct_accounts(spark, path).collect()}
    exact = duck(path).sql(
        "SELECT platform, count(DISTINCT account), count(DISTINCT tender_id) FROM tenders GROUP BY platform"
    ).fetchall()
    assert set(got) == {p for p, _, _ in exact}
    for platform, accounts, bids in exact:
        assert got[platform][1] == bids
        assert abs(got[platform][0] - accounts) <= 0.05 * accounts


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_rate_quantiles_rank_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = lo.approx_rate_quantiles(spark, path).collect()
    con = duck(path)
    groups = con.sql(
        f"""WITH cur AS ({lo.CURRENT_LOANS_SQL}) SELECT platform, date_trunc('month', issue_date)::DATE AS m,
        list(rate ORDER BY rate) FROM cur WHERE rate IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    want = {(p, m): rates for p, m, rates in groups}
    assert len(got) == len(want)
    for r in got:
        rates = want[(r.platform, r.month)]
        n = len(rates)
        assert r.loans == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(rates) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
