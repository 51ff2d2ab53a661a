"""Balances, investor concentration and premiums of platforms: against DuckDB SQL and on rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendlens.plans import platforms
from tests.conftest import assert_same, duck

CASES = [
    (platforms.outstanding_balance, platforms.OUTSTANDING_BALANCE_SQL),
    (platforms.investor_concentration, platforms.INVESTOR_CONCENTRATION_SQL),
]

LOANS = "platform string, loan_id string, issue_date date, amount decimal(20,2), rate double, maturity_months int, crawled_at timestamp"
BIDS = "tender_id long, platform string, account string, amount decimal(20,2)"
QUOTES = "quote_date date, m1 double, m3 double, m6 double, y1 double"
EARLY, LATE = datetime(2018, 5, 1), datetime(2018, 5, 2)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_premiums_match_duckdb_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in platforms.rate_premium(spark, path).collect()}
    want = {r[:3]: r[3:] for r in duck(path).sql(platforms.RATE_PREMIUM_SQL).fetchall()}
    assert found.keys() == want.keys() and len(found) > 100
    for key, (loans, volume, *rates) in want.items():
        assert found[key][:2] == (loans, volume)
        assert list(found[key][2:]) == (pytest.approx(rates, abs=1e-9) if volume else [None, None, None])


def stored(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_balance_holds_between_events(spark, tmp_path):
    rows = [
        ("p", "1", date(2018, 1, 31), Decimal(100), 9.0, 1, EARLY),
        ("p", "2", date(2018, 2, 26), Decimal(7), 9.0, 0, EARLY),
        ("p", "2", date(2018, 2, 26), Decimal(5), 9.0, 0, LATE),
        ("p", "3", date(2018, 1, 1), Decimal(5), 9.0, -1, EARLY),
        ("p", "4", None, Decimal(5), 9.0, 1, EARLY),
    ]
    stored(spark, tmp_path, "loan_book", rows, LOANS)
    found = {r.day: (r.issued, r.repaid, r.balance, r.open_loans) for r in platforms.outstanding_balance(spark, str(tmp_path)).collect()}
    assert min(found) == date(2018, 1, 31) and max(found) == date(2018, 2, 28) and len(found) == 29
    assert found[date(2018, 1, 31)] == (100, 0, 100, 1)
    assert found[date(2018, 2, 10)] == (0, 0, 100, 1)
    assert found[date(2018, 2, 26)] == (5, 5, 100, 1)
    assert found[date(2018, 2, 28)] == (0, 100, 0, 0)


@pytest.mark.parametrize(
    "amounts,top10,least",
    [
        (["10"] * 10, 1.0, 8),
        (["10"] * 20, 0.5, 16),
        (["80", "20"], 1.0, 1),
        (["79.99", "20.01"], 1.0, 2),
        (["0.01"] * 3, 1.0, 3),
        (["1000", "1", "1", "1"], 1.0, 1),
        (["40", "10", "10", "10", "10", "10", "10"], 1.0, 5),
    ],
)
def test_least_investors_with_most_of_the_money(spark, tmp_path, amounts, top10, least):
    rows = [(i, "p", f"Investor{i}", Decimal(a)) for i, a in enumerate(amounts)]
    # The first investor's bid is read twice; a bid of nothing has no investor.
    stored(spark, tmp_path, "tenders", [*rows, rows[0], (99, "p", "none", Decimal(0))], BIDS)
    (found,) = platforms.investor_concentration(spark, str(tmp_path)).collect()
    assert (found.investors, found.total_yuan, found.investors_80) == (len(amounts), sum(map(Decimal, amounts)), least)
    assert found.top10_share == pytest.approx(top10)


def test_investors_are_one_whatever_blanks_and_case(spark, tmp_path):
    rows = [(1, "p", "ab***1", Decimal(1)), (2, "p", " AB***1", Decimal(2)), (3, "p", "Ab***1　", Decimal(3)), (4, "p", "É", Decimal(1)), (5, "p", "é", Decimal(1))]
    stored(spark, tmp_path, "tenders", rows, BIDS)
    (found,) = platforms.investor_concentration(spark, str(tmp_path)).collect()
    assert (found.investors, found.largest_share) == (3, 6 / 8)


def test_premium_takes_the_last_known_quote(spark, tmp_path):
    quotes = [(date(2018, 3, 2), 4.0, 5.0, 6.0, 7.0), (date(2018, 3, 5), None, 5.5, 6.0, 7.0)]
    loans = [
        ("p", "1", date(2018, 3, 1), Decimal(100), 9.0, 1, EARLY),
        ("p", "2", date(2018, 3, 4), Decimal(100), 9.0, 1, EARLY),
        ("p", "3", date(2018, 3, 6), Decimal(300), 10.0, 1, EARLY),
        ("p", "4", date(2018, 3, 5), Decimal(10), 8.0, 2, EARLY),
        ("p", "5", date(2018, 4, 5), Decimal(0), 8.0, 24, EARLY),
        ("p", "6", date(2018, 4, 5), Decimal(9), 8.0, None, EARLY),
    ]
    stored(spark, tmp_path, "interbank_rates", quotes, QUOTES)
    stored(spark, tmp_path, "loan_book", loans, LOANS)
    found = sorted(map(tuple, platforms.rate_premium(spark, str(tmp_path)).collect()))
    assert found == [
        ("p", "1", date(2018, 3, 1), 2, 400, 9.75, 4.0, 5.75),
        ("p", "13+", date(2018, 4, 1), 1, 0, None, None, None),
        ("p", "2-3", date(2018, 3, 1), 1, 10, 8.0, 5.5, 2.5),
    ]
