"""People jobs against DuckDB SQL; CSV export and resumable append round trips."""

from __future__ import annotations

import pytest

from lendlens.plans import people, rate_index
from lendlens.sources import sinks
from tests.conftest import assert_same

CASES = [(people.filter_profiles, people.FILTER_PROFILES_SQL), (people.company_contacts, people.COMPANY_CONTACTS_SQL)]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_append_adds_only_missing_companies(spark, small_dir, tmp_path):
    out = str(tmp_path / "contacts")
    first = people.append_company_contacts(spark, small_dir, out)
    again = people.append_company_contacts(spark, small_dir, out)
    assert first == people.company_contacts(spark, small_dir).count()
    assert again == 0


def test_index_tsv_has_one_folder_per_bucket(spark, small_dir, tmp_path):
    out = tmp_path / "index_tsv"
    sinks.write_index_tsv(rate_index.rate_index(spark, small_dir), str(out))
    folders = {p.name for p in out.iterdir() if p.is_dir()}
    assert folders == {f"bucket={b}" for b in ["1", "2-3", "4-6", "7-12", "13+", "all"]}
