"""People-search records: profiles of company leaders.

Records come from search pages, one search per company.  Filters are plain
case-sensitive substring tests; the first qualifying person per company is
chosen by (search_id, pos) with a keyed aggregation, and companies without one
are reported as 'NA'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.sources.sinks import append_new_rows
from lendlens.sources.tables import read_table

PROFILE_TYPE = "profile.MiniProfile"
ROLES = ("CEO", "President")


def full_name(first: Column, last: Column) -> Column:
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def leader_records(records: DataFrame, record_type: str = PROFILE_TYPE, roles=ROLES) -> DataFrame:
    """Profile records whose occupation names the searched company and a leading role."""
    occ = F.col("occupation")
    role = F.lit(False)
    for r in roles:
        role = role | occ.contains(r)
    keep = (F.col("record_type") == record_type) & occ.contains(F.col("company")) & role
    return records.filter(F.coalesce(keep, F.lit(False)))


def filter_profiles(spark: SparkSession, tables: str) -> DataFrame:
    records = read_table(spark, tables, "people_records")
    return leader_records(records).select(
        "search_id", "pos", "company", full_name(F.col("first_name"), F.col("last_name")).alias("name"), "occupation"
    )


def company_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """First qualifying person per searched company, or 'NA'."""
    records = read_table(spark, tables, "people_records")
    first = (
        leader_records(records)
        .groupBy("company")
        .agg(
            F.min_by(
                F.struct(full_name(F.col("first_name"), F.col("last_name")).alias("name"), "search_id", "pos"),
                F.struct("search_id", "pos"),
            ).alias("c")
        )
    )
    companies = records.select("company").distinct()
    joined = companies.join(first, "company", "left")
    return joined.select(
        "company",
        F.coalesce(F.col("c.name"), F.lit("NA")).alias("name"),
        F.col("c.search_id").alias("search_id"),
        F.col("c.pos").alias("pos"),
    )


CONTACTS_CSV_SCHEMA = "company string, name string, search_id bigint, pos int"


def append_company_contacts(spark: SparkSession, tables: str, out_path: str) -> int:
    """Append contacts of companies not yet in the CSV at ``out_path``; returns rows added."""
    return append_new_rows(spark, company_contacts(spark, tables), out_path, ["company"], CONTACTS_CSV_SCHEMA)


FILTER_PROFILES_SQL = """SELECT search_id, pos, company, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name, occupation
FROM people_records WHERE record_type = 'profile.MiniProfile' AND contains(occupation, company)
  AND (contains(occupation, 'CEO') OR contains(occupation, 'President'))"""

COMPANY_CONTACTS_SQL = f"""WITH c AS ({FILTER_PROFILES_SQL}),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY company ORDER BY search_id, pos) = 1)
SELECT p.company, coalesce(f.name, 'NA') AS name, f.search_id, f.pos
FROM (SELECT DISTINCT company FROM people_records) p LEFT JOIN f ON f.company = p.company"""
