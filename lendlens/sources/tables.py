"""Readers for the project's Parquet tables.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Schemas
are declared so a job never depends on inference, and readers select columns
early so Parquet scans prune what a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "loan_book": (
        "platform string, loan_id string, issue_date date, amount decimal(20,2), rate double, "
        "maturity_months int, title string, use string, crawled_at timestamp"
    ),
    "tenders": (
        "tender_id bigint, platform string, loan_id string, account string, amount decimal(20,2), "
        "addtime string, page_no int, crawled_at timestamp"
    ),
    "interbank_rates": "quote_date date, m1 double, m3 double, m6 double, y1 double",
    "fetched_pages": (
        "page_id bigint, source string, kind string, page_no int, url string, fetched_at timestamp, "
        "status string, attempts int, body string"
    ),
    "site_pages": (
        "page_id bigint, site string, kind string, page_no int, url string, fetched_at timestamp, "
        "status string, attempts int, body string"
    ),
    "loan_exports": (
        "row_id bigint, pass int, site string, url string, value_unit string, maturity_unit string, date_kind string, "
        "`date` string, value string, rate string, title string, `use` string, maturity string"
    ),
    "announcement_texts": (
        "doc_id bigint, file_path string, fetched_at timestamp, status string, n_pages int, text string"
    ),
    "city_names": "row_no int, short string, full string",
    "people_records": (
        "search_id bigint, company string, pos int, record_type string, first_name string, "
        "last_name string, occupation string"
    ),
    "rate_series": "series_id string, obs_date date, value double",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` limits the scan to what the job needs."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
