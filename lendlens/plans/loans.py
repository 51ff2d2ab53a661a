"""Loan-book jobs: current state, validation, activity periods and rankings.

Every job starts from the latest crawl per (platform, loan_id), which is an
aggregation keyed on the loan itself; platform-level work afterwards either
pre-aggregates per (platform, day) before any per-platform window, or uses
range-partitioned positions, so the platform that holds a third of all loans
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.buckets import BUCKETS, MATURITY_BUCKET_SQL, maturity_bucket
from lendlens.operators.current import CURRENT_LOANS_SQL, current_loans, latest_rows
from lendlens.operators.positions import ordered_position
from lendlens.sources.tables import read_table

LOAN_KEY = ["platform", "loan_id"]


def merge_crawls(rows: DataFrame) -> DataFrame:
    """Current state per loan from crawl rows, with version count and first crawl.

    A later crawl replaces an earlier one even where its values are null, and
    the result does not depend on the order or batching of the input.
    """
    return latest_rows(
        rows,
        LOAN_KEY,
        "crawled_at",
        extra=[
            F.count_distinct("crawled_at").alias("versions"),
            F.min("crawled_at").alias("first_crawled_at"),
        ],
    )


def loan_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Current state of every loan in ``loan_book``."""
    return merge_crawls(read_table(spark, tables, "loan_book"))


def validation_checks():
    """(name, failing condition) pairs in report order."""
    return [
        ("null_issue_date", F.col("issue_date").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("zero_amount", F.col("amount") == 0),
        ("null_rate", F.col("rate").isNull()),
        ("rate_out_of_range", (F.col("rate") < 0) | (F.col("rate") > 36)),
        ("null_maturity", F.col("maturity_months").isNull()),
        ("maturity_out_of_range", F.col("maturity_months") < 1),
    ]


def with_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: names of failed checks in check order (empty when clean)."""
    flags = [F.when(cond, F.lit(name)) for name, cond in validation_checks()]
    return rows.withColumn("reasons", F.array_compact(F.array(*flags)))


def split_valid_loans(loan_book: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons) over distinct crawl rows."""
    checked = with_reasons(loan_book.dropDuplicates(["platform", "loan_id", "crawled_at"]))
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.filter(F.size("reasons") > 0)
    return clean, quarantine


def loan_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined crawl rows with the reasons they fail."""
    _, quarantine = split_valid_loans(read_table(spark, tables, "loan_book"))
    return quarantine.select("platform", "loan_id", "crawled_at", "reasons")


def write_validation(spark: SparkSession, tables: str, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write clean and quarantined rows as Parquet tables and return their row counts."""
    clean, quarantine = split_valid_loans(read_table(spark, tables, "loan_book"))
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.parquet(clean_path).count(), spark.read.parquet(quarantine_path).count()
    return {"clean": written[0], "quarantine": written[1]}


def active_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Merged periods per platform during which some loan was outstanding.

    Loans are first reduced to one row per (platform, issue day) holding the
    latest end and the count, so the per-platform window runs over calendar
    days, not loans.  A day opens a new period when it lies after every end
    seen on earlier days; intervals that touch merge.
    """
    loans = current_loans(read_table(spark, tables, "loan_book", ["platform", "loan_id", "issue_date", "maturity_months", "crawled_at"]))
    spans = loans.filter(F.col("issue_date").isNotNull() & F.col("maturity_months").isNotNull()).select(
        "platform", "issue_date", F.add_months("issue_date", F.col("maturity_months")).alias("end_date")
    )
    days = spans.groupBy("platform", "issue_date").agg(F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("platform").orderBy("issue_date")
    before = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = days.withColumn("_new", F.when(before.isNull() | (F.col("issue_date") > before), 1).otherwise(0))
    numbered = flagged.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("platform", "_period").agg(
        F.min("issue_date").alias("period_start"),
        F.max("end_date").alias("period_end"),
        F.sum("n").cast("bigint").alias("loans"),
    ).drop("_period")


def rate_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Position of each current loan within its platform by (rate, loan_id)."""
    loans = current_loans(read_table(spark, tables, "loan_book", ["platform", "loan_id", "rate", "crawled_at"]))
    priced = loans.filter(F.col("rate").isNotNull()).select("platform", "loan_id", "rate")
    ranked = ordered_position(priced, ["platform"], [F.col("rate"), F.col("loan_id")], out="position")
    return ranked.select("platform", "loan_id", "rate", "position")


def first_common_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per bucket, the first day on which every platform issued a loan in it."""
    book = read_table(spark, tables, "loan_book", ["platform", "loan_id", "issue_date", "maturity_months", "crawled_at"])
    platforms = book.select(F.count_distinct("platform")).scalar()
    loans = current_loans(book).filter(F.col("issue_date").isNotNull() & F.col("maturity_months").isNotNull())
    per_day = (
        loans.select(maturity_bucket(F.col("maturity_months")).alias("bucket"), "issue_date", "platform")
        .groupBy("bucket", "issue_date")
        .agg(F.count_distinct("platform").alias("_platforms"))
    )
    firsts = per_day.filter(F.col("_platforms") == platforms).groupBy("bucket").agg(F.min("issue_date").alias("first_day"))
    all_buckets = loans.sparkSession.createDataFrame([(b,) for b in BUCKETS], "bucket string")
    return all_buckets.join(firsts, "bucket", "left")


def approx_rate_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rates per platform and issue month."""
    loans = current_loans(read_table(spark, tables, "loan_book", ["platform", "loan_id", "issue_date", "rate", "crawled_at"]))
    priced = loans.filter(F.col("rate").isNotNull() & F.col("issue_date").isNotNull())
    return priced.groupBy("platform", F.trunc("issue_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.percentile_approx("rate", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rate", 0.9, accuracy).alias("p90"),
    )


LOAN_UPSERT_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(DISTINCT crawled_at) OVER (PARTITION BY platform, loan_id) AS versions,
    min(crawled_at) OVER (PARTITION BY platform, loan_id) AS first_crawled_at,
    row_number() OVER (PARTITION BY platform, loan_id ORDER BY crawled_at DESC) AS rn
  FROM loan_book) WHERE rn = 1"""

LOAN_VALIDATION_SQL = """WITH d AS (SELECT DISTINCT * FROM loan_book),
r AS (SELECT platform, loan_id, crawled_at, list_filter([
    CASE WHEN issue_date IS NULL THEN 'null_issue_date' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN amount = 0 THEN 'zero_amount' END,
    CASE WHEN rate IS NULL THEN 'null_rate' END,
    CASE WHEN rate < 0 OR rate > 36 THEN 'rate_out_of_range' END,
    CASE WHEN maturity_months IS NULL THEN 'null_maturity' END,
    CASE WHEN maturity_months < 1 THEN 'maturity_out_of_range' END], lambda x: x IS NOT NULL) AS reasons FROM d)
SELECT * FROM r WHERE len(reasons) > 0"""

ACTIVE_PERIODS_SQL = f"""WITH cur AS ({CURRENT_LOANS_SQL}),
s AS (SELECT platform, issue_date AS s, (issue_date + to_months(maturity_months))::DATE AS e FROM cur
      WHERE issue_date IS NOT NULL AND maturity_months IS NOT NULL),
o AS (SELECT *, max(e) OVER (PARTITION BY platform ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM s),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
      OVER (PARTITION BY platform ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o)
SELECT platform, min(s) AS period_start, max(e) AS period_end, count(*)::BIGINT AS loans FROM g GROUP BY platform, grp"""

RATE_RANKING_SQL = f"""WITH cur AS ({CURRENT_LOANS_SQL})
SELECT platform, loan_id, rate,
  row_number() OVER (PARTITION BY platform ORDER BY rate, loan_id COLLATE C)::BIGINT AS position
FROM cur WHERE rate IS NOT NULL"""

FIRST_COMMON_DAY_SQL = f"""WITH cur AS ({CURRENT_LOANS_SQL}),
l AS (SELECT platform, issue_date, {MATURITY_BUCKET_SQL} AS bucket FROM cur
      WHERE issue_date IS NOT NULL AND maturity_months IS NOT NULL),
d AS (SELECT bucket, issue_date FROM l GROUP BY bucket, issue_date
      HAVING count(DISTINCT platform) = (SELECT count(DISTINCT platform) FROM loan_book))
SELECT b.bucket, min(d.issue_date) AS first_day
FROM (VALUES ('1'), ('2-3'), ('4-6'), ('7-12'), ('13+')) b(bucket) LEFT JOIN d ON d.bucket = b.bucket
GROUP BY b.bucket"""


LOAN_TABLE_SCHEMA = (
    "platform string, loan_id string, issue_date date, amount decimal(20,2), rate double, maturity_months int, "
    "title string, use string, crawled_at timestamp, crawl_times array<timestamp>"
)


def upsert_loan_table(spark: SparkSession, crawls: DataFrame, table_root: str, version: int) -> DataFrame:
    """Merge crawl rows into the keyed loan table and write it as ``version``.

    The table keeps each loan's latest crawl plus the set of crawl times seen,
    so merging is idempotent (re-running the same input leaves the table
    unchanged) and order-free (an older crawl arriving late never replaces a
    newer one).  Versions are folders ``batch=<version>``; readers take the
    latest.  Returns the current state with ``versions`` and ``first_crawled_at``.
    """
    from lendlens.streaming import versions as vt

    incoming = crawls.select(*LOAN_KEY, *[c for c in crawls.columns if c not in LOAN_KEY]).withColumn(
        "crawl_times", F.array(F.col("crawled_at"))
    )
    previous = vt.read_before(spark, table_root, version, LOAN_TABLE_SCHEMA)
    latest_version = previous.groupBy(*LOAN_KEY).agg(F.max("batch").alias("batch"))
    previous = previous.join(latest_version, [*LOAN_KEY, "batch"], "left_semi").drop("batch")
    both = previous.unionByName(incoming)
    payload = [c for c in both.columns if c not in LOAN_KEY and c != "crawl_times"]
    merged = both.groupBy(*LOAN_KEY).agg(
        F.max_by(F.struct(*payload), "crawled_at").alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("crawl_times")))).alias("crawl_times"),
    ).select(*LOAN_KEY, *[F.col(f"_row.{c}").alias(c) for c in payload], "crawl_times")
    vt.write_batch(merged, table_root, version)
    return current_loan_table(spark, table_root)


def current_loan_table(spark: SparkSession, table_root: str) -> DataFrame:
    from lendlens.streaming import versions as vt

    table = vt.current(spark, table_root, LOAN_KEY, LOAN_TABLE_SCHEMA)
    return table.select(
        *[c for c in table.columns if c != "crawl_times"],
        F.size("crawl_times").cast("bigint").alias("versions"),
        F.array_min("crawl_times").alias("first_crawled_at"),
    )
