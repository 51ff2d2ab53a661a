"""Investor-bid jobs over ``tenders``, alone or joined to the loan book.

Bids repeat exactly when list pages shift during a crawl, so each job first
keeps one row per ``tender_id``: a shuffle on the bid id, which spreads evenly
however skewed bids per loan or per account are.  Per-loan results are then
aggregated with map-side partial aggregation, and joins to the loan book are
left to adaptive execution, which splits hot loans (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.parsing import BID_TIME_SQL, bid_time_status, parse_bid_time, utc_date
from lendlens.operators.current import CURRENT_LOANS_SQL, current_loans, distinct_bids
from lendlens.sources.tables import read_table

LOAN_KEY = ["platform", "loan_id"]
PAIR_TARGET = "10000.00"


def dedupe_tenders(spark: SparkSession, tables: str) -> DataFrame:
    """One row per bid, the first time it was read (copies are identical)."""
    tenders = read_table(spark, tables, "tenders")
    first = tenders.groupBy("tender_id").agg(F.min_by(F.struct(*[c for c in tenders.columns if c != "tender_id"]), "crawled_at").alias("r"))
    return first.select("tender_id", *[F.col(f"r.{c}").alias(c) for c in tenders.columns if c != "tender_id"])


def tender_bid_times(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed bid time and parse status per distinct bid."""
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "addtime"]))
    return bids.select("tender_id", parse_bid_time(F.col("addtime")).alias("bid_time"), bid_time_status(F.col("addtime")).alias("parse_status"))


def latest_tenders(spark: SparkSession, tables: str, k: int = 7) -> DataFrame:
    """The ``k`` newest bids of each loan (by bid time, then tender id).

    A ``row_number() <= k`` filter lets Spark cut each loan to ``k`` rows per
    task before the shuffle (window group limit), so a loan with millions of
    bids moves only ``k`` rows per task.
    """
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "platform", "loan_id", "account", "amount", "addtime"]))
    timed = bids.withColumn("bid_time", parse_bid_time(F.col("addtime")))
    w = Window.partitionBy(*LOAN_KEY).orderBy(F.col("bid_time").desc_nulls_last(), F.col("tender_id").desc())
    ranked = timed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(*LOAN_KEY, F.col("rank").cast("int").alias("rank"), "tender_id", "account", "amount", "bid_time")


def has_pair_sum(spark: SparkSession, tables: str, target: str = PAIR_TARGET) -> DataFrame:
    """Per loan with bids: do two different bids add up exactly to ``target`` yuan?

    Bids are first counted per (loan, amount); each distinct amount has at most
    one partner amount, so the self-join is one-to-one and never forms all
    pairs of a loan.
    """
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "platform", "loan_id", "amount"]))
    counts = bids.filter(F.col("amount").isNotNull()).groupBy(*LOAN_KEY, "amount").agg(F.count(F.lit(1)).alias("c"))
    goal = F.lit(target).cast("decimal(20,2)")
    partners = counts.select(*LOAN_KEY, (goal - F.col("amount")).cast("decimal(20,2)").alias("amount"), F.col("c").alias("pc"))
    matched = (
        counts.join(partners, [*LOAN_KEY, "amount"], "inner")
        .filter((F.col("amount") * 2 != goal) | (F.col("c") >= 2))
        .select(*LOAN_KEY)
        .distinct()
        .withColumn("has_pair", F.lit(True))
    )
    loans = bids.select(*LOAN_KEY).distinct()
    return loans.join(matched, LOAN_KEY, "left").select(*LOAN_KEY, F.coalesce(F.col("has_pair"), F.lit(False)).alias("has_pair"))


def purge_orphan_tenders(spark: SparkSession, tables: str) -> DataFrame:
    """Tender rows (repeats kept) whose loan exists in the loan book."""
    tenders = read_table(spark, tables, "tenders")
    loans = read_table(spark, tables, "loan_book", LOAN_KEY)
    return tenders.join(loans, LOAN_KEY, "left_semi").select(*tenders.columns)


def investor_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per bid with its loan's date, title, rate and term."""
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "platform", "loan_id", "account", "amount", "addtime"]))
    loans = current_loans(
        read_table(spark, tables, "loan_book", ["platform", "loan_id", "issue_date", "title", "rate", "maturity_months", "crawled_at"])
    ).drop("crawled_at")
    return bids.join(loans, LOAN_KEY, "inner").select(
        "tender_id", "platform", "loan_id", "account", "amount", "addtime", "issue_date", "title", "rate", "maturity_months"
    )


def approx_distinct_accounts(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct account names and exact distinct bids per platform.

    HyperLogLog sketches merge map-side, so the hot platform costs no more
    than the others.
    """
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "platform", "account"]))
    return bids.groupBy("platform").agg(
        F.approx_count_distinct("account", rsd).alias("accounts"),
        F.count(F.lit(1)).alias("bids"),
    )


def feed_tender_totals(spark: SparkSession, tables: str, carry: list[str] | None = None) -> DataFrame:
    """Listed amount plus all bids per current loan, dated by the newest bid; ``carry`` names further loan columns to keep."""
    carry = carry or []
    loans = current_loans(read_table(spark, tables, "loan_book", ["platform", "loan_id", "amount", "crawled_at", *carry]))
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "platform", "loan_id", "amount", "addtime"]))
    per_loan = bids.groupBy(*LOAN_KEY).agg(
        F.count(F.lit(1)).alias("tenders"),
        F.sum("amount").alias("_sum"),
        F.max(parse_bid_time(F.col("addtime"))).alias("last_tender_at"),
    )
    joined = loans.join(per_loan, LOAN_KEY, "left")
    tender_sum = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(30,2)")
    return joined.select(
        *LOAN_KEY,
        F.coalesce(F.col("tenders"), F.lit(0)).cast("bigint").alias("tenders"),
        tender_sum.alias("tender_sum"),
        (F.coalesce(F.col("amount"), F.lit(0)) + tender_sum).cast("decimal(30,2)").alias("amount_total"),
        "last_tender_at",
        utc_date(F.col("last_tender_at")).alias("last_tender_date"),
        *carry,
    )


DISTINCT_BIDS_SQL = "SELECT * FROM tenders QUALIFY row_number() OVER (PARTITION BY tender_id ORDER BY crawled_at) = 1"

DEDUPE_TENDERS_SQL = DISTINCT_BIDS_SQL

TENDER_BID_TIMES_SQL = f"""SELECT tender_id, ({BID_TIME_SQL}) AS bid_time,
  CASE WHEN addtime IS NULL THEN 'null' WHEN ({BID_TIME_SQL}) IS NOT NULL THEN 'ok' ELSE 'bad' END AS parse_status
FROM ({DISTINCT_BIDS_SQL})"""

LATEST_TENDERS_SQL = f"""WITH b AS (SELECT *, ({BID_TIME_SQL}) AS bid_time FROM ({DISTINCT_BIDS_SQL}))
SELECT platform, loan_id, rank::INT AS rank, tender_id, account, amount, bid_time FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, loan_id ORDER BY bid_time DESC NULLS LAST, tender_id DESC) AS rank FROM b)
WHERE rank <= 7"""

HAS_PAIR_SUM_SQL = f"""WITH b AS ({DISTINCT_BIDS_SQL})
SELECT l.platform, l.loan_id, EXISTS (
  SELECT 1 FROM b x JOIN b y ON x.platform = y.platform AND x.loan_id = y.loan_id AND x.tender_id <> y.tender_id
  WHERE x.platform = l.platform AND x.loan_id = l.loan_id AND x.amount + y.amount = 10000.00) AS has_pair
FROM (SELECT DISTINCT platform, loan_id FROM b) l"""

PURGE_ORPHAN_TENDERS_SQL = """SELECT * FROM tenders t
WHERE EXISTS (SELECT 1 FROM loan_book l WHERE l.platform = t.platform AND l.loan_id = t.loan_id)"""

INVESTOR_ROWS_SQL = f"""WITH b AS ({DISTINCT_BIDS_SQL}), cur AS ({CURRENT_LOANS_SQL})
SELECT b.tender_id, b.platform, b.loan_id, b.account, b.amount, b.addtime, cur.issue_date, cur.title, cur.rate, cur.maturity_months
FROM b JOIN cur ON b.platform = cur.platform AND b.loan_id = cur.loan_id"""

FEED_TENDER_TOTALS_SQL = f"""WITH b AS (SELECT *, ({BID_TIME_SQL}) AS bid_time FROM ({DISTINCT_BIDS_SQL})),
cur AS ({CURRENT_LOANS_SQL}),
agg AS (SELECT platform, loan_id, count(*) AS n, sum(amount) AS s, max(bid_time) AS t FROM b GROUP BY platform, loan_id)
SELECT cur.platform, cur.loan_id, coalesce(agg.n, 0)::BIGINT AS tenders, coalesce(agg.s, 0)::DECIMAL(30,2) AS tender_sum,
  (coalesce(cur.amount, 0) + coalesce(agg.s, 0))::DECIMAL(30,2) AS amount_total,
  agg.t AS last_tender_at, agg.t::DATE AS last_tender_date
FROM cur LEFT JOIN agg ON agg.platform = cur.platform AND agg.loan_id = cur.loan_id"""
