"""What each lending platform owes, on whom it depends, and what its borrowers pay above the interbank rate.

Loans and bids are summed per day, per investor or per distinct sum before any
window over a platform, so the platform with a third of all rows costs no task
more than its calendar days or its distinct sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.functions.buckets import MATURITY_BUCKET_SQL, maturity_bucket
from lendlens.functions.parsing import trim_unicode
from lendlens.operators.current import CURRENT_LOANS_SQL, current_loans, distinct_bids
from lendlens.plans.rate_index import interbank_long, priced_loans, weighted_daily
from lendlens.plans.tenders import DISTINCT_BIDS_SQL
from lendlens.session import checkpoint_dir
from lendlens.sources.tables import read_table

MONEY = "decimal(30,2)"


def outstanding_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Money lent, repaid and still owed per platform and calendar day, days without any loan included.

    A loan is repaid in full when its term ends. Loans without a date, amount or
    term, or with a negative term, don't count.
    """
    loans = current_loans(read_table(spark, tables, "loan_book", ["platform", "loan_id", "issue_date", "amount", "maturity_months", "crawled_at"]))
    known = loans.where(F.col("issue_date").isNotNull() & F.col("amount").isNotNull() & (F.col("maturity_months") >= 0))
    nothing = F.lit(0).cast("decimal(20,2)")
    lent = F.struct(F.col("issue_date").alias("day"), F.col("amount").alias("issued"), nothing.alias("repaid"), F.lit(1).alias("opened"))
    due = F.struct(F.add_months("issue_date", "maturity_months").alias("day"), nothing.alias("issued"), F.col("amount").alias("repaid"), F.lit(-1).alias("opened"))
    days = known.select("platform", F.inline(F.array(lent, due))).groupBy("platform", "day").agg(
        *[F.sum(c).alias(c) for c in ("issued", "repaid", "opened")]
    )
    so_far = Window.partitionBy("platform").orderBy("day")
    running = days.select(
        "*",
        F.sum(F.col("issued") - F.col("repaid")).over(so_far).cast(MONEY).alias("balance"),
        F.sum("opened").over(so_far).alias("open_loans"),
        F.lead("day").over(so_far).alias("next"),
    )
    # A day's state holds until the next day with an event.
    until = F.coalesce(F.date_sub("next", 1), "day")
    filled = running.withColumn("on", F.explode(F.sequence("day", until)))

    def that_day(column: str) -> Column:
        return F.when(F.col("on") == F.col("day"), F.col(column)).otherwise(0).cast(MONEY).alias(column)

    return filled.select("platform", F.col("on").alias("day"), that_day("issued"), that_day("repaid"), "balance", "open_loans")


def investor_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """Per platform: number of investors, the shares of the largest one and ten, and how few hold 80 % of the money.

    Investors are account names, whatever their outer white space and case of
    ASCII letters; bids without a name count as one investor's. Investors with
    equal sums are counted, not listed. The sum at which 80 % is reached is looked
    for among sums of about the same size only, so no task orders all investors.
    """
    bids = distinct_bids(read_table(spark, tables, "tenders", ["tender_id", "platform", "account", "amount"])).where("amount > 0")
    name = F.translate(trim_unicode(F.col("account")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    investors = bids.groupBy("platform", name.alias("investor")).agg(F.sum("amount").cast(MONEY).alias("yuan"))
    size = F.floor(F.log2(F.col("yuan").cast("double")) * 64)
    checkpoint_dir(spark)
    sums = investors.groupBy("platform", size.alias("size"), "yuan").agg(F.count("*").alias("holders")).checkpoint()

    per_platform = Window.partitionBy("platform")
    largest = per_platform.orderBy(F.desc("yuan"))
    before = F.coalesce(F.sum("holders").over(largest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first_ten = sums.withColumn("rank", F.row_number().over(largest)).where("rank <= 10").withColumn("counted", F.least("holders", F.greatest(F.lit(0), 10 - before)))
    top = first_ten.groupBy("platform").agg(F.max("yuan").alias("most"), F.sum(F.col("yuan") * F.col("counted")).alias("ten"))

    money = F.col("yuan") * F.col("holders")
    sizes = sums.groupBy("platform", "size").agg(F.sum(money).cast(MONEY).alias("money"), F.sum("holders").alias("holders"))
    down = per_platform.orderBy(F.desc("size"))
    reached = sizes.select(
        "platform",
        "size",
        F.sum("holders").over(per_platform).alias("investors"),
        F.sum("money").over(per_platform).cast(MONEY).alias("total_yuan"),
        F.sum("money").over(down).cast(MONEY).alias("with_size"),
        (F.sum("money").over(down) - F.col("money")).cast(MONEY).alias("above"),
        (F.sum("holders").over(down) - F.col("holders")).alias("larger"),
    ).withColumn("goal", F.col("total_yuan") * F.lit(Decimal("0.8")))
    reached = reached.where("above < goal and with_size >= goal")

    inside = sums.join(reached, ["platform", "size"])
    missing = (F.col("goal") - F.col("above") - (F.sum(money).over(largest) - money).cast(MONEY)).cast("decimal(32,3)")
    found = inside.select("*", missing.alias("missing"), (F.sum("holders").over(largest) - F.col("holders")).alias("ahead"))
    # Whole investors of this sum that the goal still takes, rounded up.
    needed = F.expr("missing div yuan + if(missing % yuan > 0, 1, 0)")
    found = found.where((F.col("missing") > 0) & (needed <= F.col("holders")))

    def share(column: str) -> Column:
        return F.col(column).cast("double") / F.col("total_yuan").cast("double")

    return found.join(top, "platform").select(
        "platform", "investors", "total_yuan", share("most").alias("largest_share"), share("ten").alias("top10_share"),
        (F.col("larger") + F.col("ahead") + needed).alias("investors_80"),
    )


def term_tenor(bucket: Column) -> Column:
    """The interbank tenor nearest to a maturity bucket's longest term."""
    return F.when(bucket == "1", "m1").when(bucket == "2-3", "m3").when(bucket == "4-6", "m6").otherwise("y1")


def rate_premium(spark: SparkSession, tables: str) -> DataFrame:
    """Per platform, maturity bucket and month: the lending rate, the interbank rate for that term, and their difference.

    Each loan is held against the latest quote up to its day, so loans of
    weekends and holidays count; those older than any quote don't. Rates are
    weighted by amount and null if no money was lent.
    """
    loans = priced_loans(read_table(spark, tables, "loan_book")).withColumn("bucket", maturity_bucket(F.col("maturity_months")))
    daily = weighted_daily(loans.where("bucket is not null"), ["platform", "bucket", "issue_date"]).withColumn("tenor", term_tenor(F.col("bucket")))
    quotes = interbank_long(read_table(spark, tables, "interbank_rates")).withColumnRenamed("quote_date", "issue_date")
    # Quotes and days of loans go into one timeline for each tenor; a day's own quote counts.
    until_day = Window.partitionBy("tenor").orderBy("issue_date")
    dated = daily.unionByName(quotes, allowMissingColumns=True).withColumn("ref_rate", F.last("ref_rate", ignorenulls=True).over(until_day))
    volume = F.col("volume").cast("double")
    monthly = dated.where("platform is not null and ref_rate is not null").groupBy("platform", "bucket", F.trunc("issue_date", "month").alias("month")).agg(
        F.sum("loans").alias("loans"),
        F.sum("volume").cast(MONEY).alias("volume"),
        *[F.sum(F.col(c) * volume).alias(c) for c in ("rate", "ref_rate")],
    )
    rate, ref_rate = (F.when(F.col("volume") != 0, F.try_divide(F.col(c), volume)) for c in ("rate", "ref_rate"))
    # Sums of doubles end in noise that depends on their order, and is rounded away.
    means = [F.round(c, 12).alias(name) for name, c in (("rate", rate), ("ref_rate", ref_rate), ("premium", rate - ref_rate))]
    return monthly.select("platform", "bucket", "month", "loans", "volume", *means)


OUTSTANDING_BALANCE_SQL = f"""WITH known AS (
  SELECT platform, amount, issue_date AS lent, (issue_date + to_months(maturity_months))::DATE AS due FROM ({CURRENT_LOANS_SQL})
  WHERE issue_date IS NOT NULL AND amount IS NOT NULL AND maturity_months >= 0),
days AS (SELECT platform, unnest(generate_series(min(lent)::TIMESTAMP, max(due)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM known GROUP BY platform)
SELECT platform, day,
  coalesce(sum(amount) FILTER (WHERE lent = day), 0)::DECIMAL(30,2) AS issued,
  coalesce(sum(amount) FILTER (WHERE due = day), 0)::DECIMAL(30,2) AS repaid,
  coalesce(sum(amount) FILTER (WHERE due > day), 0)::DECIMAL(30,2) AS balance,
  count(*) FILTER (WHERE due > day) AS open_loans
FROM days JOIN known USING (platform) WHERE lent <= day GROUP BY platform, day"""

INVESTOR_CONCENTRATION_SQL = f"""WITH investors AS (
  SELECT platform, lower(trim(account)) AS investor, sum(amount) AS yuan FROM ({DISTINCT_BIDS_SQL}) WHERE amount > 0 GROUP BY ALL),
ranked AS (
  SELECT platform, yuan, row_number() OVER w AS rank, sum(yuan) OVER (w ROWS UNBOUNDED PRECEDING) AS so_far,
    sum(yuan) OVER (PARTITION BY platform) AS total
  FROM investors WINDOW w AS (PARTITION BY platform ORDER BY yuan DESC, investor))
SELECT platform, count(*) AS investors, max(total)::DECIMAL(30,2) AS total_yuan, max(yuan)::DOUBLE / max(total)::DOUBLE AS largest_share,
  (sum(yuan) FILTER (WHERE rank <= 10))::DOUBLE / max(total)::DOUBLE AS top10_share,
  min(rank) FILTER (WHERE so_far * 5 >= total * 4) AS investors_80
FROM ranked GROUP BY platform"""

RATE_PREMIUM_SQL = f"""WITH loans AS (
  SELECT *, {MATURITY_BUCKET_SQL} AS bucket FROM ({CURRENT_LOANS_SQL})
  WHERE issue_date IS NOT NULL AND amount IS NOT NULL AND rate IS NOT NULL AND maturity_months IS NOT NULL),
termed AS (SELECT *, CASE bucket WHEN '1' THEN 'm1' WHEN '2-3' THEN 'm3' WHEN '4-6' THEN 'm6' ELSE 'y1' END AS tenor FROM loans),
quotes AS (UNPIVOT interbank_rates ON m1, m3, m6, y1 INTO NAME tenor VALUE ref),
priced AS (SELECT * FROM termed ASOF JOIN quotes ON termed.tenor = quotes.tenor AND termed.issue_date >= quotes.quote_date)
SELECT platform, bucket, date_trunc('month', issue_date)::DATE AS month, count(*) AS loans, sum(amount)::DECIMAL(30,2) AS volume,
  CASE WHEN sum(amount) <> 0 THEN round(sum(rate * amount::DOUBLE) / sum(amount)::DOUBLE, 12) END AS rate,
  CASE WHEN sum(amount) <> 0 THEN round(sum(ref * amount::DOUBLE) / sum(amount)::DOUBLE, 12) END AS ref_rate,
  CASE WHEN sum(amount) <> 0 THEN round(sum((rate - ref) * amount::DOUBLE) / sum(amount)::DOUBLE, 12) END AS premium
FROM priced GROUP BY ALL"""
