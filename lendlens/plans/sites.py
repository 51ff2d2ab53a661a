"""Loans and bids from the stored pages of several lending sites.

Every site has its own page layout, written down in ``LOAN_LISTS``,
``LOAN_DETAILS`` and ``BID_PAGES`` as the places of its values; one parse per
page reads them all as text, and Spark expressions type them.  A loan is known
by its address on the site (``/plan/123.html``), which list and detail pages
share, so no site needs its own join.  Repeated fetches resolve to the latest
one, and loans whose cells are empty, ``--`` or undecided stay, with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.parsing import date_from_text, parse_maturity, parse_rate, trim_unicode, written_amount
from lendlens.operators.current import latest_by_struct
from lendlens.operators.html import Layout, html_lines, read_layouts
from lendlens.plans import feeds, tenders
from lendlens.sources.tables import read_table

LOAN_LISTS = {
    "bidsite": Layout(record="tr", fields={"href": "a.open@href", "title": "td.time", "date": "td.time", "amount": "span.amt"}),
    "cellsite": Layout(
        record="tr",
        fields={
            "href": "td.invest-title >> a@href", "title": "td.invest-title >> a@title",
            "rate": "td.ui-size14#0", "term": "td.ui-size14#1",
        },
    ),
    "plansite": Layout(
        record="div.box",
        fields={
            "href": "div.tit_w >> a@href", "title": "p.tit", "rate": "dl.rate >> dt", "term": "dl.date >> dt",
            "amount": "dl.money >> dt",
        },
    ),
    "duesite": Layout(
        json="project",
        fields={"href": "name >> a@href", "title": "name >> a", "rate": "apr", "term": "period", "amount": "amount"},
    ),
}
LOAN_DETAILS = {
    "bidsite": Layout(
        fields={"title": "li.head", "date": "li.head", "term": "div.bid >> span.num#0", "rate": "div.bid >> span.num#1", "pages": "p.page_all"}
    ),
    "cellsite": Layout(fields={"amount": "p.text >> span.span", "date": "p.mb10", "use": "li.item#9 >> span.span"}),
    "plansite": Layout(fields={"date": "li.left_bottom#2 >> span"}),
    "duesite": Layout(fields={"title": "title", "due": "span.option#1 >> span"}),
}
BID_PAGES = {
    "bidsite": Layout(
        record="div.bid", page={"title": "li.head"},
        fields={"account": "span.who", "amount": "span.amt", "term": "span.num#0", "rate": "span.num#1"},
    )
}

PAGES_PER_BLOCK = 200  # detail pages of one loan that are joined with its header in one piece
MARKET_COLUMNS = ["feed", "site", "loan_id", "issue_date", "amount", "rate", "maturity_months", "title", "use"]


def site_pages(spark: SparkSession, tables: str, kind: str, sites: list[str]) -> DataFrame:
    """Successfully fetched pages of some sites, with the ``path`` of their URL and the page number in it."""
    pages = read_table(spark, tables, "site_pages", ["site", "kind", "status", "page_id", "url", "fetched_at", "body"])
    kept = pages.where((F.col("status") == "ok") & (F.col("kind") == kind) & F.col("site").isin(*sites))
    number = F.regexp_extract("url", r"[?&]page=([0-9]+)", 1).try_cast("int")
    return kept.drop("status", "kind").withColumns({"path": url_path(F.col("url")), "page": F.coalesce(number, F.lit(1))})


def url_path(url: Column) -> Column:
    """The part of a link or URL between the host and the query."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def loan_number(path: Column) -> Column:
    return F.regexp_extract(path, r"/([^/]+?)(?:\.html)?$", 1)


def listed_loans(spark: SparkSession, tables: str, sites: list[str]) -> DataFrame:
    """The latest list entry of each loan: ``site``, ``path``, ``section`` and the ``listed`` texts.

    ``section`` is the term class of lists that are split by term (such a loan
    has an entry per class), else empty.
    """
    pages = read_layouts(site_pages(spark, tables, "list", sites), ["site", "url", "fetched_at", "page_id"], "site", LOAN_LISTS)
    entries = pages.select("*", F.posexplode("records").alias("pos", "listed")).select(
        "site",
        url_path(F.col("listed.href")).alias("path"),
        F.regexp_extract("url", r"[?&]period_type=([0-9]+)", 1).alias("section"),
        "listed", "fetched_at", "page_id", "pos",
    )
    found = entries.where(loan_number(F.col("path")) != "")
    return latest_by_struct(found, ["site", "path", "section"], ["fetched_at", "page_id", "pos"]).drop("fetched_at", "page_id", "pos")


def loan_details(spark: SparkSession, tables: str, sites: list[str]) -> DataFrame:
    """Each loan's ``detail`` texts, from the latest fetch of its lowest stored page."""
    pages = site_pages(spark, tables, "detail", sites)
    found = read_layouts(pages, ["site", "path", "page", "fetched_at", "page_id"], "site", LOAN_DETAILS)
    first = found.select("site", "path", F.negative("page").alias("_first"), "fetched_at", "page_id", F.get("records", F.lit(0)).alias("detail"))
    return latest_by_struct(first, ["site", "path"], ["_first", "fetched_at", "page_id"]).select("site", "path", "detail")


def site_loans(spark: SparkSession, tables: str, sites: list[str]) -> DataFrame:
    """One typed row per listed loan (and term class) of ``sites``, from its list entry and detail page.

    Where both pages state a value, the detail page's counts.
    """
    joined = listed_loans(spark, tables, sites).join(loan_details(spark, tables, sites), ["site", "path"], "left")

    def said(name: str) -> Column:
        in_list = any(name in layout.fields for layout in LOAN_LISTS.values())
        in_detail = any(name in layout.fields for layout in LOAN_DETAILS.values())
        places = [F.col(f"detail.{name}")] * in_detail + [F.col(f"listed.{name}")] * in_list
        filled = [F.when(trim_unicode(text) != "", text) for text in places]
        return F.coalesce(*filled)

    term = parse_maturity(said("term"))
    return joined.select(
        "site",
        "section",
        F.regexp_extract("path", r"^/([^/]+)/", 1).alias("product"),
        loan_number(F.col("path")).alias("loan_id"),
        date_from_text(said("date")).alias("issue_date"),
        date_from_text(said("due")).alias("due_date"),
        written_amount(said("amount")).alias("amount"),
        parse_rate(said("rate")).alias("rate"),
        F.when(term["unit"] == "month", term["value"]).alias("maturity_months"),
        F.when(term["unit"] == "day", term["value"]).alias("maturity_days"),
        trim_unicode(said("title")).alias("title"),
        trim_unicode(said("use")).alias("use"),
        F.regexp_extract("detail.pages", "([0-9]+)", 1).try_cast("int").alias("pages"),
        F.when(F.col("detail").isNotNull(), F.lit("ok")).otherwise(F.lit("missing")).alias("detail_status"),
    )


def feed_loan_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Loans of the site that shows bids; term and rate are those of the first bid, null without bids."""
    return site_loans(spark, tables, ["bidsite"]).select(
        "loan_id", "issue_date", "amount", "rate", "maturity_months", "title", "pages", "detail_status"
    )


def feed_table_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Loans of the site whose table cells alternate rate and term, with amount, date and purpose from details."""
    return site_loans(spark, tables, ["cellsite"]).select(
        "loan_id", "issue_date", "amount", "rate", "maturity_months", "title", "use", "detail_status"
    )


def feed_plan_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Loans of two products that share a layout, with amounts in ten-thousands of yuan as listed."""
    wan = (F.col("amount") / 10000).cast("decimal(26,6)")
    return site_loans(spark, tables, ["plansite"]).select(
        "product", "loan_id", "issue_date", wan.alias("amount_wan"), "rate", "maturity_months", "title", "detail_status"
    )


def feed_due_date_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Loans per term class from JSON lists, with the due date from details and the term in days."""
    return site_loans(spark, tables, ["duesite"]).select(
        F.col("section").alias("term_class"), "loan_id", "due_date", "amount", "rate", "maturity_days", "title", "detail_status"
    )


def loan_page_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The highest stored bid page of each loan, from URLs alone."""
    return site_pages(spark, tables, "detail", ["bidsite"]).groupBy("path").agg(F.max("page").alias("last"))


def feed_investor_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per bid on the paged loan pages, with the loan's date and title.

    Bids carry no number, so a bid is known by its page and its place there,
    and a page fetched twice counts in its latest form.  The title and date of
    a loan's list entry hold for all of its bids; a loan on no list takes its
    pages' own.  One loan may hold a third of all bids: pages meet their
    header in blocks of a fixed number of pages, which spreads such a loan
    over many tasks.
    """
    pages = read_layouts(site_pages(spark, tables, "detail", ["bidsite"]), ["site", "path", "page", "fetched_at", "page_id"], "site", BID_PAGES)
    latest = latest_by_struct(pages, ["path", "page"], ["fetched_at", "page_id"]).withColumn("block", F.floor(F.col("page") / PAGES_PER_BLOCK))
    listed = listed_loans(spark, tables, ["bidsite"]).select("path", trim_unicode("listed.title").alias("listed_title"))
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("last") / PAGES_PER_BLOCK)))
    headers = loan_page_spans(spark, tables).join(listed, "path").select("path", "listed_title", blocks.alias("block"))
    bids = latest.join(headers, ["path", "block"], "left").select("*", F.posexplode("records").alias("pos", "bid"))
    title = F.coalesce(F.col("listed_title"), trim_unicode("bid.title"))
    return bids.select(
        loan_number(F.col("path")).alias("loan_id"),
        F.col("page").alias("page_no"),
        (F.col("pos") + 1).cast("int").alias("place"),
        date_from_text(title).alias("issue_date"),
        title.alias("title"),
        trim_unicode("bid.account").alias("account"),
        written_amount(F.col("bid.amount")).alias("amount"),
        parse_maturity(F.col("bid.term"))["value"].alias("maturity_months"),
        parse_rate(F.col("bid.rate")).alias("rate"),
    )


def missing_bid_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Bid pages that loans are said to have but that were never fetched, as requests for the next pass."""
    pages = site_pages(spark, tables, "detail", ["bidsite"])
    read = read_layouts(pages, ["site", "path", "page", "url"], "site", LOAN_DETAILS)
    told = F.regexp_extract(F.get("records", F.lit(0))["pages"], "([0-9]+)", 1).try_cast("int")
    expected = read.groupBy("path").agg(F.max(told).alias("pages"), F.min("url").alias("_url")).where("pages >= 1")
    wanted = expected.select("path", "_url", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"))
    missing = wanted.join(pages.select("path", "page"), ["path", "page"], "left_anti")
    url = F.regexp_replace(F.col("_url"), F.lit(r"([?&]page=)[0-9]+"), F.concat(F.lit("$1"), F.col("page").cast("string")))
    return missing.select(loan_number(F.col("path")).alias("loan_id"), F.col("page").alias("page_no"), url.alias("url"))


def child_from_end(spark: SparkSession, tables: str, n: int = 7) -> DataFrame:
    """Purpose of each loan page that states it without a label: the ``n``-th line from the end of the second
    text block, or the one before when that line is blank."""
    lines = html_lines(site_pages(spark, tables, "detail", ["blocksite"]), ["page_id", "path"], "div.text", 1)
    nth = trim_unicode(F.try_element_at("lines", F.lit(-n)))
    before = trim_unicode(F.try_element_at("lines", F.lit(-n - 1)))
    return lines.select("page_id", loan_number(F.col("path")).alias("loan_id"), F.when(nth == "", before).otherwise(nth).alias("purpose"))


def market_loan_table(spark: SparkSession, tables: str) -> DataFrame:
    """The loans of every crawled feed in one table, in yuan, percent and months.

    The four paged sites are read in one pass over their pages.  Loans known by
    their due date get their issue date and term in months from the term in days.
    """
    feed = F.create_map(*[F.lit(x) for pair in {
        "bidsite": "feed_loan_summary", "cellsite": "feed_table_listing",
        "plansite": "feed_plan_listing", "duesite": "feed_due_date_listing",
    }.items() for x in pair])
    site = F.when(F.col("site") == "plansite", F.col("product")).when(F.col("site") == "duesite", F.col("section")).otherwise(F.col("site"))
    crawled = site_loans(spark, tables, list(LOAN_LISTS)).withColumns({
        "feed": feed[F.col("site")],
        "site": site,
        "issue_date": F.coalesce(F.col("issue_date"), F.date_sub("due_date", F.col("maturity_days"))),
        "maturity_months": F.coalesce(F.col("maturity_months"), F.ceil(F.col("maturity_days") / 30).cast("int")),
    })
    totals = tenders.feed_tender_totals(spark, tables, ["rate", "maturity_months", "title", "use"]).withColumns({
        "feed": F.lit("feed_tender_totals"), "site": F.col("platform"), "issue_date": F.col("last_tender_date"), "amount": F.col("amount_total"),
    })
    stored = [
        rows.withColumns({"feed": F.lit(name), "site": F.lit(source)})
        for rows, name, source in [
            (feeds.feed_json_listing(spark, tables), "feed_json_listing", "jsonfeed"),
            (feeds.feed_html_listing(spark, tables), "feed_html_listing", "htmlfeed"),
        ]
    ]
    table = crawled.select(MARKET_COLUMNS)
    for rows in [totals, *stored]:
        table = table.unionByName(rows.select(MARKET_COLUMNS))
    return table.withColumn("amount", F.col("amount").cast("decimal(30,2)"))


def write_market_loans(loans: DataFrame, path: str) -> None:
    """Write loans partitioned by feed; feeds without a row in ``loans`` keep what the table holds of them."""
    loans.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed").parquet(path)
