"""Announcement facts: the disclosure index beside everything mined from each text.

The texts are tokenised once and every rule (status, city, purchase amount,
yields, product types) is evaluated in one projection.  The result is joined
to the disclosure index on the file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.operators.current import latest_by_struct
from lendlens.plans import announcements as an
from lendlens.plans.feeds import feed_announcements
from lendlens.sources.tables import read_table


def mined_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document with every mined field."""
    docs = an.tokenized(spark, tables)
    toks = F.col("tokens")
    usable = an._usable(F.col("doc_status"))
    cands = an.purchase_candidates(toks)
    mined = docs.select(
        "doc_id",
        "file_path",
        "doc_status",
        F.when(usable, an.city_of(toks)).alias("city"),
        F.when(usable & (F.size(cands) > 0), F.array_max(cands))["yuan"].cast("decimal(30,2)").alias("purchase_yuan"),
        F.when(usable, an.percents_of(toks)).alias("percents"),
        F.when(usable, an.categories_of(toks)).alias("categories"),
    )
    return an.lookup_city(mined, an.city_dictionary(spark, tables))


def announcement_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Per listed announcement: date, firm, full city, purchase amount, yields and types."""
    listing = feed_announcements(spark, tables)
    texts = read_table(spark, tables, "announcement_texts", ["doc_id", "file_path", "fetched_at"])
    latest_text = latest_by_struct(texts, ["file_path"], ["fetched_at", "doc_id"]).select("file_path", "doc_id")
    facts = mined_documents(spark, tables).drop("file_path")
    joined = listing.join(latest_text, "file_path", "left").join(facts, "doc_id", "left")
    return joined.select(
        "file_path",
        "publish_date",
        "firm",
        "company_code",
        "doc_id",
        F.coalesce(F.col("doc_status"), F.lit("NOT_FETCHED")).alias("doc_status"),
        "city",
        "city_full",
        "purchase_yuan",
        "percents",
        "categories",
    )


def purchases_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per city: announcements, those that state a purchase, and the money they put into products.

    Of a file that was fetched several times only the latest text counts.
    Announcements that name no city count under 'NA'.
    """
    texts = read_table(spark, tables, "announcement_texts", ["doc_id", "file_path", "fetched_at"])
    latest = latest_by_struct(texts, ["file_path"], ["fetched_at", "doc_id"]).select("doc_id")
    docs = mined_documents(spark, tables).select("doc_id", F.coalesce("city_full", F.lit("NA")).alias("city"), "purchase_yuan").join(latest, "doc_id")
    return docs.groupBy("city").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.count("purchase_yuan").alias("with_amount"),
        F.coalesce(F.sum("purchase_yuan"), F.lit(0)).cast("decimal(38,2)").alias("total_yuan"),
        F.max("purchase_yuan").alias("largest_yuan"),
    )
