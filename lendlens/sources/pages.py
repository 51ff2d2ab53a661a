"""Enumeration of the list pages a crawl has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_requests(sites: DataFrame) -> DataFrame:
    """One request per site and page number in [first_page, last_page].

    ``template`` holds ``{page}`` and ``{name}`` placeholders; ``params`` fills
    the named ones (keyword, date range, term class...), URL-encoded.
    """
    pages = sites.filter(F.col("last_page") >= F.col("first_page")).select(
        "site", "template", "params", F.explode(F.sequence("first_page", "last_page")).alias("page_no")
    )
    url = F.aggregate(
        F.map_entries(F.coalesce(F.col("params"), F.create_map().cast("map<string,string>"))),
        F.replace(F.col("template"), F.lit("{page}"), F.col("page_no").cast("string")),
        lambda acc, kv: F.replace(acc, F.concat(F.lit("{"), kv["key"], F.lit("}")), F.url_encode(kv["value"])),
    )
    return pages.select("site", F.col("page_no").cast("int").alias("page_no"), url.alias("url"), "params")
