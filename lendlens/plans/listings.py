"""Parsers for people-search and profile pages.

Each job takes a DataFrame of stored pages (``page_id``, ``url``, ``body``)
and returns typed rows.  HTML is parsed once per page by the shared extractor;
the JSON inside is read with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.parsing import trim_unicode
from lendlens.operators.html import html_fields

INCLUDED_SCHEMA = (
    "struct<included: array<struct<`$type`: string, firstName: string, lastName: string, occupation: string>>>"
)


def embedded_json(pages: DataFrame, marker: str = "included") -> DataFrame:
    """Records of the JSON hidden in a page's ``code`` blocks (display: none).

    The first hidden block that contains ``marker`` is read; one row per
    element of its ``included`` array, with its position.
    """
    blocks = html_fields(pages, ["page_id", "url"], {"codes": "code[style*=none]"})
    chosen = blocks.select(
        "page_id", "url", F.try_element_at(F.filter("codes", lambda c: c.contains(marker)), F.lit(1)).alias("json")
    )
    parsed = chosen.select("page_id", "url", F.from_json("json", INCLUDED_SCHEMA).alias("j"))
    records = parsed.select("page_id", "url", F.posexplode("j.included").alias("pos", "r"))
    return records.select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.`$type`").alias("record_type"),
        F.col("r.firstName").alias("first_name"),
        F.col("r.lastName").alias("last_name"),
        F.col("r.occupation").alias("occupation"),
    )


PROFILE_FIELDS = {
    "name": "h1[class*=top-card__name]",
    "location": "span[class*=top-card__location]",
    "education": "span[class*=education__school]",
    "connections": "span[class*=connections]",
}


def profile_fields(pages: DataFrame) -> DataFrame:
    """Name, location, education and connections of profile pages; each field is
    the first element whose class contains its marker, null when absent."""
    found = html_fields(pages, ["page_id", "url"], PROFILE_FIELDS)
    return found.select(
        "page_id", "url", *[trim_unicode(F.get(F.col(name), 0)).alias(name) for name in PROFILE_FIELDS]
    )
