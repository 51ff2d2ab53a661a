"""Typed loans from exported text rows, whose failed cells later crawl passes repaired.

A loan was exported in a first pass and, where its page had failed, again in
repair passes.  Each cell takes its first usable text over the passes, so one
aggregation per loan merges all of them; the typing is done on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.parsing import SENTINELS, WS, parse_number, sentinels_to_null, trim_unicode
from lendlens.sources.tables import read_table

CELLS = ["date", "value", "rate", "title", "use", "maturity"]


def first_usable(cell: str) -> Column:
    """struct(text, pass, unit) of a loan's first usable cell; failure markers and blanks are not usable."""
    text = trim_unicode(sentinels_to_null(F.col(cell)))
    found = F.struct(text.alias("text"), F.col("pass").alias("pass"), F.col("value_unit").alias("unit"))
    return F.min_by(F.when(text != "", found), F.when(text != "", F.struct("pass", "row_id")))


def repair_exports(spark: SparkSession, tables: str) -> DataFrame:
    """One typed loan per URL, with the names of cells that still fail and a status."""
    rows = read_table(spark, tables, "loan_exports")
    about = F.struct("site", "date_kind", "maturity_unit")
    merged = rows.groupBy("url").agg(
        F.min_by(about, F.struct("pass", "row_id")).alias("about"), *[first_usable(cell).alias(f"_{cell}") for cell in CELLS]
    )

    def text(cell: str) -> Column:
        return F.col(f"_{cell}.text")

    day = F.when(text("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text("date"), "yyyy-MM-dd"))
    factor = F.when(F.col("_value.unit") == "万元", F.lit(10000)).otherwise(F.lit(1))
    amount = F.try_multiply(parse_number(text("value"), "decimal(26,6)"), factor.cast("decimal(5,0)"))
    rate = trim_unicode(F.substring_index(text("rate"), "%", 1))
    typed = merged.select(
        "url",
        "about.*",
        day.alias("date"),
        amount.try_cast("decimal(20,2)").alias("amount"),
        F.when(rate.rlike(r"^[+-]?[0-9][0-9,]*(\.[0-9]+)?$"), parse_number(rate)).alias("rate"),
        text("title").alias("title"),
        text("use").alias("use"),
        F.regexp_extract(text("maturity"), "([0-9]+)", 1).try_cast("int").alias("maturity"),
        F.greatest(*[F.col(f"_{cell}.pass") for cell in CELLS]).alias("last_pass"),
    )
    value_of = dict(zip(CELLS, ["date", "amount", "rate", "title", "use", "maturity"]))
    failed = F.array_compact(F.array(*[F.when(F.col(column).isNull(), F.lit(cell)) for cell, column in value_of.items()]))
    status = F.when(F.size("failed") > 0, F.lit("failed")).when(F.col("last_pass") > 1, F.lit("repaired")).otherwise(F.lit("ok"))
    return typed.withColumn("failed", failed).select(
        "url", "site", "date_kind", "date", "amount", "rate", "title", "use", "maturity", "maturity_unit", "failed", status.alias("status")
    )


def repair_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Loans with failed cells, to be fetched in the next repair pass."""
    passes = read_table(spark, tables, "loan_exports", ["url", "pass"]).groupBy("url").agg((F.max("pass") + 1).alias("next_pass"))
    broken = repair_exports(spark, tables).where("status = 'failed'").select("url", "site", "failed")
    return broken.join(passes, "url")


def write_repaired(spark: SparkSession, tables: str, loans_path: str, requests_path: str) -> None:
    """Write the typed loans as a table partitioned by site, and the requests of the next repair pass."""
    repair_exports(spark, tables).write.mode("overwrite").partitionBy("site").parquet(loans_path)
    repair_requests(spark, tables).write.mode("overwrite").parquet(requests_path)


_MARKERS = ", ".join(f"'{marker.lower()}'" for marker in SENTINELS)


def _first_usable_sql(cell: str) -> str:
    text = f"regexp_replace({cell}, '^[{WS}]+|[{WS}]+$', '', 'g')"
    usable = f"{text} <> '' AND lower({text}) NOT IN ({_MARKERS})"
    return f"arg_min({{'text': {text}, 'pass': pass, 'unit': value_unit}}, (pass, row_id)) FILTER (WHERE {usable}) AS _{cell}"


REPAIR_EXPORTS_SQL = f"""WITH merged AS (SELECT url, arg_min(site, (pass, row_id)) AS site, arg_min(date_kind, (pass, row_id)) AS date_kind,
    arg_min(maturity_unit, (pass, row_id)) AS maturity_unit, {', '.join(_first_usable_sql(cell) for cell in CELLS)}
  FROM loan_exports GROUP BY url),
typed AS (SELECT *, try_cast(_date.text AS DATE) AS date,
    (try_cast(replace(_value.text, ',', '') AS DECIMAL(26,6)) * CASE WHEN _value.unit = '万元' THEN 10000 ELSE 1 END)::DECIMAL(20,2) AS amount,
    try_cast(replace(split_part(_rate.text, '%', 1), ',', '') AS DOUBLE) AS rate, _title.text AS title, _use.text AS use,
    try_cast(regexp_extract(_maturity.text, '[0-9]+') AS INT) AS maturity,
    greatest(_date.pass, _value.pass, _rate.pass, _title.pass, _use.pass, _maturity.pass) AS last_pass FROM merged),
checked AS (SELECT *, list_filter([CASE WHEN date IS NULL THEN 'date' END, CASE WHEN amount IS NULL THEN 'value' END,
    CASE WHEN rate IS NULL THEN 'rate' END, CASE WHEN title IS NULL THEN 'title' END, CASE WHEN use IS NULL THEN 'use' END,
    CASE WHEN maturity IS NULL THEN 'maturity' END], lambda x: x IS NOT NULL) AS failed FROM typed)
SELECT url, site, date_kind, date, amount, rate, title, use, maturity, maturity_unit, failed,
  CASE WHEN len(failed) > 0 THEN 'failed' WHEN last_pass > 1 THEN 'repaired' ELSE 'ok' END AS status FROM checked"""
