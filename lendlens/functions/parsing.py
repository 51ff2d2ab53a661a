"""Column expressions that clean crawled text into typed values.

All are built-in Spark expressions (no Python UDFs), so they stay inside
whole-stage code generation.  Bad input gives NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: the White_Space property, written out so the same class
# works in Java regular expressions and in RE2 (DuckDB).
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Sentinel strings the crawlers wrote into failed cells.
SENTINELS = ["null", "Check by url later", "check later", "check then", "Check by url", "NA"]


def trim_unicode(col: Column) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.regexp_replace(col, f"^[{WS}]+|[{WS}]+$", "")


def strip_whitespace(col: Column) -> Column:
    """Remove every whitespace character, Unicode spaces included."""
    return F.regexp_replace(col, f"[{WS}]+", "")


def parse_number(col: Column, as_type: str = "double") -> Column:
    """Drop thousands commas and convert; unparseable text gives NULL."""
    return F.regexp_replace(trim_unicode(col), ",", "").try_cast(as_type)


def parse_rate(col: Column) -> Column:
    """Rate in percent from text such as '12.34%', '11.00%+1.00%' or '--'."""
    head = F.substring_index(col, "%", 1)
    return F.regexp_extract(head, r"([0-9]+(?:\.[0-9]+)?)", 1).try_cast("double")


def parse_yuan(col: Column) -> Column:
    """Amount text such as '12,300.00元' as decimal yuan."""
    number = F.regexp_extract(F.regexp_replace(col, ",", ""), r"([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(number != "", number.try_cast("decimal(20,2)"))


# Multipliers from a written unit to yuan.
UNIT_MULTIPLIER = {"亿元": 100000000, "万元": 10000, "元": 1}


def parse_amount(number: Column, unit: Column) -> Column:
    """Exact yuan from a number text (commas allowed) and a unit: 元, 万元 or 亿元."""
    value = F.regexp_replace(number, ",", "").try_cast("decimal(30,12)")
    factor = F.lit(1)
    for written, multiplier in UNIT_MULTIPLIER.items():
        factor = F.when(unit == written, F.lit(multiplier)).otherwise(factor)
    factor = factor.cast("decimal(9,0)")
    return F.try_multiply(value, factor).cast("decimal(30,2)")


def written_amount(col: Column) -> Column:
    """Exact yuan from an amount as written: '19,300.00', '7.8600万元'; null without a number."""
    plain = F.regexp_replace(col, f"[,{WS}]", "")
    return parse_amount(F.regexp_extract(plain, r"([0-9]+(?:\.[0-9]+)?)", 1), F.regexp_extract(plain, "(亿元|万元|元)", 1))


def epoch_ms_to_date(col: Column) -> Column:
    """Epoch milliseconds to the UTC calendar date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(col.cast("bigint") / 86_400_000).cast("int"))


def utc_date(col: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86_400).cast("int"))


def parse_maturity(col: Column) -> Column:
    """struct(value int, unit string) from '6个月', '30天' or a bare number."""
    value = F.regexp_extract(col, r"([0-9]+)", 1)
    unit = F.when(col.contains("天"), F.lit("day")).otherwise(F.lit("month"))
    return F.struct(F.when(value != "", value.try_cast("int")).alias("value"), unit.alias("unit"))


def date_from_text(col: Column) -> Column:
    """First YYYY-MM-DD date inside free text (labels, blanks and CRLF ignored)."""
    found = F.regexp_extract(strip_whitespace(col), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def trim_affixes(col: Column, left: int, right: int) -> Column:
    """Cut ``left`` characters from the start and ``right`` from the end."""
    length = F.greatest(F.length(col) - F.lit(left + right), F.lit(0))
    return F.substring(col, F.lit(left + 1), length)


def sentinels_to_null(col: Column) -> Column:
    """NULL for the crawlers' failure markers, in any case and however padded; the value otherwise."""
    return F.when(~F.lower(trim_unicode(col)).isin(*[marker.lower() for marker in SENTINELS]), col)


BID_TIME_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
BID_TIME_SHORT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def parse_bid_time(col: Column) -> Column:
    """Bid time text as a UTC timestamp; '/' reads as '-', seconds optional."""
    text = F.regexp_replace(trim_unicode(col), "/", "-")
    return (
        F.when(text.rlike(BID_TIME_FULL), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
        .when(text.rlike(BID_TIME_SHORT), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mmX")))
    )


def bid_time_status(col: Column) -> Column:
    return F.when(col.isNull(), F.lit("null")).when(parse_bid_time(col).isNotNull(), F.lit("ok")).otherwise(F.lit("bad"))


# DuckDB form of parse_bid_time over a column named addtime.
BID_TIME_SQL = (
    "CASE WHEN regexp_matches(replace(regexp_replace(addtime, '^[{ws}]+|[{ws}]+$', '', 'g'), '/', '-'), "
    "'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?$') "
    "THEN coalesce(try_strptime(replace(regexp_replace(addtime, '^[{ws}]+|[{ws}]+$', '', 'g'), '/', '-'), '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(replace(regexp_replace(addtime, '^[{ws}]+|[{ws}]+$', '', 'g'), '/', '-'), '%Y-%m-%d %H:%M')) END"
).format(ws=WS)
