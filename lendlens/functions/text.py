"""Text expressions for decoded announcements: normalisation and tokens.

Tokens are maximal matches, left to right, of: a number (digits, groups of
',' plus three digits, optional decimals), one ASCII punctuation mark, or a
run of other non-whitespace characters.  Chinese text and full-width marks
stay inside runs.  Everything is a JVM regular expression; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.functions.parsing import WS, trim_unicode

NUMBER = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"
PUNCT = r"[!-/:-@\[-`{-~]"
RUN = rf"[^{WS}!-/:-@\[-`{{-~0-9]+"
TOKEN = f"{NUMBER}|{PUNCT}|{RUN}"

# Sentence terminators: full-width and ASCII full stop, exclamation and question marks.
TERMINATORS = "。！？!?"
SENTENCE = f"[^{TERMINATORS}]*[{TERMINATORS}]|[^{TERMINATORS}]+"

# A money mention: a number not preceded by a digit, ',' or '.', optional
# whitespace, then a unit of 亿元, 万元 or 元.
MONEY = rf"(?<![0-9,.])({NUMBER})[{WS}]*(亿元|万元|元)"


def normalize_text(text: Column) -> Column:
    """Each double newline, then each remaining newline, becomes one space."""
    return F.replace(F.replace(text, F.lit("\n\n"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def tokens(text: Column) -> Column:
    """Token array of already-normalised text (null text gives null)."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def sentences(text: Column) -> Column:
    """Trimmed, non-empty sentences of normalised text."""
    parts = F.regexp_extract_all(text, F.lit(SENTENCE), 0)
    return F.filter(F.transform(parts, lambda s: trim_unicode(s)), lambda s: s != "")


# DuckDB forms of the same patterns (RE2 has no look-behind; the money pattern
# is matched after a separator is inserted behind each unit, see MONEY_SQL users).
TOKEN_SQL = TOKEN
NORMALIZE_SQL = "replace(replace(text, chr(10) || chr(10), ' '), chr(10), ' ')"
