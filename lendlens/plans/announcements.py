"""Mining decoded disclosure announcements for cities, amounts, yields and types.

Each job tokenises the text once and evaluates its rules with array
higher-order functions inside one projection, so the work is map-only: no
shuffle, and a long document costs one task time proportional to its length.
Only the city dictionary is joined, and it is a small dimension table (one
row per city name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.functions.parsing import WS, parse_amount, trim_unicode
from lendlens.functions.text import MONEY, NORMALIZE_SQL, NUMBER, TOKEN_SQL, normalize_text, sentences, tokens
from lendlens.sources.tables import read_table

COMPANY_SUFFIXES = ("股份有限公司", "子公司")


def tokenized(spark: SparkSession, tables: str) -> DataFrame:
    """announcement_texts with ``text_norm``, ``tokens`` and ``doc_status``."""
    docs = read_table(spark, tables, "announcement_texts", ["doc_id", "file_path", "status", "text"])
    norm = docs.withColumn("text_norm", normalize_text(F.col("text")))
    with_tokens = norm.withColumn("tokens", tokens(F.col("text_norm")))
    return with_tokens.withColumn("doc_status", doc_status(F.col("status"), F.col("text"), F.col("tokens")))


def doc_status(status: Column, text: Column, toks: Column) -> Column:
    """'NR' unreadable, 'NC' undecoded glyphs, 'NA' under ten tokens, else 'OK'."""
    return (
        F.when((status == "unreadable") | text.isNull(), F.lit("NR"))
        .when(F.coalesce(F.get(toks, 1).startswith("cid"), F.lit(False)), F.lit("NC"))
        .when(F.size(toks) < 10, F.lit("NA"))
        .otherwise(F.lit("OK"))
    )


def _usable(status: Column) -> Column:
    return status.isin("OK", "NA")


def _nulls(k) -> Column:
    return F.array_repeat(F.lit(None).cast("string"), k)


def shifted(toks: Column, k: int) -> Column:
    """Array aligned with ``toks`` whose element i is token i-k (k > 0) or i+|k| (k < 0), else null.

    Rules read neighbours from these aligned arrays through ``arrays_zip`` so
    that lambdas only touch lambda variables: if the optimiser inlines the
    tokenising expression, it is still evaluated a fixed number of times per
    document, never once per token.
    """
    n = F.coalesce(F.size(toks), F.lit(0))
    if k > 0:
        return F.slice(F.concat(_nulls(k), toks), 1, n)
    k = -k
    tail = F.slice(toks, k + 1, F.greatest(n - k, F.lit(0)))
    return F.concat(tail, F.array_repeat(F.lit(None).cast("string"), F.least(n, F.lit(k))))


def _is_company(t: Column) -> Column:
    return t.endswith(COMPANY_SUFFIXES[0]) | t.endswith(COMPANY_SUFFIXES[1])


def city_hits(toks: Column) -> Column:
    """Hits among tokens 0..9 as structs (pos, hit, city); a null city is an out-of-range hit."""
    window = F.arrays_zip(
        F.slice(toks, 1, 10).alias("t"), F.slice(shifted(toks, 1), 1, 10).alias("p1"), F.slice(shifted(toks, 2), 1, 10).alias("p2")
    )

    def at(x, i):
        t = x["t"]
        full_paren = F.instr(t, "（")
        city = (
            F.when(t == "证", F.lit("NA"))
            .when(x["p1"] == ")", x["p2"])
            .when(full_paren > 0, F.substring(t, full_paren + 1, 2))
            .otherwise(F.substring(t, 1, 2))
        )
        return F.struct(i.alias("pos"), ((t == "证") | _is_company(t)).alias("hit"), city.alias("city"))

    return F.filter(F.transform(window, at), lambda h: h["hit"])


def city_of(toks: Column) -> Column:
    hits = city_hits(toks)
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["city"])


def percent_list(toks: Column) -> Column:
    """Each token containing '%' joined to the token before it, in order."""
    pairs = F.arrays_zip(toks.alias("t"), shifted(toks, 1).alias("p"))
    joined = F.transform(pairs, lambda x: F.when(x["t"].contains("%"), F.concat(F.coalesce(x["p"], F.lit("")), x["t"])))
    return F.filter(joined, lambda v: v.isNotNull())


def percents_of(toks: Column) -> Column:
    found = percent_list(toks)
    return F.when(F.size(found) > 0, F.array_join(found, ", "))


def categories_of(toks: Column) -> Column:
    """Product-type phrases by the three token rules, joined by ', '."""
    pairs = F.arrays_zip(toks.alias("t"), shifted(toks, -1).alias("n"))

    def step(acc, x):
        t = x["t"]
        after_type = F.substr(t, F.instr(t, "型") + 2)
        return (
            F.when(t.contains("产品类型"), F.concat(acc, F.array(after_type)))
            .when(t.contains("类") & (F.size(acc) == 0), F.concat(acc, F.array(t)))
            .when(t.contains("品种") & x["n"].isNotNull(), F.concat(acc, F.array(x["n"])))
            .otherwise(acc)
        )

    found = F.aggregate(pairs, F.array().cast("array<string>"), step)
    return F.when(F.size(found) > 0, F.array_join(found, ", "))


def _mined_status(doc: Column, value: Column) -> Column:
    return F.when(~_usable(doc), doc).when(value.isNotNull(), F.lit("OK")).otherwise(F.lit("NO_MATCH"))


def normalize_texts(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "announcement_texts", ["doc_id", "text"])
    return docs.select("doc_id", normalize_text(F.col("text")).alias("text_norm"))


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token with its 0-based position."""
    docs = tokenized(spark, tables)
    return docs.select("doc_id", F.posexplode("tokens").alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))


def split_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """One row per trimmed, non-empty sentence with its 0-based position."""
    docs = normalize_texts(spark, tables)
    return docs.select("doc_id", F.posexplode(sentences(F.col("text_norm"))).alias("pos", "sentence")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def document_status(spark: SparkSession, tables: str) -> DataFrame:
    docs = tokenized(spark, tables)
    return docs.select("doc_id", "doc_status", F.coalesce(F.size("tokens"), F.lit(0)).cast("int").alias("tokens"))


def extract_city(spark: SparkSession, tables: str) -> DataFrame:
    docs = tokenized(spark, tables)
    hits = city_hits(F.col("tokens"))
    usable = _usable(F.col("doc_status"))
    return docs.select(
        "doc_id",
        F.when(usable, city_of(F.col("tokens"))).alias("city"),
        F.when(~usable, F.col("doc_status")).when(F.size(hits) > 0, F.lit("OK")).otherwise(F.lit("NO_MATCH")).alias("status"),
    )


def extract_percents(spark: SparkSession, tables: str) -> DataFrame:
    docs = tokenized(spark, tables)
    usable = _usable(F.col("doc_status"))
    pct = F.when(usable, percents_of(F.col("tokens")))
    return docs.select("doc_id", pct.alias("percents"), _mined_status(F.col("doc_status"), pct).alias("status"))


def extract_category(spark: SparkSession, tables: str) -> DataFrame:
    docs = tokenized(spark, tables)
    usable = _usable(F.col("doc_status"))
    cat = F.when(usable, categories_of(F.col("tokens")))
    return docs.select("doc_id", cat.alias("categories"), _mined_status(F.col("doc_status"), cat).alias("status"))


def max_money(text: Column) -> Column:
    """struct(yuan, text) of the largest money mention; the earliest wins ties."""
    whole = F.regexp_extract_all(text, F.lit(MONEY), 0)
    number = F.regexp_extract_all(text, F.lit(MONEY), 1)
    unit = F.regexp_extract_all(text, F.lit(MONEY), 2)
    scored = F.transform(
        whole,
        lambda m, i: F.struct(
            parse_amount(F.get(number, i), F.get(unit, i)).alias("yuan"), (-i).alias("neg_pos"), m.alias("text")
        ),
    )
    return F.when(F.size(scored) > 0, F.array_max(scored))


def max_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Largest money amount written in each announcement, in exact yuan."""
    docs = normalize_texts(spark, tables).withColumn("_best", max_money(F.col("text_norm")))
    return docs.select(
        "doc_id",
        F.col("_best.yuan").cast("decimal(30,2)").alias("amount_yuan"),
        F.col("_best.text").alias("amount_text"),
        F.when(F.col("text_norm").isNull(), F.lit("NR"))
        .when(F.col("_best").isNotNull(), F.lit("OK"))
        .otherwise(F.lit("NO_MATCH"))
        .alias("status"),
    )


UNIT_TOKEN = r"^(亿元|万元|元)"

# Phrases that make an amount a purchase: patterns over the three tokens before the
# number and the three from its unit on, each parted by '|'. The first that fits names the rule.
PURCHASE_RULES = [
    ("limit", r"(超过|不超|币|资金)$|不超\|过$|投资额度(\|[^|]*){0,2}$", ""),
    ("within", r"过[^|]*$", ""),
    ("excess of a quota", r"超[^|]*\|[^|]*$", "额"),
    ("labelled quota", r"额[^|]*\|?[：:]$", ""),
    ("labelled quota in words", r"额[^|]*[：:][^|]*$", ""),
    ("quota exceeded", r"额[^|]*超[^|]*$|超[^|]*额[^|]*$", ""),
]


def purchase_candidates(toks: Column) -> Column:
    """Candidate amounts (yuan, -pos, text, rule): a number and its unit in a phrase of PURCHASE_RULES."""

    def joined(*shifts: int) -> Column:
        parts = [shifted(toks, k) if k else toks for k in shifts]
        zipped = F.arrays_zip(*[part.alias(f"t{i}") for i, part in enumerate(parts)])
        return F.transform(zipped, lambda x: F.concat_ws("|", *[x[f"t{i}"] for i in range(len(parts))]))

    places = F.arrays_zip(toks.alias("number"), shifted(toks, -1).alias("unit"), joined(3, 2, 1).alias("before"), joined(-1, -2, -3).alias("after"))

    def at(x, j):
        unit = F.regexp_extract(x["unit"], UNIT_TOKEN, 1)
        rule = F.coalesce(*[F.when(x["before"].rlike(before) & x["after"].rlike(after), F.lit(name)) for name, before, after in PURCHASE_RULES])
        found = F.struct(
            parse_amount(x["number"], unit).alias("yuan"), (-j).alias("neg_pos"), F.concat(x["number"], unit).alias("text"), rule.alias("rule")
        )
        return F.when(x["number"].rlike("^[0-9]") & (unit != "") & rule.isNotNull(), found)

    return F.filter(F.transform(places, at), lambda x: x.isNotNull() & x["yuan"].isNotNull())


def extract_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Largest purchase amount stated beside a cue phrase, in exact yuan, and the rule that found it."""
    docs = tokenized(spark, tables)
    usable = _usable(F.col("doc_status"))
    cands = purchase_candidates(F.col("tokens"))
    best = F.when(usable & (F.size(cands) > 0), F.array_max(cands))
    out = docs.select("doc_id", "doc_status", best.alias("_best"))
    return out.select(
        "doc_id",
        F.col("_best.yuan").cast("decimal(30,2)").alias("amount_yuan"),
        F.col("_best.text").alias("amount_text"),
        F.col("_best.rule").alias("rule"),
        _mined_status(F.col("doc_status"), F.col("_best")).alias("status"),
    )


def city_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed short name to full name; the greatest row_no wins a repeated short."""
    names = read_table(spark, tables, "city_names").filter(F.col("short").isNotNull())
    trimmed = names.select(trim_unicode(F.col("short")).alias("city"), "row_no", "full")
    return trimmed.groupBy("city").agg(F.max_by(F.struct(F.col("full").alias("full")), "row_no")["full"].alias("dict_full"))


def lookup_city(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``city`` by its full name when the dictionary knows it."""
    joined = found.join(dictionary, "city", "left")
    return joined.withColumn("city_full", F.coalesce(F.col("dict_full"), F.col("city"))).drop("dict_full")


def city_lookup(spark: SparkSession, tables: str) -> DataFrame:
    cities = extract_city(spark, tables).filter(F.col("city").isNotNull()).select("doc_id", "city")
    return lookup_city(cities, city_dictionary(spark, tables)).select("doc_id", "city", "city_full")


def mining_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of unreadable, undecoded and short documents, and of rule misses."""
    docs = tokenized(spark, tables)
    toks = F.col("tokens")
    st = F.col("doc_status")
    usable = _usable(st)
    no_city = ~F.exists(F.slice(toks, 1, 10), lambda t: (t == "证") | _is_company(t))
    no_percent = ~F.exists(toks, lambda t: t.contains("%"))
    no_category = ~F.exists(toks, lambda t: t.contains("产品类型") | t.contains("类") | t.contains("品种"))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return docs.agg(
        F.count(F.lit(1)).cast("bigint").alias("docs"),
        count_if(st == "NR").alias("unreadable"),
        count_if(st == "NC").alias("undecoded"),
        count_if(st == "NA").alias("short"),
        count_if(usable & no_city).alias("no_city"),
        count_if(usable & no_percent).alias("no_percent"),
        count_if(usable & no_category).alias("no_category"),
    )


def widen_percents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's percentages spread over padded columns percent_1..percent_K.

    K, the longest list, is measured first (one aggregate), since the output
    schema depends on it.
    """
    docs = tokenized(spark, tables)
    lists = docs.select("doc_id", F.when(_usable(F.col("doc_status")), percent_list(F.col("tokens"))).alias("_p"))
    width = lists.agg(F.max(F.size("_p"))).first()[0] or 0
    return lists.select("doc_id", *[F.get("_p", i).alias(f"percent_{i + 1}") for i in range(max(width, 0))])


# DuckDB SQL (DuckDB).  Token arrays come from regexp_extract_all with the
# same pattern; list indexes are 1-based there.
TOKENS_SQL = f"""SELECT doc_id, file_path, status, text, {NORMALIZE_SQL} AS text_norm,
  regexp_extract_all({NORMALIZE_SQL}, '{TOKEN_SQL}') AS tokens FROM announcement_texts"""

STATUS_SQL = f"""SELECT *, CASE WHEN status = 'unreadable' OR text IS NULL THEN 'NR'
  WHEN coalesce(starts_with(tokens[2], 'cid'), false) THEN 'NC'
  WHEN len(tokens) < 10 THEN 'NA' ELSE 'OK' END AS doc_status FROM ({TOKENS_SQL})"""

NORMALIZE_TEXT_SQL = f"SELECT doc_id, {NORMALIZE_SQL} AS text_norm FROM announcement_texts"

TOKENIZE_SQL = f"""SELECT doc_id, (i - 1)::INT AS pos, tokens[i] AS token
FROM ({TOKENS_SQL}), range(1, len(tokens) + 1) r(i)"""

DOCUMENT_STATUS_SQL = f"SELECT doc_id, doc_status, coalesce(len(tokens), 0)::INT AS tokens FROM ({STATUS_SQL})"

CITY_SQL = f"""WITH d AS ({STATUS_SQL}),
h AS (SELECT doc_id, i - 1 AS pos, CASE WHEN tokens[i] = '证' THEN 'NA'
        WHEN i >= 2 AND tokens[i - 1] = ')' THEN CASE WHEN i >= 3 THEN tokens[i - 2] END
        WHEN instr(tokens[i], '（') > 0 THEN substr(tokens[i], instr(tokens[i], '（') + 1, 2)
        ELSE substr(tokens[i], 1, 2) END AS city
      FROM d, range(1, least(len(tokens), 10) + 1) r(i)
      WHERE doc_status IN ('OK', 'NA') AND (tokens[i] = '证' OR ends_with(tokens[i], '股份有限公司') OR ends_with(tokens[i], '子公司'))),
last AS (SELECT doc_id, arg_max(city, pos) AS city, count(*) AS hits FROM h GROUP BY doc_id)
SELECT d.doc_id, CASE WHEN d.doc_status IN ('OK', 'NA') THEN last.city END AS city,
  CASE WHEN d.doc_status NOT IN ('OK', 'NA') THEN d.doc_status WHEN last.hits > 0 THEN 'OK' ELSE 'NO_MATCH' END AS status
FROM d LEFT JOIN last ON last.doc_id = d.doc_id"""

EXTRACT_PERCENTS_SQL = f"""WITH d AS ({STATUS_SQL}),
p AS (SELECT doc_id, string_agg(coalesce(CASE WHEN i >= 2 THEN tokens[i - 1] END, '') || tokens[i], ', ' ORDER BY i) AS percents
      FROM d, range(1, len(tokens) + 1) r(i) WHERE doc_status IN ('OK', 'NA') AND contains(tokens[i], '%') GROUP BY doc_id)
SELECT d.doc_id, p.percents, CASE WHEN d.doc_status NOT IN ('OK', 'NA') THEN d.doc_status
  WHEN p.percents IS NOT NULL THEN 'OK' ELSE 'NO_MATCH' END AS status
FROM d LEFT JOIN p ON p.doc_id = d.doc_id"""

CITY_LOOKUP_SQL = f"""WITH c AS ({CITY_SQL}),
dict AS (SELECT regexp_replace(short, '^[{WS}]+|[{WS}]+$', '', 'g') AS city,
           arg_max_null("full", row_no) AS full_name FROM (SELECT short, "full", row_no FROM city_names WHERE short IS NOT NULL)
         GROUP BY 1)
SELECT c.doc_id, c.city, coalesce(dict.full_name, c.city) AS city_full
FROM c LEFT JOIN dict ON dict.city = c.city WHERE c.city IS NOT NULL"""

MINING_STATUS_COUNTS_SQL = f"""WITH d AS ({STATUS_SQL})
SELECT count(*)::BIGINT AS docs,
  count(*) FILTER (WHERE doc_status = 'NR')::BIGINT AS unreadable,
  count(*) FILTER (WHERE doc_status = 'NC')::BIGINT AS undecoded,
  count(*) FILTER (WHERE doc_status = 'NA')::BIGINT AS short,
  count(*) FILTER (WHERE doc_status IN ('OK', 'NA') AND NOT coalesce(list_bool_or(list_transform(tokens[1:10], lambda t: t = '证' OR ends_with(t, '股份有限公司') OR ends_with(t, '子公司'))), false))::BIGINT AS no_city,
  count(*) FILTER (WHERE doc_status IN ('OK', 'NA') AND NOT coalesce(list_bool_or(list_transform(tokens, lambda t: contains(t, '%'))), false))::BIGINT AS no_percent,
  count(*) FILTER (WHERE doc_status IN ('OK', 'NA') AND NOT coalesce(list_bool_or(list_transform(tokens, lambda t: contains(t, '产品类型') OR contains(t, '类') OR contains(t, '品种'))), false))::BIGINT AS no_category
FROM d"""

EXTRACT_CATEGORY_SQL = f"""WITH d AS ({STATUS_SQL}),
t AS (SELECT doc_id, i, tokens[i] AS tok, CASE WHEN i < len(tokens) THEN tokens[i + 1] END AS nxt FROM d, range(1, len(tokens) + 1) r(i)
      WHERE doc_status IN ('OK', 'NA')),
f AS (SELECT doc_id, min(i) AS first_i FROM t WHERE contains(tok, '类') OR (contains(tok, '品种') AND nxt IS NOT NULL) GROUP BY doc_id),
e AS (SELECT t.doc_id, t.i, CASE
        WHEN contains(tok, '产品类型') THEN substr(tok, instr(tok, '型') + 2)
        WHEN t.i = f.first_i AND contains(tok, '类') THEN tok
        WHEN contains(tok, '品种') THEN nxt END AS v
      FROM t JOIN f ON f.doc_id = t.doc_id WHERE t.i >= f.first_i),
c AS (SELECT doc_id, string_agg(v, ', ' ORDER BY i) AS categories FROM e WHERE v IS NOT NULL GROUP BY doc_id)
SELECT d.doc_id, c.categories, CASE WHEN d.doc_status NOT IN ('OK', 'NA') THEN d.doc_status
  WHEN c.categories IS NOT NULL THEN 'OK' ELSE 'NO_MATCH' END AS status
FROM d LEFT JOIN c ON c.doc_id = d.doc_id"""

# RE2 has no look-behind, so the DuckDB form requires a separator before the
# number and inserts a space after each unit so adjacent mentions stay apart.
MAX_AMOUNT_SQL = f"""WITH d AS (SELECT doc_id, replace({NORMALIZE_SQL}, '元', '元 ') AS s, text FROM announcement_texts),
m AS (SELECT doc_id, regexp_extract_all(s, '(^|[^0-9,.])(({NUMBER})[{WS}]*(亿元|万元|元))', 2) AS mention,
        regexp_extract_all(s, '(^|[^0-9,.])(({NUMBER})[{WS}]*(亿元|万元|元))', 3) AS num,
        regexp_extract_all(s, '(^|[^0-9,.])(({NUMBER})[{WS}]*(亿元|万元|元))', 4) AS unit, text FROM d),
u AS (SELECT doc_id, i, mention[i] AS mention, (replace(num[i], ',', '')::DECIMAL(38,8)
        * CASE unit[i] WHEN '亿元' THEN 100000000 WHEN '万元' THEN 10000 ELSE 1 END)::DECIMAL(30,2) AS yuan
      FROM m, range(1, len(mention) + 1) r(i)),
best AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY yuan DESC, i) = 1)
SELECT m.doc_id, best.yuan AS amount_yuan, best.mention AS amount_text,
  CASE WHEN m.text IS NULL THEN 'NR' WHEN best.yuan IS NOT NULL THEN 'OK' ELSE 'NO_MATCH' END AS status
FROM m LEFT JOIN best ON best.doc_id = m.doc_id"""

SPLIT_SENTENCES_SQL = f"""WITH s AS (SELECT doc_id, list_filter(list_transform(
    regexp_extract_all({NORMALIZE_SQL}, '[^。！？!?]*[。！？!?]|[^。！？!?]+'),
    lambda x: regexp_replace(x, '^[{WS}]+|[{WS}]+$', '', 'g')), lambda x: x <> '') AS parts FROM announcement_texts)
SELECT doc_id, (i - 1)::INT AS pos, parts[i] AS sentence FROM s, range(1, len(parts) + 1) r(i)"""
