"""Tables with clashing column names, without labels, and without rows; and real window lengths against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendlens.llm import automaton, near_duplicates, quality, suffix_array, wrappers

CLASHING = ["spans", "wanted", "_row", "_spans", "_cut", "_text", "_node", "_version", "row", "node", "text_", "Wanted_"]


@pytest.fixture(scope="module")
def clashing(spark):
    rng = random.Random(4)
    shared = " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(90))
    rows = [(i, f"start{i} {shared} end{i}" if i % 2 else f"alone{i} word", *[f"{c}{i}" for c in CLASHING]) for i in range(6)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING))


@pytest.mark.parametrize("job", [suffix_array.remove_repeated_strings, automaton.remove_repeated_words, near_duplicates.near_duplicates])
def test_columns_of_the_table_survive(clashing, job):
    found = job(clashing)
    assert found.columns[: len(clashing.columns)] == clashing.columns
    names = ", ".join(f"`{c}`" for c in ["doc_id", *CLASHING])
    want = clashing.selectExpr(*names.split(", ")).collect()
    assert sorted(found.selectExpr(*names.split(", ")).collect()) == sorted(want)


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    long = "one two three four five six seven eight nine ten"
    rows = [(1, long, "a"), (1, long, "a"), (2, long.upper(), "b"), (None, long, "c"), (None, "alone", "d"), (None, "alone", "d"), (3, None, "e"), (4, "", "f")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _key string").withColumn("component_id", F.lit("own"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    want = [(1, long, "a", "own"), (None, "alone", "d", "own"), (3, None, "e", "own"), (4, "", "f", "own")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_columns_of_pages_survive(spark):
    pages = spark.createDataFrame([(1, "http://a.test/1", "<p>x", "h", "p", "s")], "page_id long, url string, html string, _host string, _page string, _slot string")
    assert tuple(wrappers.extract_main_text(pages).first()) == (1, "http://a.test/1", "<p>x", "h", "p", "s", "x")


def test_quality_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    assert [r.s for r in documents.select(quality.quality_score(model, "text").alias("s")).collect()] == [0.5, 0.5]
    assert documents.limit(0).select(quality.quality_score(quality.fit_quality(documents.limit(0), labels), "text")).count() == 0


def covered(units, starts, length):
    """Which units lie in a window whose content starts at more than one place of the corpus."""
    marks = [[False] * len(u) for u in units]
    for places in starts.values():
        if len(places) > 1:
            for i, at in places:
                marks[i][at : at + length] = [True] * length
    return marks


def windows(units, length):
    starts = {}
    for i, u in enumerate(units):
        for at in range(len(u) - length + 1):
            starts.setdefault(tuple(u[at : at + length]) if isinstance(u, list) else u[at : at + length], []).append((i, at))
    return starts


@pytest.fixture(scope="module")
def passages(spark, tmp_path_factory):
    """Passages of just under, exactly and just over 400 bytes and 35 words that two documents share."""
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    texts = [None, "", "é" * 500]
    for size in (399, 400, 401, 900):
        passage = words(200)[:size]
        texts += [f"{words(20)}#{passage}#{words(9)}", f"{words(4)}%{passage}%{words(30)}"]
    for count in (34, 35, 36):
        passage = words(count)
        texts += [f"{words(9)}\t{passage}\n{words(3)}", f"{words(2)} {passage} {words(8)}"]
    path = str(tmp_path_factory.mktemp("passages"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path, texts


def test_strings_of_exactly_400_bytes_go(spark, passages):
    path, texts = passages
    data = [(t or "").encode() for t in texts]
    want = []
    for i, (body, marks) in enumerate(zip(data, covered(data, windows(data, 400), 400))):
        kept = bytes(b for b, gone in zip(body, marks) if not gone)
        runs = sum(gone and not before for gone, before in zip(marks, [False, *marks]))
        want.append((i, len(body), sum(marks), runs, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_array.document_strings(spark, path).collect())) == want


def test_runs_of_exactly_35_words_go(spark, passages):
    path, texts = passages
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = []
    for i, (body, marks) in enumerate(zip(words, covered(words, windows(words, 35), 35))):
        kept = " ".join(w for w, gone in zip(body, marks) if not gone)
        want.append((i, len(body), sum(marks), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, automaton.document_runs(spark, path).collect())) == want
