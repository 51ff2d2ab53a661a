"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendlens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def scored(documents, items, best):
    """All scores by the formula, one by one."""
    terms = [(i, TERM.findall((text or "").translate(FOLD))) for i, text in documents]
    n = sum(bool(t) for _, t in terms)
    total = sum(len(t) for _, t in terms)
    holding = Counter(t for _, found in terms for t in set(found))
    out = []
    for item in sorted({i for i, _ in items}):
        wanted = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(FOLD))}
        scores = []
        for doc_id, found in terms:
            tf, score = Counter(found), 0
            for t in wanted & set(found):
                m = 100 - 90 + 90 * len(found) * n // total
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return out


def rows(spark, documents, items, best=10):
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = lexical.ranked_documents(docs.repartition(3), wanted, best)
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["Café", "naïve", "x1", "日本", "É", "a"] + ["".join(rng.choices("abcdefg", k=3)) for _ in range(150)]
    heavy = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, rng.choice(" .-\x7f").join(rng.choices(words, heavy, k=rng.choice([1, 5, 30, 200])))) for i in range(700)]
    documents += [(1000 + i, documents[3][1]) for i in range(300)]  # many copies: ties in every list they lead
    documents += [(5000, None), (5001, ""), (5002, "... \n"), (None, "café x1 abc"), (5003, "CAFÉ Café " * 3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 8, 40])))) for i in range(30)]
    items += [(40, documents[3][1]), (41, None), (42, ""), (43, "unknownword"), (44, "abc"), (44, "a a É"), (44, "abc")]
    return documents, items


@pytest.mark.parametrize("leaf,tree,block", [(64, 2048, 1 << 17), (4, 90, 1 << 17), (8, 200, 700)])
def test_equals_scoring_all_documents(spark, texts, monkeypatch, leaf, tree, block):
    monkeypatch.setattr(lexical, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block)
    documents, items = texts
    assert rows(spark, documents, items) == scored(documents, items, 10)


def test_fewer_documents_than_wanted(spark):
    documents = [(2, "a b"), (1, "a b"), (3, "c")]
    assert rows(spark, documents, [(7, "a")], 3) == scored(documents, [(7, "a")], 3)


def test_empty_tables_give_no_rows(spark):
    assert rows(spark, [], [(1, "a")]) == []
    assert rows(spark, [(1, "a")], []) == []


def test_no_ball_bounds_its_documents_too_low():
    rng = np.random.default_rng(1)
    starts = np.arange(0, 3001, 6)
    terms = np.concatenate([rng.choice(40, 6, replace=False) for _ in range(500)])
    # nearly equal vectors with large values are where rounding shows
    vectors = lexical.Vectors(starts, terms, rng.integers(10**10, 10**10 + 3, 3000).astype(float))
    search = lexical.Search([rng.choice(40, n, replace=False).tolist() for n in (1, 3, 20, 40)], 40, 10)
    balls = [lexical.ball_tree(vectors, 40)]
    while balls:
        ball = balls.pop()
        best = [vectors.take(ball.documents).dot(search.holds[:, i]).max() for i in range(4)]
        assert (search.bounds(ball) >= best).all()
        balls += ball.halves


def test_benchmark_items_over_a_whole_table(spark, small_dir):
    found = lexical.benchmark_documents(spark, small_dir)
    documents = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == scored(documents, items, 10)
