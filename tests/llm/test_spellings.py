"""Spelling variants against comparing all words with all others."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from lendlens.llm import spellings


def counted(documents):
    """Words as the rule has them, occurrence by occurrence."""
    found = Counter()
    for doc_id, text in documents:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            check = crc32(f"{doc_id}:{run}".encode())
            found[run[: check % len(run)] + run[check % len(run) + 1 :] if check % 97 == 0 else run] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def without_each(word):
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def near(words):
    """Near words by deleting every letter: an insertion or deletion gives one of the words, a replacement a common rest at one place."""
    out = {w: set() for w in words}
    slots = {}
    for w in words:
        for v in without_each(w) & words.keys():
            out[w].add(v)
            out[v].add(w)
        for i in range(len(w)):
            slots.setdefault((i, w[:i], w[i + 1 :]), []).append(w)
    for same in slots.values():
        for w in same:
            out[w] |= set(same) - {w}
    return out


def expected(documents):
    words = counted(documents)
    links, forms = near(words), {}
    for w, others in links.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(links[w]), words[forms[w]] if forms[w] else None))
    return sorted(rows)


def table(spark, documents):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, word string, n int").repartition(3)


def documents():
    rng = random.Random(3)
    roots = ["".join(rng.choices("abcde", k=rng.randrange(4, 12))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Éclair", "éclair", "ÿÿÿÿÿ"]
    texts = []
    for i in range(400):
        words = []
        for _ in range(rng.choice([0, 3, 60])):
            w = roots[int(len(roots) * rng.random() ** 2)]
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(w))
                w = w[:at] + rng.choice(["", "a", "é", w[at] * 2]) + w[at + 1 :] or "b"
            words.append(rng.choice([w, w.upper() if w.isascii() else w]))
        texts.append((i, rng.choice([" ", "1", "\n", "ā"]).join(words)))
    long = "".join(rng.choices("xyz", k=5000))
    return texts + [(1000, None), (1001, ""), (None, "abcde " * 4), (7, "abcde"), (7, "abcde")] + [
        (2000 + i, f"{long} {long[:2500]}q{long[2500:]} {long[1:]} {'y' * 300} {'y' * 301}") for i in range(9)
    ]


@pytest.mark.parametrize("group,rows", [(100_000, 50_000), (20, 40)])
def test_equals_comparing_all_words(spark, monkeypatch, group, rows):
    monkeypatch.setattr(spellings, "GROUP_WORDS", group)
    monkeypatch.setattr(spellings, "LIST_WORDS", rows)
    rows = documents()
    found = spellings.spelling_variants(table(spark, rows))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_tables_without_words_give_no_rows(spark):
    assert spellings.spelling_variants(table(spark, [])).count() == 0
    assert spellings.spelling_variants(table(spark, [(1, None), (2, "ab 12345")])).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_whole_tables(spark, request, tables):
    path = request.getfixturevalue(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, spellings.document_spellings(spark, path).collect())) == expected(rows)
