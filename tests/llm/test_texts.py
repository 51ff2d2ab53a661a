"""Operators on documents, held against brute-force versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendlens.llm import automaton, bpe, decontamination, licenses, near_duplicates, passages, sharding, suffix_array
from lendlens.llm.components import connected_components
from lendlens.llm.hashing import run_hashes

SCHEMA = "doc_id long, text string, source string, shard string, removed int, component_id string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, one word over and over, none at all."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]
    texts += [f"{t[:200]} {passage}\n{t[200:]}" for t in texts[:8]] + texts[5:9] + [texts[30]] * 5
    base = rng.choices(words, k=250)
    for i in range(12):
        edited = base.copy()
        for place in rng.sample(range(250), 3):
            edited[place] = f"new{i}x{place}"
        texts.append(" ".join(edited))
    return [*texts, "same " * 500, "same " * 90, None, None, "", " \n\t", "One", "one", "Two words", passage, "x" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3 // 2}", "clash", 1, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(texts: list, length: int) -> list[list[bool]]:
    """For each unit of each sequence, whether a window that starts twice covers it."""
    seen = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        marks = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[tuple(t[i : i + length])] > 1:
                marks[i : i + length] = [True] * length
        found.append(marks)
    return found


@pytest.mark.parametrize("crowded", [3000, 1])
def test_repeated_strings_by_brute_force(documents, nothing, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = [(t or "").encode() for t in made_up_texts()]
    want = {i: bytes(b for b, gone in zip(t, m) if not gone) for i, (t, m) in enumerate(zip(texts, covered(texts, 60)))}
    got = suffix_array.remove_repeated_strings(documents, length=60)
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == want
    assert got.columns[-2:] == ["removed", "kept"]
    assert suffix_array.remove_repeated_strings(nothing).count() == 0


@pytest.mark.parametrize("crowded", [3000, 1])
def test_repeated_words_by_brute_force(documents, nothing, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in made_up_texts()]
    want = {i: ([w for w, gone in zip(t, m) if not gone], len(t), sum(m)) for i, (t, m) in enumerate(zip(texts, covered(texts, 12)))}
    got = automaton.remove_repeated_words(documents, length=12).collect()
    assert {r.doc_id: (r.text.split(), r.n_words, r.n_removed) for r in got} == want
    assert automaton.remove_repeated_words(nothing).count() == 0


@pytest.mark.parametrize(("width", "percent", "tree"), [(3, 90, 1000), (5, 80, 3), (2, 50, 1000)])
def test_near_duplicates_by_brute_force(documents, nothing, monkeypatch, width, percent, tree):
    monkeypatch.setattr(near_duplicates, "SETS_PER_TREE", tree)
    sets = []
    for t in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = near_duplicates.near_duplicates(documents, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}}


def test_shards_are_equal_and_keep_the_mixture(documents, nothing, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 10)
    rows = sharding.stratified_shards(documents, "doc_id", "source", 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(made_up_texts())))
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for source in {r.source for r in rows}:
        parts = Counter(r.shard for r in rows if r.source == source)
        assert max(parts.values()) - min(parts[s] for s in range(4)) <= 2
    assert sharding.stratified_shards(nothing, "doc_id", "source", 4).count() == 0


def test_encoding_equals_the_library(documents, nothing, spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    odd = ["Ich <|endoftext|>İstanbul's", "ΑΣ\x00\x1c½é́", "don't!!²³ ​中文🎉", "a\x85b\xa0c"]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    for r in bpe.tokenize_documents(rows, path).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    digest = bpe.token_digests(bpe.tokenize_documents(rows.where("doc_id = 1000"), path)).first()
    assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, library.encode(odd[0], add_special_tokens=False).ids)).encode()).hexdigest()
    assert bpe.tokenize_documents(nothing, path).count() == 0


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits between the pattern and any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_vectors_measure_edit_distance():
    rng = random.Random(8)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (70, 40))
        assert decontamination.Pattern(pattern).best_end(text)[0] == edit_distance(pattern, text)


def test_benchmark_items_are_found_with_edits(spark, nothing):
    item = "the quick brown fox jumps over the lazy dog while seventeen green lanterns swing above the harbour wall"
    edited = item.replace("quick", "quik").replace("green", "greem").upper().replace(" ", "\n", 4)
    texts = [item, f"before it {edited} after", f"{item} and again {item}", item[:50], "nothing of the kind", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.find_benchmark(documents, benchmark).collect())
    assert got == [(0, 5, 0, 0, 17), (1, 5, 2, 2, 19), (2, 5, 0, 0, 17), (2, 5, 0, 20, 37)]
    assert {r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.find_benchmark(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark(documents, benchmark.limit(0)).count() == 0


def test_license_notices_and_their_differences(spark, nothing):
    texts = [
        "Some text.\nReleased under the MIT License.", "LICENSED UNDER CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "My driving licence expired.",
        "This work is licensed under the GNU General Public Licence, version 3.", None, "",
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, r.differing) for r in rows} == {
        (0, 1, "MIT", 0), (1, 0, "CC-BY-NC-4.0", 0), (2, 0, "CC-BY-4.0", 0), (4, 0, "GPL-3.0", 1),
    }
    assert licenses.scan_licenses(nothing).count() == 0


def test_every_notice_of_a_line_is_found(spark):
    every = [(name, notice) for name, notices in licenses.NOTICES.items() for notice in notices] * 3
    texts = [
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
        " ".join(f"Part {i} has its own terms. {notice}" for i, (_, notice) in enumerate(every)),
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [r.license for r in rows] == ["MIT", "Apache-2.0", *(name for name, _ in every)]
    assert all(r.text == texts[r.doc_id][r.start : r.end] and r.differing == 0 for r in rows)


def test_notices_wrapped_over_lines_are_found(spark):
    texts = [
        "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        " * of this software and associated documentation files (the \"Software\"), to deal\n */",
        "x = 1\n# Redistribution and use in source and binary forms, with or without\n"
        "# modification, are permitted provided that the following conditions are\r\n# met:",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, r.differing) for r in rows} == {(0, 1, "MIT", 0), (1, 1, "BSD-3-Clause", 0), (2, 0, "GPL-3.0", 0)}


def test_compression_passes_over_no_notice(monkeypatch):
    # Made-up notices with up to a seventh of their words replaced, amid words that notices often hold.
    rng = random.Random(1)
    every = [notice for notices in licenses.NOTICES.values() for notice in notices]
    texts = []
    for _ in range(600):
        words = rng.choice(every).split()
        for _ in range(rng.randrange(len(words) // 7 + 1)):
            words[rng.randrange(len(words))] = rng.choice(["x", "other", "license", "the"])
        around = rng.choices(["license", "the", "of", "software", "work", "copy", "free"], k=rng.randrange(30))
        texts.append(" ".join([*around, *words, "and more terms apply"]))
    matcher = licenses.LicenseMatcher(licenses.NOTICES, 0.15)
    found = [matcher.notices(text) for text in texts]
    monkeypatch.setattr(licenses, "LEAST_SAVING", -100)
    assert found == [matcher.notices(text) for text in texts]
    assert sum(map(bool, found)) > 400


def test_a_short_notice_before_random_words_is_found():
    rng = random.Random(7)
    matcher = licenses.LicenseMatcher(licenses.NOTICES, 0.15)
    for _ in range(500):
        around = " ".join("".join(rng.choices("aeinorsthd", k=rng.randrange(2, 9))) for _ in range(rng.randrange(40)))
        (found,) = matcher.notices(f"Released under the MIT License.\n{around}")
        assert (found["license"], found["differing"]) == ("MIT", 0)


def test_repeated_rows_stay_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, texts[0])] * 3 + [(None, texts[1])] * 2 + [(4, texts[2]), (None, texts[2]), (3, texts[2] + " end"), (5, texts[3])]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_of_each_group(spark, documents, ""), "")
    want = [(1, texts[0]), (None, texts[1]), (3, texts[2] + " end"), (5, texts[3])]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(((i, t, len(t)) for i, t in want), key=repr)


def test_a_filter_on_the_counts_does_not_cut_texts_twice(spark):
    rows = [(1, "a b c d e f", 11), (2, "x a b c d e f", 13), (3, "alone", 5)]
    left = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert left.count() == 3


def test_a_common_phrase_does_not_fill_one_group(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 100)
    monkeypatch.setattr(passages, "ANCHORS_PER_GROUP", 100)
    rng = random.Random(5)
    # The phrase of least hash is the anchor of all windows that hold it.
    phrases = [[f"common{n}x{i}" for i in range(8)] for n in range(500)]
    phrase = min(phrases, key=lambda p: run_hashes(automaton.word_hashes(" ".join(p).encode()), 8)[0])
    rows = [(i, " ".join([*(f"w{rng.random()}" for _ in range(30)), *phrase, *(f"w{rng.random()}" for _ in range(30))])) for i in range(1500)]
    rows += [(1500, rows[0][1])]
    searched = automaton.search_automaton(35)

    def search(pieces, times):
        assert len(pieces) < 500
        return searched(pieces, times)

    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_windows(documents, "doc_id", "text", 35, 8, automaton.word_hashes, automaton.word_slices, search).collect()
    assert {r.doc_id for r in found} == {0, 1500}
