"""Byte-level encoding against the library that defines its results, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from lendlens.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as file:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def odd_texts():
    rng = random.Random(1)
    texts = ["", " \n\t x\x1c\x1d y\x85z​", "don't we'll 123 ١٢٣ ½", "<|endoftext|>", "aaaa" * 300, "ab" * 1000, "\r\n \r\n  x  "]
    texts += ["".join(rng.choices("abcdet", k=20_000)), " " * 3000, "　 日本語です。" * 50]
    kinds = [(1, 128), (0x80, 0x600), (0x2000, 0x2100), (0x4E00, 0x4F00), (0x1F600, 0x1F650), (97, 105)]
    texts += ["".join(chr(rng.randrange(*rng.choice(kinds))) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    return texts + ["".join(rng.choices("aeioutnsrh ", k=rng.randrange(1, 60))) for _ in range(1500)]


def test_equals_the_library(ranks, library):
    replay = byte_bpe.MergeReplay.read(ranks)
    texts = odd_texts()
    found = replay.encode(texts)
    assert [list(memoryview(ids).cast("I")) for ids in found] == [library.encode_ordinary(t) for t in texts]
    assert [replay.decode(ids) for ids in found] == [t.encode() for t in texts]


def test_forgetting_pieces_changes_nothing(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_KNOWN_PIECES", 3)
    replay = byte_bpe.MergeReplay.read(ranks)
    for text in ["one two three four", "two five six", "one seven"]:
        assert list(memoryview(replay.encode([text])[0]).cast("I")) == library.encode_ordinary(text)


def test_a_late_pair_with_a_low_rank_comes_before_further_places():
    # Made-up ranks: merging the first "bc" makes "a"+"bc", which ranks before the second "bc".
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 300, b"bc": 400, b"bcb": 350}
    replay = byte_bpe.MergeReplay(ranks)
    library = tiktoken.Encoding("made-up", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ["abcbc", "xabcbcbc", "bcbcabc", "bcabcbcbbc"]:
        assert list(memoryview(replay.encode([text])[0]).cast("I")) == library.encode_ordinary(text)


def test_tables_with_nulls_and_clashing_columns(spark, ranks, library):
    rows = [(1, "two words", "old"), (1, "two words", "old"), (None, None, None), (3, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = byte_bpe.encode_documents(documents, ranks)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    want = [(i, t, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    got = [(r.doc_id, r.text, list(memoryview(bytes(r.token_ids)).cast("I")), bytes(r.decoded)) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert byte_bpe.encode_documents(documents.limit(0), ranks).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_digests_of_a_whole_table(spark, request, library, tables):
    path = request.getfixturevalue(tables)
    want = []
    for row in spark.read.parquet(f"{path}/documents.parquet").collect():
        ids = library.encode_ordinary(row.text or "")
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        want.append((row.doc_id, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest()))
    assert sorted(map(tuple, byte_bpe.document_byte_tokens(spark, path).collect()), key=repr) == sorted(want, key=repr)
