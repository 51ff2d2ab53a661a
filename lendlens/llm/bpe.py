"""Byte-pair encoding with forced boundaries, for vocabularies with word-end tokens.

A pair of neighbouring bytes that no vocabulary token contains can never be
merged across, so a word is cut there and each fragment is encoded on its own.
The results equal those of encoding the whole word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from lendlens.llm.storage import in_slices

WORD_END = "</w>"
#: Separators that str.split() takes for white space and the Unicode property White_Space doesn't.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
CHUNK = regex.compile(r"\P{White_Space}+")
MAX_CACHED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a piece of text without white space to its token ids as int32 bytes, encoding each piece once."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.inner = BPE(vocab=self.ids, merges=merges)
        self.last = BPE(vocab=self.ids, merges=merges, end_of_word_suffix=WORD_END)
        self.letters = byte_letters()
        self.joined = {(a, b) for t in self.ids for a, b in zip(t.removesuffix(WORD_END), t.removesuffix(WORD_END)[1:])}
        # The split pattern is part of the vocabulary file.
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self.specials.split(chunk) if "<" in chunk else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Case is folded letter by letter, so a final sigma gets no form of its own.
            plain = part.lower() if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in [plain] if plain.isalpha() else self.words.findall(plain):
                ids += self.word(word)
        self[chunk] = found = array("i", ids).tobytes()
        return found

    def word(self, word: str) -> list[int]:
        """Token ids of one word: its fragments between forced boundaries, encoded one by one."""
        text = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        joined, ids, start = self.joined, [], 0
        if joined.issuperset(zip(text, text[1:])):
            return [t.id for t in self.last.tokenize(text)]
        for end, pair in enumerate(zip(text, text[1:]), 1):
            if pair not in joined:
                ids += [t.id for t in self.inner.tokenize(text[start:end])]
                start = end
        return ids + [t.id for t in self.last.tokenize(text[start:])]

    def encode(self, text: str) -> np.ndarray:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        chunks = CHUNK.findall(text) if any(c in text for c in NOT_SPACE) else text.split()
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), np.int32)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(2)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def encoded(spark: SparkSession, text: str, vocabulary: str) -> Column:
    """struct(token_ids, decoded) of a text column; null counts as the empty text, which has no ids.

    Special tokens written out in a text become their own ids; none are added.
    The ids decode to vocabulary entries, word ends included, joined by blanks.
    """
    # Sends the vocabulary file to every executor, where its name leads to it.
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(name)
        for texts in in_slices(batches):
            found = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            yield pa.StructArray.from_arrays([ids, pa.array([encoder.decode(row.tolist()) for row in found], pa.string())], ["token_ids", "decoded"])

    return run(F.col(text))


def tokenize_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Documents with `token_ids` and `decoded` (see `encoded`) for each whole text; columns of these names are replaced."""
    both = encoded(documents.sparkSession, "text", vocabulary)
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("token_ids", "decoded")]
    return documents.select(*kept, both.alias("_encoded")).select(*kept, "_encoded.*")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and checksums of ids and decoded text, per document.

    The vocabulary defaults to `word_bpe_49k.json` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return token_digests(tokenize_documents(documents, vocabulary))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Counts and SHA-256 checksums that let two encodings be compared without moving them."""
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
