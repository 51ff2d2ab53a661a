"""Byte-level byte-pair encoding by replaying the merges over many words at once.

A text is split into pieces, and every piece into bytes. Instead of encoding piece
by piece, all new pieces of a batch of documents are laid out in a row, and an
inverted index leads from the rank of each pair of neighbours to its places. The
merges are then applied in rank order to all places at once, and only the
neighbours of a merged pair get new entries. Pieces that are already known are
looked up, so the merges run over the vocabulary of the texts, not over the texts.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.storage import in_slices

#: How texts are split: English endings, then letters, digits and other signs with a blank before them, then white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
MAX_KNOWN_PIECES = 300_000
NEVER = 1 << 62


class Places(dict):
    """The inverted index: places of every pair of neighbours, by the rank of its merge, and the ranks still to apply."""

    def __init__(self, ranks: list[int], places: list[list[int]]) -> None:
        super().__init__(zip(ranks, places))
        self.waiting = ranks

    def __missing__(self, rank: int) -> list[int]:
        heappush(self.waiting, rank)
        self[rank] = places = []
        return places


class MergeReplay:
    """Encodes texts by a list of ranked byte strings; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.split = regex.compile(split)
        self.known: dict[str, bytes] = {}
        #: Stands for the ends of a piece; after every id, the ids it merges with and the rank of the result.
        self.edge = 1 + max(self.tokens)
        nothing: dict[int, int] = {}
        self.merges = [nothing] * (1 + self.edge)
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    if self.merges[left] is nothing:
                        self.merges[left] = {}
                    self.merges[left][right] = rank
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.of_bytes = np.array([self.merges[a].get(b, NEVER) for a in self.of_byte for b in self.of_byte])

    @classmethod
    def read(cls, path: str) -> MergeReplay:
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))})

    def learn(self, pieces: Iterable[str]) -> None:
        """Encodes pieces together and remembers their ids as little-endian 32-bit numbers."""
        laid, rows = [], []
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.known[piece] = self.ranks[data].to_bytes(4, "little")
            else:
                laid.append(piece)
                rows.append(data)
        if not laid:
            return
        ends = np.cumsum([len(row) for row in rows])
        ids, starts = self.replay(np.frombuffer(b"".join(rows), np.uint8), ends)
        bounds = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
        found = ids.astype("<u4").tobytes()
        self.known.update(zip(laid, [found[a:b] for a, b in zip(bounds, bounds[1:])]))

    def replay(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces laid out in a row, after all merges, and the byte at which each id starts."""
        size = len(data)
        before, after = np.arange(-1, size), np.arange(1, size + 2)
        # Place `size` stands before and after every piece.
        after[ends - 1] = before[np.append(0, ends[:-1])] = size
        first = np.append(self.of_bytes[data[:-1].astype(np.int64) << 8 | data[1:]], [NEVER, NEVER])
        first[ends - 1] = NEVER
        order = np.argsort(first, kind="stable")[: np.count_nonzero(first != NEVER)]
        ranks, starts = np.unique(first[order], return_index=True)
        places = Places(ranks.tolist(), [row.tolist() for row in np.split(order, starts[1:])])
        # The rank of the pair that starts at each place, which tells whether an entry of the index still holds.
        current = first.tolist()
        ids = [*self.of_byte[data].tolist(), self.edge]
        before, after, merges = before.tolist(), after.tolist(), self.merges
        while places.waiting:
            rank = heappop(places.waiting)
            found = places.pop(rank)
            found.sort()
            held = 0
            for at in found:
                if current[at] != rank:
                    continue
                if at < held:
                    places[rank].append(at)
                    continue
                right, left = after[at], before[at]
                behind = after[right]
                ids[at], ids[right], current[right] = rank, -1, NEVER
                after[at], before[behind] = behind, at
                current[left] = lower = merges[ids[left]].get(rank, NEVER)
                if lower != NEVER:
                    places[lower].append(left)
                current[at] = other = merges[rank].get(ids[behind], NEVER)
                if other != NEVER:
                    places[other].append(at)
                    lower = min(lower, other)
                if lower < rank:
                    # That pair comes before the further ones of this piece.
                    held = int(ends[np.searchsorted(ends, at, "right")])
        left = np.array(ids[:-1])
        starts = np.flatnonzero(left >= 0)
        return left[starts], starts

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > MAX_KNOWN_PIECES:
            self.known.clear()
        pieces = [self.split.findall(text) for text in texts]
        self.learn(set().union(*pieces).difference(self.known))
        return [b"".join(map(self.known.__getitem__, row)) for row in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(2)
def _replay(name: str) -> MergeReplay:
    return MergeReplay.read(SparkFiles.get(name))


def encoded(spark: SparkSession, text: str, ranks: str) -> Column:
    """struct(token_ids, decoded) of a text column, both binary; null counts as the empty text.

    `ranks` is a file with a base64 byte string and its rank on every line. Ids
    are little-endian 32-bit numbers in a row, the form in which training reads
    them. No special tokens are recognised or added.
    """
    spark.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    @F.arrow_udf("struct<token_ids: binary, decoded: binary>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replay = _replay(name)
        for texts in in_slices(batches):
            ids = replay.encode([t.as_py() or "" for t in texts])
            columns = [pa.array(ids, pa.binary()), pa.array(map(replay.decode, ids), pa.binary())]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    return run(F.col(text))


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Documents with `token_ids` and `decoded` (see `encoded`) for each whole text; columns of these names are replaced."""
    both = encoded(documents.sparkSession, "text", ranks)
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("token_ids", "decoded")]
    return documents.select(*kept, both.alias("_encoded")).select(*kept, "_encoded.*")


def document_byte_tokens(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Token counts and checksums of ids and decoded bytes, per document.

    The ranks default to `byte_bpe_multi_50k.tiktoken` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
