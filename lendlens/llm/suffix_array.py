"""Removal of repeated byte strings with a deep-shallow suffix array.

Suffixes are sorted by their first bytes, eight at a time, to a shallow depth.
Those still equal, which repeated passages leave in large groups, are ordered by
blind tries: each is compared with the group's first suffix, and branches off
where it first differs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.hashing import BYTE_VALUES, powers, prefixes
from lendlens.llm.passages import merged_spans, repeated_windows, window_runs
from lendlens.llm.storage import in_slices, unused

#: Bytes of an anchor; a passage must share this many with another to be looked at.
ANCHOR_BYTES = 100
SHALLOW_WORDS = 2


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def byte_slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


class SuffixSorter:
    """Orders the suffixes of a text and tells which share their first `length` bytes with another."""

    def __init__(self, text: bytes, length: int) -> None:
        self.text = np.frombuffer(text, np.uint8)
        self.length = length
        self.sums = prefixes(BYTE_VALUES[self.text])
        self.inverse = powers(len(self.sums))[1]

    def same(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Whether the next `size` bytes from a and from b are equal."""
        return (self.sums[a + size] - self.sums[a]) * self.inverse[a] == (self.sums[b + size] - self.sums[b]) * self.inverse[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of suffixes that differ within `length` bytes."""
        low, step = np.zeros(len(a), np.int64), 1 << (self.length - 1).bit_length()
        while step := step >> 1:
            reach = np.minimum(low + step, self.length - 1)
            low = np.where(self.same(a, b, reach), reach, low)
        return low

    def repeated(self, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each start, whether the `length` bytes there have a total weight over 1 among all starts."""
        result = weights > 1
        if not len(starts):
            return result
        wide = np.lib.stride_tricks.sliding_window_view(self.text, 8)
        keys = [np.ascontiguousarray(wide[starts + 8 * i]).view(">u8").ravel().astype(np.uint64) for i in range(SHALLOW_WORDS)]
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        new[0] = True
        for key in keys:
            new[1:] |= np.diff(key[order]) != 0
        while len(order):
            # Suffixes alone in their group are unique.
            sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
            several = np.repeat(sizes > 1, sizes)
            order, new = order[several], new[several]
            if not len(order):
                break
            group = np.cumsum(new) - 1
            leader = order[new][group]
            equal = self.same(starts[order], starts[leader], self.length)
            result[order[equal & (np.bincount(group[equal])[group] > 1)]] = True
            order, group, leader = order[~equal], group[~equal], leader[~equal]
            if not len(order):
                break
            depth = self.common(starts[order], starts[leader])
            branch = group * (self.length * 256) + depth * 256 + self.text[starts[order] + depth]
            place = np.argsort(branch, kind="stable")
            order, branch = order[place], branch[place]
            new = np.append(True, np.diff(branch) != 0)
        return result


def search_suffixes(length: int):
    """The search that finds repeated strings of `length` bytes among contexts."""

    def search(pieces: list[bytes], times: np.ndarray) -> list[np.ndarray]:
        sizes = np.array([len(p) for p in pieces])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        windows = np.cumsum(counts) - counts
        starts = np.arange(counts.sum()) + np.repeat(begins - windows, counts)
        repeated = SuffixSorter(b"".join(pieces), length).repeated(starts, np.repeat(times, counts))
        return [window_runs(repeated[a : a + n], length) for a, n in zip(windows.tolist(), counts.tolist())]

    return search


def remove_repeated_strings(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Adds `removed`, the byte runs that repeated strings cover, and `kept`, the other bytes.

    A string of `length` bytes is repeated if it starts at a second place in any
    document, the same one included. Every copy is removed. Texts are judged as
    given, as UTF-8; null counts as empty. `kept` is binary, since a run may end
    inside a character.
    """
    row, found, result = (unused(documents, name) for name in ("_row", "_spans", "_cut"))
    rows = documents.drop("removed", "kept").withColumn(row, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    rows = rows.withColumn(text, F.coalesce(text, F.lit("")))
    spans = repeated_windows(rows, row, text, length, min(ANCHOR_BYTES, length // 2), byte_values, byte_slices, search_suffixes(length))

    @F.arrow_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])
        for texts, found in in_slices(batches):
            rows = []
            for body, runs in zip(texts, found):
                data = (body.as_py() or "").encode()
                runs = span_array(runs).tolist()
                edges = [0, *(x for run in runs for x in run), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"removed": [{"start": a, "end": b} for a, b in runs], "kept": kept})
            yield pa.array(rows, kind)

    joined = rows.join(spans.withColumnRenamed("spans", found), row, "left").withColumn(result, cut(text, found))
    return joined.select(*documents.drop("removed", "kept").columns, f"{result}.*")


def span_array(spans: pa.Scalar) -> np.ndarray:
    """Merged (start, end) runs from an array of such structs; null gives none."""
    if not spans.is_valid or not len(spans.values):
        return np.empty((0, 2), np.int64)
    flat = spans.values
    return merged_spans(np.stack([flat.field("start").to_numpy(), flat.field("end").to_numpy()], 1).astype(np.int64))


def document_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without byte strings of 400 or more that also occur elsewhere."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    runs = F.transform("removed", lambda r: (r["end"] - r["start"]).cast("long"))
    return remove_repeated_strings(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(runs, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
