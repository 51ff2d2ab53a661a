"""Removal of repeated runs of words with suffix automata.

Passages that may repeat are sharded by content. Each shard's automaton knows
how often every run of words in it occurs; its matching statistics give, at each
word, the longest run ending there that occurs elsewhere as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.hashing import word_bounds, word_hashes
from lendlens.llm.storage import in_slices, unused
from lendlens.llm.passages import repeated_windows, window_runs
from lendlens.llm.suffix_array import span_array

#: Words of an anchor; a passage must share this many with another to be looked at.
ANCHOR_WORDS = 8


def word_slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    first, last = word_bounds(np.frombuffer(text, np.uint8))
    return [text[a:b] for a, b in zip(first[starts].tolist(), last[ends - 1].tolist())]


class SuffixAutomaton:
    """All runs of symbols of the sequences added, and how often each occurs."""

    def __init__(self) -> None:
        self.following: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.times = [0]

    def _copy(self, state: int, symbol: int, after: int) -> int:
        """Splits off the part of `state` whose runs are no longer than one that ends with `after`."""
        following, link, new = self.following, self.link, len(self.link)
        following.append(following[state].copy())
        link.append(link[state])
        self.longest.append(self.longest[after] + 1)
        self.times.append(0)
        link[state] = new
        while after >= 0 and following[after].get(symbol) == state:
            following[after][symbol] = new
            after = link[after]
        return new

    def add(self, symbols: list[int], times: int) -> list[int]:
        """Adds a sequence that occurs `times` times; gives the state after each symbol."""
        following, link, longest, counts = self.following, self.link, self.longest, self.times
        state, states = 0, []
        for symbol in symbols:
            known = following[state].get(symbol)
            if known is not None:
                state = known if longest[known] == longest[state] + 1 else self._copy(known, symbol, state)
            else:
                new, after = len(link), state
                following.append({})
                longest.append(longest[state] + 1)
                counts.append(0)
                link.append(0)
                while after >= 0 and symbol not in following[after]:
                    following[after][symbol] = new
                    after = link[after]
                if after >= 0:
                    known = following[after][symbol]
                    link[new] = known if longest[known] == longest[after] + 1 else self._copy(known, symbol, after)
                state = new
            counts[state] += times
            states.append(state)
        return states

    def repeated_lengths(self) -> np.ndarray:
        """For each state, the longest of its runs' endings that occurs more than once."""
        times, link, result = np.array(self.times), np.array(self.link), np.array(self.longest)
        # Links lead to shorter runs, so all states of one length can be done at once.
        order = np.argsort(result, kind="stable")
        layers = np.split(order, np.flatnonzero(np.diff(result[order])) + 1)[1:]
        for states in reversed(layers):
            np.add.at(times, link[states], times[states])
        for states in layers:
            rare = states[times[states] < 2]
            result[rare] = result[link[rare]]
        return result


def search_automaton(length: int):
    """The search that finds repeated runs of `length` words among contexts."""

    def search(pieces: list[bytes], times: np.ndarray) -> list[np.ndarray]:
        automaton = SuffixAutomaton()
        states = [automaton.add(word_hashes(p).tolist(), n) for p, n in zip(pieces, times.tolist())]
        lengths = automaton.repeated_lengths()
        return [window_runs(lengths[s[length - 1 :]] >= length, length) for s in states]

    return search


def remove_repeated_words(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """Replaces each text by what is left without repeated runs of words, and adds `n_words` and `n_removed`.

    A run of `length` words is repeated if it also starts at a second place in
    any document, the same one included; every copy is removed. Words are parted
    by ASCII white space, and compared as they are. White space before a removed
    run stays, that after it goes. Null texts become empty.
    """
    row, found, result = (unused(documents, name) for name in ("_row", "_spans", "_cut"))
    rows = documents.drop("n_words", "n_removed").withColumn(row, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    rows = rows.withColumn(text, F.coalesce(text, F.lit("")))
    spans = repeated_windows(rows, row, text, length, min(ANCHOR_WORDS, length), word_hashes, word_slices, search_automaton(length))

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in in_slices(batches):
            kept, words, removed = [], [], []
            for body, runs in zip(texts, found):
                data = (body.as_py() or "").encode()
                starts = np.append(word_bounds(np.frombuffer(data, np.uint8))[0], len(data))
                runs = span_array(runs)
                edges = [0, *starts[runs].ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode())
                words.append(len(starts) - 1)
                removed.append(int((runs[:, 1] - runs[:, 0]).sum()))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(words), pa.array(removed)], ["text", "n_words", "n_removed"])

    # Called nondeterministic, or Spark cuts every text again, in another Python worker, for a caller's filter on the counts.
    joined = rows.join(spans.withColumnRenamed("spans", found), row, "left").withColumn(result, cut.asNondeterministic()(text, found))
    kept = [F.col(f"{result}.text").alias(text) if c == text else F.col(f"`{c}`") for c in documents.drop("n_words", "n_removed").columns]
    return joined.select(*kept, f"{result}.n_words", f"{result}.n_removed")


def document_runs(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without runs of 35 or more words that also occur elsewhere."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_words(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), 256).alias("kept_sha256")
    )
