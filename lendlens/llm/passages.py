"""Finds passages that occur more than once in a corpus, however long the corpus.

The work is split by content-defined anchors (see `anchors`): equal windows of
text have equal anchors, so each group of anchors can be searched on its own.
What searches a group is up to the caller: a suffix array or an automaton.

1. Each document gives its anchors with a fingerprint of their contexts.
2. Anchors that occur once are dropped.
3. Of equal contexts one is fetched from its document, with the number of times
   it occurs, and handed to the search together with those of the same anchors.
   Windows of an anchor with very many places are parted by a second, longer anchor
   from another hash order, so that a common phrase doesn't fill one group.
4. The windows found repeated go back to all documents that hold the context.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.llm.anchors import find_anchors
from lendlens.llm.hashing import mixed
from lendlens.llm.storage import saved, unused

#: Anchors of the corpus for each group of contexts searched in one piece; about a tenth of them are fetched.
ANCHORS_PER_GROUP = 30_000
#: Places of one anchor beyond which its windows are dealt out by a second anchor as well.
CROWDED = 3_000

#: Unit values of a text given as bytes, and the pieces of it that runs of units (first, end) span.
Values = Callable[[bytes], np.ndarray]
Slices = Callable[[bytes, np.ndarray, np.ndarray], list[bytes]]
#: For contexts and the times each occurs: start and end (exclusive) of the windows that occur more than once, by context.
Search = Callable[[list[bytes], np.ndarray], list[np.ndarray]]


def repeated_windows(documents: DataFrame, row: str, text: str, length: int, width: int, values: Values, slices: Slices, search: Search) -> DataFrame:
    """Runs of units covered by windows of `length` units that start more than once in the corpus.

    Gives one row per `row` value that has any, with `spans`, an array of
    (start, end) in units, end exclusive, neither sorted nor merged. `row` must
    identify the text, which may not be null. Rows equal in both count as copies.
    """
    names = ["anchor", "context", "first", "last"]
    asks = unused(documents, "wanted")
    texts = documents.select(F.col(row).alias("row"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_anchors(values(t.as_py().encode()), length, width) for t in batch["text"]]
            ends = pa.array(np.cumsum([0, *(len(a.anchor) for a in found)], dtype=np.int32))
            flat = [np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*found)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(c.astype(k))) for c, k in zip(flat, ("i8", "i8", "i4", "i4"))]
            yield pa.RecordBatch.from_arrays([batch["row"], *lists], ["row", *names])

    kind = texts.schema["row"].dataType.simpleString()
    lists = "anchor array<bigint>, context array<bigint>, first array<int>, last array<int>"
    # Short numbers stand for the rows while there are many anchors of each.
    sketches = saved(texts.mapInArrow(sketch, f"row {kind}, {lists}").withColumn("number", F.monotonically_increasing_id()))
    rows = sketches.select("number", "row")
    anchors = sketches.select("number", F.inline(F.arrays_zip(*names)))
    groups = 1 + (sketches.agg(F.sum(F.size("anchor"))).first()[0] or 0) // ANCHORS_PER_GROUP

    shared = anchors.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor", (F.col("times") > CROWDED).alias("crowded"))
    places = anchors.join(shared, "anchor")
    contexts = places.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.bool_or("crowded").alias("crowded"), F.min(F.struct("number", "first", "last")).alias("at"))
    wanted = contexts.groupBy("at.number").agg(
        F.collect_list(F.struct("anchor", "context", "times", "crowded", "at.first", F.col("at.last").alias("last"))).alias(asks)
    )

    def parted(piece: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The second anchors of a context's windows, where the windows of each start, and their text."""
        found = find_anchors(mixed(~values(piece)), length, (width + length) // 2)
        return found.anchor, found.first, slices(piece, found.first, found.last + length)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, asked in zip(batch[text], batch[asks]):
                asked = pa.RecordBatch.from_struct_array(asked.values)
                pieces = slices(body.as_py().encode(), asked["first"].to_numpy(), asked["last"].to_numpy() + length)
                parts = [parted(p) if c else ([0], [0], [p]) for p, c in zip(pieces, asked["crowded"].to_pylist())]
                which = np.repeat(np.arange(len(parts)), [len(p[2]) for p in parts])
                second, offset = (np.concatenate([np.empty(0, np.int64), *(p[i] for p in parts)]).astype(np.int64) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*(asked[c].take(pa.array(which)) for c in ("anchor", "context", "times")), pa.array(second), pa.array(offset), pa.array([x for p in parts for x in p[2]], pa.binary())],
                    ["anchor", "context", "times", "second", "offset", "piece"],
                )

    def find(table: pa.Table) -> pa.Table:
        found = search(table["piece"].to_pylist(), table["times"].to_numpy())
        counts = np.array([len(f) for f in found])
        which = np.repeat(np.arange(len(found)), counts)
        runs = (np.concatenate([np.empty((0, 2), np.int64), *found]) + table["offset"].to_numpy()[which, None]).astype(np.int32)
        return pa.table({"anchor": table["anchor"].take(which), "context": table["context"].take(which), "start": runs[:, 0], "end": runs[:, 1]})

    # All columns are read, wanted or not, so that Spark shuffles the documents once for this join and the caller's.
    pieces = documents.join(wanted.join(rows, "number").select(F.col("row").alias(row), asks), row).mapInArrow(fetch, "anchor bigint, context bigint, times bigint, second bigint, offset bigint, piece binary")
    repeated = (
        pieces.groupBy(F.pmod(F.col("anchor").bitwiseXOR(F.col("second")), F.lit(groups)).alias("group")).applyInArrow(find, "anchor bigint, context bigint, start int, end int")
    )
    return (
        places.join(repeated, ["anchor", "context"])
        .groupBy("number")
        .agg(F.collect_list(F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))).alias("spans"))
        .join(rows, "number")
        .dropDuplicates(["row"])
        .select(F.col("row").alias(row), "spans")
    )


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, end) runs, of which overlapping and touching ones are joined."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[opens, 0], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(spans) - 1)]], 1)


def window_runs(repeated: np.ndarray, length: int) -> np.ndarray:
    """(start, end) of what windows cover, given for each window start whether it is repeated."""
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    return np.stack([edges[::2], edges[1::2] + length - 1], 1)
