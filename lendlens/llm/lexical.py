"""Ranked lexical search: the best documents for each of a set of items, found exactly with ball trees.

A document is a sparse vector of whole-number weights of the terms that items
hold, and an item the set of its terms, so a score is an inner product. Every task
builds ball trees over its documents: a ball is a centroid and the distance of its
farthest document, which bounds the score of all documents in it. Balls are visited
from the highest bound downwards, and a ball that can't reach an item's tenth best
score is left out for that item. Scores themselves are computed in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are folded.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of item texts that one search holds in memory; more items are searched in several passes.
BLOCK_BYTES = 128 << 10
TREE_DOCUMENTS, LEAF_DOCUMENTS = 2048, 64


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Vectors(NamedTuple):
    """Sparse vectors, none of them empty: the terms and values of vector i lie from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(starts, self.terms[at], self.values[at])

    def dot(self, point: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * point[self.terms], self.starts[:-1])


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    documents: np.ndarray
    halves: tuple[Ball, ...]


def ball_tree(vectors: Vectors, size: int, documents: np.ndarray | None = None) -> Ball:
    """A tree of balls over vectors with `size` dimensions; every ball parts its documents along its longest extent."""
    documents = np.arange(len(vectors.starts) - 1) if documents is None else documents
    here = vectors.take(documents)
    squares = np.add.reduceat(here.values**2, here.starts[:-1])
    centre = np.bincount(here.terms, here.values, size) / len(documents)

    def distances(point: np.ndarray) -> np.ndarray:
        # Rounding may make a distance too small; the last part outweighs that.
        total = squares + point @ point
        return np.sqrt(np.maximum(total - 2 * here.dot(point), 0) + 1e-12 * total)

    def dense(i: int) -> np.ndarray:
        span = slice(here.starts[i], here.starts[i + 1])
        return np.bincount(here.terms[span], here.values[span], size)

    far = distances(centre)
    radius = float(far.max())
    if len(documents) <= LEAF_DOCUMENTS:
        return Ball(centre, radius, documents, ())
    one = dense(int(far.argmax()))
    other = dense(int(distances(one).argmax()))
    order = np.argsort(here.dot(other - one), kind="stable")
    halves = np.array_split(documents[order], 2)
    return Ball(centre, radius, documents, tuple(ball_tree(vectors, size, half) for half in halves))


class Search:
    """The `best` documents of each item so far, as whole-number scores and document ids."""

    def __init__(self, items: list[list[int]], size: int, best: int) -> None:
        self.holds = np.zeros((size, len(items)))
        for i, terms in enumerate(items):
            self.holds[terms, i] = 1
        self.lengths = np.sqrt(self.holds.sum(0))
        self.scores = np.zeros((best, len(items)), np.int64)
        self.documents = np.full((best, len(items)), np.iinfo(np.int64).max)

    def offer(self, items: np.ndarray, scores: np.ndarray, documents: np.ndarray) -> None:
        """Takes scores (documents by items) into account; of equal scores, the smaller document id is better."""
        hit = ((scores >= self.scores[-1, items]) & (scores > 0)).any(0)
        items, scores = items[hit], np.concatenate([self.scores[:, items[hit]], scores[:, hit]])
        ids = np.concatenate([self.documents[:, items], np.broadcast_to(documents[:, None], (len(documents), len(items)))])
        order = np.lexsort((ids, -scores), axis=0)[: len(self.scores)]
        self.scores[:, items], self.documents[:, items] = np.take_along_axis(scores, order, 0), np.take_along_axis(ids, order, 0)

    def bounds(self, ball: Ball) -> np.ndarray:
        """At least the score of the ball's best document, for every item."""
        return (ball.centre @ self.holds + self.lengths * ball.radius) * (1 + 1e-9) + 1

    def visit(self, vectors: Vectors, documents: np.ndarray) -> None:
        """Searches a tree over these vectors best-first, for all items at once."""
        root = ball_tree(vectors, len(self.holds))
        bounds = self.bounds(root)
        waiting = [(-bounds.max(), 0, root, bounds)]
        made = 1
        while waiting:
            _, _, ball, bounds = heappop(waiting)
            items = np.flatnonzero(bounds >= self.scores[-1])
            if not len(items):
                continue
            if ball.halves:
                for half in ball.halves:
                    inner = np.minimum(self.bounds(half), bounds)
                    heappush(waiting, (-inner[items].max(), made, half, inner))
                    made += 1
                continue
            leaf = vectors.take(ball.documents)
            terms, places = np.unique(leaf.terms, return_inverse=True)
            weights = np.zeros((len(ball.documents), len(terms)))
            weights[np.repeat(np.arange(len(weights)), np.diff(leaf.starts)), places] = leaf.values
            # Whole numbers below 2**53 stay exact in these products, and scores are far smaller.
            scores = weights @ self.holds[np.ix_(terms, items)]
            self.offer(items, scores.astype(np.int64), documents[ball.documents])


def ranked_documents(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """For each `item_id`, the `best` documents that score above 0: `item_id`, `rank`, `doc_id`, `score`.

    `documents` has `doc_id` (a whole number) and `text`, `items` has `item_id`
    and `text`; other columns are ignored. A null text has no terms, and an item
    without terms no results. Rows of one item count as one text. Documents
    without an id count in the statistics but are never found, and a document
    that is stored twice can be found twice. Equal scores rank by document id.
    """
    texts = items.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        part = _search(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows, items.schema["item_id"].dataType, best)
        found = part if found is None else found.unionByName(part)
    return found


def _search(documents: DataFrame, rows: pa.Table, id_type, best: int) -> DataFrame:
    item_ids = rows["item_id"].combine_chunks()
    sets = [sorted(set(terms_of(text))) for text in rows["text"].to_pylist()]
    places = {term: i for i, term in enumerate(sorted(set().union(*sets)))}
    wanted = [[places[t] for t in terms] for terms in sets]
    size = len(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count documents with terms, and all terms.
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                totals[[places[t] for t in places.keys() & set(terms)]] += 1
                totals[-2:] += bool(terms), len(terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(totals)], ["place", "n"])

    counted = documents.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[counted["place"].to_numpy()] = counted["n"].to_numpy()
    *holding, n_documents, n_terms = totals.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(wanted, size, best)
        ids, starts, terms, counts, sizes = [], [0], [], [], []

        def flush() -> None:
            if ids:
                tf = np.array(counts, np.int64)
                shares = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(np.array(sizes, np.int64), np.diff(starts)))
                at = np.array(terms)
                values = (weights[at] * shares).astype(float)
                state.visit(Vectors(np.array(starts), at, values), np.array(ids, np.int64))
            for kept in (ids, terms, counts, sizes):
                kept.clear()
            starts[:] = [0]

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                tf = Counter(words)
                hits = places.keys() & tf.keys()
                if hits and doc_id is not None:
                    ids.append(doc_id)
                    terms += [places[t] for t in hits]
                    counts += [tf[t] for t in hits]
                    starts.append(len(terms))
                    sizes.append(10 + 90 * len(words) * n_documents // n_terms)
                if len(ids) == TREE_DOCUMENTS:
                    flush()
        flush()
        place, item = np.nonzero(state.scores)
        columns = [item_ids.take(pa.array(item)), pa.array(state.documents[place, item]), pa.array(state.scores[place, item])]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    found = documents.mapInArrow(search, f"item_id {id_type.simpleString()}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
