"""Near-duplicate groups by an n-gram Jaccard join on prefix trees.

Sets of hashed n-grams that may be similar enough are gathered, put in one order
from rare to frequent n-grams, stored in a prefix tree and looked up in it: sets
with the same beginning share the overlap counted so far, and a branch is left
once what remains can't reach the threshold, or if none of its sets shares as many
of the rare n-grams as similar sets must.

Which sets are gathered follows from the pigeonhole principle. Similar sets
differ in few n-grams. With the hash range cut into more parts than that, at
least one part is equal in both; sets meet under the hashes of their parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm.components import connected_components
from lendlens.llm.hashing import mixed, run_hashes, word_hashes
from lendlens.llm.storage import in_slices, saved, unused

#: Sets held in one prefix tree; larger groups are searched in parts of this size, each against each.
SETS_PER_TREE = 1_000
#: Texts that hold an n-gram before it counts as frequent, and how many frequent ones are sent to all tasks at most (16 MB).
FREQUENT = 50
MOST_FREQUENT = 1 << 20


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; a shorter text is one run, one without words gives none."""
    words = word_hashes(text, fold=True)
    return np.unique(mixed(run_hashes(words, min(width, len(words))))) if len(words) else words


@lru_cache(32)
def size_classes(percent: int) -> np.ndarray:
    """Least sizes of the classes within which all sets are cut into the same number of parts."""
    sizes = [-(-percent // (100 - percent))]
    while sizes[-1] < 1 << 40:
        sizes.append(sizes[-1] * 3 // 2 + 1)
    return np.array(sizes)


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with a Jaccard index of `percent` or more share at least one, unless they are equal."""
    classes = size_classes(percent)
    own = int(np.searchsorted(classes, len(grams), side="right")) - 1
    keys = []
    # The smaller set of a pair decides the class, so a set also joins lower classes where a partner may lie.
    lowest = int(np.searchsorted(classes, -(-len(grams) * percent // 100), side="right")) - 1
    for c in range(max(0, lowest), own + 1):
        differing = int(classes[c + 1] - 1) * (100 - percent) // percent
        # As many parts more as the smallest sets of the class are likely to leave empty.
        spare = 2 + int(1.5 * (differing + 1) * math.exp(-classes[c] / (differing + 1)))
        parts = differing + 1 + spare
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(mixed(grams)))
        filled = np.flatnonzero(np.diff(bounds))
        keys.append(mixed(sums[bounds[filled + 1]] - sums[bounds[filled]]) + np.uint64(c))
        if parts - len(filled) > spare:
            # Parts may be equal by being empty. Of two sets with many such parts, the first n-grams have one in common.
            keys.append(mixed(grams[: differing + 1] + np.uint64(c + 1)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


class PrefixTree:
    """Ordered sets, merged as far as they begin alike. Each node covers a range of the sorted sets."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.percent = percent
        self.shared = np.array([self._common(a, b) for a, b in zip(self.sets, self.sets[1:])], np.int64)
        self.children: dict[tuple[int, int], list[tuple[int, int]]] = {}

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def _branches(self, low: int, high: int) -> tuple[int, list[tuple[int, int]]]:
        """How far the sets from low to high begin alike, and the ranges into which they part there."""
        if high - low == 1:
            return len(self.sets[low]), []
        depth = int(self.shared[low : high - 1].min())
        if (low, high) not in self.children:
            cuts = [low, *(low + 1 + np.flatnonzero(self.shared[low : high - 1] == depth)).tolist(), high]
            self.children[low, high] = list(zip(cuts, cuts[1:]))
        return depth, self.children[low, high]

    def link(self, query: np.ndarray, group: int, groups: np.ndarray, near: np.ndarray) -> list[int]:
        """Positions of similar sets among those in `near`, enough to connect the query with every other group that has one."""
        found, near = [], near[groups[near] != group]
        stack = [(0, len(self.sets), 0, 0)]
        while stack:
            low, high, depth, overlap = stack.pop()
            place = near.searchsorted(low)
            if place == len(near) or near[place] >= high:
                continue
            end, branches = self._branches(low, high)
            run = self.sets[low][depth:end]
            place = np.searchsorted(query, run)
            overlap += int((query[np.minimum(place, len(query) - 1)] == run).sum())
            if not branches:
                if 100 * overlap >= self.percent * (len(query) + end - overlap):
                    found.append(low)
                    near = near[groups[near] != groups[low]]
                continue
            left = len(query) - (int(place[-1]) if len(run) else int(np.searchsorted(query, self.sets[low][end - 1])) if end else 0)
            smallest, largest = int(self.sizes[low:high].min()), int(self.sizes[low:high].max())
            most = overlap + min(left, largest - end)
            if 100 * most >= self.percent * (len(query) + smallest - most):
                stack += [(a, b, end, overlap) for a, b in branches]
        return found


def prefix_size(size: int, percent: int) -> int:
    """Two similar sets in the same order share one of so many first elements."""
    return size + size * -percent // 100 + 1


def rarest_first(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The same sets with each element replaced by its rank, from the rarest element to the most frequent."""
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return [np.sort(s) for s in np.split(rank[element], np.cumsum([len(s) for s in sets])[:-1])]


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A number for each set, the same for two sets if a chain of similar sets connects them."""
    tree = PrefixTree(rarest_first(sets), percent)
    # With first parts longer by n - 1 elements, similar sets share n of them.
    least = np.array([1 + len(s) * percent // 200 for s in tree.sets])
    heads = [s[: prefix_size(len(s), percent) + n - 1] for s, n in zip(tree.sets, least)]
    elements = np.concatenate(heads)
    order = np.argsort(elements, kind="stable")
    owners, elements = np.repeat(np.arange(len(heads)), [len(h) for h in heads])[order], elements[order]
    groups = np.arange(len(sets))
    for i, query in enumerate(tree.sets):
        if (groups == groups[i]).all():
            break
        starts, ends = (np.searchsorted(elements, heads[i], side) for side in ("left", "right"))
        shared = np.flatnonzero(ends - starts > 1)
        if not len(shared):
            continue
        counts = np.bincount(np.concatenate([owners[starts[k] : ends[k]] for k in shared]), minlength=len(sets))
        near = np.flatnonzero(counts >= np.minimum(least, least[i]))
        for j in tree.link(query, int(groups[i]), groups, near):
            groups[groups == groups[j]] = groups[i]
    return groups[np.argsort(tree.order)]


def _links(width: int, percent: int):
    """Searches each (hub, part) of a table of texts on its own."""

    def find(table: pa.Table) -> pa.Table:
        keys = np.stack([table[c].to_numpy() for c in ("hub", "part")])
        order = np.lexsort(keys)
        cuts = np.flatnonzero(np.append(True, np.diff(keys[:, order]).any(axis=0)))
        nodes, texts, pairs = table["node"].to_numpy(), table["text"], []
        for members in np.split(order, cuts[1:]):
            sets = [shingles(texts[int(i)].as_py().encode(), width) for i in members]
            # Every set is linked with the least of its group, which leaves little to do where groups meet.
            groups, least = linked_sets(sets, percent), np.full(len(sets), np.iinfo(np.int64).max)
            np.minimum.at(least, groups, nodes[members])
            pairs.append(np.stack([least[groups], nodes[members]])[:, least[groups] < nodes[members]])
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    return find


def _members(keyed: DataFrame) -> DataFrame:
    """Sets that share a key, each (`node`) with the least set under that key (`hub`), which is a member itself."""
    hub = F.min("node").over(Window.partitionBy("part_key"))
    met = saved(keyed.select("node", hub.alias("hub")).where("hub < node").select("hub", "node").distinct())
    return met.union(met.select("hub", F.col("hub").alias("node")).distinct())


def _rarest_grams(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """As many of the rarest n-grams (`part_key`) of each text (`node`) as similar sets need to share one.

    Any common order of n-grams gives right results. Here frequent ones come last,
    by their number of texts, and all others first, by hash.
    """

    def every(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.RecordBatch]:
        for (found,) in in_slices((batch["text"],) for batch in batches):
            sets = [shingles(t.as_py().encode(), width) for t in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["gram"])

    counted = saved(texts.select("text").mapInArrow(every, "gram bigint").groupBy("gram").agg(F.count("*").alias("texts")).where(F.col("texts") >= FREQUENT))
    # Each n-gram kept makes up more than one part in MOST_FREQUENT of all, so there can't be more of them than that.
    total = counted.agg(F.sum("texts")).first()[0] or 0
    frequent = counted.where(F.col("texts") > total // MOST_FREQUENT).orderBy("gram").toArrow()
    shared = texts.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("gram", "texts")])

    def rarest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.RecordBatch]:
        grams, counts = shared.value
        for nodes, found in in_slices((batch["node"], batch["text"]) for batch in batches):
            first = []
            for text in found:
                own = shingles(text.as_py().encode(), width).view(np.int64)
                place = np.minimum(np.searchsorted(grams, own), max(0, len(grams) - 1))
                times = np.where(grams[place] == own, counts[place], 0) if len(grams) else np.zeros(len(own), np.int64)
                first.append(own[np.lexsort((own, times))][: prefix_size(len(own), percent)])
            repeated = np.repeat(nodes.to_numpy(), [len(f) for f in first])
            yield pa.RecordBatch.from_arrays([pa.array(repeated), pa.array(np.concatenate(first))], ["node", "part_key"])

    return texts.mapInArrow(rarest, "node bigint, part_key bigint")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Adds `n_shingles` and `component_id`, the least key that a chain of similar documents leads to.

    Documents are similar if their sets of `width`-word runs have a Jaccard index
    of `percent` hundredths or more. Only A to Z are folded to lower case; words
    are parted by ASCII white space. Texts without words are similar to none.
    Keys are integers; rows with equal keys are taken for one document, and rows
    without a key have no component.
    """
    rows = documents.drop("n_shingles", "component_id")
    texts = rows.select(F.col(key).cast("long").alias("node"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.xxhash64(text).alias("version"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, versions, texts in in_slices((batch["node"], batch["version"], batch["text"]) for batch in batches):
            sets = [shingles(t.as_py().encode(), width) for t in texts]
            same = [[int(s.sum().view(np.int64)), int(mixed(s).sum().view(np.int64))] if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [nodes, versions, pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.list_(pa.int64()))],
                ["node", "version", "n_shingles", "same"],
            )

    def keys(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.RecordBatch]:
        for nodes, texts in in_slices((batch["node"], batch["text"]) for batch in batches):
            found = [part_keys(shingles(t.as_py().encode(), width), percent).view(np.int64) for t in texts]
            repeated = np.repeat(nodes.to_numpy(), [len(k) for k in found])
            yield pa.RecordBatch.from_arrays([pa.array(repeated), pa.array(np.concatenate(found))], ["node", "part_key"])

    sketches = saved(texts.mapInArrow(sketch, "node bigint, version bigint, n_shingles bigint, same array<bigint>"))
    # Equal sets are one node from here on, and only that node's text is read again.
    classes = sketches.where("same is not null and node is not null").groupBy("same").agg(F.min("node").alias("node"))
    keyed = texts.join(classes.select("node"), "node", "left_semi").select("node", "text").mapInArrow(keys, "node bigint, part_key bigint")
    members = _members(keyed)
    # Many sets under one key often have just a passage in common, so they meet again under their rarest n-grams.
    crowded = members.groupBy("hub").agg(F.count("*").alias("size")).where(F.col("size") > SETS_PER_TREE).select("hub")
    if not crowded.isEmpty():
        nodes = saved(members.join(crowded, "hub", "left_semi").select("node").distinct())
        # Saved, as these texts are read twice, and finding them shuffles those of all documents.
        rarest = _rarest_grams(saved(texts.join(nodes, "node", "left_semi").select("node", "text")), width, percent)
        members = saved(members.join(crowded, "hub", "left_anti").union(_members(rarest)).distinct())
    sizes = members.groupBy("hub").agg(F.ceil(F.count("*") / SETS_PER_TREE).alias("parts"))
    total = members.count()
    candidates = texts.select("node", "text").join(members.select("node").distinct(), "node", "left_semi")

    def links(placed: DataFrame) -> DataFrame:
        group = F.pmod(F.xxhash64("hub", "part"), F.lit(1 + total // SETS_PER_TREE))
        return placed.join(candidates, "node").groupBy(group.alias("group")).applyInArrow(_links(width, percent), "a bigint, b bigint")

    # The hub goes to every part of its group, which connects most of a large group at once.
    part = F.pmod(F.xxhash64("node"), "parts")
    parts = F.when(F.col("hub") == F.col("node"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(part))
    edges = saved(links(members.join(sizes, "hub").select("hub", "node", F.explode(parts).alias("part"))))
    groups = connected_components(edges)

    large = members.join(sizes.where("parts > 1"), "hub")
    if not large.isEmpty():
        # Parts of a large group that are still apart are searched against each other, pair by pair.
        named = large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = named.groupBy("hub").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("hub")
        others = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
            lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part),
        )
        more = saved(links(named.join(apart, "hub").select("hub", "node", F.explode(others).alias("part"))))
        if not more.isEmpty():
            groups = connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    named = sketches.where("same is not null and node is not null").groupBy("same").agg(F.min("node").alias("node")).join(groups, "node", "left")
    node, version, own = (unused(rows, name) for name in ("_node", "_version", "_text"))
    found = sketches.join(named.select("same", F.coalesce("component", "node").alias("component")), "same", "left").select(
        F.col("node").alias(node), F.col("version").alias(version), "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    same_row = F.col(node).eqNullSafe(F.col(key)) & (F.col(version) == F.col(own))
    return rows.withColumn(own, F.xxhash64(text)).join(found.dropDuplicates([node, version]), same_row).drop(node, version, own)


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs overlap by nine tenths or more."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents, width=3, percent=90).select("doc_id", "n_shingles", "component_id")
