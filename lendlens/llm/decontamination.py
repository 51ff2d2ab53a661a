"""Finds benchmark items in documents, edited ones included, by pigeonhole matching.

An item that may differ by at most k edits is cut into k + 1 pieces, of which at
least one is then found unchanged. All pieces are looked for at once; around each
hit the edit distance to the whole item is measured with bit-parallel arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most bytes of benchmark items held by a task; more items are matched in several scans.
ITEM_BYTES = 16 << 20
MATCH = "array<struct<item_id:bigint,edits:int,first_word:int,last_word:int>>"


def plain(text: str) -> str:
    """Lower-case text with single blanks, so that layout doesn't hide an item."""
    return " ".join(text.lower().split())


class Pattern:
    """Approximate search for one text by Myers' bit vectors, one column of the edit matrix per step."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.places: dict[str, int] = {}
        for i, letter in enumerate(text):
            self.places[letter] = self.places.get(letter, 0) | 1 << i

    def best_end(self, within: str) -> tuple[int, int]:
        """Fewest edits between the pattern and any part of `within`, and where the first such part ends."""
        full, top = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, edits = full, 0, len(self.text)
        best = edits, 0
        for end, letter in enumerate(within, 1):
            match = self.places.get(letter, 0)
            diagonal = (((match & up) + up) ^ up) | match | down
            right_up = down | (full & ~(diagonal | up))
            right_down = up & diagonal
            edits += bool(right_up & top) - bool(right_down & top)
            best = min(best, (edits, end))
            right_up, right_down = right_up << 1 & full, right_down << 1 & full
            up, down = right_down | (full & ~(match | down | right_up)), right_up & (match | down)
        return best


class ItemMatcher:
    """Looks for all items in a text, allowing each an edit for every `1 / error_rate` letters."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = [(i, Pattern(p), Pattern(p[::-1]), int(len(p) * error_rate)) for i, text in items if (p := plain(text))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for at, (_, pattern, _, budget) in enumerate(self.items):
            text, count = pattern.text, budget + 1
            cuts = [len(text) * k // count for k in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((at, b))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, uses)
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[dict]:
        """Every place where an item occurs within its budget, in order of its hits."""
        if not self.items:
            return []
        text, found, seen = plain(text), [], {}
        for end, uses in self.pieces.iter(text):
            for at, offset in uses:
                item, pattern, backward, budget = self.items[at]
                start = end + 1 - offset
                # Hits of one occurrence lie on neighbouring diagonals; its span has been searched already.
                if start < seen.get(at, -1):
                    continue
                low = max(0, start - budget)
                edits, stop = pattern.best_end(text[low : start + len(pattern.text) + budget])
                if edits <= budget:
                    stop += low
                    begin = stop - backward.best_end(text[max(0, stop - len(pattern.text) - budget) : stop][::-1])[1]
                    seen[at] = stop - budget
                    first = text.count(" ", 0, begin)
                    found.append({"item_id": item, "edits": edits, "first_word": first, "last_word": first + text.count(" ", begin, stop)})
        return found


_matchers: dict[str, ItemMatcher] = {}


def benchmark_matches(items: list[tuple[int, str]], text: str, error_rate: float = 0.05) -> Column:
    """The items that a text column contains, with the edits needed and the words they span.

    Letter case and white space don't count. Items without words match nothing;
    null and empty texts give an empty array.
    """
    name = sha256(repr((items, error_rate)).encode()).hexdigest()

    @F.arrow_udf(MATCH)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _matchers:
            _matchers.clear()
            _matchers[name] = ItemMatcher(items, error_rate)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        for texts in batches:
            yield pa.array([_matchers[name].matches(t.as_py() or "") for t in texts], kind)

    return found(F.col(text))


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size; null texts are left out."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield sorted((tuple(r) for r in chosen.collect()), key=repr)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per benchmark item found in a document: key, item_id, edits, first_word and last_word (from 0)."""
    parts = [
        documents.select(F.col(key), F.inline(benchmark_matches(items, text))) for items in item_blocks(benchmark)
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def without_benchmark(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item."""
    for items in item_blocks(benchmark):
        documents = documents.where(F.size(benchmark_matches(items, text)) == 0)
    return documents


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document repeats, verbatim or with few edits."""
    return find_benchmark(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
