"""Groups of words that differ by one letter, led by the most frequent spelling.

Two words within one edit share either the first or the second half of their
letters, so words meet in groups that have a half in common, and only the open
rest of each word is compared. The rests of a group are a sorted list: words with a
common beginning stand side by side. The edit matrix of a word against the whole
list is filled letter by letter, once for every common beginning, with the three
cells of each row that can lie within one edit; as soon as a row has none left, all
words with that beginning are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.storage import saved

#: Letters are A-Z, a-z and U+00C0 to U+00FF, one byte each in Latin-1; only A to Z are folded.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Words a task counts before it hands them on, words of a sorted list that are compared at once, and the most a group may hold.
COUNTED_WORDS = 500_000
LIST_WORDS = 50_000
GROUP_WORDS = 100_000
#: Rests of up to this many letters are compared together, longer ones group by group.
SHORT_REST = 48


def _next_rows() -> np.ndarray:
    """The row of three cells that follows each row, for every way in which the next letter may match.

    A row is the number a + 3b + 9c of its cells a, b, c: the edits between a
    beginning of d letters and the first d-1, d and d+1 letters of the word, 2
    standing for two or more.
    """
    table = np.zeros((27, 8), np.int8)
    for row in range(27):
        a, b, c = row % 3, row // 3 % 3, row // 9
        for match in range(8):
            first = min(a + (not match & 1), b + 1, 2)
            second = min(b + (not match & 2), c + 1, first + 1, 2)
            third = min(c + (not match & 4), second + 1, 2)
            table[row, match] = first + 3 * second + 9 * third
    return table


NEXT_ROWS = _next_rows()
FIRST_ROW = 1 + 3 * 0 + 9 * 1
NO_ROW = 2 + 3 * 2 + 9 * 2
CELLS = np.array([[row % 3, row // 3 % 3, row // 9] for row in range(27)], np.int8)


def near_pairs(groups: np.ndarray, rests: list[bytes]) -> np.ndarray:
    """Pairs of places (first < second) whose rests lie within one edit, for rests sorted within their groups."""
    size, width = len(rests), max(map(len, rests)) + 1
    lengths = np.array([len(r) for r in rests])
    letters = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rests), np.uint8).reshape(size, width)
    words = np.pad(letters, ((0, 0), (1, 2)))  # letters of the words compared, from one before the first
    words[words == 0] = 1  # matches nothing
    new_group = np.append(True, groups[1:] != groups[:-1])
    # Letters that each rest shares with the one before it.
    shared = np.append(0, np.argmin(np.pad(letters[1:] == letters[:-1], ((0, 0), (0, 1))), axis=1))
    shared[new_group] = -1
    ends = np.append(np.flatnonzero(new_group)[1:], size)
    word = np.arange(size)
    low, high = word + 1, ends[np.cumsum(new_group) - 1]
    row = np.full(size, FIRST_ROW, np.int8)
    found = []
    for depth in range(width):
        # Ranges of the list, each with a common beginning of `depth` letters, part by their next letter.
        alive = low < high
        word, low, high, row = word[alive], low[alive], high[alive], row[alive]
        if not len(word):
            break
        starts = np.flatnonzero(shared <= depth)
        first, last = np.searchsorted(starts, low, "right"), np.searchsorted(starts, high, "left")
        parts = 1 + last - first
        which = np.repeat(np.arange(len(word)), parts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = first[which] + nth
        inner_low = np.where(nth == 0, low[which], starts[np.maximum(at - 1, 0)])
        inner_high = np.where(nth == parts[which] - 1, high[which], starts[np.minimum(at, len(starts) - 1)])
        word, row = word[which], row[which]
        letter = letters[inner_low, depth]
        # Rests that end here: the cell of the whole word tells its edits.
        over = lengths[word] - depth + 1
        done = (letter == 0) & (over >= 0) & (over <= 2)
        done[done] = CELLS[row[done], over[done]] <= 1
        found.append(np.stack([word[done], inner_low[done]]))
        match = (letter == words[word, depth]) + 2 * (letter == words[word, depth + 1]) + 4 * (letter == words[word, depth + 2])
        row = np.where(letter == 0, NO_ROW, NEXT_ROWS[row, match])
        kept = row != NO_ROW
        word, low, high, row = word[kept], inner_low[kept], inner_high[kept], row[kept]
    return np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)


def count_words(documents: DataFrame, every: int = 97, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """`word` and `n`: how often each word occurs in the texts, lower-cased from A to Z.

    One occurrence in `every`, chosen by a checksum of `doc_id` and the word,
    counts with one letter missing, which supplies spelling errors of known
    origin. Words under `shortest` letters or `rarest` occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in totals], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(totals.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                start = crc32(f"{doc_id}:".encode())
                for word, n in Counter(words).items():
                    check = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                    if check % every == 0:
                        gap = check % len(word)
                        word = word[:gap] + word[gap + 1 :]
                    if len(word) >= shortest:
                        totals[word] += n
                if len(totals) > COUNTED_WORDS:
                    yield counted()
                    totals.clear()
        yield counted()

    words = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def halved(rows: DataFrame) -> DataFrame:
    """Rows twice: grouped by the first half of their open rests, and by the second half, which are then read backwards.

    `size` is the length of the shorter rests of a group; the others have one letter more.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    rest, length = F.col("rest"), F.length("rest")
    tail = F.col("size") - half

    def side(name: str, shared: Column, left: Column, size: Column) -> Column:
        return F.struct(F.xxhash64("group", F.lit(name), "size", shared).alias("group"), left.alias("rest"), size.alias("size"))

    first = side("first", F.substr(rest, F.lit(1), half), F.substr(rest, half + 1), tail)
    second = side("second", F.substr(rest, length - tail + 1), F.reverse(F.substr(rest, F.lit(1), length - tail)), half)
    return rows.select("word", "n", F.explode(F.array(first, second)).alias("_side")).select("word", "n", "_side.*")


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `near` and `near_n`: all words that differ from each word by exactly one letter more, less or replaced."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    groups = halved(words.select("word", "n", F.lit(0).cast("long").alias("group"), F.col("word").alias("rest"), sizes))
    done = []
    while True:
        # Crowded groups are halved again; below three open letters a group is small by itself.
        groups = saved(groups)
        crowded = groups.where("size >= 3").groupBy("group").count().where(F.col("count") > GROUP_WORDS).select("group")
        if crowded.isEmpty():
            break
        done.append(groups.join(crowded, "group", "left_anti"))
        groups = halved(groups.join(crowded, "group"))
    for part in done:
        groups = groups.unionByName(part)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            group, rests = rows["group"].to_numpy(), [r.encode("latin-1") for r in rows["rest"].to_pylist()]
            long = np.array([len(r) > SHORT_REST for r in rests])
            parts = [np.flatnonzero(~np.isin(group, group[long]))] + [np.flatnonzero(group == g) for g in np.unique(group[long])]
            pairs = [part[near_pairs(group[part], [rests[i] for i in part])] for part in parts if len(part)]
            one, other = np.concatenate(pairs, axis=1)
            word, near = pa.array(np.append(one, other)), pa.array(np.append(other, one))
            yield pa.RecordBatch.from_arrays(
                [rows["word"].take(word).combine_chunks(), rows["word"].take(near).combine_chunks(), rows["n"].take(near).combine_chunks()],
                ["word", "near", "near_n"],
            )

    spark = words.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    listed = groups.select("group", "rest", "word", "n").repartition(tasks, "group").sortWithinPartitions("group", F.col("rest"))
    return listed.mapInArrow(compare, "word string, near string, near_n long").dropDuplicates(["word", "near"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that are sorted by group, in tables of about LIST_WORDS rows that never part a group; lone rows are left out."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LIST_WORDS:
            rows = pa.Table.from_batches(held)
            groups = rows["group"].to_numpy()
            cut = int(np.argmax(groups == groups[-1]))
            if cut:
                yield from _paired(rows[:cut])
                held = rows[cut:].to_batches()
    if held:
        yield from _paired(pa.Table.from_batches(held))


def _paired(rows: pa.Table) -> Iterator[pa.Table]:
    groups = rows["group"].to_numpy()
    same = groups[1:] == groups[:-1]
    kept = np.append(same, False) | np.append(False, same)
    if kept.any():
        yield rows.filter(pa.array(kept))


def leading_forms(words: DataFrame, near: DataFrame) -> DataFrame:
    """Each word with `form`, `root`, `n_near` and `form_n`.

    The form is the most frequent near word (of equal ones the first in
    code-point order) if it is at least twice as frequent; the root is where
    forms lead in the end.
    """
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    nearest = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = F.col("best.near_n") >= 2 * F.col("n")
    known = saved(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, F.col("best.near_n")).alias("form_n"),
    ))
    # Counts double at every step, so chains are short, and every round doubles the steps taken.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = stepped.drop("next")
        if stepped.where("next is not null").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of a table with `doc_id` and `text`, each with its near words counted and its leading form.

    Null texts have no words, rows that are stored twice count twice, and a table without words gives no rows.
    """
    words = saved(count_words(documents))
    return leading_forms(words, near_words(words))


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants over the whole documents table."""
    return spelling_variants(spark.read.parquet(f"{tables}/documents.parquet"))
