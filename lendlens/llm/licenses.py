"""License scans by conditional compression.

A text that repeats a license notice shrinks far more when the notice is given
to the compressor as a dictionary. Blocks of about the length of a notice are
compressed once without and once with it, and notices are ranked by what they save.
Those that save more than chance phrases do are confirmed by their exact wording,
whose differences are reported. Of confirmed notices that overlap, the one that
explains most words wins, and of equal ones that with the largest reduction.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.decontamination import Pattern

#: Standard notices by SPDX identifier: one-line statements and the headers the licenses recommend.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
#: Words that notices don't do without; only the text around them is searched.
CANDIDATE = r"(?i)licen[sc]e|copyright|redistribut|\bhereby\b|creative\W+commons|\bCC0?\W+(BY|1\.0)|\bwaived\b"
#: Comment marks at either end of a line.
MARKS = re.compile(r"(?m)^[ \t>]*(?:<!--|/\*+|\*+/?|//+|#+|;+|--+|%+)|(?:-->|\*+/|\*+|#+|//+)[ \t\r]*$")
#: Share of what a notice saves on its own text that it must save on a block to be a candidate. Notices with a seventh of their
#: words replaced have been seen to save as little as a tenth.
LEAST_SAVING = 0.05
#: Zstandard without entropy coding of single letters, which a few letters more or less turn on or off: a notice that
#: stands in a block word for word could seem to save nothing.
MATCHES_ONLY = zstandard.ZstdCompressionParameters.from_level(
    3, strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=4, write_content_size=False
)
WORDS = re.compile(r"\w+(?:[.-]\w+)*|[^\w\s]")
FOUND = "array<struct<line:int,license:string,saving:double,differing:int,missing:array<string>,added:array<string>,start:int,end:int,text:string>>"


class LicenseMatcher:
    """Finds the notices that a text repeats."""

    def __init__(self, notices: dict[str, list[str]], max_differing: float) -> None:
        self.plain = zstandard.ZstdCompressor(compression_params=MATCHES_ONLY)
        self.max_differing = max_differing
        self.templates = [
            (name, words, (Pattern(words), Pattern(words[::-1])), given, self._saved(notice.lower().encode(), given)[0])
            for name, notices_ in notices.items() for notice in notices_ if (words := WORDS.findall(notice.lower())) and (given := self._with(notice.lower()))
        ]
        #: Words that the longest notice spans at most.
        self.reach = int(max(len(words) for _, words, *_ in self.templates) * (1 + max_differing)) + 1

    @staticmethod
    def _with(notice: str) -> zstandard.ZstdCompressor:
        # Short raw dictionaries are padded in front, since zstandard ignores those of fewer than eight bytes.
        raw = zstandard.ZstdCompressionDict(notice.encode().rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=raw, compression_params=MATCHES_ONLY)

    def _saved(self, passage: bytes, given: zstandard.ZstdCompressor) -> tuple[int, float]:
        """The bytes that a notice saves on a compressed passage, and their share of its size."""
        alone = len(self.plain.compress(passage))
        saved = alone - len(given.compress(passage))
        return saved, saved / alone

    def _ranked(self, words: list[str]) -> list[tuple[int, int, int, int]]:
        """Notices that may stand in a run of words, as (bytes saved, template, first, end), the largest saving first."""
        found = []
        for number, (_, notice, _, given, full) in enumerate(self.templates):
            # Every run of up to `step` words lies wholly in one of these blocks.
            step = int(len(notice) * (1 + self.max_differing)) + 1
            for first in range(0, max(1, len(words) - step), step):
                saved, _ = self._saved(" ".join(words[first : first + 2 * step]).encode(), given)
                if saved >= LEAST_SAVING * full:
                    found.append((saved, number, first, min(len(words), first + 2 * step)))
        return sorted(found, reverse=True)

    def _blocks(self, text: str, starts: list[int]) -> Iterator[tuple[int, int]]:
        """Runs of words (first, end) around those that notices don't do without; each notice lies wholly in one of them."""
        end = first = 0
        for found in re.finditer(CANDIDATE, text):
            word = bisect_right(starts, found.start()) - 1
            if word - self.reach > end:
                if end > first:
                    yield first, end
                first = word - self.reach
            end = min(len(starts), word + self.reach)
            while end - first > 4 * self.reach:
                yield first, first + 4 * self.reach
                first += 3 * self.reach
        if end > first:
            yield first, end

    @staticmethod
    def _occurrences(pattern: Pattern, backward: Pattern, most: int, words: list[str]) -> Iterator[tuple[int, int]]:
        """Non-overlapping parts (first, end) of the words that are within so many edits of a notice, the closest first."""
        size, parts = len(pattern.text), [(0, len(words))]
        while parts:
            low, high = parts.pop()
            edits, end = pattern.best_end(words[low:high])
            if edits <= most and end:
                end += low
                begin = end - backward.best_end(words[max(low, end - size - most) : end][::-1])[1]
                yield begin, end
                parts += [(a, b) for a, b in ((low, begin), (end, high)) if b - a >= size - most]

    def notices(self, text: str) -> list[dict]:
        """All notices in a text that don't overlap, in text order; of those that do, the one that explains most words."""
        plain = MARKS.sub(lambda m: " " * len(m[0]), text)
        spans = [m.span() for m in WORDS.finditer(plain)]
        words = [plain[a:b].lower() for a, b in spans]

        def passage(first: int, end: int) -> bytes:
            return " ".join(plain[spans[first][0] : spans[end - 1][1]].lower().split()).encode()

        hits = {}
        for start, stop in self._blocks(plain, [a for a, _ in spans]):
            for _, number, first, end in self._ranked(words[start:stop]):
                name, notice, patterns, given, _ = self.templates[number]
                allowed = int(self.max_differing * len(notice))
                # A replaced word is one edit, a word missing here and one added there are two.
                for a, b in self._occurrences(*patterns, 2 * allowed, words[start + first : start + end]):
                    a, b = a + start + first, b + start + first
                    if (number, a, b) in hits:
                        continue
                    steps = SequenceMatcher(None, notice, words[a:b], autojunk=False).get_opcodes()
                    missing = [w for kind, i, j, _, _ in steps if kind in ("delete", "replace") for w in notice[i:j]]
                    added = [w for kind, _, _, i, j in steps if kind in ("insert", "replace") for w in words[a + i : a + j]]
                    differing = max(len(missing), len(added))
                    if differing <= allowed:
                        _, saving = self._saved(passage(a, b), given)
                        hit = {"license": name, "saving": saving, "differing": differing, "missing": missing, "added": added}
                        hits[number, a, b] = 2 * differing - len(notice), -saving, a, b, hit
        taken: set[int] = set()
        chosen = []
        for _, _, a, b, hit in sorted(hits.values(), key=lambda h: h[:4]):
            if taken.isdisjoint(range(a, b)):
                taken.update(range(a, b))
                start, end = spans[a][0], spans[b - 1][1]
                chosen.append(hit | {"line": text.count("\n", 0, start), "start": start, "end": end, "text": text[start:end]})
        return sorted(chosen, key=lambda h: h["start"])


@lru_cache(1)
def _standard(max_differing: float) -> LicenseMatcher:
    return LicenseMatcher(NOTICES, max_differing)


def license_notices(text: str, max_differing: float = 0.15) -> Column:
    """The license notices in a text column, in text order, also those wrapped over several lines.

    A notice counts if at most `max_differing` of its words are missing or
    replaced; line breaks and comment marks don't. Each hit has the number of its
    first line from 0, the SPDX identifier, the share of compressed size that the
    notice saves, the differing words, and where it starts and ends in the text.
    Null and empty texts give an empty array.
    """
    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _standard(max_differing)
        kind = pa.list_(
            pa.struct(
                [
                    ("line", pa.int32()), ("license", pa.string()), ("saving", pa.float64()), ("differing", pa.int32()),
                    ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string())),
                    ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string()),
                ]
            )
        )
        for texts in batches:
            yield pa.array([matcher.notices(t.as_py() or "") for t in texts], kind)

    return found(F.col(text))


def scan_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per license notice: the key, the line, the license and how the wording differs.

    Documents without a notice give no row. Only documents with a candidate word
    leave the JVM.
    """
    return (
        documents.select(F.col(key), F.col(text).alias("_text"))
        .where(F.col("_text").rlike(CANDIDATE))
        .select(key, F.explode(license_notices("_text")).alias("_hit"))
        .select(key, "_hit.*")
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice in the documents, with its SPDX identifier and wording differences."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
