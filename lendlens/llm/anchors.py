"""Content-defined anchors that bring equal passages together.

Every window of `length` units (bytes or words) has one anchor: the run of
`width` units with the least hash in it, the leftmost if several tie. Equal
windows have equal anchors at the same offset, so a passage that occurs twice
is found by looking only at places whose anchors agree. Neighbouring windows
mostly share their anchor; together they span the anchor's context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendlens.llm.hashing import mixed, prefixes, run_hashes, sliding_min, span_hashes

#: Low bits of an order value that hold the position; texts are cut into overlapping pieces of this many units.
PIECE_BITS = 22


class Anchors(NamedTuple):
    anchor: np.ndarray  # hash of the anchor
    context: np.ndarray  # hash of all that its windows span, and of where the anchor lies in it
    first: np.ndarray  # start of its first window
    last: np.ndarray  # start of its last window


def find_anchors(values: np.ndarray, length: int, width: int) -> Anchors:
    """The anchors of all windows of `length` values, in text order."""
    step = (1 << PIECE_BITS) - length
    parts = [_piece(values[i : i + step + length - 1], i, length, width) for i in range(0, max(1, len(values) - length + 1), step)]
    return parts[0] if len(parts) == 1 else Anchors(*map(np.concatenate, zip(*parts)))


def _piece(values: np.ndarray, offset: int, length: int, width: int) -> Anchors:
    if len(values) < length:
        return Anchors(*[np.empty(0, np.int64)] * 4)
    hashes = run_hashes(values, width)
    low = np.uint64((1 << PIECE_BITS) - 1)
    order = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    at = sliding_min(order, length - width + 1) & low
    first = np.flatnonzero(np.diff(at, prepend=low))
    last = np.append(first[1:], len(at)) - 1
    places = at[first].astype(np.int64)
    spans = span_hashes(prefixes(values), first, last + length)
    context = mixed(spans ^ mixed((places - first).astype(np.uint64) * np.uint64(length) + (last - first).astype(np.uint64)))
    return Anchors(mixed(hashes[places]).view(np.int64), context.view(np.int64), first + offset, last + offset)
