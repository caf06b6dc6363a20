"""Text spans found by detectors: their order, digest form and replacement."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from typing import NamedTuple


class Span(NamedTuple):
    """``kind`` of finding from ``start`` to before ``end``, in code points."""

    kind: str
    start: int
    end: int


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` for each span by start, then by the order of ``kinds``, joined with commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end)))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Covered:
    """Tells whether a stretch of text meets any of the given spans, also quickly where there are very many."""

    def __init__(self, spans: list[Span]):
        self._starts, self._ends = [], []
        for s in sorted(spans, key=lambda s: s.start):
            if self._ends and s.start <= self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], s.end)
            else:
                self._starts.append(s.start)
                self._ends.append(s.end)

    def __call__(self, start: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before > 0 and self._ends[before - 1] > start


class Within:
    """Tells whether one of the given spans, which do not overlap, holds a stretch of text whole."""

    def __init__(self, spans: list[Span]):
        self._spans = sorted((s.start, s.end) for s in spans)

    def __call__(self, start: int, end: int) -> bool:
        before = bisect_left(self._spans, (start + 1,))
        return before > 0 and self._spans[before - 1][1] >= end


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at : s.start], f"<{s.kind.upper()}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])
