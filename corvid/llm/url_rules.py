"""URL filtering by wildcard rules, all of them followed at once by one bit-parallel automaton.

Every rule is a pattern of literal bytes and wildcards.  Each place in a pattern is one
bit, and the patterns lie end to end in a few 64-bit words.  Reading a byte moves all
patterns on by one shift and two masks (Shift-And), however many there are; a wildcard
is a place that keeps its bit.  A batch of URLs is read byte by byte side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corvid.llm.arrays import text_bytes

STATE_WORDS = 1 << 21
"""64-bit words of automaton state held at once: URLs are read in groups of this size."""


class Rule(NamedTuple):
    """``pattern``: ``host/path`` prefixes such as ``example.org/news/``, for the host and
    its subdomains.  ``*`` stands for any run of characters without ``/``, ``**`` for any run."""

    pattern: str
    verdict: str


class Automaton:
    """Finds the first of many patterns that fits a whole string.

    ``*`` in a pattern fits any run of bytes without ``/`` and ``**`` any run."""

    def __init__(self, patterns: Sequence[str]):
        places: list[int | None] = []  # the byte that leads to each place; None starts a pattern
        loops: list[int] = []  # 0, 1 for ``*`` or 2 for ``**`` at each place
        ends = []
        for pattern in patterns:
            places.append(None)
            loops.append(0)
            for i, part in enumerate(pattern.split("*")):
                if i:
                    loops[-1] = min(2, loops[-1] + 1)
                places += part.encode()
                loops += [0] * len(part.encode())
            ends.append(len(places) - 1)
        n = -(-len(places) // 64) * 64
        read = np.full(n, -1)
        read[: len(places)] = [-1 if x is None else x for x in places]
        kept = np.zeros(n, int)
        kept[: len(places)] = loops
        values = np.arange(256)[:, None]
        self.step = _packed(read == values)
        self.stay = _packed((kept == 2) | (kept == 1) & (values != ord("/")))
        self.start = _packed(np.isin(np.arange(n), [i for i, x in enumerate(places) if x is None])[None])[0]
        self.end = _packed(np.isin(np.arange(n), ends)[None])[0]
        self.ends = np.array(ends, np.int64)

    def first(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of the first pattern that fits each string, or -1.  String ``i`` is
        ``data[offsets[i]:offsets[i + 1]]``."""
        found = np.full(len(offsets) - 1, -1, np.int64)
        if not len(self.ends):
            return found
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        rows = max(1, STATE_WORDS // len(self.start))
        for at in range(0, len(order), rows):
            some = order[at : at + rows]
            found[some] = self._first(data, offsets[some], sizes[some])
        return found

    def _first(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``first`` for strings of falling length: those that have ended are the last rows."""
        state = np.repeat(self.start[None], len(starts), axis=0)
        still = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        for i, n in enumerate(still.tolist()):
            now, read = state[:n], data[starts[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[read] | now & self.stay[read]
        state &= self.end
        word = (state != 0).argmax(1)
        bits = state[np.arange(len(state)), word]
        place = word * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))
        return np.where(bits != 0, np.searchsorted(self.ends, place), -1)


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL, without query and fragment.
    Both are empty for null and for text without ``://``."""
    after = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(F.substring_index(F.substring_index(after, "?", 1), "#", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.substring(rest, F.length(host) + 1, F.length(rest))


def judge(url: Column, rules: Sequence[Rule], unwanted: Sequence[str] = (), otherwise: str = "allow") -> Column:
    """What to do with a URL: a struct of ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest rule that fits gives the verdict.  Where none fits, ``rule`` is null: the
    verdict is ``block`` if one of the ``unwanted`` wildcard patterns fits the host and
    path, which ``pattern`` then names, and ``otherwise`` in all other cases, URLs without
    a host included.  In ``unwanted``, a dot stands before the host: ``*.shop.*/**`` finds
    ``shop`` as a whole part of a host name.
    """
    ranked = sorted(rules, key=lambda x: -len(x.pattern))
    automaton = Automaton([f"*.{x.pattern}**" for x in ranked] + list(unwanted))
    rule = [x.pattern for x in ranked] + [None] * len(unwanted) + [None]
    verdict = [x.verdict for x in ranked] + ["block"] * len(unwanted) + [otherwise]
    pattern = [None] * len(ranked) + list(unwanted) + [None]

    @F.arrow_udf("rule string, verdict string, pattern string")
    def decide(address: pa.Array) -> pa.Array:
        found = pa.array(automaton.first(*text_bytes(address)) % len(rule))  # -1 is the last
        return pa.StructArray.from_arrays([pa.array(x, pa.string()).take(found) for x in (rule, verdict, pattern)], ["rule", "verdict", "pattern"])

    host, path = host_and_path(url)
    found = decide(F.concat(F.lit("."), host, path))
    return F.struct(host.alias("host"), path.alias("path"), found["rule"].alias("rule"), found["verdict"].alias("verdict"), found["pattern"].alias("pattern"))
