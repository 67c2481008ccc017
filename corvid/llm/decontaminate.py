"""Benchmark decontamination: find benchmark passages in training text.

A window is ``size`` consecutive words of a benchmark item, or the whole item if it
has fewer.  Training text is cut into shards, and each shard gets a suffix array:
the word positions in the order of the words that follow them.  A binary search for
every benchmark suffix then gives all places where its window occurs.  Windows that
overlap or touch join into the longest matching spans.

Positions are indexed only where enough words in a row are benchmark words at all;
a window cannot start anywhere else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.arrays import WORD, slices, text_bytes, words

WINDOW = 13
BLOCK_BYTES = 32_000_000


class _Suffixes:
    """Benchmark windows as sorted search keys.

    Words are numbered from 1, and a key spells ``size`` numbers as big-endian
    bytes, so that comparing bytes compares word sequences.
    """

    def __init__(self, items: list[str], texts: list[str], size: int):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        found = words(data, offsets, WORD)
        self.size, self.vocabulary = size, np.unique(found.hashes)
        number = np.searchsorted(self.vocabulary, found.hashes) + 1
        counts = np.diff(found.rows)
        left = np.repeat(found.rows[1:], counts) - np.arange(len(number))  # words up to the item's end
        long_enough = left >= np.minimum(size, np.repeat(counts, counts))
        starts = np.flatnonzero(long_enough)
        lengths = np.minimum(left[starts], size)
        keys = self.keys(number, starts, lengths)
        self.windows, which = np.unique(keys, return_inverse=True)
        self.lengths = np.zeros(len(self.windows), np.int64)
        self.lengths[which] = lengths
        self.shortest = int(lengths.min()) if len(lengths) else 0
        names, item = np.unique(np.array(items, object), return_inverse=True) if items else (np.zeros(0, object), np.zeros(0, np.int64))
        self.names = names
        pairs = np.unique(np.stack([which.ravel(), item[found.row_of()[starts]]], 1), axis=0) if len(starts) else np.zeros((0, 2), np.int64)
        self.items = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))

    def keys(self, number: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The next ``size`` word numbers from each start, 0 beyond each length."""
        padded = np.append(number, np.zeros(self.size, np.int64))
        spelled = np.zeros((len(starts), self.size), ">u4")
        for i in range(self.size):
            spelled[:, i] = np.where(i < lengths, padded[starts + i], 0)
        return spelled.view(f"S{4 * self.size}").ravel()


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts`` and hold ``counts`` numbers."""
    return np.arange(counts.sum()) + np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts)


def _search(text: pa.Array, tests: _Suffixes) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
    data, offsets = text_bytes(text)
    found = words(data, offsets, WORD)
    n, total = len(text), len(found.hashes)
    spans: list[list[dict]] = [[] for _ in range(n)]
    items: list[list[str]] = [[] for _ in range(n)]
    counts = np.diff(found.rows)
    if not total or not len(tests.windows):
        return counts, spans, items
    number = np.searchsorted(tests.vocabulary, found.hashes)
    known = tests.vocabulary[np.minimum(number, len(tests.vocabulary) - 1)] == found.hashes
    row = found.row_of()
    # How many benchmark words follow in a row from each position, within its text.
    stops = np.union1d(np.flatnonzero(~known), found.rows[1:])
    run = stops[np.searchsorted(stops, np.arange(total), side="right")] - np.arange(total)
    starts = np.flatnonzero(known & (run >= tests.shortest))
    if not len(starts):
        return counts, spans, items
    keys = tests.keys(number + 1, starts, run[starts])
    order = np.argsort(keys)
    suffixes, keys = starts[order], keys[order]
    # A window's occurrences are neighbours: from its own key to the key with its last word one higher.
    above = tests.windows.view(">u4").reshape(-1, tests.size).copy()
    above[np.arange(len(above)), tests.lengths - 1] += 1
    low = np.searchsorted(keys, tests.windows)
    times = np.searchsorted(keys, above.view(f"S{4 * tests.size}").ravel()) - low
    hits = suffixes[_ranges(low, times)]
    window = np.repeat(np.arange(len(times)), times)
    if not len(hits):
        return counts, spans, items
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, hits, 1)
    np.add.at(edge, hits + tests.lengths[window], -1)
    hit = np.cumsum(edge[:-1]) > 0
    first = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (np.append(-1, row[:-1]) == row)))
    last = np.flatnonzero(hit & ~(np.append(hit[1:], False) & (np.append(row[1:], -1) == row)))
    for a, b in zip(first, last, strict=True):
        spans[row[a]].append({"start": int(a - found.rows[row[a]]), "stop": int(b + 1 - found.rows[row[a]])})
    pairs = np.unique(np.stack([row[hits], window], 1), axis=0)
    held = tests.first_item[pairs[:, 1] + 1] - tests.first_item[pairs[:, 1]]
    owners = np.unique(np.stack([np.repeat(pairs[:, 0], held), tests.items[_ranges(tests.first_item[pairs[:, 1]], held)]], 1), axis=0)
    for a, b in owners:
        items[a].append(tests.names[b])
    return counts, spans, items


def _matcher(tests: _Suffixes):
    @F.arrow_udf("n_words long, spans array<struct<start: long, stop: long>>, items array<string>")
    def match(text: pa.Array) -> pa.Array:
        kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string())]
        parts = [_search(x.column(0), tests) for x in slices([pa.RecordBatch.from_arrays([text], ["text"])])]
        columns = [np.concatenate([x[0] for x in parts]) if parts else [], [y for x in parts for y in x[1]], [y for x in parts for y in x[2]]]
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["n_words", "spans", "items"])

    return match


def benchmark_matches(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text", size: int = WINDOW) -> Column:
    """What each text shares with a benchmark: a struct of ``n_words``, ``n_hit``
    (words inside any matching window), ``spans`` (matched stretches as word numbers)
    and ``items`` (ids, as text, of items with matching windows).

    Words are runs of ASCII letters and digits and non-ASCII characters; A-Z equal
    a-z.  Null or wordless texts and items match nothing.  Repeated items and texts
    are matched like any other.

    The benchmark goes to the executors in blocks of at most ``BLOCK_BYTES`` of text,
    so its size is not limited; one block is the usual case.
    """
    tests = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    n_blocks = 1 + int(tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 5 // (4 * BLOCK_BYTES)
    found = []
    for block in range(n_blocks):
        rows = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).toArrow()
        found.append(_matcher(_Suffixes(rows["id"].to_pylist(), rows["text"].to_pylist(), size))(text))
    if n_blocks == 1:
        spans, items = found[0]["spans"], found[0]["items"]
    else:
        spans = F.array_sort(F.concat(*[x["spans"] for x in found]))
        items = F.array_distinct(F.concat(*[x["items"] for x in found]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    # Spans of several blocks may overlap: count only what lies beyond the last end.
    n_hit = F.aggregate(
        spans,
        start,
        lambda done, x: F.struct((done["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], done["end"]))).alias("n"), F.greatest(done["end"], x["stop"]).alias("end")),
        lambda done: done["n"],
    )
    return F.struct(found[0]["n_words"].alias("n_words"), n_hit.alias("n_hit"), spans.alias("spans"), items.alias("items"))


def contaminated(match: Column) -> Column:
    """Whether matching windows cover at least a twentieth of a text's words."""
    return (match["n_hit"] > 0) & (20 * match["n_hit"] >= match["n_words"])
