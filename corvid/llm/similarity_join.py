"""Near-duplicate texts: an exact Jaccard join on word shingles with signature trees.

Texts with the same shingle set form one class, and only classes are compared.  Two
similar sets must share a shingle among the rarest fifth of each (plus one), so classes
meet under those shingles.  Where several meet, a signature tree is built: its leaves
are token bitmaps, and a node holds the bitmaps of its members combined by OR and the
range of their sizes.  Two trees are walked together, and a pair of nodes is left out
when its greatest possible overlap is too small.  Classes left with a possible partner are
compared by their whole sets.

The result is groups of linked texts, so members of one group need no further pairs.
First, in a few turns, every class is tried against one other that it shares a rare
shingle with; that alone joins most of a large group of near copies.  The trees then
look only for links between different groups, and report no more of them than join those
groups: the number of links follows the number of texts, not of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from corvid.llm.arrays import NOT_SPACE, mix, slices, text_bytes, windows, words
from corvid.llm.components import components, in_few_partitions
from corvid.runtime import broadcast_if_small, checkpointed

SHINGLE = 5
SIMILAR = 80
"""Percent of the union that two sets must share."""
BUCKETS = 1 << 14
LEAF = 8
BLOCK = 512
TURNS = 3
EARLY = 16
"""Shingles kept with a class to tell where it first meets another."""


def shingle_sets(text: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(text)
    found = words(data, offsets, NOT_SPACE)
    grams = windows(found.hashes, SHINGLE)
    for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
        if b - a >= SHINGLE:
            yield np.unique(grams[a : b - SHINGLE + 1])
        else:
            yield windows(found.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _loads(texts: DataFrame) -> np.ndarray:
    """The place of each hash bucket by the number of texts' shingles in it, fewest
    first.  A fixed number of sums over all texts, so any size of corpus fits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            for found in shingle_sets(batch.column("text")):
                total += np.bincount((found >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
        kept = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    place = np.empty(BUCKETS, np.uint64)
    place[np.argsort(total, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return place


def _bitmap(found: np.ndarray) -> bytes:
    """One bit per shingle in a bitmap of two to four bits a shingle."""
    size = max(64, 1 << int(2 * len(found) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(found % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _node(found: np.ndarray) -> int:
    """The class of a set: a hash of its shingles."""
    return int(mix(np.array([np.add.reduce(mix(found))]) + np.uint64(len(found)))[0].view(np.int64))


def _classes(texts: DataFrame, kind: str) -> DataFrame:
    """Each text's class (a hash of its set), set size and bitmap; no rows for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, nodes, bits = [], [], []
            for found in shingle_sets(batch.column("text")):
                sizes.append(len(found))
                nodes.append(_node(found) if len(found) else None)
                bits.append(_bitmap(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bits, pa.binary())], ["id", "n", "node", "bits"])

    return texts.mapInArrow(run, f"id {kind}, n long, node long, bits binary")


def _rare_shingles(texts: DataFrame, place: np.ndarray) -> DataFrame:
    """Each class under the shingles that a similar class must share one of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, nodes, counts = [np.zeros(0, np.uint64)], [], []
            for found in shingle_sets(batch.column("text")):
                if len(found):
                    # Rank by bucket load, then by hash: the same order in every set.
                    ranked = np.sort(place[(found >> np.uint64(50)).astype(np.int64)] << np.uint64(50) | found & np.uint64((1 << 50) - 1))
                    tokens.append(ranked[: len(found) - -(-SIMILAR * len(found) // 100) + 1])
                    nodes.append(_node(found))
                    counts.append(len(tokens[-1]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), np.array(counts, np.int64)))], ["token", "node"])

    return texts.select("text").mapInArrow(run, "token long, node long")


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    while len(bits) > width:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def _enough(overlap: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    return (100 + SIMILAR) * overlap >= SIMILAR * (n + m)


class _Tree:
    """Signatures of up to a few thousand sets, combined upwards in groups of ``LEAF``."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        slack = sizes - np.bitwise_count(bits).sum(1)  # shingles that share a bit with another
        self.levels = [(bits, sizes, sizes, slack)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, slack = self.levels[-1]
            at = np.arange(0, len(bits), LEAF)
            self.levels.append((np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs ``i < j`` of sets whose greatest possible overlap is enough."""
        i = j = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, low, high, slack = self.levels[depth]
            kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for at in range(0, len(i), 4096):
                a, b = i[at : at + 4096], j[at : at + 4096]
                overlap = np.bitwise_count(bits[a] & bits[b]).sum(1) + np.minimum(slack[a], slack[b])
                overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
                ok = _enough(overlap, low[a], low[b]) & (100 * high[a] >= SIMILAR * low[b]) & (100 * high[b] >= SIMILAR * low[a])
                kept.append((a[ok], b[ok]))
            i, j = (np.concatenate(x) for x in zip(*kept, strict=True))
            if depth:
                below, child = len(self.levels[depth - 1][0]), np.arange(LEAF)
                i, j = np.broadcast_arrays((i[:, None] * LEAF + child)[:, :, None], (j[:, None] * LEAF + child)[:, None, :])
                i, j = i.ravel(), j.ravel()
                inside = (i <= j) & (j < below) if depth > 1 else (i < j) & (j < below)
                i, j = i[inside], j[inside]
        return (i, j) if len(self.levels) > 1 else (i[:0], j[:0])


def _pairs(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of classes under one key that may be similar and belong to
    different groups, each pair only where both classes first meet as far as their ``early``
    shingles show it."""
    token = rows[0]["token"]
    widths = np.array([len(x["bits"]) for x in rows])
    root, own, other, n = (np.array([x[name] for x in rows]) for name in ("root", "own", "other", "n"))
    left, right = np.full((len(rows), EARLY), token), np.full((len(rows), EARLY), token + 1)
    for i, row in enumerate(rows):
        before = [x for x in row["early"] if x < token]
        left[i, : len(before)] = right[i, : len(before)] = before
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for width in np.unique(widths):  # sets of similar size have bitmaps at most twice as wide
        some = np.flatnonzero((widths == width) | (widths == 2 * width))
        some = some[np.argsort(n[some], kind="stable")]
        bits = np.stack([_fold(np.frombuffer(rows[i]["bits"], np.uint8), width) for i in some])
        i, j = (some[x] for x in _Tree(n[some], bits.view(np.uint64)).pairs())
        met = (own[i] == own[j]) & (own[i] != other[i])  # these two also meet in their own block
        fits = (root[i] != root[j]) & (widths[i] == width) & ~met
        i, j = i[fits], j[fits]
        for at in range(0, len(i), 4096):
            a, b = i[at : at + 4096], j[at : at + 4096]
            first = ~(left[a][:, :, None] == right[b][:, None]).any((1, 2))
            found.append((a[first], b[first]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _partners(rows: list[dict]) -> tuple[list[int], list[int]]:
    """The key with each class under it that may be similar to another."""
    nodes = [rows[i]["node"] for i in np.unique(np.concatenate(_pairs(rows))).tolist()]
    return [rows[0]["key"]] * len(nodes), nodes


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)


def _joining_links(rows: list[dict]) -> tuple[list[int], list[int]]:
    """Links between the classes under one key: no more than join their groups."""
    joined: dict[int, int] = {}

    def group(x: int) -> int:
        while x in joined:
            x = joined[x]
        return x

    links: tuple[list[int], list[int]] = ([], [])
    for i, j in zip(*(x.tolist() for x in _pairs(rows)), strict=True):
        a, b = group(rows[i]["root"]), group(rows[j]["root"])
        if a != b and _similar(*(np.frombuffer(rows[x]["shingles"], np.uint64) for x in (i, j))):
            joined[a] = b
            links[0].append(rows[i]["node"])
            links[1].append(rows[j]["node"])
    return links


def _by_key(members: DataFrame, search: Callable[[list[dict]], tuple[list[int], list[int]]], names: list[str]) -> DataFrame:
    """Apply ``search`` to the members of each key and return its two columns of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["key"] != row["key"]:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in search(held)], names)
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in search(held)], names)

    return members.repartition("key").sortWithinPartitions("key").mapInArrow(run, ", ".join(f"{x} long" for x in names))


def _shingles(wanted: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The whole set of each class in ``wanted``, as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [x for x in shingle_sets(batch.column("text")) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([_node(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())], ["node", "shingles"])

    wanted = broadcast_if_small(checkpointed(in_few_partitions(wanted).distinct()))
    ids = checkpointed(nodes.join(wanted, "node").select("id"))
    found = texts.join(broadcast_if_small(ids), "id", "left_semi").select("text").mapInArrow(run, "node long, shingles binary")
    return checkpointed(found.join(wanted, "node", "left_semi").dropDuplicates(["node"]))


@F.arrow_udf(BooleanType())
def _may_link(n: pa.Array, bits: pa.Array, m: pa.Array, others: pa.Array) -> pa.Array:
    found = []
    for x, a, y, b in zip(n.to_pylist(), bits.to_pylist(), m.to_pylist(), others.to_pylist(), strict=True):
        width = min(len(a), len(b))
        a, b = (_fold(np.frombuffer(v, np.uint8), width) for v in (a, b))
        shared = int(np.bitwise_count(a & b).sum())
        overlap = min(x, y, shared + x - int(np.bitwise_count(a).sum()), shared + y - int(np.bitwise_count(b).sum()))
        found.append((100 + SIMILAR) * overlap >= SIMILAR * (x + y))
    return pa.array(found, pa.bool_())


@F.arrow_udf(BooleanType())
def _linked(shingles: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(shingles, others, strict=True)
    return pa.array([_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair)) for pair in pairs], pa.bool_())


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of classes that are similar.  Each class is in few pairs.  ``pairs`` is
    written already."""
    found = _shingles(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, texts)
    both = pairs.join(found.toDF("a", "shingles"), "a").join(found.toDF("b", "others"), "b")
    return checkpointed(both.where(_linked("shingles", "others")).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, ``n_shingles`` and ``component_id``, the smallest id that it
    is linked with, directly or through others.

    Words are separated by ASCII white space, and A-Z equal a-z.  A text's set holds its
    runs of five words, or its whole sequence if it is shorter.  Two texts are linked when
    they share at least 80 percent of their union.  Null, empty and wordless texts have
    no shingle and stay alone.  Every row is kept; rows repeated under one id are linked
    like other copies.  Null ids stay null.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = checkpointed(_classes(texts, kind))
    filled = sets.where("node is not null")
    heads = filled.groupBy("node").agg(F.min("id").alias("id"))
    nodes = checkpointed(filled.join(heads, ["node", "id"]).dropDuplicates(["node"]))

    rare = _rare_shingles(texts, _loads(texts))
    # Shingles under which exactly the same classes meet need a look only once.
    mark = F.xxhash64("node")
    met = rare.groupBy("token").agg(F.min("node").alias("head"), F.max("node").alias("last"), F.count("*").alias("n_rows"), F.sum(mark.bitwiseAND(0x7FFFFFFF)).alias("mark"), F.sum(F.shiftrightunsigned(mark, 33)).alias("mark2"))
    groups = met.where("head != last").groupBy("head", "last", "n_rows", "mark", "mark2").agg(F.min("token").alias("token")).select("token")
    meetings = checkpointed(rare.join(groups, "token").distinct())

    signed = nodes.select("node", "n", "bits")
    links = None
    grouped = meetings.withColumn("root", F.col("node"))
    for turn in range(TURNS):
        # One class per shingle is tried by the others, and a class tries one of those.
        order = F.xxhash64("node", F.lit(turn))
        heads = grouped.groupBy("token").agg(F.min(F.struct(order.alias("order"), "node", "root")).alias("head"))
        tried = grouped.join(broadcast_if_small(checkpointed(heads)), "token").where("root != head.root").groupBy(F.col("node").alias("a")).agg(F.min("head").alias("head")).select("a", F.col("head.node").alias("b"))
        tried = tried.join(signed.toDF("a", "n", "bits"), "a").join(signed.toDF("b", "m", "others"), "b")
        found = _verified(checkpointed(tried.where(_may_link("n", "bits", "m", "others")).select("a", "b")), nodes, texts)
        links = links.union(found) if links else found
        grouped = meetings.join(broadcast_if_small(components(links)), "node", "left").withColumn("root", F.coalesce("root", "node"))

    # Groups that still meet: large meetings are dealt over blocks, every two of which meet.
    open_ = grouped.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members")).where("low != high").select("token", "members")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    meeting = checkpointed(grouped.join(broadcast_if_small(checkpointed(open_)), "token").select("token", "node", "root", "members"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("token"))
    early = meeting.select("node", "token", place.alias("place")).where(F.col("place") <= EARLY).groupBy("node").agg(F.collect_list("token").alias("early"))
    members = meeting.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = members.withColumn("key", F.xxhash64("token", F.least("own", "other"), F.greatest("own", "other")))
    members = checkpointed(members.join(signed.join(early, "node"), "node"))
    # Only classes with a possible partner under a key are compared there by their whole sets.
    partners = checkpointed(_by_key(members, _partners, ["key", "node"]))
    whole = members.join(partners, ["key", "node"]).join(_shingles(partners.select("node"), nodes, texts), "node")
    every = components(links.union(_by_key(whole, _joining_links, ["a", "b"])))

    placed = sets.join(broadcast_if_small(every), "node", "left").select("id", "n", F.coalesce("root", "node").alias("root"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
