"""Aligns the tokens that two tokenizers make of the same text.

Tokens of either side cover the text's bytes without gaps.  ``merge_asof``, keyed by
document, finds for each token start the other side's token that covers it; the pairs of
both directions are all pairs of tokens that overlap.  Where two overlapping tokens end
at the same byte, both sides close a group: groups are the smallest stretches of text
that both tokenizers cut out.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corvid.llm.arrays import slices
from corvid.runtime import broadcast_if_small, work_path

CHUNK = re.compile(r"\s*\S+(?:(?! \S)\s+\S*)*|\s+")
"""Words with the blank before them.  No token of either side reaches over a single blank
between two words, so each word is encoded once and its tokens are kept."""

KEPT_CHARACTERS = 2_000_000
"""Length of all words whose tokens a Python worker keeps before it forgets them."""

SECOND_IDS = 1 << 31
"""Pairs of ids are numbered first id times this plus second id."""


def _byte_of_letter() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable Latin-1 characters
    stand for themselves, all other bytes follow from U+0100 up."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class Tokenizers:
    """A byte-level BPE tokenizer and a piece tokenizer with their tokens' bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        letters = _byte_of_letter()
        special = {x["id"]: x["content"] for x in json.loads(byte_level)["added_tokens"]}
        names = sorted((i, x) for x, i in self.first.get_vocab(with_added_tokens=True).items())
        self.first_bytes = {i: special[i].encode() if i in special else bytes(letters[c] for c in x) for i, x in names}
        self.second_bytes = {}
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            self.second_bytes[i] = bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
        self.sizes = [self._sizes(x) for x in (self.first_bytes, self.second_bytes)]
        self._forget()

    @staticmethod
    def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
        sizes = np.zeros(max(tokens) + 1, np.int64)
        sizes[list(tokens)] = [len(x) for x in tokens.values()]
        return sizes

    def _forget(self) -> None:
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.changed: set[str] = set()
        self.held = 0

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.known[0]))
        if self.held + sum(map(len, new)) > KEPT_CHARACTERS:
            self._forget()
            new = list(words)
        self.held += sum(map(len, new))
        first = [x.ids for x in self.first.encode_batch_fast(new, add_special_tokens=False)]
        second = self.second.encode([x[1:] for x in new], num_threads=1)  # it adds the blank
        for word, a, b in zip(new, first, second, strict=True):
            self.known[0][word], self.known[1][word] = array("i", a).tobytes(), array("i", b).tobytes()
            if not word.encode() == b"".join([self.first_bytes[i] for i in a]) == b"".join([self.second_bytes[i] for i in b]):
                self.changed.add(word)

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Both sides' ids (32-bit integers) of a blank and each text.  Null and empty texts
        and those that a tokenizer changes have none."""
        words = [CHUNK.findall(" " + x) if x else [] for x in texts]
        self._learn(set().union(*words))
        if self.changed:
            words = [x if self.changed.isdisjoint(x) else [] for x in words]
        first, second = ([b"".join([known[w] for w in x]) for x in words] for known in self.known)
        return first, second


class Aligned(NamedTuple):
    """Tokens of several documents.  Document ``i`` has the groups ``docs[i]`` to
    ``docs[i + 1]``, and group ``g`` the tokens ``first_at[g]`` to ``first_at[g + 1]`` of
    ``first`` and likewise of ``second``.  ``overlaps`` has one row for each pair of
    overlapping tokens: the document and the places of both tokens."""

    first: np.ndarray
    second: np.ndarray
    docs: np.ndarray
    first_at: np.ndarray
    second_at: np.ndarray
    overlaps: pd.DataFrame


def _placed(ids: list[bytes], sizes: np.ndarray, name: str) -> tuple[np.ndarray, pd.DataFrame]:
    """All ids, and each token's document, start and end in the bytes of all documents."""
    flat = np.frombuffer(b"".join(ids), np.int32)
    ends = np.cumsum(sizes[flat])
    docs = np.repeat(np.arange(len(ids)), [len(x) // 4 for x in ids])
    return flat, pd.DataFrame({"doc": docs, "start": ends - sizes[flat], f"{name}_end": ends, name: np.arange(len(flat))})


def align(first: list[bytes], second: list[bytes], sizes: list[np.ndarray]) -> Aligned:
    """Align two encodings of the same documents.  ``sizes``: bytes of each id's token."""
    (a, a_tokens), (b, b_tokens) = _placed(first, sizes[0], "a"), _placed(second, sizes[1], "b")
    covering = [pd.merge_asof(x, y, on="start", by="doc") for x, y in ((a_tokens, b_tokens), (b_tokens, a_tokens))]
    # A pair that starts at the same byte is found in both directions.
    again = covering[1]["start"].isin(a_tokens["start"])
    overlaps = pd.concat([covering[0], covering[1][~again]], ignore_index=True)
    closing = overlaps[overlaps["a_end"] == overlaps["b_end"]].sort_values("a")
    first_at, second_at = (np.append(0, closing[x].to_numpy() + 1) for x in ("a", "b"))
    docs = np.searchsorted(closing["doc"].to_numpy(), np.arange(len(first) + 1))
    return Aligned(a, b, docs, first_at, second_at, overlaps[["doc", "a", "b"]])


def _group_texts(found: Aligned, names: np.ndarray) -> list[str]:
    """Each document's groups as text: ``a1,a2|b1;a3|b2,b3``.  ``names`` has each id's
    decimal number followed by ``,``, ``|`` and ``;``."""
    n, m = np.diff(found.first_at), np.diff(found.second_at)
    parts = np.empty(len(found.first) + len(found.second), object)
    last = np.zeros(len(found.first), np.int8)
    last[found.first_at[1:] - 1] = 1
    parts[np.arange(len(found.first)) + np.repeat(found.second_at[:-1], n)] = names[found.first, last]
    last = np.zeros(len(found.second), np.int8)
    last[found.second_at[1:] - 1] = 2
    parts[np.arange(len(found.second)) + np.repeat(found.first_at[1:], m)] = names[found.second, last]
    parts, at = parts.tolist(), (found.first_at + found.second_at)[found.docs]
    return ["".join(parts[x:y])[:-1] for x, y in zip(at[:-1], at[1:], strict=True)]


def _pairs(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ids that share a group, document by document: pair, its links
    and where each document's pairs start.  A group with many tokens counts equal ids first,
    so repeated tokens don't multiply."""
    n, m = np.diff(found.first_at), np.diff(found.second_at)
    doc = np.repeat(np.arange(len(found.docs) - 1), np.diff(found.docs))
    keys, links = [], []
    small = n * m <= 64
    group, size = np.flatnonzero(small), (n * m)[small]
    group, place = np.repeat(group, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    a = found.first[found.first_at[group] + place // m[group]].astype(np.int64)
    keys.append((doc[group], a * SECOND_IDS + found.second[found.second_at[group] + place % m[group]]))
    links.append(np.ones(len(group), np.int64))
    for g in np.flatnonzero(~small).tolist():
        (a, k), (b, l) = (np.unique(x[at[g] : at[g + 1]], return_counts=True) for x, at in ((found.first, found.first_at), (found.second, found.second_at)))
        keys.append((np.full(len(a) * len(b), doc[g]), (a.astype(np.int64)[:, None] * SECOND_IDS + b).ravel()))
        links.append(np.outer(k, l).ravel())
    docs, pairs = (np.concatenate(x) for x in zip(*keys, strict=True))
    links = np.concatenate(links)
    order = np.lexsort((pairs, docs))
    docs, pairs, links = docs[order], pairs[order], links[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(docs, prepend=-1))
    sums = np.add.reduceat(links, new) if len(new) else links
    return pairs[new], sums, np.searchsorted(docs[new], np.arange(len(found.docs)))


_ready: dict[int, Tokenizers] = {}


def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """One pair of tokenizers for each Python worker: it outlives a task."""
    key = hash((byte_level, pieces))
    if key not in _ready:
        _ready.clear()
        _ready[key] = Tokenizers(byte_level, pieces)
    return _ready[key]


def _lists(at: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The aligned tokens of every text: its id and ``groups``, an array of structs with the
    token ids of both sides (``first``, ``second``) for each stretch that both cut out.

    ``byte_level`` is the JSON of a byte-level BPE tokenizer, which reads a blank and the
    text; ``pieces`` is the model of a piece tokenizer that adds this blank itself.  Null
    and empty texts have no groups, and neither has a text that a tokenizer does not keep
    byte by byte.  Special tokens in texts are plain text.  Repeated rows are kept.
    """

    def run(found: Aligned, tools: Tokenizers) -> list[pa.Array]:
        sides = [_lists(found.first_at, pa.array(found.first)), _lists(found.second_at, pa.array(found.second))]
        return [_lists(found.docs, pa.StructArray.from_arrays(sides, ["first", "second"]))]

    return _mapped(docs, byte_level, pieces, id_column, text_column, run, "groups array<struct<first array<int>, second array<int>>>")


def _mapped(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str, text_column: str, columns_of, columns: str) -> DataFrame:
    """Align every text and return its id with ``columns``, as ``columns_of`` makes them."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))  # two fixed vocabularies, 2 MB
    kind = docs.schema[id_column].dataType.simpleString()
    names = [x.split(" ")[0] for x in re.sub(r"<.*>", "", columns).split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(*shared.value)
        for batch in slices(batches, text_column):
            found = align(*tools.encode(batch.column(1).to_pylist()), tools.sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns_of(found, tools)], [id_column, *names])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, {columns}")


def alignment_statistics(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How well the two tokenizers' tokens of each text agree with the rest of the corpus.

    Two tokens are linked if they share a group.  ``n_a``, ``n_b``, ``n_groups``,
    ``n_overlaps`` and ``n_links`` count a text's tokens, groups, overlapping and linked
    pairs.  The count of a pair of ids is the number of texts that hold it linked:
    ``count_sum`` adds it up over all links, and ``n_best`` counts the links whose pair has
    the highest count of its first id.  ``groups_sha256`` is the digest of
    ``a1,a2|b1;a3|b2,b3``, the ids of all groups.  Texts without groups (see
    ``align_documents``) have zeros and an empty digest.  Each repeated row counts.
    """
    spark = docs.sparkSession

    def run(found: Aligned, tools: Tokenizers) -> list[pa.Array]:
        n, m = np.diff(found.first_at), np.diff(found.second_at)
        pairs, links, at = _pairs(found)
        if not hasattr(tools, "names"):
            tools.names = np.array([[f"{i}{x}" for x in ",|;"] for i in range(max(map(len, tools.sizes)))], object)
        totals = [np.diff(np.append(0, np.cumsum(x))[found.docs]) for x in (n, m, np.ones_like(n), n * m)]
        overlaps = np.bincount(found.overlaps["doc"], minlength=len(found.docs) - 1)
        digests = [sha256(x.encode()).hexdigest() if x else "" for x in _group_texts(found, tools.names)]
        return [*map(pa.array, totals), pa.array(overlaps), pa.array(digests, pa.string()), _lists(at, pa.StructArray.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"]))]

    columns = "n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string, pairs array<struct<pair:long,links:long>>"
    # Written once, as the texts' pairs are read twice: to count them and to look them up.
    path = work_path(spark, "alignment")
    _mapped(docs, byte_level, pieces, id_column, text_column, run, columns).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    saved = spark.read.parquet(path)
    linked = saved.select("row", F.inline("pairs"))
    counted = work_path(spark, "pair-counts")
    linked.groupBy("pair").agg(F.count("*").alias("n")).write.parquet(counted)
    counts = spark.read.parquet(counted)
    first = F.floor(F.col("pair") / SECOND_IDS).alias("first")
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("first", first).join(highest, "first").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    scored = linked.join(broadcast_if_small(counts), "pair").groupBy("row").agg(F.sum(F.col("links") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"))
    own = [F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")]
    return saved.join(scored, "row", "left").select(id_column, "n_a", "n_b", "n_groups", "n_links", *own, "groups_sha256", "n_overlaps")
