"""Groups spelling variants: words of a corpus that differ by one letter.

The vocabulary is hashed into blocked Bloom filters, one for each word length, which are
small enough to give to every task.  A task makes all words that are one deleted or one
replaced letter away from its own and asks the filter of their length.  Only those that
may exist go on, as pairs of hashes, to an exact join with the vocabulary.  A pair that
differs by an inserted letter is found from the longer word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.arrays import mix, slices
from corvid.runtime import checkpointed

LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
"""The letters that words are made of once A-Z are lower-cased."""

BITS = 16
"""Filter bits for each word."""
MOST_BLOCKS = 1 << 20
"""Blocks of 64 bytes in all filters together, so 64 MB at most reach each task.  A larger
vocabulary fills them more: more pairs then go to the exact join, and none is lost."""
LONGEST = 64
"""Words of this length and longer share one filter."""
HELD_WORDS = 500_000
GROUP_CELLS = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def vocabulary(docs: DataFrame, text_column: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for all words of the texts that are
    long and frequent enough.  Words are whole runs of letters; only A-Z are lower-cased."""
    find = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches, text_column):
            text = "\n".join(x for x in batch.column(0).to_pylist() if x)
            seen.update(find(text.encode().lower().decode()))  # bytes.lower changes A-Z only
            if len(seen) > HELD_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    found = docs.select(text_column).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _codes(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _hash(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of words of one length from the sums of their letters times the powers."""
    return mix(sums + np.uint64(length))


def _groups(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words by length, in groups of limited size: length, places in ``words``, code points."""
    lengths = np.array([len(x) for x in words], np.int64)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        rows = max(1, GROUP_CELLS // max(length, len(ALPHABET)))
        for at in range(0, len(places), rows):
            some = places[at : at + rows]
            yield length, some, _codes([words[i] for i in some])


def _hashed(words: DataFrame) -> DataFrame:
    """The words with their length, up to ``LONGEST``, and a 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.zeros(batch.num_rows, np.uint64)
            for length, places, codes in _groups(batch.column(0).to_pylist()):
                hashes[places] = _hash((codes * _powers(length)[:-1]).sum(1, dtype=np.uint64), length)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], ["word", "n", "hash"])

    found = words.select("word", "n").mapInArrow(run, "word string, n long, hash long")
    return found.withColumn("length", F.least(F.length("word"), F.lit(LONGEST)))


def _filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length: rows of eight 64-bit words, in each of
    which a vocabulary word of this block sets one bit."""
    sizes = {r["length"]: r["n"] for r in words.groupBy("length").agg(F.count("*").alias("n")).collect()}
    share = min(BITS / 512, MOST_BLOCKS / max(1, sum(sizes.values())))
    blocks = {length: int(n * share) + 1 for length, n in sizes.items()}
    if not blocks:
        return {}
    n_blocks = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("length")]
    block = F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * n_blocks, 32)
    bits = [F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned(hash, {6 * i}) & 63)))").alias(f"b{i}") for i in range(8)]
    filled = words.groupBy("length", block.alias("block")).agg(*bits).toArrow()
    columns = np.stack([filled[f"b{i}"].to_numpy() for i in range(8)], axis=1).view(np.uint64)
    lengths, places = filled["length"].to_numpy(), filled["block"].to_numpy()
    filters = {}
    for length, n in blocks.items():
        filters[length] = np.zeros((n, 8), np.uint64)
        filters[length][places[lengths == length]] = columns[lengths == length]
    return filters


def _maybe(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes that a filter may hold."""
    left = np.arange(len(hashes))
    for i in range(8):
        some = hashes[left]
        block = (some >> np.uint64(32)) * np.uint64(len(held)) >> np.uint64(32)
        left = left[(held[block.astype(np.int64), i] >> (some >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)]
    return left


def _edits(codes: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words one deleted or replaced letter away: their length, the row each comes from and
    its hash.  A letter is replaced only by later ones, as the pair's other word finds the
    rest, and of a run of equal letters only the last is deleted."""
    powers = _powers(length)
    before = np.zeros(len(codes), np.uint64)
    total = (codes * powers[:-1]).sum(1, dtype=np.uint64)
    for i in range(length):
        own = codes[:, i]
        upto = before + own * powers[i]
        row = np.flatnonzero(own != codes[:, i + 1]) if i + 1 < length else np.arange(len(codes))
        yield length - 1, row, _hash(before[row] + (total - upto)[row] * _INVERSE, length - 1)
        row, letter = np.nonzero(ALPHABET > own[:, None])
        yield length, row, _hash(total[row] + (ALPHABET[letter] - own[row]) * powers[i], length)
        before = upto


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter:
    ``word``, ``n``, ``near`` and ``near_n``, each pair in both directions.  ``words`` has
    distinct words of the alphabet and their counts ``n``."""
    hashed = checkpointed(_hashed(words))
    filters = words.sparkSession.sparkContext.broadcast(_filters(hashed))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(1).to_numpy()
            for length, places, codes in _groups(batch.column(0).to_pylist()):
                for size, row, edited in _edits(codes, length):
                    held = filters.value.get(min(size, LONGEST))
                    if held is not None and len(left := _maybe(held, edited)):
                        yield pa.RecordBatch.from_arrays([pa.array(hashes[places[row[left]]]), pa.array(edited[left].view(np.int64))], ["hash", "edited"])

    # Words cost by their edits, not their bytes: deal them out, or a few tasks do all.
    dealt = hashed.select("word", "hash").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hash")
    maybe = dealt.mapInArrow(probe, "hash long, edited long").distinct()
    other = hashed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("hash").alias("edited"))
    found = maybe.join(other, "edited").join(hashed.select("word", "n", "hash"), "hash").where(F.levenshtein("word", "near", 1) == 1)
    found = checkpointed(found.select("word", "n", "near", "near_n"))
    return found.union(found.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to.  Every round doubles the steps taken."""
    reached = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        after = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(reached.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of a vocabulary (``word``, its count ``n``).

    ``form`` is the most frequent word that is one inserted, deleted or replaced letter
    away (ties: the first in code-point order), if it is at least twice as frequent; else
    null.  ``form_n`` is its count, ``n_near`` the number of words one letter away, and
    ``root`` the word that form after form leads to, or the word itself.  Words are
    distinct, not null and made of the letters that ``vocabulary`` finds.  An empty
    vocabulary gives an empty table.
    """
    words = checkpointed(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= 2 * F.col("n"), -F.col("best.less")))
    judged = checkpointed(judged.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
    found = judged.join(_roots(judged.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
