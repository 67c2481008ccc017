"""Repeated passages, found by hashing sentences and lines.

Texts are cut into units: lines, and within lines sentences.  A unit is normalised to
its lower-case words and hashed; over all documents the first occurrence of a hash, by
document id and position, is the original and the others are copies.  Units of very few
words, as in lists, tables and dialogue, are hashed together with their neighbours.
Copies in a row that together have enough words form a repeated passage, which is
removed.  Offsets refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.arrays import WORD, byte_class, sequence_hashes, slices, text_bytes, words

MIN_WORDS = 30
SHORT = 4
_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
_STOP = byte_class((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))


def cut_units(text: pa.Array, sentences: bool) -> tuple[np.ndarray, ...]:
    """Units with words: row, unit number in the row, start and stop in characters, hash
    of the normalised words, and number of words."""
    data, offsets = text_bytes(text)
    found = words(data, offsets, WORD)
    last = data == 0x0A
    if sentences:
        last[:-1] |= _STOP[data[:-1]] & _SPACE[data[1:]]
    last[offsets[1:][offsets[1:] > 0] - 1] = True  # a row's end ends its last unit
    ends = np.flatnonzero(last) + 1
    unit = np.searchsorted(ends, found.starts, side="right")
    first = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])) if len(unit) else np.zeros(0, np.int64)
    after = np.append(first[1:], len(unit)).astype(np.int64)
    unit, row = unit[first], found.row_of()[first]
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    base = characters[offsets[:-1]][row]
    starts = characters[np.append(0, ends)[unit]] - base
    stops = characters[ends[unit]] - base if len(unit) else starts
    number = np.arange(len(unit)) - np.searchsorted(row, row)
    return row, number, starts, stops, sequence_hashes(found.hashes, first, after).view(np.int64), after - first


def _context_hashes(row: np.ndarray, hashes: np.ndarray, n: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For the units ``at``: a hash of the fewest units from each one onwards, and of the
    fewest up to each one, that have ``size`` words.  Two arrays of places in ``at`` and
    of hashes; where a text has too few words on one side, there is none."""
    total = np.append(0, np.cumsum(n))
    end = np.searchsorted(total, total[at] + size)
    begin = np.searchsorted(total, total[at + 1] - size, side="right") - 1
    ahead = np.flatnonzero(end <= np.searchsorted(row, row[at], side="right"))
    behind = np.flatnonzero(begin >= np.searchsorted(row, row[at]))
    values = hashes.view(np.uint64)
    onwards = sequence_hashes(values, at[ahead], end[ahead])
    before = ~sequence_hashes(values, begin[behind], at[behind] + 1)  # never equal to one onwards from the same place
    return np.append(ahead, behind), np.append(onwards, before).view(np.int64)


def units(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", context: int = MIN_WORDS // 2) -> DataFrame:
    """The sentences and lines of all texts with hashes that tell copies: ``id``,
    ``version`` (a hash of the whole text, which tells rows of one id apart),
    ``words_before`` (the number of words of the text before it), ``start`` and ``stop``
    in characters, ``hash`` and ``n_words``.

    A unit of ``SHORT`` words or more has one row, with the hash of its words.  A shorter
    one says little alone, so it has up to two rows, with hashes of itself and at least
    ``context`` words from it onwards and back from it.  Null ids and texts have none."""
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "version", "words_before", "start", "stop", "hash", "n_words"]
        for batch in slices(batches):
            row, number, starts, stops, hashes, n = cut_units(batch.column("text"), sentences=True)
            total = np.append(0, np.cumsum(n))
            before = total[:-1] - total[np.arange(len(n)) - number]
            long, short = np.flatnonzero(n >= SHORT), np.flatnonzero(n < SHORT)
            place, around = _context_hashes(row, hashes, n, short, context)
            kept = np.append(long, short[place])
            owner = pa.array(row[kept])
            numbers = [pa.array(x[kept].astype(np.int32)) for x in (before, starts, stops)]
            found = pa.array(np.append(hashes[long], around))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(owner), batch.column("version").take(owner), *numbers, found, pa.array(n[kept].astype(np.int32))], names)

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    return rows.mapInArrow(run, f"id {kind}, version long, words_before int, start int, stop int, hash long, n_words int")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages that occur earlier in another place: ``id``, ``version``, ``start`` and
    ``stop`` in characters, ``n_words``, and ``first_id``, a document that has its
    first sentence earlier.

    Very short sentences and lines are copies if the words around them are copied too;
    others neither make nor break a passage.  Rows repeated under one id with the same
    text are one occurrence and keep it.  Null, empty and wordless texts have no passage.
    """
    # Within a copy of min_words words, each unit has half as many on one side at least.
    found = units(docs, id_column, text_column, context=max(min_words // 2, 1))
    # Sums meet in every task first, so a sentence that most documents share costs little.
    first = found.groupBy("hash", "n_words").agg(F.min(F.struct("id", "start", "version")).alias("first"), F.max(F.struct("id", "start", "version")).alias("last"))
    repeated = first.where("first != last").select("hash", "n_words", "first")
    copies = found.join(repeated, ["hash", "n_words"]).where("struct(id, start, version) != first")
    copies = copies.groupBy("id", "version", "words_before", "start", "stop", "n_words").agg(F.min("first.id").alias("first_id"))
    text = Window.partitionBy("id", "version").orderBy("start")
    # A run goes on while fewer words than a sentence that counts lie between two copies.
    between = F.col("words_before") - F.lag(F.col("words_before") + F.col("n_words")).over(text)
    begins = F.coalesce(between >= SHORT, F.lit(True)).cast("int")
    runs = copies.withColumn("begins", begins).withColumn("run", F.sum("begins").over(text))
    passages = runs.groupBy("id", "version", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words"), F.min_by("first_id", "start").alias("first_id"))
    return passages.where(F.col("n_words") >= min_words).drop("run")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the characters in ``spans``, an ordered array of ``start`` and
    ``stop``; null or empty spans leave it as it is."""
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(spans)),
        lambda i: F.substring(
            text,
            F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"]) + 1,
            F.when(i == F.size(spans), F.length(text)).otherwise(F.get(spans, i)["start"]) - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"]),
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)


def remove_spans(docs: DataFrame, spans: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the spans (``id``, ``version``, ``start``, ``stop``) cut out of their
    texts, and a column ``removed`` that lists them in order, null where there are none.
    It replaces any column of that name."""
    cuts = spans.groupBy("id", "version").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("removed"))
    match = (docs[id_column] == cuts["id"]) & (F.xxhash64(docs[text_column]) == cuts["version"])
    kept = [docs[x] for x in docs.columns if x != text_column and x != "removed"]
    joined = docs.join(cuts, match, "left")
    return joined.select(*kept, without_spans(docs[text_column], cuts["removed"]).alias(text_column), cuts["removed"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage removed but for its first occurrence."""
    return remove_spans(docs, repeated_passages(docs, id_column, text_column, min_words), id_column, text_column)
