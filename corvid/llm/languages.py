"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent n-grams in order.  A
document is ranked the same way, and its distance to a profile is the sum, over
its n-grams, of how far each is out of place; n-grams that the profile lacks cost
the full profile length.  The nearest profile wins.

N-grams are one to four UTF-8 bytes of lower-cased text.  Anything but letters
counts as a word border, which may start or end an n-gram but not lie inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.llm.arrays import slices, text_bytes

PROFILE_SIZE = 400
UNKNOWN = "und"
_FLUSH = 2_000_000

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _gram_counts(text: pa.Array, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each row, or of each ``group`` of rows: three arrays of
    row (or group) number, n-gram and count, sorted by the first two."""
    data, offsets = text_bytes(pc.utf8_lower(text))
    letters = np.full(len(data) + len(offsets), 0x20, np.uint8)  # each row starts behind a border
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    letters[np.arange(len(data)) + row + 1] = _LETTERS[data]
    owner = np.repeat(np.arange(len(offsets)), np.append(np.diff(offsets) + 1, 1))
    owner = owner if group is None else np.append(group, 0)[owner]
    owner = owner.astype(np.uint64) << np.uint64(32)
    border = letters == 0x20
    code, inner, keys = letters.astype(np.uint64), np.zeros(len(letters), bool), [owner[~border] | letters[~border]]
    for n in range(2, 5):
        if len(letters) < n:
            break
        code = code[:-1] << np.uint64(8) | letters[n - 1 :]
        inner = inner[:-1] | (border[n - 2 : len(letters) - 1] if n > 2 else False)
        keep = ~inner & ~(border[: len(code)] & border[n - 1 :])
        keys.append((owner[: len(code)] | code)[keep])
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return (keys[first] >> np.uint64(32)).astype(np.int64), (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int64), counts


def fit_profiles(training: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams over all training rows, most
    frequent first, ties by n-gram.  Rows without text or language teach nothing.

    Tasks count n-grams per language and send sums, so a language that holds most
    rows is added up everywhere.  Only the profiles reach the driver: ``size``
    numbers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def sums() -> pa.RecordBatch:
            owner, gram, n = (np.concatenate(x) for x in zip(*held, strict=True))
            keys, where = np.unique(owner << 32 | gram, return_inverse=True)
            found = pa.array(list(names)).take(pa.array(keys >> 32))
            return pa.RecordBatch.from_arrays([found, pa.array(keys & 0xFFFFFFFF), pa.array(np.bincount(where, n).astype(np.int64))], ["lang", "gram", "n"])

        for batch in slices(batches):
            group = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], np.int64)
            held.append(_gram_counts(batch.column("text"), group))
            if sum(len(x[0]) for x in held) > _FLUSH:
                yield sums()
                held.clear()
        if held:
            yield sums()

    rows = training.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    ``score`` is 1 less the share of the greatest possible distance.  Null texts,
    texts without any letter, and all texts when there is no profile are ``und``
    with score 0.  Equally near languages go to the first by name.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for x in langs for g in profiles[x]], np.int64))
    places = np.full((len(known) + 1, len(langs)), size, np.int32)  # the last row: in no profile
    for i, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    @F.arrow_udf("lang string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            column, n = batch.column(0), batch.num_rows
            row, gram, count = _gram_counts(column)
            order = np.argsort(row << 32 | (0xFFFFFFFF - count), kind="stable")
            starts = np.searchsorted(row, np.arange(n))
            place = np.arange(len(row)) - starts[row]  # rows keep their stretch when sorted
            top = place < size
            row, gram, place = row[top], gram[order][top], place[top]
            at = np.searchsorted(known, gram)
            at = np.where(known[np.minimum(at, len(known) - 1)] == gram, at, len(known)) if len(known) else np.zeros(len(gram), np.int64)
            apart = [np.where(places[at, i] < size, np.abs(places[at, i] - place), size) for i in range(len(langs))]
            distance = np.stack([np.bincount(row, x, minlength=n) for x in apart], 1) if langs else np.zeros((n, 1))
            worst = np.maximum(np.bincount(row, minlength=n), 1) * size
            best = distance.argmin(1)
            spoken = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(langs)
            found += [langs[i] if ok else UNKNOWN for i, ok in zip(best, spoken, strict=True)]
            scores.append(np.where(spoken, np.clip(1 - distance.min(1) / worst, 0, 1), 0.0))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])

    return nearest(text)
