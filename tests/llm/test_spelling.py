"""Spelling variants against a comparison of all words.  All words are made up."""

import random
from collections import Counter

import pytest

from corvid.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: dict[str, int]) -> dict[str, tuple]:
    close = {w: [x for x in words if near(w, x)] for w in words}
    form = {w: min(x, key=lambda y: (-words[y], y)) if x else None for w, x in close.items()}
    form = {w: x if x and words[x] >= 2 * words[w] else None for w, x in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(close[w]), form[w] and words[form[w]]) for w, n in words.items()}


@pytest.mark.parametrize("most_blocks", [1 << 20, 1])
def test_variants_equal_brute_force(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 7))): rng.choice([3, 6, 12, 25, 50]) for _ in range(250)}
    long = "".join(rng.choices("abc", k=90))
    words |= {long: 9, long[1:]: 4, "x" + long[1:]: 5, long[:40]: 3, "alone": 8}
    got = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected(words)


def test_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = ["Ample ample! AMPLE2x Éclair Éclair", "éclair Éclair", None, "", "four " * 9, "ample-stones_stones stones", "stones"]
    docs = spark.createDataFrame([(i, x, "w", 1) for i, x in enumerate(texts)], "doc_id long, text string, word string, n long")
    assert {r.word: r.n for r in spelling.vocabulary(docs).collect()} == {"ample": 4, "Éclair": 3, "stones": 4}
    none = spelling.spelling_variants(spelling.vocabulary(docs.where("false")))
    assert none.count() == 0 and none.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(r.form for r in spelling.spelling_variants(spelling.vocabulary(docs)).collect()) == {None: 3}
