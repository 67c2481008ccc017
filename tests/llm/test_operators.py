"""Each operator against a brute-force version, a round trip or held-out accuracy.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from corvid.llm import bpe, decontaminate, insults, jobs, languages, line_runs, passages, pseudonyms, quality, similarity_join, vector_search
from corvid.llm.components import components

WORDS = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def sentence(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_equals_tiktoken_and_decodes(spark, tokens):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabehT ' \n\t12é漢🙂.,!st", k=rng.randint(0, 60))) for _ in range(400)] + ["z" * 3000, " " * 500, None]
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={x: i for i, x in enumerate(tokens)}, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in bpe.encode_documents(docs, tokens).collect()}
    assert got == {i: own.encode_ordinary(x or "") for i, x in enumerate(texts)}
    assert all(b"".join(tokens[t] for t in got[i]).decode() == (x or "") for i, x in enumerate(texts))


def test_appends_and_edits_equal_a_new_encoding(tokens):
    vocabulary, rng = bpe.Vocabulary(tokens), random.Random(2)
    piece, data = bpe.Piece(vocabulary), b""
    for _ in range(60):
        more = "".join(rng.choices("abeginrst", k=3)).encode()
        data += more
        piece.append(more)
        if rng.random() < 0.4:
            at = rng.randrange(len(data))
            data = data[:at] + b"tion" + data[at + 2 :]
            piece.replace(at, at + 2, b"tion")
        assert piece.data == data and piece.tokens() == bpe.Piece(vocabulary, data).tokens()


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    spoken = {"aa": ["tola", "mirat", "sel", "onta"], "bb": ["krug", "zwip", "hurz", "grumf"]}
    rows = [(sentence(rng, spoken[x], 12), x) for x in spoken for _ in range(30)]
    profiles = languages.fit_profiles(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = [("Mirat tola onta", "aa"), ("HURZ! grumf", "bb"), ("12 ...", "und"), ("", "und"), (None, "und")]
    got = spark.createDataFrame(asked, "text string, lang string").select("lang", languages.language_of(F.col("text"), profiles).alias("x")).collect()
    assert [r.x["lang"] for r in got] == [r.lang for r in got]
    assert all(0 <= r.x["score"] <= 1 for r in got)
    assert spark.createDataFrame([("a",)], "text string").select(languages.language_of(F.col("text"), {})["lang"]).first()[0] == "und"


def test_long_texts_in_unknown_languages_are_dropped(spark):
    rng = random.Random(12)
    made = lambda letters: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60)]
    spoken = {"aa": made("aeilmnt"), "bb": made("ougrkzs")}
    rows = [(i, sentence(rng, spoken[x], rng.choice([3, 200])), x) for i, x in enumerate(["aa", "bb"] * 30)]
    strange = [(100, sentence(rng, made("bcdfhjpqvwxy"), 300), None), (101, "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(900)), None)]
    docs = spark.createDataFrame(rows + strange, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(60))


@pytest.mark.parametrize(("block", "turns"), [(512, 3), (3, 1)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, turns):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "TURNS", turns)
    rng = random.Random(4)
    docs = []
    for group in range(12):
        base = [rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(rng.choice([3, 6, 40, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.randint(0, len(own) // 40 + 1)):
                own[rng.randrange(len(own))] = "edit%d" % rng.randint(0, 3)
            docs.append((len(docs), " ".join(own)))
    docs += [(900, None), (901, ""), (902, docs[0][1].upper()), (903, " \n ")]
    sets = {}
    for i, text in docs:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = similarity_join.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {101: 100}


def test_repeated_passage_is_removed_once(spark):
    rng = random.Random(5)
    new = lambda n: " ".join(sentence(rng, [f"w{i}" for i in range(500)], 9) for _ in range(n))
    shared = new(7)
    docs = [(3, f"{new(2)}\n{shared} {new(1)}"), (8, f"{new(1)} {shared}"), (9, new(3)), (10, "Short. Short. Short."), (11, None)]
    got = {r.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[3].text == docs[0][1] and got[9].removed is None and got[10].text == docs[3][1] and got[11].text is None
    assert shared not in got[8].text and docs[1][1][got[8].removed[0].start : got[8].removed[-1].stop].strip() == shared


def test_text_between_copied_sentences_stays(spark):
    rng = random.Random(10)
    first, second, own = (sentence(rng, [f"{x}{i}" for i in range(500)], 36) for x in "abc")
    listed = "\n".join(f"item {i}" for i in range(40))
    docs = [(1, f"{first} {second}"), (2, f"{first} {own} {second}"), (3, f"{first}\n{listed}\n{second}"), (4, f"{first} No. 4! {second}")]
    got = {r.doc_id: r.text.strip() for r in passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: own, 3: listed, 4: ""}


def test_copied_lists_are_removed_and_new_lists_of_known_words_stay(spark):
    rng = random.Random(11)
    items = [f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr"]
    make = lambda n: "\n".join(" ".join(rng.sample(items, rng.randint(1, 3))) for _ in range(n))
    shared, dialogue, own = make(25), " ".join(x.capitalize() + "!" for x in rng.choices(items, k=40)), [make(30) for _ in range(4)]
    docs = [(1, f"{own[0]}\n{shared}\n{own[1]}"), (2, dialogue), (3, f"{own[2]}\n{shared}\n{own[3]}"), (4, f"{dialogue}\n{own[0]}")]
    got = {r.doc_id: r.text for r in passages.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: dialogue, 3: f"{own[2]}\n{own[3]}", 4: ""}


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(6)
    docs = [(i, "\n".join(" ".join(["w%d" % rng.randint(0, 1)] * rng.choice([0, 1, 1, 2])) for _ in range(rng.randint(0, 16)))) for i in range(12)]
    lines = {i: [x for x in (tuple(WORDS.findall(line)) for line in text.split("\n")) if x] for i, text in docs}
    places, expected = [(i, k) for i in lines for k in range(len(lines[i]))], set()
    for at, (i, k) in enumerate(places):
        for j, m in places[:at]:
            n = 0
            while k + n < len(lines[i]) and m + n < len(lines[j]) and lines[i][k + n] == lines[j][m + n]:
                n += 1
            if sum(map(len, lines[i][k : k + n])) >= 5:
                expected |= {(i, x) for x in range(k, k + n)}
    runs = line_runs.repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), min_words=5).collect()
    assert expected and {(r.id, x) for r in runs for x in range(r.first_line, r.first_line + r.n_lines)} == expected


@pytest.mark.parametrize("block", [32_000_000, 200])
def test_benchmark_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rng = random.Random(7)
    items = [(i, " ".join(rng.choice(["Ab", "cd", "é1"]) for _ in range(n))) for i, n in enumerate([0, 2, 5, 9, 14])] + [(7, None)]
    docs = [(i, " ".join(rng.choice(["ab", "CD", "é1", "zz"]) for _ in range(rng.randint(0, 60)))) for i in range(40)] + [(99, None)]
    expected = {}
    for i, text in docs:
        w, hit, owners = WORDS.findall((text or "").lower()), set(), set()
        for item, passage in items:
            p = WORDS.findall((passage or "").lower())
            size = min(5, len(p))
            for a in range(len(p) - size + 1 if p else 0):
                for b in range(len(w) - size + 1):
                    if w[b : b + size] == p[a : a + size]:
                        hit |= set(range(b, b + size))
                        owners.add(str(item))
        expected[i] = (len(w), len(hit), owners)
    match = decontaminate.benchmark_matches(F.col("text"), spark.createDataFrame(items, "item_id long, text string"), size=5)
    got = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", match.alias("m")).collect()
    assert {r.doc_id: (r.m.n_words, r.m.n_hit, set(r.m["items"])) for r in got} == expected


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(8)
    vectors = {i: rng.integers(-3, 4, 4) for i in range(120)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    table = spark.createDataFrame([*rows, rows[5], (500, None), (501, [1, 2])], "vec_id long, vector array<long>")
    got = vector_search.top_k(table.where("vec_id % 20 = 0"), table, 5).collect()
    for q in range(0, 120, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [(i, -s) for s, i in best]
    assert not [r for r in got if r.query_id == 500]


def test_pseudonyms_keep_format_validity_and_links(spark):
    values = [f"2024-{m:02d}-{d:02d}" for m in range(1, 13) for d in range(1, 29)] + ["4111111111111111", "+1 (212) 555-0100", "10.1.2.3", "123-45-6789", "ann.b7@example.com"]
    kept = ["4111111111111112", "2024-02-31", "300.1.1.1", "000-12-3456", "plain text 12", "", None]
    df = spark.createDataFrame([(x,) for x in [*values, *kept]], "text string")
    got = {r.text: r.x["text"] for r in df.select("text", pseudonyms.pseudonymise(F.col("text"), "key").alias("x")).collect()}
    assert all(got[x] == x for x in kept)
    assert len({got[x] for x in values}) == len(values)
    shape = lambda x: re.sub("[a-z]", "a", re.sub("[0-9]", "9", x))
    assert all(shape(got[x]) == shape(x) for x in values if x != "10.1.2.3")
    digits = [int(x) for x in reversed(got["4111111111111111"])]
    assert sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(digits)) % 10 == 0
    both = df.limit(1).select(pseudonyms.pseudonymise(F.lit("a 123-45-6789, b 123-45-6789"), "key")["text"].alias("x")).first().x
    assert both == f"a {got['123-45-6789']}, b {got['123-45-6789']}"


def test_pseudonyms_of_one_number_in_many_forms(spark):
    # Made-up numbers and the usual test card.
    phones = ["+1 (234) 555-6789", "234-555-6789", "(234) 555-6789", "234.555.6789", "1-234-555-6789", "+12345556789"]
    abroad = ["+44 20 7946 0958", "+442079460958", "020 7946 0958"]
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
    dates = ["2024-05-23", "2024/05/23", "23.05.2024", "05/23/2024", "23/05/2024", "23-05-2024"]
    other = ["5/3/2024", "3782 822463 10005", "+33 1 23 45 67 89"]
    kept = ["4111 1111 1111 1112", "31.02.2024", "1.2.3", "12 of 345 and 6789"]
    rows = [(f"a {x} 12 b",) for x in phones + abroad + cards + dates + other + kept]
    found = spark.createDataFrame(rows, "text string").select("text", pseudonyms.pseudonymise(F.col("text"), "key").alias("x")).collect()
    got = {r.text[2:-5]: r.x["text"] for r in found}
    assert not [x for x in got.items() if not (x[1].startswith("a ") and x[1].endswith(" 12 b"))]
    got = {x: y[2:-5] for x, y in got.items()}
    assert {x for x in got if got[x] == x} == set(kept)
    assert all(re.sub("[0-9]", "9", got[x]) == re.sub("[0-9]", "9", x) for x in got if x != "5/3/2024")
    digits = lambda x: re.sub("[^0-9]", "", got[x])
    assert len({digits(x)[-10:] for x in phones}) == len({digits(x)[-10:] for x in abroad}) == len({digits(x) for x in cards}) == 1
    assert len({"".join(sorted(re.split("[./-]", got[x]))) for x in dates}) == 1


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]
    texts, noisy, rude = [], [], []
    for _ in range(900):
        w = [rng.choice(plain) for _ in range(rng.randint(20, 160))]
        noisy.append(int(rng.random() < 0.3))
        rude.append(int(rng.random() < 0.3))
        if noisy[-1]:
            w = [x + "$$$" for x in w]
        if rude[-1]:
            w[rng.randrange(len(w))] = rng.choice(["blorgface", "snarkwit", "dunderzog"])
        texts.append(" ".join(w))
    good = [1 - x for x in noisy]
    table = spark.createDataFrame([(i, x) for i, x in enumerate([*texts[600:], "", None])], "i long, text string")
    first, second = quality.fit(texts[:600], good[:600]), insults.fit(texts[:600], rude[:600])
    got = table.select("i", quality.quality(F.col("text"), first).alias("q"), insults.toxicity(F.col("text"), second).alias("t")).orderBy("i").collect()
    assert np.mean([(r.q >= 0.5) == y for r, y in zip(got, good[600:])]) > 0.97
    assert np.mean([(r.t >= 0.5) == y for r, y in zip(got, rude[600:])]) > 0.97
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in got) and got[-1].t < 0.5
    spelled = ["you b l o r g f a c e there", "you b.l.o.r.g.f.a.c.e there", "a b", "b l o r", "g f a c e"]
    assert (insults.score_texts(pa.array(spelled), second) >= 0.5).tolist() == [True, True, False, False, False]
    assert insults.fit([], []).slope == 0 and Counter(quality.score_texts(table.select("text").limit(3).toArrow()["text"].combine_chunks(), quality.fit([], [])).tolist()) == {0.5: 3}


def test_links_grow_with_the_members_of_a_group():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 200, dtype=np.uint64)

    def links(n):
        rows = []
        for i in range(n):
            found = np.unique(np.append(base[rng.random(200) > 0.03], rng.integers(0, 1 << 63, 5, dtype=np.uint64)))
            rows.append({"key": 1, "token": 5, "own": 0, "other": 0, "node": i, "root": i, "early": [5], "n": len(found), "bits": similarity_join._bitmap(found), "shingles": found.tobytes()})
        assert similarity_join._partners(rows) == ([1] * n, list(range(n)))
        return len(similarity_join._joining_links(rows)[0])

    assert [links(n) for n in (100, 200, 400)] == [99, 199, 399]


def test_pseudonyms_of_odd_addresses(spark):
    # Made-up addresses: very many parts, a very long name, and an ordinary one behind it.
    texts = ["a@" + "b." * 5000 + "com", "x" * 20_000 + "@b.com", "see jo.doe@mail.example.com."]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: r.x for r in rows.select("i", pseudonyms.pseudonymise(F.col("text"), "key")["text"].alias("x")).collect()}
    assert len(got[0]) == len(texts[0]) and got[1] == texts[1]
    assert got[2] != texts[2] and re.fullmatch(r"see [a-z]{2}\.[a-z]{3}@mail\.example\.com\.", got[2])


def test_a_missing_key_is_made_once(spark):
    key = jobs._stored_key(spark)
    assert len(key) == 64 and key == jobs._stored_key(spark)
