"""Aligned tokens against the byte offsets of whole encodings.  All texts are made up."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product

import pytest
import sentencepiece
import tokenizers

from corvid.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["the", " ", "  ", " quick", "ly", "\n", "\t", " 12", "é", "漢字", "🙂", ".", "'s", " <|endoftext|>", "</s>", "=", " ", "\x1c", "́"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    return [*made, made[0], "a" * 3000, " ", "ab " * 2000, "one ▁two", "x\u0000y", None, ""]


def whole_groups(files, text):
    """The groups of one text from encodings of the whole text."""
    if not text:
        return []
    first = tokenizers.Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters = token_alignment._byte_of_letter()
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    sides = []
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    for ids, pieces in ((a, a_bytes), (b, b_bytes)):
        sides.append(dict(zip(accumulate(map(len, pieces)), ids, strict=True)))
    groups, last = [], 0
    for end in sorted(sides[0].keys() & sides[1].keys()):
        groups.append(tuple([i for at, i in side.items() if last < at <= end] for side in sides))
        last = end
    return groups


def test_groups_and_statistics_equal_whole_encodings(spark, files, texts):
    docs = spark.createDataFrame([(i, x, 1, "g") for i, x in enumerate(texts)], "doc_id long, text string, pair int, groups string").repartition(3)
    want = {i: whole_groups(files, x) for i, x in enumerate(texts)}
    assert sum(map(bool, want.values())) > 140 and not want[len(texts) - 4]
    got = token_alignment.align_documents(docs, *files).collect()
    assert {r.doc_id: [(g.first, g.second) for g in r.groups] for r in got} == want

    links = {i: Counter(pair for a, b in groups for pair in product(a, b)) for i, groups in want.items()}
    count = Counter(pair for x in links.values() for pair in x)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    found = {r.doc_id: r for r in token_alignment.alignment_statistics(docs, *files).collect()}
    assert found.keys() == want.keys()
    for i, groups in want.items():
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r.n_links == links[i].total()
        assert r.count_sum == sum(n * count[x] for x, n in links[i].items())
        assert r.n_best == sum(n for x, n in links[i].items() if count[x] == highest[x[0]])
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert r.groups_sha256 == (sha256(written.encode()).hexdigest() if written else "")
        assert r.n_groups <= r.n_overlaps <= r.n_links


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_statistics(docs, *files).count() == token_alignment.align_documents(docs, *files).count() == 0
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    assert token_alignment.alignment_statistics(docs, *files).first()[1:7] == (0, 0, 0, 0, 0, 0)
