"""Toxicity by a subsequence string kernel, Nyström landmarks and a linear SVM.

The kernel compares two words by the four-letter subsequences they share, where one
letter may be skipped at a lower weight and a word's start counts as a letter.  An
insult with other endings, doubled letters or a letter put in thus stays close to the
plain one.  Characters that are no letters are ignored, so ``s.t.u.p.i.d`` is one word,
and so are single letters with blanks between them.

Landmarks are words of labelled texts.  The SVM works on the similarities to them,
made orthonormal (Nyström); because each similarity is a sum over subsequences, the
fitted decision folds into one weight per subsequence, and scoring a word takes a few
table lookups.  A sentence, and likewise a text, is as toxic as its worst word.

Labels are given for whole texts, so fitting alternates: pick the worst word of each
toxic text as its witness, fit against the words of clean texts, and repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corvid.llm.arrays import NOT_SPACE, constants, mix, slices, text_bytes, words

LANDMARKS = 384
CERTAIN = 10.0
"""Log-likelihood ratio from which a word counts as evidence on its own."""
FLOOR = -3.0
"""The score of a text without words; scores are cut to this and its opposite."""
_SKIPS = (((1, 2, 3), 1.0), ((1, 2, 4), 0.5), ((1, 3, 4), 0.5), ((2, 3, 4), 0.5))
_CODES = 1 << 20

# Letters as numbers from 1 to 31; 0 marks bytes that are skipped.  The second byte
# of an accented letter stands for it, and digits read as the letters they imitate.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(64) % 5
_LETTER[[ord(x) for x in "013457"]] = [ord(x) - 96 for x in "oieast"]
# Upper-case accented letters lie 32 below their lower-case form.
_LETTER[128:160] = _LETTER[160:192]


class _Spelled(NamedTuple):
    """Subsequences of many words: which word, which subsequence, what weight."""

    word: np.ndarray
    code: np.ndarray
    weight: np.ndarray


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> _Spelled:
    """Subsequences of the words that lie at ``starts`` to ``ends`` in ``data``, with
    weights scaled so that a word's squared weights sum to 1."""
    owner = np.zeros(len(data) + 1, np.int64)
    owner[starts] += 1
    owner = np.cumsum(owner[:-1]) - 1
    letters = _LETTER[data]
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    kept = np.flatnonzero((letters > 0) & (np.cumsum(inside[:-1]) > 0))
    owner, letters = owner[kept], letters[kept]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, np.int64)
    letters, owner = np.insert(letters, first, 0), np.insert(owner, first, owner[first])  # a word's start
    found = []
    for (a, b, c), weight in _SKIPS:
        n = len(letters) - c
        if n <= 0:
            continue
        whole = np.flatnonzero(owner[:n] == owner[c:])
        code = letters[whole] << np.uint32(15) | letters[whole + a] << np.uint32(10) | letters[whole + b] << np.uint32(5) | letters[whole + c]
        found.append((owner[whole], code, np.full(len(whole), weight, np.float32)))
    word, code, weight = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.float32))
    norm = np.sqrt(np.bincount(word, weight**2, minlength=len(starts))).astype(np.float32)
    return _Spelled(word, code, weight / norm[word])


def _word_scores(spelled: _Spelled, n: int, weights: np.ndarray) -> np.ndarray:
    return np.bincount(spelled.word, spelled.weight * weights[spelled.code], minlength=n)


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and offset of a linear SVM with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = np.eye(len(w)) * ridge
    keep[-1, -1] = 1e-6
    for _ in range(30):
        wrong = y * (x @ w) < 1
        z = x[wrong] * cost[wrong, None]
        new = np.linalg.solve(z.T @ x[wrong] + keep, z.T @ y[wrong])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class ToxicWords(NamedTuple):
    """A fitted model: a weight per subsequence, and the logistic scale of scores."""

    weights: np.ndarray
    slope: float
    offset: float


def _spell_all(spellings: list[bytes]) -> _Spelled:
    ends = np.cumsum([len(x) for x in spellings], dtype=np.int64)
    return _spell(np.frombuffer(b"".join(spellings), np.uint8), np.append(0, ends)[:-1].astype(np.int64), ends)


def _features(part: _Spelled, n: int, codes: np.ndarray) -> np.ndarray:
    """One row for each of ``n`` words and one column for each of the sorted codes."""
    column = np.minimum(np.searchsorted(codes, part.code), len(codes) - 1)
    kept = codes[column] == part.code
    dense = np.zeros((n, len(codes)), np.float32)
    np.add.at(dense, (part.word[kept], column[kept]), part.weight[kept])
    return dense


class _Lexicon:
    """The distinct words of labelled texts, and which text has which word."""

    def __init__(self, texts: list[str | None]):
        known: dict[int, int] = {}
        spellings: list[bytes] = []
        rows, kinds, before = [], [], 0
        for batch in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]):
            data, offsets = text_bytes(batch.column(0))
            found = words(data, offsets, NOT_SPACE)
            hashes, first, kind = np.unique(found.hashes, return_index=True, return_inverse=True)
            ids = np.zeros(len(hashes), np.int64)
            for i, (value, at) in enumerate(zip(hashes.tolist(), first, strict=True)):
                ids[i] = known.setdefault(value, len(known))
                if ids[i] == len(spellings):
                    spellings.append(data[found.starts[at] : found.ends[at]].tobytes())
            pairs = np.unique(found.row_of() << 40 | ids[kind.ravel()])
            rows.append((pairs >> 40) + before)
            kinds.append(pairs & ((1 << 40) - 1))
            before += batch.num_rows
        self.row, self.word, self.n = np.concatenate([*rows, []]).astype(np.int64), np.concatenate([*kinds, []]).astype(np.int64), len(spellings)
        self.spellings = spellings

    def of(self, chosen: np.ndarray) -> _Spelled:
        """The subsequences of the chosen words, numbered in that order."""
        return _spell_all([self.spellings[i] for i in chosen])

    def scores(self, weights: np.ndarray, step: int = 50_000) -> np.ndarray:
        """Every word's score, worked out in parts to keep memory small."""
        parts = [self.spellings[at : at + step] for at in range(0, self.n, step)]
        return np.concatenate([_word_scores(_spell_all(x), len(x), weights) for x in parts])

    def features(self, chosen: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return _features(self.of(chosen), len(chosen), codes)

    def landmarks(self, candidates: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """Up to ``n`` of the candidates (the 800 of most value at most), picked one by
        one by value times what those before do not explain (pivoted Cholesky)."""
        candidates = candidates[np.argsort(-value[candidates], kind="stable")[:800]]
        features = self.features(candidates, np.unique(self.of(candidates).code))
        kernel, value = features @ features.T, np.maximum(value[candidates], 1e-3)
        rest, factors, picked = kernel.diagonal().copy(), np.zeros((len(candidates), n), np.float32), []
        for j in range(min(n, len(candidates))):
            best = int(np.argmax(rest * value))
            if rest[best] < 0.05:
                break
            factors[:, j] = (kernel[:, best] - factors @ factors[best]) / np.sqrt(rest[best])
            rest = np.maximum(rest - factors[:, j] ** 2, 0)
            rest[best] = 0
            picked.append(best)
        return candidates[picked]


def _originals(row: np.ndarray, word: np.ndarray, n_rows: int) -> np.ndarray:
    """Marks texts that are no near copy of an earlier one.  Copies share three least
    word hashes in one of four bands; a copied text would count its words repeatedly."""
    starts = np.searchsorted(row, np.arange(n_rows))
    filled = np.flatnonzero(np.diff(np.append(starts, len(row))) > 0)
    original = np.zeros(n_rows, bool)
    original[filled] = True
    for band in constants(12, seed=3).reshape(4, 3):
        least = [np.minimum.reduceat(mix(word.astype(np.uint64) * x), starts[filled]) for x in band]
        _, first = np.unique(mix(least[0] + mix(least[1] + mix(least[2]))), return_index=True)
        original[np.delete(filled, first)] = False
    return original


def _evidence(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio for a word's texts being toxic more often than the
    ``share`` of all texts; 0 for words that are not."""
    ratio = (bad + share) / (bad + good + 1)
    found = bad * np.log(ratio / share) + good * np.log(np.maximum(1 - ratio, 1e-9) / (1 - share))
    return np.where(ratio > share, found, 0)


def fit(texts: list[str | None], toxic: list[int], n_landmarks: int = LANDMARKS, rounds: int = 4) -> ToxicWords:
    """Fit on labelled texts.  Without words of both classes every text scores alike."""
    y = np.asarray(toxic, bool)
    constant = ToxicWords(np.zeros(_CODES, np.float32), 0.0, 4.0 if len(y) and y.all() else -4.0)
    if y.all() or not y.any():
        return constant
    lexicon = _Lexicon(texts)
    n, original = lexicon.n, _originals(lexicon.row, lexicon.word, len(y))
    row, word = (x[original[lexicon.row]] for x in (lexicon.row, lexicon.word))
    bad, good = np.bincount(word, y[row], minlength=n), np.bincount(word, ~y[row], minlength=n)
    if not bad.any() or not good.any():
        return constant
    evidence = _evidence(bad, good, float(y.mean()))
    # Words that chance would not put into toxic texts alone start the search and stay.
    telling = np.flatnonzero(evidence >= min(CERTAIN, evidence.max() / 2))
    clean = np.flatnonzero(good > 0)
    rng = np.random.default_rng(0)
    witness, scores = telling, evidence
    for _ in range(rounds):
        hard = np.setdiff1d(clean[np.argsort(-scores[clean], kind="stable")[:6000]], witness)
        against = np.setdiff1d(np.union1d(hard, rng.choice(clean, min(len(clean), 10_000), replace=False)), witness)
        marks = np.union1d(lexicon.landmarks(witness, evidence, n_landmarks // 2), lexicon.landmarks(hard, scores - scores.min(), n_landmarks // 2))
        codes = np.unique(lexicon.of(marks).code)
        if not len(codes):
            return constant
        landmark = lexicon.features(marks, codes)
        values, vectors = np.linalg.eigh((landmark @ landmark.T).astype(float))
        whiten = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        train = np.concatenate([witness, against])
        similar = np.concatenate([lexicon.features(train[at : at + 1000], codes) @ landmark.T for at in range(0, len(train), 1000)])
        label = np.where(np.arange(len(train)) < len(witness), 1.0, -1.0)
        cost = np.append(bad[witness] * (0.5 * len(against) / bad[witness].sum()), np.ones(len(against)))
        svm = _fit_svm(similar @ whiten, label, cost)
        weights = np.zeros(_CODES, np.float32)
        weights[codes] = (whiten @ svm[:-1]) @ landmark
        scores = lexicon.scores(weights)
        worst = np.full(len(y), FLOOR)
        np.maximum.at(worst, row, scores[word])
        suspects = np.unique(word[y[row] & (scores[word] >= np.maximum(worst[row], np.quantile(worst[original & ~y], 0.99)))])
        witness = np.union1d(telling, suspects[(bad > good)[suspects]])
    return ToxicWords(weights, *_logistic(np.clip(worst[original], FLOOR, -FLOOR), y[original]))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities: penalised maximum
    likelihood by Newton steps, each halved until it helps."""
    design, at = np.stack([x, np.ones(len(x))], 1), np.array([1.0, 0.0])
    ridge = np.array([0.1, 0.01])

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float(np.logaddexp(0, np.where(y, -z, z)).sum() + ridge @ w**2 / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + np.diag(ridge), design.T @ (y - p) - ridge * at)
        while loss(at + step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def score_texts(texts: pa.Array, model: ToxicWords) -> np.ndarray:
    """The probability that each whole text is toxic.  Single letters in a row count as
    one word."""
    parts = [np.zeros(0)]
    for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        data, offsets = text_bytes(batch.column(0))
        found = words(data, offsets, NOT_SPACE)
        worst = np.full(batch.num_rows, FLOOR)
        if len(found.starts):
            row, single = found.row_of(), found.ends - found.starts == 1
            follows = np.append(False, single[1:] & single[:-1] & (row[1:] == row[:-1]))
            starts, ends, row = found.starts[~follows], found.ends[np.append(~follows[1:], True)], row[~follows]
            np.maximum.at(worst, row, _word_scores(_spell(data, starts, ends), len(starts), model.weights))
        parts.append(1 / (1 + np.exp(-np.clip(model.slope * np.clip(worst, FLOOR, -FLOOR) + model.offset, -30, 30))))
    return np.concatenate(parts)


def toxicity(text: Column, model: ToxicWords) -> Column:
    """The probability that each whole text is toxic; null and empty texts score as
    texts without any toxic word."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)
