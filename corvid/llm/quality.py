"""Text quality by attention over passages, learned from document labels.

A text is a bag of passages of about a hundred words.  Each passage is encoded from
what it is made of: shares of letters, capitals, digits, blanks and each punctuation
mark, word lengths and repetition.  Gated attention weighs the passages, and a
logistic unit scores their weighted sum.  Only whole documents are labelled; the
attention learns which passages decide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from corvid.llm.arrays import NOT_SPACE, Words, slices, text_bytes, words

PASSAGE_WORDS = 100
HIDDEN = 16

# Byte groups: every ASCII mark and control has its own; letters, capitals, digits and
# non-ASCII bytes share one each.
_GROUP = np.arange(256) % 128
_GROUP[97:123], _GROUP[65:91], _GROUP[48:58], _GROUP[128:] = 97, 65, 48, 127
_GROUP = np.unique(_GROUP, return_inverse=True)[1]
_GROUPS = int(_GROUP.max()) + 1


def _passages(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each passage, its first word; and for each row, its first passage."""
    counts = np.diff(found.rows)
    n = -(-counts // PASSAGE_WORDS)
    rows = np.append(0, np.cumsum(n))
    within = np.arange(rows[-1]) - np.repeat(rows[:-1], n)
    return np.repeat(found.rows[:-1], n) + within * PASSAGE_WORDS, rows


def encode_passages(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row per passage, and where each text's passages begin.  A text without
    words has one passage of zeros."""
    data, offsets = text_bytes(text)
    found = words(data, offsets, NOT_SPACE)
    first, rows = _passages(found)
    n = len(first)
    features = np.zeros((n, _GROUPS + 5), np.float32)
    if n:
        starts = found.starts[first]
        stops = np.append(starts[1:], len(data))
        row = np.repeat(np.arange(len(text)), np.diff(rows))
        stops = np.minimum(stops, offsets[1:][row])
        edge = np.zeros(len(data) + 1, np.int64)
        edge[starts] += 1
        owner = np.cumsum(edge[:-1]) - 1
        held = (owner >= 0) & (np.arange(len(data)) < stops[np.maximum(owner, 0)])
        shares = np.bincount(owner[held] * _GROUPS + _GROUP[data[held]], minlength=n * _GROUPS).reshape(n, _GROUPS)
        features[:, :_GROUPS] = np.sqrt(shares / np.maximum(stops - starts, 1)[:, None])
        last = np.append(first[1:], len(found.hashes))
        size = last - first
        passage = np.repeat(np.arange(n), size)
        keys = np.sort((found.hashes & ~np.uint64(0xFFFFFF)) ^ passage.astype(np.uint64))
        distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])] & np.uint64(0xFFFFFF)).astype(np.int64), minlength=n)[:n] if n < 1 << 24 else size
        again = np.append(False, (found.hashes[1:] == found.hashes[:-1]) & (passage[1:] == passage[:-1]))
        lengths = (found.ends - found.starts).astype(float)
        features[:, _GROUPS] = distinct / size
        features[:, _GROUPS + 1] = np.bincount(passage, again, minlength=n) / size
        features[:, _GROUPS + 2] = np.log(np.bincount(passage, lengths, minlength=n) / size)
        features[:, _GROUPS + 3] = np.log1p(np.bincount(passage, lengths**2, minlength=n) / size) / 4
        features[:, _GROUPS + 4] = size / PASSAGE_WORDS
    empty = np.diff(rows) == 0
    features = np.insert(features, rows[:-1][empty], 0, axis=0)
    return features, np.append(0, np.cumsum(np.maximum(np.diff(rows), 1)))


class QualityModel(NamedTuple):
    """Scaling, encoder, gated attention and output weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    counts = np.diff(np.append(starts, len(x)))
    bag = np.repeat(np.arange(len(starts)), counts)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
    logit = (content * gate) @ w["attend"]
    weight = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
    weight /= np.add.reduceat(weight, starts)[bag]
    pooled = np.add.reduceat(weight[:, None] * h, starts, axis=0)
    return {"bag": bag, "h": h, "content": content, "gate": gate, "weight": weight, "pooled": pooled, "score": _sigmoid(pooled @ w["out"] + w["out_bias"])}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss of the bags."""
    f = _forward(w, x, starts)
    error = (f["score"] - y) / len(y)
    to_pooled = (error[:, None] * w["out"])[f["bag"]]
    to_weight = (to_pooled * f["h"]).sum(1)
    to_logit = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, starts)[f["bag"]])
    joint = to_logit[:, None] * w["attend"]
    to_content = joint * f["gate"] * (1 - f["content"] ** 2)
    to_gate = joint * f["content"] * f["gate"] * (1 - f["gate"])
    to_h = (f["weight"][:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ to_h,
        "encode_bias": to_h.sum(0),
        "content": f["h"].T @ to_content,
        "gate": f["h"].T @ to_gate,
        "attend": (f["content"] * f["gate"]).T @ to_logit,
        "out": f["pooled"].T @ error,
        "out_bias": np.array([error.sum()]),
    }


def fit(texts: list[str | None], good: list[int], steps: int = 1000, bags: int = 128) -> QualityModel:
    """Fit on labelled texts by Adam over random batches of ``bags`` texts.  Without any
    label every text scores one half."""
    parts, starts, at = [], [], 0
    for batch in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]):
        x, rows = encode_passages(batch.column(0))
        parts.append(x)
        starts.append(rows[:-1] + at)
        at += len(x)
    rng = np.random.default_rng(0)
    width = _GROUPS + 5
    sizes = {"encode": (width, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(v[0]), v) * (not k.endswith("bias")) for k, v in sizes.items()}
    if not parts:
        return QualityModel(np.zeros(width), np.ones(width), w | {"out": np.zeros(HIDDEN)})
    x, first, y = np.concatenate(parts).astype(float), np.append(np.concatenate(starts), at), np.asarray(good, float)
    mean, scale = x.mean(0), x.std(0) + 0.02
    x = np.clip((x - mean) / scale, -5, 5)
    slow, square = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(y), bags)
        counts = first[chosen + 1] - first[chosen]
        begins = np.append(0, np.cumsum(counts)[:-1])
        found = _gradients(w, x[np.arange(counts.sum()) + np.repeat(first[chosen] - begins, counts)], begins, y[chosen])
        rate = 0.01 * min(1.0, 2 * (1 - step / steps)) + 1e-5
        for k, g in found.items():
            g = g + 1e-4 * w[k] * (not k.endswith("bias"))
            slow[k] = 0.9 * slow[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            w[k] = w[k] - rate * (slow[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w)


def score_texts(text: pa.Array, model: QualityModel) -> np.ndarray:
    parts = [np.zeros(0)]
    for batch in slices([pa.RecordBatch.from_arrays([text], ["text"])]):
        x, rows = encode_passages(batch.column(0))
        parts.append(_forward(model.weights, np.clip((x - model.mean) / model.scale, -5, 5), rows[:-1])["score"])
    return np.concatenate(parts)


def quality(text: Column, model: QualityModel) -> Column:
    """The probability that each whole text is good; null counts as empty, and an empty
    text scores as one passage without content."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)
