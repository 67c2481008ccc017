"""Byte-level BPE encoding and decoding by prefix dynamic programming.

Every prefix of a piece of text has exactly one valid last token: the token that
ends the prefix's own encoding.  A token may follow another when merging never
crosses the border between them, which the tokens' own merge histories decide.
The last token of each prefix is therefore found from the prefixes before it,
left to right, in time linear in the piece; a piece is read off backwards.  The
table of last tokens also makes appends exact (only the new bytes are worked
out) and keeps every prefix before an edit.

``encode_documents`` splits texts into pieces with a pattern, encodes each piece
on its own and returns the ids, as the vocabulary's usual merge rules do.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Pieces of text that never share a token (the split pattern of the rank files)."""

_PIECE = regex.compile(PATTERN)
_NEVER = 1 << 60


def read_ranks(path: str) -> list[bytes]:
    """The token bytes of a ``.tiktoken`` rank file, in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Vocabulary:
    """Token bytes by id, the merge that makes each token, and the border test."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        self._merged: dict[tuple[int, int], int] = {}
        # For each token, the tokens at its left and right edge while it was merged:
        # from a single byte up to the token itself, in merge order.
        self._left: list[tuple[int, ...]] = [()] * len(tokens)
        self._right: list[tuple[int, ...]] = [()] * len(tokens)
        for i, token in enumerate(tokens):
            if len(token) == 1:
                self._left[i] = self._right[i] = (i,)
                continue
            for cut in range(1, len(token)):
                a, b = self.ids.get(token[:cut], _NEVER), self.ids.get(token[cut:], _NEVER)
                if a < i and b < i and self.apart(a, b):
                    self._merged[a, b] = i
                    self._left[i] = (*self._left[a], i)
                    self._right[i] = (*self._right[b], i)
                    break
        self.known_borders: dict[tuple[int, int], bool] = {}

    def apart(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow ``a``: merging their joined bytes never
        joins the two.  Both sides are replayed in merge order; a merge across the
        border loses only to an earlier one, and ties go to the leftmost pair."""
        left, right = self._right[a], self._left[b]
        i = j = 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else _NEVER
            next_right = right[j + 1] if j + 1 < len(right) else _NEVER
            across = self._merged.get((left[i], right[j]), _NEVER)
            if across < next_left and across <= next_right and across != _NEVER:
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def follows(self, border: tuple[int, int]) -> bool:
        """``apart`` of a pair of tokens, kept for the next time."""
        if len(self.known_borders) > 2_000_000:
            self.known_borders.clear()
        fits = self.known_borders[border] = self.apart(*border)
        return fits


class Piece:
    """The valid last token of every prefix of ``data``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> Piece:
        """Add bytes at the end; prefixes that exist already keep their token."""
        self.data += more
        data, last, longest = self.data, self.last, self.vocabulary.longest
        ids, known, follows = self.vocabulary.ids, self.vocabulary.known_borders, self.vocabulary.follows
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = ids.get(data[start:end])
                if token is None:
                    continue
                if start:
                    border = (last[start - 1], token)
                    fits = known.get(border)
                    if not (follows(border) if fits is None else fits):
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"byte {data[end - 1]} has no token")
        return self

    def replace(self, start: int, stop: int, new: bytes) -> Piece:
        """Put ``new`` in place of bytes ``start`` to ``stop``; only prefixes that end
        beyond ``start`` are worked out again."""
        tail = self.data[stop:]
        self.data = self.data[:start]
        del self.last[start:]
        return self.append(new + tail)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Codec:
    """Encodes whole texts and decodes ids.  Encodings of short pieces are kept for
    reuse: once there are ``keep`` new ones, those not used since the last time are
    forgotten.  A Python worker thus holds at most twice as many, some 60 MB."""

    def __init__(self, tokens: list[bytes], keep: int = 125_000):
        self.vocabulary = Vocabulary(tokens)
        self.written = {b"%d" % i: token for i, token in enumerate(tokens)}
        self.keep = keep
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        written = self._before.get(piece)
        if written is None:
            data = piece.encode()
            token = self.vocabulary.ids.get(data)
            ids = [token] if token is not None else Piece(self.vocabulary, data).tokens()
            written = b" ".join(b"%d" % i for i in ids)
        if len(piece) <= 64:
            self._known[piece] = written
        return written

    def encode(self, text: str) -> bytes:
        """The ids of a text as decimal numbers joined by single spaces."""
        if len(self._known) >= self.keep:
            self._before, self._known = self._known, {}
        known, encode = self._known, self._encode
        return b" ".join([known.get(piece) or encode(piece) for piece in _PIECE.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that written ids stand for."""
        return b"".join(map(self.written.__getitem__, ids.split()))


_codecs: dict[int, Codec] = {}


def _codec(tokens: list[bytes]) -> Codec:
    """One codec for each vocabulary and Python worker: it outlives a task."""
    key = hash(tuple(tokens))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(tokens)
    return _codecs[key]


def encode_documents(docs: DataFrame, tokens: list[bytes], id_column: str = "doc_id", text_column: str = "text", digests: bool = False) -> DataFrame:
    """Encode every whole text; null counts as empty and gives no ids.

    Returns the id column, ``n_tokens`` and ``ids`` (array of int); with ``digests``
    the ids are decoded again and, in place of ``ids``, come ``ids_sha256`` (of the
    decimal ids joined by spaces) and ``decoded_sha256`` (of the decoded bytes).
    Rows keep their number: repeated documents are encoded each time.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokens)  # one fixed vocabulary, a few hundred kB
    kind = docs.schema[id_column].dataType.simpleString()
    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        codec = _codec(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                counts, first, second = [], [], []
                for text in batch.column(1):
                    ids = codec.encode(text.as_py() or "")
                    counts.append(ids.count(b" ") + 1 if ids else 0)
                    if digests:
                        first.append(sha256(ids).hexdigest())
                        second.append(sha256(codec.decode(ids)).hexdigest())
                    else:
                        first.append([int(i) for i in ids.split()])
                found = [batch.column(0), pa.array(counts, pa.int64())]
                if digests:
                    yield pa.RecordBatch.from_arrays([*found, pa.array(first, pa.string()), pa.array(second, pa.string())], [id_column, "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    yield pa.RecordBatch.from_arrays([*found, pa.array(first, pa.list_(pa.int32()))], [id_column, "n_tokens", "ids"])

    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, n_tokens long, {columns}")
