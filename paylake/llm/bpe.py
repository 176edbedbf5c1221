"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a piece ends in exactly one token.  That token
ends where the prefix ends, and it stands beside the last token of the shorter
prefix before it without the two being merged.  So the last token of each
prefix follows from those of shorter prefixes: an automaton over the
vocabulary gives the tokens that end at a byte, and a pair test picks the one
that fits.  Walking back from the end of the piece gives its ids.  The time is
linear in the length of the piece, however long it is.

The pair test asks whether merging both tokens' bytes would have crossed the
border.  While a token is built, its edge at the border is a chain of ever
longer tokens, each of which lasts until the merge that absorbs it.  The merge
of two edge tokens happens if it comes before either is absorbed.  Equal merges
run from left to right, so a tie is won by the left token's own merge and lost
by the right one's.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from paylake.llm.pieces import PieceIds

#: Where byte-level vocabularies of this kind cut a text: contractions, words,
#: numbers and other signs with a leading blank, and runs of white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

_RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: Stands before the first token of a piece; every token fits it.
_START = (1 << 20) - 1


class _PairTests(dict):
    """Results of the pair test by both tokens in one number, made when asked for."""

    def __init__(self, test: Callable[[int, int], bool]):
        super().__init__()
        self._test = test

    def __missing__(self, pair: int) -> bool:
        if len(self) > 1_000_000:
            self.clear()
        left, right = pair >> 20, pair & _START
        self[pair] = fit = left == _START or self._test(left, right)
        return fit


class PrefixEncoder:
    """Encoder and decoder for one vocabulary file (a JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        signs = _byte_signs()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(signs[c] for c in t) for t, i in vocab.items()
                      if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self._merge: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            key = vocab[left], vocab[right]
            self._merge[key] = rank
            made[vocab[left + right]] = (*key, rank)
        self._right_edge, self._left_edge = {}, {}
        self._fits = _PairTests(self._pair_fits)
        self._sizes = {i: len(t) for i, t in self.bytes.items()}
        automaton = ahocorasick.Automaton()
        for token in sorted(self.bytes.keys() - set(self.special.values()),
                            key=lambda t: made[t][2] if t in made else -1):
            left, right, rank = made.get(token, (None, None, None))
            forever = len(merges)
            edges = []
            for edge, part in ((self._right_edge, right), (self._left_edge, left)):
                below = [] if part is None else \
                    [*edge[part][:-1], (part, rank)]
                edges.append([*below, (token, forever)])
            if left is not None and not self._pair_fits(left, right, rank):
                continue
            self._right_edge[token], self._left_edge[token] = edges
            automaton.add_word(self.bytes[token].decode("latin-1"), token)
        automaton.make_automaton()
        self._ending = automaton.iter
        self._cut = regex.compile(PIECES)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self._pieces = PieceIds(lambda new: [self.encode_piece(p) for p in new])

    def _pair_fits(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether no merge crosses the border (earlier than merge ``before``)."""
        for a, a_until in self._right_edge[left]:
            for b, b_until in self._left_edge[right]:
                rank = self._merge.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and \
                        (before is None or rank < before):
                    return False
        return True

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece: the last token of every prefix, then back from the end."""
        if piece in self.special:
            return array("I", [self.special[piece]]).tobytes()
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        fits, sizes = self._fits, self._sizes
        last = [-1] * len(text)
        last.append(_START)  # at -1, before the first byte
        for end, token in self._ending(text):
            if last[end] < 0 and fits[last[end - sizes[token]] << 20 | token]:
                last[end] = token
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= sizes[last[end]]
        return array("I", ids[::-1]).tobytes()

    def cut(self, text: str) -> list[str]:
        """The pieces of a text; strings of special tokens are pieces of their own."""
        if self._specials is None or not self._specials.search(text):
            return self._cut.findall(text)
        parts = self._specials.split(text)
        return [p for i, part in enumerate(parts)
                for p in ([part] if i % 2 else self._cut.findall(part))]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return self._pieces.ids(self.cut(text))[0]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text."""
        return self._pieces.of_texts(map(self.cut, texts))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[str, PrefixEncoder] = {}


def encoder(path: str) -> PrefixEncoder:
    """The worker's encoder for a vocabulary file."""
    if path not in _encoders:
        with open(path, encoding="utf-8") as file:
            _encoders[path] = PrefixEncoder(file.read())
    return _encoders[path]


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for ids in encoder(path).encode_all(text.as_py() or "" for text in batch.column(1)):
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(encoder(path).decode(ids).encode()).hexdigest()))
        counts, coded, decoded = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
             pa.array(decoded, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py() or "" for text in batch.column(1))
        ids = [ids.tolist() for ids in encoder(path).encode_all(texts)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                         names=["doc_id", "ids"])


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text; null reads as empty.

    ``vocabulary`` is the path of a byte-level vocabulary file that the workers
    can read.  Rows are independent: repeated ids and texts give repeated rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _coded(b, vocabulary), "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count, SHA-256 of the ids and of the decoded text.

    The ids count as little-endian unsigned 32-bit integers, the decoded text
    as UTF-8.  Equal digests show equal encodings without moving the ids.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _digests(b, vocabulary), f"doc_id long, {_RESULT}")
