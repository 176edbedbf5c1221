"""Token ids of texts, encoded once for each distinct piece.

A tokenizer cuts a text into pieces that it encodes independently.  Words
repeat, so a worker keeps the ids of the pieces it has met and puts a text's
ids together by array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np


#: Ids that this worker process keeps from task to task, by tokenizer file.
kept: dict[str, PieceIds] = {}


class PieceIds(dict):
    """Ids by piece; ``encode`` gives those of new pieces, as unsigned 32-bit bytes.

    Holds at most ``limit`` characters of pieces between calls and starts anew
    beyond that, so a worker's memory does not follow the vocabulary.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], limit: int = 8_000_000):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._new: list = []
        self._held = 0
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)
        self._known = 0

    def __missing__(self, piece) -> int:
        self[piece] = code = len(self)
        self._new.append(piece)
        return code

    def _learn(self) -> None:
        lists = self._encode(self._new)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
        used = self._ends[self._known - 1] if self._known else 0
        ends = used + np.cumsum(sizes)
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._ends) < len(self):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._ids[used:ends[-1]] = np.frombuffer(b"".join(lists), np.uint32)
        self._ends[self._known:len(self)] = ends
        self._known = len(self)
        self._held += sum(map(len, self._new))
        self._new = []

    def ids(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and each piece's end among them."""
        if self._held > self._limit:
            self._reset()
        codes = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self._new:
            self._learn()
        if not len(codes):
            return np.zeros(0, np.uint32), codes
        first = np.where(codes > 0, self._ends[codes - 1], 0)
        sizes = self._ends[codes] - first
        ends = np.cumsum(sizes)
        at = np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1])
        return self._ids[at], ends

    def of_texts(self, texts: Iterable[list], together: int = 200_000) -> Iterator[np.ndarray]:
        """The ids of each text, given as its list of pieces.

        Texts are looked up together until they hold ``together`` pieces.
        """
        pieces: list = []
        sizes: list[int] = []

        def flush() -> Iterator[np.ndarray]:
            ids, ends = self.ids(pieces)
            bounds = np.concatenate([[0], ends])[np.cumsum([0, *sizes])]
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[first:last]

        for text in texts:
            pieces += text
            sizes.append(len(text))
            if len(pieces) >= together:
                yield from flush()
                pieces, sizes = [], []
        yield from flush()
