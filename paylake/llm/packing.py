"""Packing token sequences into fixed-length rows by fitted length patterns.

Only the histogram of piece lengths decides a packing, and it has at most as
many entries as a sequence has tokens.  Patterns of few pieces that fill a
sequence exactly are enumerated, and non-negative least squares finds how often
to use each so that together they take the histogram.  The counts are rounded
down, and best-fit rules pack what is left: the longest piece first, then
always the longest that still fits.  The plan holds runs of equal sequences,
so its size follows the number of lengths, not of documents.

Pieces are then numbered within their length and look up their place in the
plan.  Numbering goes through (length, bucket) groups, so a length that many
documents share is spread over tasks.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from paylake.llm.pieces import PieceIds, kept
from paylake.llm.tables import keep

#: Groups that the pieces of one length are numbered in.
BUCKETS = 256

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Encodes words with a tokenizer that lower-cases and drops white space.

    Such a tokenizer cuts a word into runs of letters, single digits and runs
    of signs, and encodes each alone.  All words of a call are cut at once, on
    lines of their own.  Many share their parts, so the ids of these are kept
    too.  Words with characters beyond Latin-1, where normal forms and lower
    case have more to them, go through the library whole.
    """

    def __init__(self, path: str):
        self._whole = Tokenizer.from_file(path)
        self._whole.no_truncation()
        self._whole.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cut = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._cut = regex.compile(rf"\n|{cut}")
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._model = Tokenizer(self._whole.model)
        self._model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._reset()

    def _reset(self) -> None:
        # Ids take four bytes each, so one byte marks the end of a line.
        self._parts: dict[str, bytes] = {"\n": b"\n"}

    def __call__(self, words: list[bytes]) -> list[bytes]:
        lines = b"\n".join(words).decode()
        special = [s for s in self._special if s in lines]
        texts = lines.split("\n")
        whole = [i for i, t in enumerate(texts) if not t.isascii() and max(t) > "\u00ff"
                 or special and any(s in t for s in special)]
        encoded = self._whole.encode_batch_fast([texts[i] for i in whole],
                                                add_special_tokens=False)
        for i in whole:
            texts[i] = ""
        parts = self._cut.findall("\n".join(texts).lower())
        if len(self._parts) > 500_000:
            self._reset()
        new = list(set(parts).difference(self._parts))
        self._parts.update(zip(new, (array("I", e.ids).tobytes() for e in
                                     self._model.encode_batch_fast(new, add_special_tokens=False))))
        ids = list(map(self._parts.__getitem__, parts))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = np.cumsum(sizes)[sizes == 1].tolist()
        data = b"".join(ids)
        result = [data[a:b - 1] for a, b in zip([0, *ends], [*ends, len(data) + 1])]
        for i, found in zip(whole, encoded):
            result[i] = array("I", found.ids).tobytes()
        return result


def word_ids(path: str) -> PieceIds:
    """The worker's ids by word (bytes without ASCII white space) for a tokenizer file."""
    if path not in kept:
        kept[path] = PieceIds(WordEncoder(path))
    return kept[path]


def _cut(batches: Iterator[pa.RecordBatch], path: str, size: int,
         end_id: int) -> Iterator[pa.RecordBatch]:
    words = word_ids(path)
    for batch in batches:
        rows = []
        texts = ((text.as_py() or b"").split() for text in batch.column(1).cast(pa.binary()))
        for doc_id, ids in zip(batch.column(0).to_pylist(), words.of_texts(texts)):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            rows += [(doc_id, i, at, len(part := ids[at:at + size]), zlib.crc32(part.tobytes()))
                     for i, at in enumerate(range(0, len(ids), size))]
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["doc_id", "piece", "start", "length",
                                                "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Each text's ids plus an end token, cut into pieces of at most ``size`` ids.

    A null text reads as empty and is one piece holding the end token.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _cut(b, tokenizer, size, end_id), _PIECES)


def _patterns(histogram: np.ndarray, size: int, limit: int) -> list[np.ndarray]:
    """Patterns of two to four pieces whose lengths add up to ``size``.

    The first lengths are taken at even steps through the histogram's mass, so
    that common lengths get more patterns; at most about ``limit`` are made.
    """
    lengths = np.flatnonzero(histogram)
    mass = np.repeat(lengths, np.ceil(64 * histogram[lengths] / histogram.max()).astype(int))
    step = max(1, len(mass) * 3 // limit)
    found = [np.stack([lengths, size - lengths], 1)]
    for parts in (2, 3):
        rows = [np.roll(mass, i * len(mass) // 5 + i)[::step] for i in range(parts)]
        for turn in range(1, 4):
            first = np.stack([np.roll(r, i * turn * 7) for i, r in enumerate(rows)], 1)
            found.append(np.column_stack([first, size - first.sum(1)]))
    kept = []
    for block in found:
        block = block[(block > 0).all(1)]
        block = block[(histogram[block] > 0).all(1)]
        kept.append(np.unique(np.sort(block, 1), axis=0))
    return kept


def _fit(patterns: list[np.ndarray], histogram: np.ndarray, rounds: int = 300) -> list[np.ndarray]:
    """Non-negative repeat counts that bring the patterns' pieces near the histogram.

    Least squares by multiplicative steps, which never leave the non-negative
    range (Lee and Seung, 2000).
    """
    target = histogram.astype(float)
    counts = [np.full(len(p), target.sum() / 4 / max(1, sum(map(len, patterns))))
              for p in patterns]
    wanted = [target[p].sum(1) for p in patterns]
    for _ in range(rounds):
        made = np.zeros(len(target))
        for p, x in zip(patterns, counts):
            made += np.bincount(p.ravel(), np.repeat(x, p.shape[1]), len(target))
        counts = [x * w / np.maximum(made[p].sum(1), 1e-12)
                  for p, x, w in zip(patterns, counts, wanted)]
    return counts


def plan(histogram: np.ndarray, size: int, limit: int = 20_000) -> list[tuple[int, list[int]]]:
    """``(repeats, lengths)``: sequences to build, given the pieces of each length.

    ``histogram[n]`` counts the pieces of length ``n``, up to ``size``.  Every
    piece is planned exactly once.
    """
    left = histogram.astype(np.int64).copy()
    result = []
    if left[size]:
        result.append((int(left[size]), [size]))
        left[size] = 0
    if left.any():
        patterns = _patterns(left, size, limit)
        for rows, counts in zip(patterns, _fit(patterns, left)):
            for row in np.flatnonzero(counts >= 1):
                lengths, uses = np.unique(rows[row], return_counts=True)
                repeats = int(min(counts[row], (left[lengths] // uses).min()))
                if repeats:
                    left[lengths] -= repeats * uses
                    result.append((repeats, rows[row].tolist()))
    present = np.flatnonzero(left).tolist()
    while present:
        room, lengths, at = size, [], len(present) - 1
        while at >= 0:
            length = present[at]
            uses = min(room // length, int(left[length]))
            lengths += [length] * uses
            room -= length * uses
            at = min(at, int(np.searchsorted(present, room, "right"))) - 1
        values, uses = np.unique(lengths, return_counts=True)
        repeats = int((left[values] // uses).min())
        left[values] -= repeats * uses
        result.append((repeats, lengths))
        present = [n for n in present if left[n]]
    return result


def _slots(planned: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Runs of places by length: from which rank, in which sequence, at what offset."""
    rows, first = [], 0
    for repeats, lengths in planned:
        offset = 0
        for length in lengths:
            rows.append((length, repeats, first, offset))
            offset += length
        first += repeats
    slots = pd.DataFrame(rows, columns=["length", "repeats", "sequence", "offset"], dtype="int64")
    slots = slots.sort_values("length", kind="stable", ignore_index=True)
    slots["rank"] = slots.groupby("length")["repeats"].cumsum() - slots["repeats"]
    return slots


def _numbered(pieces: DataFrame) -> DataFrame:
    """Pieces with ``rank``, their number from 0 among the pieces of their length."""
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)))
    group = Window.partitionBy("length", "bucket")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0))
                      .alias("before")))
    inside = F.row_number().over(group.orderBy("doc_id", "piece", "start")) - 1
    return (pieces.withColumn("inside", inside).join(starts, ["length", "bucket"])
            .withColumn("rank", F.col("before") + F.col("inside")))


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A sequence's pieces lie one after the other from
    offset 0.  Only documents longer than ``size`` are cut.  Null texts count as
    empty, repeated rows are packed each, and an empty table gives no rows.
    """
    pieces = keep(token_pieces(docs, tokenizer, size, end_id), "token-pieces")
    histogram = np.zeros(size + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = _slots(plan(histogram, size))
    runs = slots["length"].to_numpy() << 40 | slots["rank"].to_numpy()
    shift = slots["sequence"].to_numpy() - slots["rank"].to_numpy()
    offset = slots["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(runs, (length.to_numpy() << 40) | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": rank.to_numpy() + shift[at], "offset": offset[at]})

    return (_numbered(pieces).withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                    "place.offset"))
