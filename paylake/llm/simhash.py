"""SimHash fingerprints and near-duplicate groups.

A fingerprint has eight bytes.  Two that differ in at most four bits agree in
at least four bytes, place by place.  The inverted index lists fingerprints by
the bytes at chosen places.  Listing them by single bytes would compare a
growing share of all pairs, so the keys join three places: any four of eight
places contain one of the twenty chosen triples.  Within a list the shared
bytes of a pair are tallied, pairs with fewer than four are dropped, and the
others are verified bit by bit.

A list does not give out its pairs.  It gives links that connect what its pairs
would connect, at most one per fingerprint.  Lists longer than a task should
hold are cut into parts, and every pair of parts is compared in a list of its
own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import windows
from paylake.llm.components import connected_components
from paylake.llm.tables import keep

#: Fingerprints in one part of a list.
PART = 20_000


def covering_triples(places: int = 8, shared: int = 4) -> list[tuple[int, ...]]:
    """Few triples of places such that any ``shared`` places contain one.

    The places are dealt into three groups in a circle; a triple counts if it
    lies in one group, or has two places in a group and one in the next.
    """
    group = [i % 3 for i in range(places)]
    chosen = []
    for triple in combinations(range(places), 3):
        count = [sum(group[i] == g for i in triple) for g in range(3)]
        if 3 in count or 2 in count and count[(count.index(2) + 1) % 3] == 1:
            chosen.append(triple)
    assert all(any(set(t) <= set(four) for t in chosen)
               for four in combinations(range(places), shared))
    return chosen


def _lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def _shingles(data: np.ndarray, offsets: np.ndarray, length: int):
    """Hashes of all rows' shingles, and the rows' offsets into them."""
    start, end, words = windows.word_spans(data, offsets)
    # Put the words side by side with one blank after each.
    size = end - start
    place = np.cumsum(size + 1) - size - 1
    text = np.full(int((size + 1).sum()), 32, np.uint8)
    inside = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    text[np.repeat(place, size) + inside] = _lowered(data)[np.repeat(start, size) + inside]
    count = np.diff(words)
    shingles = np.where(count > 0, np.maximum(count - length + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(edges[-1]) + np.repeat(words[:-1] - edges[:-1], shingles)
    last = np.minimum(first + length, np.repeat(words[1:], shingles)) - 1
    joined, digest = text.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in
         zip(place[first].tolist(), (place[last] + size[last]).tolist())), np.uint64, len(first))
    return hashes, edges


def _majority(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per row, the bits that are set in more than half of its hashes."""
    rows = len(edges) - 1
    votes = np.zeros((rows, 64), np.int64)
    row = np.repeat(np.arange(rows), np.diff(edges))
    for a in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[a:a + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        part = row[a:a + (1 << 15)]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        votes[part[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    over = 2 * votes > np.diff(edges)[:, None]
    return np.packbits(over, axis=1, bitorder="little").view(np.int64).ravel()


def _fingerprints(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = windows.utf8(batch.column(1))
        for a, b in windows.row_slices(offsets, windows.SLICE):
            hashes, edges = _shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                      length)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], pa.array(_majority(hashes, edges))],
                names=["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the 64-bit SimHash of its word shingles.

    Texts are lower-cased (A-Z only).  A text with fewer words than a shingle
    is one shingle; one without words, or null, has fingerprint zero.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _fingerprints(b, shingle_words), "doc_id long, bits long")


def link_list(bits: np.ndarray, most_bits: int, least_bytes: int,
              side: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of one list as all its close pairs would.

    Starts from one fingerprint, links every unvisited one close to it, and
    goes on from those.  What is linked is not compared again, so dense groups
    cost little more than their size.  With ``side`` only pairs across the two
    sides count.
    """
    waiting = np.arange(len(bits))
    left, right = [], []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            differ = bits[waiting] ^ bits[at]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            close = (shared >= least_bytes) & (np.bitwise_count(differ.view(np.uint64)) <= most_bits)
            if side is not None:
                close &= side[waiting] != side[at]
            found = waiting[close]
            if len(found):
                left.append(np.full(len(found), bits[at]))
                right.append(bits[found])
                reached += found.tolist()
                waiting = waiting[~close]
    none = [np.zeros(0, bits.dtype)]
    return np.concatenate(left or none), np.concatenate(right or none)


def near_links(distinct: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``most_bits`` of each other.

    ``distinct`` has each fingerprint once in ``bits``.  ``most_bits`` may be up
    to four: with eight places, that guarantees four equal bytes.
    """
    if not 0 <= most_bits <= 4:
        raise ValueError("the index guarantees matches for up to four differing bits")
    least = 8 - most_bits

    def key(number: int, triple: tuple[int, ...]):
        mask = sum(0xFF << 8 * i for i in triple)
        mask -= (mask >> 63) << 64
        return F.struct(F.lit(number).alias("triple"),
                        F.col("bits").bitwiseAND(F.lit(mask)).alias("bytes"))

    listed = distinct.select("bits", F.explode(F.array(
        *[key(i, t) for i, t in enumerate(covering_triples())])).alias("list"))
    # Few lists are so long that they must be parted; only those are looked up.
    long = keep(listed.groupBy("list").count().where(F.col("count") > PART)
                .select("list", F.ceil(F.col("count") / PART).cast("int").alias("parts")),
                "long-fingerprint-lists")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("bits"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = listed.join(long, "list", "left").withColumn("part", part).select(
        "list.triple", "list.bytes", "part", "bits", other.alias("other")).select(
        "triple", "bytes", F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"), "part", "bits")
    group = ["triple", "bytes", "low", "high"]
    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(lambda b: _link_lists(b, most_bits, least), "a long, b long").distinct())


def _link_lists(batches: Iterator[pa.RecordBatch], most_bits: int,
                least_bytes: int) -> Iterator[pa.RecordBatch]:
    """Links of lists that arrive one after the other; a list may span batches."""
    def linked(columns: list[np.ndarray], edges: np.ndarray) -> pa.RecordBatch:
        found = []
        low, high, part, bits = columns[2:]
        several = np.diff(edges) > 1
        for first, last in zip(edges[:-1][several].tolist(), edges[1:][several].tolist()):
            side = part[first:last] if low[first] != high[first] else None
            found.append(link_list(bits[first:last], most_bits, least_bytes, side))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (bits[:0], bits[:0])
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        new = np.zeros(len(columns[0]), bool)
        for column in columns[:4]:
            new[1:] |= column[1:] != column[:-1]
        edges = np.concatenate([[0], np.flatnonzero(new)])
        rest = [c[edges[-1]:] for c in columns]
        yield linked(columns, edges)
    if rest is not None:
        yield linked(rest, np.array([0, len(rest[0])]))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked; ``component_id`` is the smallest document id reachable over links.
    ``fingerprint`` is written as 16 hex digits.  Repeated rows keep one row
    each.  Texts without words all have fingerprint zero and so form a group.
    """
    marked = keep(docs.select("doc_id", "text").transform(
        lambda d: fingerprints(d, shingle_words)), "fingerprints")
    distinct = keep(marked.groupBy("bits").agg(F.min("doc_id").alias("first")),
                    "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("bits"), most_bits))
    labelled = keep(distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")), "fingerprint-groups")
    smallest = keep(labelled.groupBy("component").agg(F.min("first").alias("component_id")),
                    "group-names")
    named = keep(labelled.join(smallest, "component").select("bits", "component_id"),
                 "named-fingerprints")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
