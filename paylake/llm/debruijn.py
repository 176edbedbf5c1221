"""Removal of repeated word sequences through a compacted de Bruijn graph.

The edges of the graph are all sequences of ``size`` words in the corpus.  Two
steps keep it small.  Neighbouring edges of a text that share an anchor travel
as one path, and paths with equal content, wherever they come from, are
compacted into one that remembers its first source.  Where all paths through an
anchor are the same, the path does not branch, and the coordinates of its
sources decide for all its edges at once.  Only where paths branch are the
edges compared one by one, once for each distinct path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import windows
from paylake.llm.spans import (contested, covered, cut_documents, shared_runs, with_text,
                               word_tokens)
from paylake.llm.tables import keep

#: Words in an anchor.
ANCHOR = 4

_FIELDS = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _edges(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge, path, at = [], [], []
        for text, marks in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            tokens, _ = word_tokens(data, np.array([0, len(data)]))
            hashes = windows.Rolling(tokens).fixed(size)
            paths, starts, counts = (marks.values.field(i).to_numpy() for i in range(3))
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            edge.append(hashes[np.repeat(starts, counts) + inside])
            path.append(np.repeat(paths, counts))
            at.append(inside)
        if edge:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(edge).view(np.int64)), pa.array(np.concatenate(path)),
                 pa.array(np.concatenate(at).astype(np.int32))], names=["edge", "path", "at"])


def repeated_words(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id, start, end``: words covered by a sequence that an earlier document has.

    Earlier means a smaller ``doc_id``.  Spans may overlap.
    """
    runs = shared_runs(docs, word_tokens, size, min(ANCHOR, size))
    paths = keep(runs.groupBy("anchor", "path").agg(
        F.min(F.struct("doc_id", "start", "count")).alias("first")), "compacted-paths")
    owners = paths.select("path", F.col("first.doc_id").alias("owner"))
    copies = runs.join(owners, "path").where("doc_id > owner").select(
        "doc_id", "start", (F.col("start") + F.col("count") + size - 1).alias("end"))

    branching = keep(contested(paths).select("path", "first.*"), "branching-paths")
    edges = keep(with_text(docs, branching.select("doc_id", "path", "start", "count"))
                 .mapInArrow(lambda b: _edges(b, size), "edge long, path long, at int")
                 .join(branching.select("path", F.col("doc_id").alias("owner")), "path"),
                 "branching-edges")
    earliest = keep(edges.groupBy("edge").agg(F.min("owner").alias("first"),
                                              F.max("owner").alias("last"))
                    .where("first < last").select("edge", "first"), "repeated-edges")
    later = edges.join(earliest, "edge").where("owner > first").select(
        "path", "at", "owner")
    # A later source of the path is removed whole; here count those in its first document.
    parts = runs.select("path", F.col("doc_id").alias("owner"), "start").join(
        later, ["path", "owner"]).select(
        F.col("owner").alias("doc_id"), (F.col("start") + F.col("at")).alias("start"),
        (F.col("start") + F.col("at") + size).alias("end"))
    return copies.unionByName(parts)


def cut_words(text: bytes, start: np.ndarray, end: np.ndarray) -> dict:
    """The text without the words in the spans, each cut with the blanks after it."""
    data = np.frombuffer(text, np.uint8)
    first, last, _ = windows.word_spans(data, np.array([0, len(data)]))
    gone = covered(start, end, len(first))
    if gone.any():
        edge = np.append(first, len(data))
        data = data[~covered(edge[:-1][gone], edge[1:][gone], len(data))]
    return {"text": data.tobytes().decode(), "n_words": len(first), "n_removed": int(gone.sum())}


def remove_repeated_words(docs: DataFrame, size: int = 13) -> DataFrame:
    """Documents without the words that repeat an earlier document.

    A word goes if any ``size`` consecutive words around it also stand in a
    document with a smaller ``doc_id``; all sequences are judged on the input.
    Returns all columns of ``docs`` with the shortened ``text``, and ``n_words``
    and ``n_removed`` of the input text.  A null text stays null and counts no
    words.  Rows with a null ``doc_id`` are left as they are and remove nothing.
    Rows that repeat a ``doc_id`` never remove words from each other.
    """
    own = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    cut = cut_documents(docs, repeated_words(docs, size), cut_words, _FIELDS,
                        "text string, n_words long, n_removed long")
    return cut.select(*own, F.when(F.col("text").isNotNull(), F.col("_cut.text")).alias("text"),
                      "_cut.n_words", "_cut.n_removed")
