"""Steps that both repeated-span operators share: anchored runs, and cutting texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import windows
from paylake.llm.tables import keep

#: Bytes and row offsets to tokens and row offsets.
Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return windows.byte_codes()[data], offsets


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, words = windows.word_spans(data, offsets)
    return windows.word_hashes(data, start, end), words


def _runs(batches: Iterator[pa.RecordBatch], tokens: Tokens, size: int, k: int,
          full: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = windows.utf8(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in windows.row_slices(offsets, windows.SLICE):
            values, bounds = tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            row, start, count, anchor, rolling = windows.runs(values, bounds, size, k)
            columns = [anchor.view(np.int64)]
            names = ["anchor", "path", "doc_id", "start", "count"]
            if full:
                path = rolling.of(start, start + count + size - 1).view(np.int64)
                columns += [path, ids[a + row], (start - bounds[row]).astype(np.int32),
                            count.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             names=names[:len(columns)])


def shared_runs(docs: DataFrame, tokens: Tokens, size: int, k: int) -> DataFrame:
    """Runs of windows whose anchor occurs more than once in all texts.

    Returns ``anchor, path, doc_id, start, count``: the first window's start
    token, the number of windows, and the hash of the run's whole content.  No
    window outside these runs has a copy.  The texts are read twice: counting
    anchors alone moves a fraction of what whole runs would.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    anchors = keep(
        texts.mapInArrow(lambda b: _runs(b, tokens, size, k, False), "anchor long")
        .groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
        "shared-anchors")
    runs = texts.mapInArrow(lambda b: _runs(b, tokens, size, k, True),
                            "anchor long, path long, doc_id long, start int, count int")
    return keep(runs.join(anchors, "anchor", "left_semi"), "shared-runs")


def contested(paths: DataFrame) -> DataFrame:
    """Distinct paths whose anchor also has another path: they may share some windows."""
    several = keep(paths.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("anchor"), "contested-anchors")
    return paths.join(several, "anchor", "left_semi")


def with_text(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Each document's text with all of its ``marks`` (structs) in one array."""
    grouped = marks.groupBy("doc_id").agg(
        F.collect_list(F.struct(*[c for c in marks.columns if c != "doc_id"])).alias("marks"))
    return docs.select("doc_id", "text").join(keep(grouped, "document-marks"), "doc_id")


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` tokens lie in any of the stretches ``start[i]:end[i]``."""
    depth = np.bincount(start, minlength=size + 1)[:size + 1].astype(np.int64)
    depth -= np.bincount(end, minlength=size + 1)[:size + 1]
    return np.cumsum(depth[:size]) > 0


def cut_documents(docs: DataFrame, spans: DataFrame, cut: Callable, fields: pa.StructType,
                  columns: str) -> DataFrame:
    """Documents with what ``cut(text, start, end)`` makes of their repeated spans.

    ``spans`` has ``doc_id, start, end`` in tokens, end exclusive; they may
    overlap.  ``cut`` takes the text's bytes and the spans and returns a
    mapping of ``fields``, which ``columns`` spells as a DDL list.  It lands
    in a struct column ``_cut`` beside the document's own columns.
    """
    grouped = keep(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end"))
                                               .alias("_spans")),
                   "repeated-spans").withColumnRenamed("doc_id", "_span_doc")

    @F.arrow_udf(f"struct<{columns}>")
    def cut_rows(text: pa.Array, found: pa.Array) -> pa.Array:
        empty = np.zeros(0, np.int64)
        rows = []
        for value, listed in zip(text.cast(pa.binary()), found):
            pair = (empty, empty) if listed.values is None else [
                listed.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            rows.append(cut(value.as_py() or b"", *pair))
        return pa.array(rows, fields)

    return (docs.join(grouped, F.col("doc_id") == F.col("_span_doc"), "left")
            .withColumn("_cut", cut_rows("text", "_spans")).drop("_span_doc", "_spans"))
