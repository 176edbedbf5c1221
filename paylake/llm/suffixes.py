"""Removal of long repeated byte strings by a depth-limited radix sort of suffixes.

A suffix array would put equal beginnings side by side.  Only beginnings of a
fixed length matter here, and only whether a suffix has a neighbour with the
same one, so the suffixes are parted into ever finer groups, most significant
digit first, and a group is left alone as soon as its outcome is certain.

The first digit is the anchor of a suffix's beginning.  Neighbouring suffixes
share it, so whole runs of them move through the passes as one entry.  In every
pass an entry has two digests: of the bytes that all its suffixes have in
common, and of all bytes they cover.  If no other entry has the common bytes,
none of its suffixes has a copy.  If another entry has all the bytes, each of
them has one.  Otherwise the entry is split into shorter runs for the next
pass.  In the last pass entries are single suffixes and both digests are the
same, so equal groups are exactly the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import windows
from paylake.llm.spans import (byte_tokens, contested, covered, cut_documents, shared_runs,
                               with_text)
from paylake.llm.tables import keep

#: Bytes in an anchor.
ANCHOR = 64
#: Suffixes in an entry after the first pass.
RUN = 16

_FIELDS = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("n_spans", pa.int64())])


def _contents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        path, uses, anchor, content = [], [], [], []
        for text, marks in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            data = text.as_py() or b""
            for m in marks.as_py():
                path.append(m["path"])
                uses.append(m["uses"])
                anchor.append(m["anchor"])
                content.append(data[m["start"]:m["start"] + m["count"] + size - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(path, pa.int64()), pa.array(uses, pa.int32()), pa.array(anchor, pa.int64()),
             pa.array(content, pa.binary())], names=["path", "uses", "anchor", "content"])


def _split(batches: Iterator[pa.RecordBatch], size: int, k: int,
           width: int) -> Iterator[pa.RecordBatch]:
    """Entries of ``width`` suffixes, counted from the anchor so that copies line up.

    Column ``only``, if there, lists the first suffixes of the entries of the
    pass before that are still open.
    """
    for batch in batches:
        columns = []
        for i in range(batch.num_rows):
            data = np.frombuffer(batch["content"][i].as_py(), np.uint8)
            rolling = windows.Rolling(windows.byte_codes()[data])
            count = len(data) - size + 1
            if "only" in batch.schema.names:
                ranges = batch["only"][i].as_py()
                at = np.concatenate([np.arange(r["first"], r["first"] + r["count"])
                                     for r in ranges])
                uses = np.repeat([r["uses"] for r in ranges], [r["count"] for r in ranges])
            else:
                at, uses = np.arange(count), np.full(count, batch["uses"][i].as_py())
            lead = np.flatnonzero(rolling.fixed(k).view(np.int64) == batch["anchor"][i].as_py())[0]
            group = (lead - at) // width
            first = np.flatnonzero(np.diff(group, prepend=group[0] + 1))
            last = np.append(first[1:], len(at)) - 1
            common = lead - group[first] * width
            core = rolling.of(common, common + size - width + 1)
            whole = windows.mix(rolling.of(at[first], at[last] + size)
                                ^ (lead - at[first]).astype(np.uint64))
            columns.append((core, whole, np.full(len(first), batch["path"][i].as_py()),
                            at[first], last - first + 1, uses[first]))
        if columns:
            core, whole, path, first, count, uses = map(np.concatenate, zip(*columns))
            yield pa.RecordBatch.from_arrays(
                [pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(path),
                 *(pa.array(c.astype(np.int32)) for c in (first, count, uses))],
                names=["core", "whole", "path", "first", "count", "uses"])


_ENTRIES = "core long, whole long, path long, first int, count int, uses int"


def repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """``doc_id, start, end``: bytes covered by a string of ``size`` that starts elsewhere too.

    Elsewhere is any other position of any text, the same text included.  Spans
    may overlap.
    """
    k = min(ANCHOR, size)
    width = min(RUN, size)
    runs = shared_runs(docs, byte_tokens, size, k)
    paths = keep(runs.groupBy("anchor", "path").agg(
        F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("uses"),
        F.min(F.struct("doc_id", "start", "count")).alias("source")), "suffix-runs")
    spans = runs.join(paths.where("uses > 1").select("path"), "path", "left_semi").select(
        "doc_id", "start", (F.col("start") + F.col("count") + size - 1).alias("end"))

    wanted = contested(paths).select("path", "uses", "anchor", "source.*").select(
        "doc_id", "path", "uses", "anchor", "start", "count")
    contents = keep(with_text(docs, wanted).mapInArrow(
        lambda b: _contents(b, size), "path long, uses int, anchor long, content binary"),
        "open-suffixes")
    open_, sources = contents, paths.where("uses = 1").select("path", "source.doc_id",
                                                              F.col("source.start").alias("base"))
    for step in dict.fromkeys((width, 1)):
        entries = keep(open_.mapInArrow(lambda b, w=step: _split(b, size, k, w), _ENTRIES),
                       "suffix-entries")
        groups = keep(entries.groupBy("core", "whole").agg(
            F.least(F.sum("uses"), F.lit(2)).cast("int").alias("uses"),
            F.min(F.struct("path", "first", "count")).alias("source")), "suffix-groups")
        found = (entries.where("uses = 1")
                 .join(groups.where("uses > 1").select("core", "whole"), ["core", "whole"],
                       "left_semi")
                 .join(sources, "path"))
        spans = spans.unionByName(found.select(
            "doc_id", (F.col("base") + F.col("first")).alias("start"),
            (F.col("base") + F.col("first") + F.col("count") + size - 1).alias("end")))
        split = keep(groups.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("core"), "split-groups")
        ranges = (groups.join(split, "core", "left_semi").select("source.*", "uses")
                  .groupBy("path").agg(F.sort_array(F.collect_list(
                      F.struct("first", "count", "uses"))).alias("only")))
        open_ = contents.drop("uses").join(keep(ranges, "open-entries"), "path")
    return spans


def cut_bytes(text: bytes, start: np.ndarray, end: np.ndarray) -> dict:
    """The bytes outside the spans, and how much was cut in how many runs."""
    gone = covered(start, end, len(text))
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if len(start) else text
    return {"kept": kept, "n_bytes": len(text), "n_removed": int(gone.sum()),
            "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())}


def remove_repeated_bytes(docs: DataFrame, size: int = 400) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` of every document.

    Every byte covered by a string of ``size`` bytes that also starts anywhere
    else goes, in all places it stands in; strings are judged on the input.
    ``kept`` (binary) may end inside a character.  Null texts count as empty.
    Rows with a null ``doc_id`` are left as they are.  Rows that share a
    ``doc_id`` count as separate texts but lose what any of them loses.
    """
    cut = cut_documents(docs, repeated_bytes(docs, size), cut_bytes, _FIELDS,
                        "kept binary, n_bytes long, n_removed long, n_spans long")
    return cut.select("doc_id", "_cut.*")
