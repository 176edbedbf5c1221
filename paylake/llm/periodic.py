"""Stretches of text that repeat themselves, found word by word.

A word that equals the word ``q`` places before it is a match at lag ``q``.
Matches at one lag that follow each other without a gap form a diagonal, and a
long enough diagonal is a run: the same ``q`` words over and over.

Common words have very many earlier occurrences, but few of them can belong to
a run.  Lags are therefore parted by their size.  For lags over ``k/2`` and up
to ``k``, an earlier occurrence counts only if the ``k`` words up to it also
equal the ``k`` words up to here, and of these only the latest can be one
period back.  So every word extends at most one diagonal per size of lag, and
the work grows with the number of words times its logarithm, also where one
word fills a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.debruijn import cut_words

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FIELDS = pa.struct([("text", pa.string()), ("runs", pa.list_(_RUN))])


def _matches(codes: np.ndarray, repeats: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size of lag ``k``: the words that match one period back, and their lags."""
    at, rank, k = np.arange(len(codes)), codes, 1
    while len(at) and repeats * (k // 2 + 1) <= len(codes):
        order = np.argsort(rank, kind="stable")
        place, sorted_rank = at[order], rank[order]
        same = sorted_rank[1:] == sorted_rank[:-1]
        word, lag = place[1:][same], np.diff(place)[same]
        near = (lag <= k) & (2 * lag > k)
        if near.any():
            in_order = np.argsort(word[near])
            yield k, word[near][in_order], lag[near][in_order]
        # Twice as many words are equal only where both halves occur more than once.
        again = np.zeros(len(at), bool)
        again[1:] = same
        again[:-1] |= same
        known = np.full(len(codes), -1)
        known[place[again]] = np.cumsum(np.append(True, ~same))[again]
        at = np.flatnonzero(known[k:] >= 0) + k
        at = at[known[at - k] >= 0]
        rank = known[at - k] * (len(codes) + 1) + known[at]
        k *= 2


def periodic_runs(words: list, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    A run is a stretch of words with smallest period ``period`` that is at least
    ``least`` words and ``repeats`` periods long and that neither neighbour
    extends.  ``repeats`` must be 3 or more.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return []
    runs = []

    def end(lag: int, first: int, last: int, k: int) -> None:
        start = first - k + 1 - lag
        if last - start + 1 >= max(least, repeats * lag):
            runs.append((start, last - start + 1, lag))

    for k, places, lags in _matches(codes, repeats):
        lag, first, last = 0, 0, -1
        for place, back in zip(places.tolist(), lags.tolist()):
            if back == lag and place == last + 1:
                last = place
                continue
            if lag:
                end(lag, first, last, k)
            lag, first, last = back, place, place
        end(lag, first, last, k)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: bytes, least: int, repeats: int) -> dict:
    runs = periodic_runs(text.split(), least, repeats)
    if runs:
        start, length, period = np.array(runs).T
        text = cut_words(text, start + period, start + length)["text"]
    return {"text": text, "runs": [dict(zip(("start", "length", "period"), r)) for r in runs]}


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Documents whose runs are cut down to their first period.

    Words are separated by ASCII white space.  Returns all columns of ``docs``
    with the shortened ``text``, and ``runs`` (word number of the start, length
    and period in words) as found in the input text, in place of a column of
    that name.  Runs may overlap; a word goes if any run holds it after its
    first period.  A null text stays null and has no runs.  Every row is judged
    alone, so repeated and null ids do no harm.
    """
    @F.arrow_udf("struct<text string, runs array<struct<start long, length long, period long>>>")
    def collapse(text: pa.Array) -> pa.Array:
        return pa.array([_collapse(value.as_py() or b"", least, repeats)
                         for value in text.cast(pa.binary())], _FIELDS)

    own = [c for c in docs.columns if c not in ("text", "runs")]
    return docs.withColumn("_collapsed", collapse("text")).select(
        *own, F.when(F.col("text").isNotNull(), F.col("_collapsed.text")).alias("text"),
        "_collapsed.runs")
