"""Mixing sources to target weights, in whole documents.

Each source gets a number of words by its weight.  Where that is more than the
source holds, all its documents repeat; what is left of the target is filled
with some of them once more.  Which ones is a question of lengths alone: the
documents of a source are counted by exact length, and a bounded knapsack over
these counts picks how many of each length together come to the target.  The
picked documents of a length are those with the smallest seeded hashes, so a
rerun takes the same ones.

A source's documents never gather in one task, only its counts by length do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.tables import keep

#: Documents of one source and length that are ranked together.
RANKED = 4096


def _knapsack(items: list[tuple[int, int]], budget: int) -> dict[int, int]:
    """How many of each length to take for a total as near below ``budget`` as can be.

    ``items`` are ``(length, count)``.  Counts are split into powers of two.
    For every total, the table keeps the part that first reached it.
    """
    parts = []
    for length, count in items:
        count, step = min(count, budget // length), 1
        while count > 0:
            parts.append((length, min(step, count)))
            count, step = count - step, step * 2
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    by_part = np.full(budget + 1, -1, np.int32)
    for number, (length, times) in enumerate(parts):
        size = length * times
        new = reached[:budget + 1 - size] & ~reached[size:]
        by_part[size:][new] = number
        reached[size:] |= new
        if reached[budget]:
            break
    total, taken = int(np.flatnonzero(reached)[-1]), {}
    while total:
        length, times = parts[by_part[total]]
        taken[length] = taken.get(length, 0) + times
        total -= length * times
    return taken


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take for ``budget`` words in all.

    ``counts`` maps lengths over 0 to the documents there are.  Most of the
    budget is dealt out in proportion, so that the choice has the lengths of its
    source.  Up to two of the longest documents' length is left for the
    knapsack, whose table therefore follows the longest text.
    """
    total = sum(length * n for length, n in counts.items())
    if budget >= total:
        return dict(counts)
    taken = {length: n * budget // total for length, n in counts.items()}
    rest = budget - sum(length * n for length, n in taken.items())
    longest = max(counts)
    for length in sorted(counts, reverse=True):
        more = min(counts[length] - taken[length], max(0, rest - longest) // length)
        taken[length] += more
        rest -= more * length
    left = [(length, n - taken[length]) for length, n in counts.items() if length <= rest]
    for length, n in _knapsack(left, rest).items():
        taken[length] += n
    return taken


def _pick(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats and extra documents for each length of one source."""
    lengths = lengths.sort_values("size", ignore_index=True)  # a rerun must choose alike
    words, target = int(lengths["source_size"][0]), round(lengths["target"][0])
    repeats, rest = divmod(target, words) if words else (0, 0)
    counts = {s: n for s, n in zip(lengths["size"].tolist(), lengths["n"].tolist()) if s}
    extra = fit_budget(counts, rest) if rest else {}
    return lengths.assign(repeats=repeats, extra=[extra.get(s, 0) for s in lengths["size"].tolist()])


def targets(sources: DataFrame, share: float = 1.0, most: int = 3) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: the words each source should give.

    The targets share ``share`` of all words by weight.  None is over ``most``
    times its source; the excess goes to the others by weight, until none is.
    The sources are put in order in one task, a row for each.
    """
    cap = F.col("source_size") * most
    order = Window.orderBy(cap / F.col("weight"), "source")
    # The level at which words are dealt out per weight, were this source the first below its cap.
    level = (F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(
        F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum(
        "weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return sources.withColumn("_level", level).withColumn(
        "target", F.least(cap.cast("double"), F.max("_level").over(Window.partitionBy())
                          * F.col("weight"))).drop("_level")


def _same(left: DataFrame, right: DataFrame, *columns: str):
    """Equal in all columns, where null equals null."""
    condition = left[columns[0]].eqNullSafe(right[columns[0]])
    for c in columns[1:]:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def _cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``source, size, cut``: the hash up to which documents are picked, where only some are.

    A length's documents are parted by hash into blocks of about ``RANKED``.
    Their counts tell which block holds the last document picked, and only that
    one is put in order.
    """
    some = plan.where("extra > 0 AND extra < n").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "extra",
        F.ceil(F.col("n") / F.lit(RANKED)).alias("blocks"))
    place = F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * F.col("blocks"))
    parted = rows.join(some, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))) \
        .select("s", "z", "draw", "extra", place.alias("block"))
    before = Window.partitionBy("s", "z").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = keep(parted.groupBy("s", "z", "extra", "block").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("rank", F.col("extra") - F.coalesce(F.sum("n").over(before), F.lit(0)))
                .where("rank > 0 AND rank <= n").select("s", "z", "block", "rank"), "last-blocks")
    inside = parted.join(last, parted["s"].eqNullSafe(last["s"]) & (parted["z"] == last["z"])
                         & (parted["block"] == last["block"])).select(
        last["s"], last["z"], "draw", "rank")
    order = Window.partitionBy("s", "z").orderBy("draw")
    return inside.withColumn("place", F.row_number().over(order)).where("place = rank").select(
        F.col("s").alias("source"), F.col("z").alias("size"), F.col("draw").alias("cut"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = 3,
                seed: int = 0) -> DataFrame:
    """How often each document goes into a mix with the given source weights.

    ``weights`` has one row ``source, weight`` for each source, over 0.  Other
    sources count for no total, and their documents are never taken.  Sizes are
    words, parted by ASCII white space.  Returns all columns of ``docs`` and ``size``,
    ``source_size``, ``target`` (see :func:`targets`), ``copies`` (how often the
    document is taken, ``most`` at most) and ``taken``, the words of these
    copies.  A null source is a source like any other, and a null text has no
    words.  Rows that repeat a ``doc_id`` count one by one, but are picked
    together.
    """
    new = ("size", "source_size", "target", "copies", "taken")
    sized = docs.select(*[c for c in docs.columns if c not in new], F.coalesce(
        F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    rows = keep(sized.select("source", "size", "draw"), "document-sizes")
    lengths = keep(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")),
                   "source-lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = keep(targets(totals.join(weights, _same(totals, weights, "source")).select(
        totals["source"], "source_size", "weight"), share, most), "source-targets")
    plan = keep(lengths.join(sources, _same(lengths, sources, "source")).select(
        lengths["source"], "size", "n", "source_size", "target")
        .groupBy("source").applyInPandas(
            _pick, "source string, size long, n long, source_size long, target double, "
                   "repeats long, extra long"), "picked-lengths")
    cuts = _cuts(rows, plan)
    rules = keep(plan.join(cuts, _same(plan, cuts, "source", "size"), "left").select(
        plan["source"].alias("_source"), plan["size"].alias("_size"), "source_size", "target",
        "repeats", F.when(F.col("extra") == F.col("n"), F.lit((1 << 63) - 1)).otherwise(
            F.col("cut")).alias("cut")), "picking-rules")
    once_more = F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    return (sized.join(rules, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("size") == F.col("_size")), "left")
            .withColumn("copies", F.coalesce("repeats", F.lit(0)) + once_more)
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_source", "_size", "repeats", "cut", "draw"))
