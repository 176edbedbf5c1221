"""Grouping of spelling variants: words one edit apart, and the form each stands for.

Two words are one edit apart if the code points they share at the front and at
the back together reach the longer word's length less one.  Words are compared
in tiles: the code points of two blocks of words stand in padded matrices, and
every word of one block meets every word of the other at once.

Only blocks that can hold such pairs meet.  The longer length less one is
shared front and back together, so half of it is shared at one end: words are
blocked by that half, once for the front and once for the back.  A half that
very many words share is cut into several blocks, whose tiles are separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.components import chain_ends
from paylake.llm.tables import keep

#: Runs of Latin letters, accented ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Code points in a block of words, unless one word is longer.
BLOCK = 8192

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n`` of all letter runs, in lower case A-Z.

    Runs are counted as written before they are lower-cased, so that each
    spelling is converted once and a common word is one row per task.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
                       .alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return (runs.groupBy(F.translate("run", _UPPER, _LOWER).alias("word"))
            .agg(F.sum("n").alias("n"))
            .where((F.length("word") >= least_length) & (F.col("n") >= least_count)))


def _shared(left: list[str], right: list[str], width: int) -> np.ndarray:
    """Code points that each pair of words has in common from the front."""
    a, b = (np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
            for words in (left, right))
    equal = a[:, None, :] == b[None, :, :]
    return np.where(equal.all(2), width, equal.argmin(2))


def one_edit_apart(left: list[str], right: list[str], longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are one edit apart, the longer word having ``longer`` code points.

    Also returns the length of the shared front of every pair.
    """
    front = _shared(left, right, longer)
    back = _shared([w[::-1] for w in left], [w[::-1] for w in right], longer)
    size = np.maximum.outer(np.array([len(w) for w in left]), np.array([len(w) for w in right]))
    return (size == longer) & (front + back >= longer - 1) & (front < longer), front


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, others = [], []
        for tile in batch.to_pylist():
            left, right, longer = tile["left"], tile["right"], tile["longer"]
            near, front = one_edit_apart(left, right, longer)
            # A pair that shares both halves meets twice; the front half reports it.
            near &= (front >= longer // 2) == tile["at_front"]
            if tile["within"]:
                near = np.triu(near, 1)
            for i, j in zip(*np.nonzero(near)):
                words += [left[i], right[j]]
                others += [right[j], left[i]]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                          pa.array(others, pa.string())], names=["word", "near"])


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, near`` for all pairs of distinct words that are one edit apart, both ways round."""
    size = F.length("word")
    halves = []
    for longer in (size, size + 1):
        half = F.floor(longer / 2).cast("int")
        halves += [F.struct(longer.alias("longer"), F.lit(at_front).alias("at_front"),
                            end("word", half).alias("half"))
                   for at_front, end in ((True, F.left), (False, F.right))]
    key = ["longer", "at_front", "half"]
    rows = vocabulary.select("word", F.explode(F.array(*halves)).alias("key")).select("word", "key.*")
    blocks = keep(rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("words"),
        F.ceil(F.sum(F.length("word")) / F.lit(block)).cast("int").alias("blocks"))
        .where("words > 1").drop("words"), "word-blocks")
    tiles = (rows.join(blocks, key)
             .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other"))
             .withColumn("second", F.greatest("block", "other"))
             .groupBy(*key, "first", "second").agg(
                 F.collect_list(F.when(F.col("block") == F.col("first"), F.col("word"))).alias("left"),
                 F.collect_list(F.when(F.col("block") == F.col("second"), F.col("word")))
                 .alias("right"))
             .where((F.size("left") > 0) & (F.size("right") > 0)))
    return tiles.select("longer", "at_front", (F.col("first") == F.col("second")).alias("within"),
                        "left", "right").mapInArrow(_compare, "word string, near string")


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3,
                    times: int = 2) -> DataFrame:
    """Words of a corpus with the spelling that each is most likely a variant of.

    Words are runs of Latin letters, lower-cased in A-Z only, of at least
    ``least_length`` code points and with ``least_count`` occurrences in all
    texts.  A word's ``form`` is the most frequent word one edit apart (of equal
    ones the first in code-point order), if it occurs at least ``times`` as often
    as the word; ``times`` must be over 1.  ``root`` follows the forms to the
    last, and is the word itself if it has none.  Returns ``word, form, root, n,
    n_near, form_n``, one row per word.  Null texts hold no words, and a repeated
    row counts again.
    """
    words = keep(word_counts(docs, least_length, least_count), "word-counts")
    pairs = keep(near_words(words.select("word")), "near-words")
    best = pairs.join(words.withColumnRenamed("word", "near"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("n"), F.col("near"))).alias("top"))
    chosen = F.col("top.col1") * -1 >= F.col("n") * times
    formed = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("top.near")).alias("form"),
        F.when(chosen, -F.col("top.col1")).alias("form_n")), "word-forms")
    roots = chain_ends(formed.where("form IS NOT NULL").select(
        F.col("word").alias("node"), F.col("form").alias("parent")))
    return formed.join(roots.withColumnRenamed("node", "word"), "word", "left").select(
        "word", "form", F.coalesce("parent", "word").alias("root"), "n", "n_near", "form_n")
