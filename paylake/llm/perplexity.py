"""Quality rules with language-specific perplexity bands.

The language model is a modified Kneser-Ney model (Chen and Goodman, 1999) over
the bytes of texts, with one blank between words.  Its n-grams cross the blanks,
so a word's probability depends on the word before it.  Spark counts the n-grams
of all documents and derives the probabilities order by order.  The finished
model is a table with a row for every n-gram, which grows with the corpus.

For scoring, the model becomes one array of n-grams and one of their costs per
language, sorted by n-gram.  Up to ``ARRAY_GRAMS`` n-grams every task gets these
arrays and looks its texts up where they are.  A larger model stays a table, and
texts are scored by a join with it, to the same result: a slice of texts sends
each of its n-grams once, with the places of the texts that hold it, and the
values found come together by slice.

A document's score is its negative log-probability per word with a letter or
digit.  Signs that stand alone add to the sum but are no words, or the easily
guessed bars of a menu would make up for its rare words.  Text
of one language keeps close to one value; noise, upper case and repeated words
move away from it on either side.  The bands come from the quartiles of each
language's scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm import pieces, windows
from paylake.llm.tables import keep

#: Bytes in an n-gram of the highest order.
ORDER = 5
#: Bytes of text whose n-grams are sorted at once, unless one text is longer.
SLICE = 1 << 22
#: Bytes of text whose n-grams are counted at once; a task needs about 50 times as much memory.
COUNTED = 1 << 20
#: N-grams in the arrays that tasks get, 16 bytes each.
ARRAY_GRAMS = 1 << 22
#: Characters that are counted as symbols.
SYMBOLS = b"#*$%&|<>"

_GRAMS = "lang string, gram long, n long"
_USES = "slice long, lang string, gram long, places binary"
_SUMS = "slice long, place long, total double, text_key long"
_RULES = ("doc_id long, lang string, text_key long, n_words long, word_chars long, n_symbols long, "
          "n_dup_lines long, n_repeat_words long, n_lettered long, total double")


def _language_codes(lang: pa.Array) -> tuple[np.ndarray, list[str | None]]:
    """A number per row for its language, and the languages by number."""
    coded = lang.dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of highest order as integers, and the row of each.

    A stretch of white space counts as one blank, and blanks stand before each text.
    """
    space = windows.is_space()[data]
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    # Of a stretch of white space the first byte stays; a row's end gets a blank.
    stay = ~space
    stay[1:] |= ~space[:-1] & ~last[:-1]
    blank = last & ~space
    size = stay + blank.astype(np.uint8)
    numbers = np.arange(len(offsets) - 1, dtype=np.int32)
    row = np.repeat(np.repeat(numbers, np.diff(offsets)), size)
    text = np.repeat(np.where(space, np.uint8(32), data), size)
    text[np.cumsum(size, dtype=np.int64)[blank] - 1] = 32
    grams = text.astype(np.uint64)
    start = np.searchsorted(row, numbers)
    for back in range(1, ORDER):
        before = np.full(len(text), 32, np.uint8)
        before[back:] = text[:-back]
        for place in range(back):
            first = start + place
            before[first[first < len(text)]] = 32
        wide = before.astype(np.uint64)
        wide <<= np.uint64(8 * back)
        grams |= wide
    return grams, row


def _slices(batches: Iterator[pa.RecordBatch], size: int = windows.SLICE):
    """Slices of rows: first column, language codes and names, bytes, and row offsets."""
    for batch in batches:
        data, offsets = windows.utf8(batch.column(2))
        codes, names = _language_codes(batch.column(1))
        for a, b in windows.row_slices(offsets, size):
            yield (batch.column(0)[a:b], codes[a:b], names, data[offsets[a]:offsets[b]],
                   offsets[a:b + 1] - offsets[a])


def _languages(batches: Iterator[pa.RecordBatch], size: int):
    """Per slice and language: its name, the texts' keys, n-grams, and their rows."""
    for keys, codes, names, data, offsets in _slices(batches, size):
        grams, row = _grams(data, offsets)
        keys = keys.to_numpy()
        for code in np.unique(codes):
            inside = codes == code
            mine = inside[row]
            yield names[code], keys[inside], grams[mine], (np.cumsum(inside) - 1)[row[mine]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A worker outlives its job; what tokenizing left in it would add to the memory needed here.
    pieces.kept.clear()
    # Spark adds up the counts of a task's slices, so these can be small.
    for lang, _, grams, _ in _languages(batches, COUNTED):
        grams, n = np.unique(grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(pa.scalar(lang, pa.string()), len(grams)), pa.array(grams.astype(np.int64)),
             pa.array(n)], names=["lang", "gram", "n"])


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each n-gram of a slice with the places of its texts, one for every use.

    Places ascend and are stored as steps from the one before; a byte of 255
    says that the step goes on in the next byte.  A row with a negative n-gram
    holds the keys of the slice's texts instead.
    """
    for lang, keys, grams, place in _languages(batches, SLICE):
        # Five bytes of n-gram and three of place: a slice has fewer rows than those can count.
        both = np.sort(grams << np.uint64(24) | place.astype(np.uint64))
        grams, place = both >> np.uint64(24), (both & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        step = np.diff(place, prepend=0)
        step[first] = place[first]
        ends = np.cumsum(step // 255 + 1)
        steps = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
        steps[ends - 1] = step % 255
        # Equal slices share a number; their sums and copies then add up alike.
        number = windows.Rolling(keys.astype(np.uint64)).of(np.array([0]), np.array([len(keys)]))
        bounds = np.concatenate([[0], ends[np.append(first, len(grams))[1:] - 1]]) \
            if len(grams) else np.array([0])
        places = pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(steps)])
        rows = len(first) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(number.astype(np.int64), rows)), pa.array([lang] * rows, pa.string()),
             pa.array(np.append(grams[first].astype(np.int64), -1 - (number >> np.uint64(1)).astype(
                 np.int64))),
             pa.concat_arrays([places, pa.array([keys.tobytes()], pa.binary())])],
            names=["slice", "lang", "gram", "places"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per text of the n-grams in a partition, and the texts' keys."""
    def rows(number, place, total, key):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(place), number)), pa.array(place), total, key],
            names=["slice", "place", "total", "text_key"])

    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        numbers, values = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        header = batch.column(3).to_numpy(zero_copy_only=False)
        for at in np.flatnonzero(header):
            keys = np.frombuffer(batch.column(1)[at].as_py(), np.int64)
            yield rows(numbers[at], np.arange(len(keys)), pa.nulls(len(keys), pa.float64()),
                       pa.array(keys))
        use = pa.array(~header)
        numbers, values = numbers[~header], values[~header]
        steps, bounds = windows.utf8(batch.column(1).filter(use))
        total = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
        ends = np.flatnonzero(steps != 255)
        gram = np.searchsorted(bounds, ends, "right") - 1
        place = total[ends + 1] - total[bounds[gram]]
        order = np.argsort(numbers[gram], kind="stable")
        gram, place = gram[order], place[order]
        found, first = np.unique(numbers[gram], return_index=True)
        for number, a, b in zip(found.tolist(), first, np.append(first, len(gram))[1:]):
            new = np.bincount(place[a:b], values[gram[a:b]])
            old = sums.get(number, new[:0])
            if len(old) < len(new):
                old, new = new, old
            old[:len(new)] += new
            sums[number] = old
        if sum(map(len, sums.values())) > 1 << 22:
            yield from _drain(sums, rows)
    yield from _drain(sums, rows)


def _drain(sums: dict[int, np.ndarray], rows) -> Iterator[pa.RecordBatch]:
    while sums:
        number, total = sums.popitem()
        place = np.flatnonzero(total)
        yield rows(number, place, pa.array(total[place]), pa.nulls(len(place), pa.int64()))


def _discounts(grams: DataFrame) -> list[float]:
    """What a count of 1, 2 and more gives up, from the numbers of rare n-grams."""
    seen = grams.where("n <= 4").groupBy("n").count().collect()
    n = {r["n"]: r["count"] for r in seen}
    if not all(n.get(i) for i in (1, 2, 3, 4)):
        return [0.5, 0.75, 0.9]
    y = n[1] / (n[1] + 2 * n[2])
    raw = [i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3)]
    return [min(max(d, 0.1), 0.95 * i) for i, d in zip((1, 2, 3), raw)]


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """One row per language and text.  Only texts that repeat are grouped."""
    repeated = keep(docs.groupBy("text_key").count().where("count > 1").select("text_key"),
                    "repeated-texts")
    return docs.join(repeated, "text_key", "left_anti").unionByName(
        docs.join(repeated, "text_key", "left_semi").dropDuplicates(["text_key"]))


def train(docs: DataFrame) -> DataFrame:
    """Modified Kneser-Ney model of the distinct texts, one set of n-grams per language.

    Counts of lower orders are numbers of different bytes seen before the
    n-gram.  Returns ``lang, gram, p`` for every n-gram of the highest order.
    """
    grams = keep(_distinct_texts(docs).select("text_key", "lang", "text").mapInArrow(_count, _GRAMS)
                 .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    orders = [grams]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
        orders.insert(0, orders[0].select("lang", shorter.alias("gram"))
                      .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")))
    below = None
    for order, counted in enumerate(orders, 1):
        d1, d2, d3 = _discounts(counted)
        cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        counted = counted.select("lang", "gram", "n", F.shiftright("gram", 8).alias("context"))
        context = counted.groupBy("lang", "context").agg(
            F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("weight"))
        same = F.col("a.lang").eqNullSafe(F.col("b.lang"))
        rows = counted.alias("a").join(
            context.alias("b"), same & (F.col("a.context") == F.col("b.context"))).select(
            "a.lang", "gram", "weight", ((F.col("n") - cut) / F.col("total")).alias("own"))
        if below is None:
            rows = rows.withColumn("lower", F.lit(1 / 256))
        else:
            last = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            rows = rows.withColumn("last", last).alias("a").join(
                below.alias("b"), same & (F.col("a.last") == F.col("b.gram"))).select(
                "a.lang", "a.gram", "weight", "own", F.col("b.p").alias("lower"))
        below = keep(rows.select("lang", "gram", (F.col("own") + F.col("weight") * F.col("lower"))
                                 .alias("p")), "ngram-probabilities")
    return below


def text_surprise(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``text_key, total``: the negative log-probability of each distinct text.

    The model must come from the same texts, so that it has all their n-grams.
    """
    uses = docs.select("text_key", "lang", "text").mapInArrow(_uses, _USES)
    same = F.col("a.lang").eqNullSafe(F.col("b.lang")) & (F.col("a.gram") == F.col("b.gram"))
    scored = uses.alias("a").join(model.alias("b"), same, "left").select(
        "slice", "places", (-F.log("p")).alias("value"), (F.col("a.gram") < 0).alias("header"))
    # All values of a slice meet in one task, so that each text gives one sum.
    places = scored.repartition("slice").mapInArrow(_add_up, _SUMS).groupBy("slice", "place").agg(
        F.sum("total").alias("total"), F.max("text_key").alias("text_key"),
        F.count("text_key").alias("copies"))
    return places.groupBy("text_key").agg((F.sum("total") / F.sum("copies")).alias("total"))


Arrays = dict[str | None, tuple[np.ndarray, np.ndarray]]


def sorted_arrays(model: DataFrame) -> Arrays:
    """N-grams in ascending order and their negative log-probabilities, by language."""
    rows = model.toArrow()
    codes, names = _language_codes(rows.column("lang").combine_chunks())
    grams, cost = rows.column("gram").to_numpy(), -np.log(rows.column("p").to_numpy())
    order = np.lexsort((grams, codes))
    ends = np.searchsorted(codes[order], np.arange(len(names) + 1))
    return {name: (grams[order[a:b]], cost[order[a:b]])
            for name, a, b in zip(names, ends, ends[1:])}


def _looked_up(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, names: list,
               arrays: Arrays) -> np.ndarray:
    """The negative log-probability of each row."""
    grams, row = _grams(data, offsets)
    grams, total = grams.astype(np.int64), np.zeros(len(offsets) - 1)
    for code in np.unique(codes[row]):
        known, cost = arrays[names[code]]
        mine = codes[row] == code
        total += np.bincount(row[mine], cost[np.searchsorted(known, grams[mine])], len(total))
    return total


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_words(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Words of each row inside a three-word window that the row holds twice or more."""
    row = np.repeat(np.arange(len(words) - 1), np.diff(words))
    triples = windows.Rolling(tokens).fixed(3)
    inside = np.flatnonzero(row[:len(triples)] == row[2:]) if len(triples) else \
        np.zeros(0, np.int64)
    _, at, count = np.unique(triples[inside] ^ windows.mix(row[inside].astype(np.uint64)),
                             return_inverse=True, return_counts=True)
    hit = np.zeros(len(tokens) + 2, bool)
    again = inside[count[at] > 1]
    hit[again] = hit[again + 1] = hit[again + 2] = True
    return _per_row(hit[:len(tokens)], words)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([breaks + 1, offsets[:-1]]))
    starts = starts[starts < len(data)]
    row = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)],
                       offsets[row + 1])
    solid = np.concatenate([[0], np.cumsum(~windows.is_space()[data])])
    worded = solid[stops] > solid[starts]
    row, starts, stops = row[worded], starts[worded], stops[worded]
    h = windows.word_hashes(data, starts, stops) ^ windows.mix(row.astype(np.uint64))
    _, first = np.unique(h, return_index=True)
    rows = len(offsets) - 1
    return np.bincount(row, minlength=rows) - np.bincount(row[first], minlength=rows)


def _measure(batches: Iterator[pa.RecordBatch], arrays: Arrays | None) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    space = windows.is_space()
    letter = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
    for rows, codes, names, data, offsets in _slices(batches):
        start, end, words = windows.word_spans(data, offsets)
        sizes = np.diff(words)
        letters = np.concatenate([[0], np.cumsum(letter[data])])
        columns = [sizes, _per_row(~space[data] & (data & 0xC0 != 0x80), offsets),
                   _per_row(symbol[data], offsets), _repeated_lines(data, offsets),
                   _repeated_words(windows.word_hashes(data, start, end), words),
                   _per_row(letters[end] > letters[start], words)]
        yield pa.RecordBatch.from_arrays(
            [rows.field("doc_id"), pa.array(names, pa.string()).take(pa.array(codes)),
             rows.field("text_key"),
             *(pa.array(c.astype(np.int64)) for c in columns),
             pa.nulls(len(rows), pa.float64()) if arrays is None else
             pa.array(_looked_up(data, offsets, codes, names, arrays))],
            names=["doc_id", "lang", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                   "n_repeat_words", "n_lettered", "total"])


def judge_documents(docs: DataFrame, reach: float = 3.5, least_words: int = 50,
                    most_repeated: int = 50) -> DataFrame:
    """Counts, perplexity and verdict of every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated three-word windows.  Other
    documents are ``kept`` if their perplexity lies in their language's band:
    the quartiles of the language's distinct texts that pass the base rules,
    widened by ``reach`` times the distance between them.  The model and the
    band count copies once, or a text that is copied often would set both.

    Null texts read as empty.  Documents without a language form a language of
    their own.  Rows are judged one by one, copies alike.
    """
    docs = docs.select("doc_id", "lang", "text", F.xxhash64("lang", "text").alias("text_key"))
    model = train(docs)
    arrays = None
    if model.count() <= ARRAY_GRAMS:
        arrays = docs.sparkSession.sparkContext.broadcast(sorted_arrays(model))
    rows = docs.select(F.struct("doc_id", "text_key"), "lang", "text").mapInArrow(
        lambda batches: _measure(batches, arrays and arrays.value), _RULES)
    if arrays is None:
        totals = keep(text_surprise(docs, model), "text-totals")
        rows = rows.drop("total").join(totals, "text_key", "left")
    rows = keep(rows.withColumn(
        "surprise", F.coalesce("total", F.lit(0)) / F.greatest("n_lettered", F.lit(1))),
        "document-measures").withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    quartiles = F.percentile_approx("surprise", [0.25, 0.75], 1000)
    texts = rows.where(~F.col("base_failed")).groupBy("lang", "text_key").agg(
        F.min("surprise").alias("surprise"))
    bands = (texts.groupBy("lang").agg(quartiles.alias("q"))
             .select(F.col("lang").alias("of"),
                     (F.col("q")[0] - reach * (F.col("q")[1] - F.col("q")[0])).alias("low"),
                     (F.col("q")[1] + reach * (F.col("q")[1] - F.col("q")[0])).alias("high")))
    bands = keep(bands, "perplexity-bands")
    inside = F.col("surprise").between(F.col("low"), F.col("high"))
    return (rows.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
                    "lang", F.exp("surprise").alias("perplexity")))
