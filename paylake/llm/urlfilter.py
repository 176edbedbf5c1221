"""URL allow and block lists as cascades of Bloom filters.

A Bloom filter of the listed keys also lets some other keys through.  The keys
it will ever be asked about are known, namely those of the corpus, so those
false positives can be found and put in a second filter, the listed keys that
pass the second by mistake in a third, and so on until no mistake is left.  A
key is listed if it passes an odd number of filters in a row.  The answer is
exact for every key of the corpus, and asking needs no join: the filters are a
few bits per listed key and travel as constants of the expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import keep

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lowered."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _LETTERS, _LETTERS.lower())


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Bloom:
    """One filter: 64-bit words of bits, and the number of hashes per key."""

    words: Sequence[int]
    hashes: int
    level: int

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))
                for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, level: int, bits_per_key: int = 8,
           hashes: int = 4) -> Bloom:
        """Filter of the ``key`` column; only its words come to the driver."""
        size = max(1, -(-count * bits_per_key // 64))
        at = F.explode(F.array(*cls.positions(F.col("key"), size * 64, hashes, level)))
        rows = (keys.select(at.alias("at"))
                .groupBy(F.shiftright("at", 6).alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")))
        words = [0] * size
        for row in rows.collect():
            words[row["word"]] = row["bits"]
        return cls(words, hashes, level)

    def passes(self, key: Column) -> Column:
        words = F.array(*[F.lit(w).cast("long") for w in self.words])
        tests = [F.getbit(F.get(words, F.shiftright(at, 6).cast("int")),
                          at.bitwiseAND(F.lit(63)).cast("int")) == 1
                 for at in self.positions(key, len(self.words) * 64, self.hashes, self.level)]
        result = tests[0]
        for test in tests[1:]:
            result &= test
        return result


@dataclass(frozen=True)
class Cascade:
    """Filters that alternate between listed keys and the other keys they must drop."""

    levels: Sequence[Bloom]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """Cascade that is exact on ``universe`` (distinct ``key`` values).

        Every level halves the mistakes several times over, so few are needed.
        """
        inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti")
        levels: list[Bloom] = []
        count = inside.count()
        while count:
            levels.append(Bloom.of(inside, count, len(levels)))
            inside, outside = outside.where(levels[-1].passes(F.col("key"))), inside
            count = inside.count()
        return cls(levels)

    def holds(self, key: Column) -> Column:
        result = F.lit(False)
        for level in reversed(self.levels):
            result = level.passes(key) & ~result
        return result


def _keys(host: Column, path: Column, shapes: Sequence[tuple[int, int]]) -> list[Column]:
    """The URL's own text in each shape that a rule has: labels of host, signs of path."""
    return [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, signs))
            for labels, signs in shapes]


def judge_urls(pages: DataFrame, rules: Mapping[str, str], otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``page_id, url`` rows.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its
    host and all subdomains if the URL's path starts with the rule's path.  The
    longest fitting rule decides, of equally long ones that with the longer
    host; without one the verdict is ``otherwise``.  A null URL or one without
    ``://`` has an empty host and path, so no rule fits it.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", "url").withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    split = [(rule.partition("/")[0].lower(), "/" + rule.partition("/")[2]) for rule in rules]
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in split})
    keys = _keys(F.col("host"), F.col("path"), shapes)
    if not rules:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    universe = keep(urls.select(F.explode(F.array(*keys)).alias("key")).distinct(), "url-keys")
    cascades = {}
    for verdict in sorted(set(rules.values())):
        listed = [(host + path,) for (host, path), v in zip(split, rules.values()) if v == verdict]
        cascades[verdict] = Cascade.build(spark.createDataFrame(listed, "key string"), universe)
    fits = [F.when(cascade.holds(key), F.struct(
                F.length(key).alias("size"), F.length(F.substring_index(key, "/", 1)).alias("host"),
                key.alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, cascade in cascades.items() for key in keys]
    best = F.array_max(F.array(*fits))
    return (urls.withColumn("best", best)
            .select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
