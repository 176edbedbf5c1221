"""Corpus jobs: each runs one operator on a whole table of a folder of exports.

Every function takes ``(spark, folder)`` and returns one row per document,
page, piece or hit.  Long results are reported as digests, so that two runs or
two implementations can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.bpe import encoding_digests
from paylake.llm.classifier import score_quality
from paylake.llm.debruijn import remove_repeated_words
from paylake.llm.mixing import mix_sources
from paylake.llm.packing import pack
from paylake.llm.pages import extract_pages
from paylake.llm.periodic import collapse_runs
from paylake.llm.perplexity import judge_documents
from paylake.llm.simhash import near_duplicates
from paylake.llm.suffixes import remove_repeated_bytes
from paylake.llm.tables import read_table
from paylake.llm.topk import scaled, top_k, usable
from paylake.llm.urlfilter import judge_urls

#: URL rules by host and start of path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_digest(text: Column) -> Column:
    """SHA-256 of a text's words, joined by one blank; a null text has no words."""
    return F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")),
                  256)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, most_bits=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"),
                size=4096, end_id=1)


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that repeat an earlier document for 13 words or more, and what is left."""
    return remove_repeated_words(read_table(spark, folder, "documents"), size=13).select(
        "doc_id", "n_words", "n_removed", words_digest(F.col("text")).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def token_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return encoding_digests(read_table(spark, folder, "documents"),
                            tokenizer_file("byte_bpe_50k.json"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score of every document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes in strings of 400 that the corpus holds more than once, and what is left."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"), size=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts, perplexity and verdict of every document."""
    return judge_documents(read_table(spark, folder, "documents"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document its runs: how many, the one with most repeats, and what collapsing leaves."""
    runs = F.col("runs")
    # Lengths over periods compare exactly as products; the first run wins a tie.
    strongest = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        F.when(F.size(runs) > 0, strongest).alias("top"), F.sha2(lines, 256).alias("runs_sha256"),
        words_digest(F.col("text")).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "top.*",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 5, 2, 1 and so on by name."""
    docs = read_table(spark, folder, "documents")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = docs.select("source").distinct().select("source", F.element_at(
        F.array(*map(F.lit, (5, 2, 1))), (F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    return mix_sources(docs, weights, most=3).select(
        "doc_id", "size", "source_size", "target", "taken")
