"""From raw documents to packed training sequences in five stages.

``run(spark, folder)`` reads the folder's documents and applies the stages one
after the other.  Each writes its rows as Parquet below the shared folder, and
the next reads them from there, so a stage that fails can be repeated alone.
Stages that filter or shorten documents return all columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.classifier import good_documents
from paylake.llm.debruijn import remove_repeated_words
from paylake.llm.jobs import tokenizer_file
from paylake.llm.packing import pack
from paylake.llm.perplexity import judge_documents
from paylake.llm.simhash import near_duplicates
from paylake.llm.tables import keep, ship_package


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_odd_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and their language's perplexity band."""
    ship_package(spark)
    kept = keep(judge_documents(docs).where("kept").select("doc_id"), "accepted-documents")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    ship_package(spark)
    first = keep(near_duplicates(docs, shingle_words=4, most_bits=4)
                 .where("doc_id = component_id").select("doc_id").distinct(), "first-documents")
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier document holds."""
    ship_package(spark)
    cut = remove_repeated_words(docs, size=13)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in sequences of 4096."""
    ship_package(spark)
    return pack(docs, tokenizer_file("word_bpe_49k.json"), size=4096, end_id=1)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", drop_odd_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; returns the packed pieces."""
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        rows = keep(stage(spark, rows, folder), f"stage-{name.replace(' ', '-')}")
    return rows
