"""One spelling for texts that differ only in case, accents or outer spaces.

Spark's collations compare the texts, so a letter with its accent as one character
or as two is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import distinct_companies

#: Compares letters regardless of case and accents.
LOOSE = "UNICODE_CI_AI"
NAMED = ("company_name", "country", "merchant_category")


def merchant_spellings(companies: DataFrame, columns: tuple[str, ...] = NAMED) -> DataFrame:
    """``column_name, spelling, preferred, merchants`` for each text to be replaced.

    The preferred spelling of a group is the one that most merchants have, without
    outer spaces; ties go to the first in code-point order.  Null and blank texts
    belong to no group.
    """
    texts = distinct_companies(companies).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns
    ])).alias("t")).select("t.*").where("trim(spelling) <> ''")
    counted = (texts.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("merchants"))
               .withColumn("trimmed", F.trim("spelling"))
               .withColumn("loose", F.collate("trimmed", LOOSE)))
    same = Window.partitionBy("column_name", "trimmed")
    group = Window.partitionBy("column_name", "loose")
    rank = F.struct((-F.sum("merchants").over(same)).alias("n"), "trimmed")
    return (counted.withColumn("rank", rank)
            .withColumn("preferred", F.min("rank").over(group)["trimmed"])
            .where("spelling <> preferred")
            .select("column_name", "spelling", "preferred", "merchants"))


def unify_spellings(companies: DataFrame, spellings: DataFrame,
                    columns: tuple[str, ...] = NAMED) -> DataFrame:
    """The merchants with their preferred spellings, all else unchanged."""
    out = companies
    for column in columns:
        found = spellings.where(F.col("column_name") == column).select(
            F.col("spelling").alias(column), F.col("preferred").alias("_preferred"))
        out = out.join(found, column, "left").withColumn(
            column, F.coalesce("_preferred", column)).drop("_preferred")
    return out.select(companies.columns)
