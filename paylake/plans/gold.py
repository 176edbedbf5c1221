"""Gold reporting tables computed from the typed silver tables.

Silver already holds parsed amounts, times, flags and baskets, so gold reads
compact typed columns and never re-parses the export text.  Each table equals
the corresponding report over the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY, TOTAL, tax_inclusive


def _products(products_clean: DataFrame) -> DataFrame:
    return products_clean.where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"])


def _items(tx_clean: DataFrame, *cols) -> DataFrame:
    return (tx_clean.select(*cols, F.explode("product_ids").alias("product_id"))
            .where(F.col("product_id").isNotNull()))


def units_sold(tx_clean: DataFrame) -> DataFrame:
    """``product_id, units`` over all baskets."""
    return _items(tx_clean).groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))


def product_sales_ranking(tx_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    return ranking(products_clean, units_sold(tx_clean))


def ranking(products_clean: DataFrame, units: DataFrame) -> DataFrame:
    """Every product with its units, 0 where it was never sold."""
    return (_products(products_clean).join(units, "product_id", "left")
            .select("product_id", "name", "price", "colour",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("total_sold")))


def card_status(tx_clean: DataFrame, last_n: int = 3) -> DataFrame:
    w = Window.partitionBy("card_id").orderBy(F.col("timestamp").desc_nulls_last(),
                                              F.col("transaction_id").desc(),
                                              F.col("declined").desc_nulls_last())
    latest = tx_clean.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= last_n)
    counts = latest.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("declined") == 1, 1)).alias("d"))
    status = F.when((F.col("n") == last_n) & (F.col("d") == last_n), F.lit("inactive")) \
        .otherwise(F.lit("active"))
    return counts.select("card_id", status.alias("card_status"))


def daily_sales(tx_clean: DataFrame) -> DataFrame:
    return (tx_clean.where(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("sales_date"))
            .agg(F.sum("amount").cast(TOTAL).alias("total_sales")))


def transactions_flat(tx_clean: DataFrame, products_clean: DataFrame) -> DataFrame:
    items = _items(tx_clean, "transaction_id", F.to_date("timestamp").alias("timestamp"),
                   F.col("amount").alias("total_ticket"))
    products = _products(products_clean).select("product_id", "name", "price")
    return (items.join(products, "product_id")
            .select("transaction_id", "timestamp", "total_ticket",
                    F.col("product_id").alias("product_sku"), F.col("name").alias("product_name"),
                    F.col("price").cast(MONEY).alias("product_price"),
                    tax_inclusive("price").alias("product_price_tax_inc")))
