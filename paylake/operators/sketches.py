"""Approximate summaries and repeatable sampling.

All of these are single aggregates or row filters: the sketches
(HyperLogLog++ for distinct users, Greenwald-Khanna for quantiles) are merged
map-side like any aggregate, and the sample is a per-row hash test, so none
of them moves more than a sketch per key between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY
from ..sources.raw import POSITION
from .cleaning import basket_item_rows
from .common import payments


def approx_distinct_users_per_merchant(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per merchant (HyperLogLog++, relative sd ``rsd``).

    At rsd 1% the 5% error bound is five standard deviations; small counts
    are kept exactly by the sketch's sparse form.
    """
    rows = tx.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy(F.col("business_id").alias("company_id"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double")
                 .alias("distinct_users_estimate")))


def approx_amount_quantiles_per_merchant(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per merchant.

    ``percentile_approx`` returns amounts that occur in the data, with a rank
    error of at most n / accuracy.
    """
    p = payments(tx).where(F.col("business_id").isNotNull())
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy(F.col("business_id").alias("company_id")).agg(q.alias("q"))
            .select("company_id", *[F.col("q")[i].cast(MONEY).alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_products(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k best sellers in units.

    Counting per product is already a map-side combined aggregate whose
    output is one row per product, so the counts are exact at the cost of a
    sketch; the k largest are taken without a global sort.
    """
    counts = basket_item_rows(tx).groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    return (counts.orderBy(F.col("units").desc(), "product_id").limit(k)
            .select("product_id", F.col("units").cast("double").alias("units_estimate")))


def sample_transactions_by_merchant(tx_with_position: DataFrame, fraction: float = 0.01,
                                    seed: int = 0) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash.

    The hash covers the row's content, its position in the export and the
    seed, so the sample is the same on every rerun and partitioning, and each
    merchant keeps close to ``fraction`` of its rows.
    """
    h = F.xxhash64(*[F.col(c) for c in tx_with_position.columns if c != POSITION],
                   F.col(POSITION), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return tx_with_position.where(u < fraction).select("id", "business_id", "amount")


__all__ = ["approx_distinct_users_per_merchant", "approx_amount_quantiles_per_merchant",
           "approx_top_products", "sample_transactions_by_merchant"]
