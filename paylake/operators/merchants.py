"""Merchant reports.

Transactions are aggregated per merchant key before they meet the merchant
table, so the large side is reduced map-side and a merchant holding a large
share of rows never concentrates in one join task.  Row-level reports filter
the small merchant side first and let adaptive execution pick a broadcast
when its runtime size allows it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import MONEY, TOTAL, cents, mean_half_up, round_cents
from .common import (distinct_companies, join_spread, mean_key, merchant_keys, payments,
                     time_text_between)


def active_countries(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Distinct countries of merchants with at least one transaction."""
    active = distinct_companies(co).join(merchant_keys(tx), "company_id", "left_semi")
    return active.select("country").distinct()


def active_country_count(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Number of distinct non-null countries among active merchants."""
    return active_countries(tx, co).agg(F.count("country").alias("total_countries"))


def merchant_totals(tx: DataFrame, approved_only: bool = False) -> DataFrame:
    """Per merchant key: ``n`` rows and exact ``total`` amount."""
    p = payments(tx)
    if approved_only:
        p = p.where("approved")
    return (p.where(F.col("business_id").isNotNull())
            .groupBy(F.col("business_id").alias("company_id"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("total")))


def best_average_company(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Merchant name(s) with the highest mean amount, ties kept."""
    by_name = (merchant_totals(tx)
               .join(distinct_companies(co).select("company_id", "company_name"), "company_id")
               .groupBy("company_name")
               .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .withColumn("key", mean_key(cents("total"), F.col("n"))))
    best = by_name.agg(F.max("key").alias("key"))
    return (by_name.join(best, "key", "left_semi")
            .select("company_name", mean_half_up("total", "n").alias("avg_amount")))


def country_transactions(tx: DataFrame, co: DataFrame, country: str = "Germany") -> DataFrame:
    """IDs of approved transactions at the merchants of one country."""
    keys = distinct_companies(co).where(F.col("country") == country).select("company_id")
    p = payments(tx).where("approved")
    return (p.join(keys, p.business_id == keys.company_id, "left_semi")
            .select(F.col("id").alias("transaction_id")))


def companies_above_average(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Merchant names with an approved amount above the mean of all rows."""
    p = payments(tx)
    overall = p.agg(F.sum("amt").alias("s"), F.count(F.lit(1)).alias("n"))
    # amount > s / n  <=>  amount * n > s  (n > 0): no rounding involved.
    above = p.where(F.col("approved") & (F.col("amt") * overall.select("n").scalar()
                                         > overall.select("s").scalar()))
    keys = merchant_keys(above)
    return (distinct_companies(co).join(keys, "company_id", "left_semi")
            .select("company_name").distinct())


def companies_without_transactions(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Whole merchant rows with no transaction at all."""
    return distinct_companies(co).join(merchant_keys(tx), "company_id", "left_anti")


def average_by_iban(tx: DataFrame, cards: DataFrame, co: DataFrame,
                    company_name: str = "Vandrelo Trading Ltd") -> DataFrame:
    """Mean amount per IBAN at the merchants of one name; shared IBANs merge."""
    keys = distinct_companies(co).where(F.col("company_name") == company_name).select("company_id")
    p = payments(tx)
    per_card = (p.join(keys, p.business_id == keys.company_id, "left_semi")
                .groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("total")))
    # Rows sharing a card id are copies, so the (id, iban) pairs are one per card.
    card_iban = cards.select(F.col("id").alias("card_id"), "iban").distinct()
    return (per_card.join(card_iban, "card_id")
            .groupBy("iban").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .select("iban", mean_half_up("total", "n").alias("avg_amount")))


DEFAULT_BAND_DAYS = ("2021-04-29", "2021-07-20", "2022-03-13")


def transactions_in_band(tx: DataFrame, co: DataFrame, lo: float = 350, hi: float = 400,
                         days=DEFAULT_BAND_DAYS) -> DataFrame:
    """Transactions with lo <= amount <= hi on the listed days, with merchant details."""
    day_list = sorted(days)
    text_range = time_text_between(f"{day_list[0]} 00:00:00", f"{day_list[-1]} 23:59:59")
    p = payments(tx.where(text_range))
    hits = p.where(F.col("amt").between(F.lit(lo), F.lit(hi))
                   & F.col("day").isin([date.fromisoformat(d) for d in day_list]))
    merchants = distinct_companies(co).select("company_id", "company_name", "phone", "country")
    return (hits.join(merchants, hits.business_id == merchants.company_id)
            .select("company_name", "phone", "country", F.col("day").alias("date"),
                    round_cents("amt").alias("amount")))


def company_volume_bands(tx: DataFrame, co: DataFrame, cut: int = 400) -> DataFrame:
    """Transactions per active merchant, labelled below or at least the cut."""
    counts = merchant_totals(tx)
    names = distinct_companies(co).select("company_id", "company_name")
    return (counts.join(names, "company_id")
            .select("company_id", "company_name", F.col("n").alias("total_transactions"),
                    F.when(F.col("n") < cut, F.lit(f"below_{cut}"))
                    .otherwise(F.lit(f"plus_{cut}")).alias("total_trans_category")))


def _approved_summary(tx: DataFrame, co: DataFrame) -> DataFrame:
    approved = merchant_totals(tx, approved_only=True)
    merchants = distinct_companies(co).select("company_id", "company_name", "phone", "country")
    return (approved.join(merchants, "company_id")
            .select("company_id", "company_name", "phone", "country",
                    mean_half_up("total", "n").alias("avg_amount"), "n", "total"))


def marketing_summary(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Per merchant with approved sales: name, phone, country, mean approved amount."""
    return _approved_summary(tx, co).drop("n", "total")


def marketing_tiers(tx: DataFrame, co: DataFrame, cut: int = 250) -> DataFrame:
    """Marketing summary plus ``premium`` / ``standard`` on the unrounded mean."""
    summary = _approved_summary(tx, co)
    tier = F.when(F.col("total") > F.lit(cut) * F.col("n"), F.lit("premium")) \
        .otherwise(F.lit("standard"))
    return (summary.withColumn("client_tier", tier)
            .orderBy("client_tier", F.col("avg_amount").desc(), "company_id")
            .select("company_id", "company_name", "phone", "country", "avg_amount",
                    "client_tier"))


def country_day_transactions(tx: DataFrame, co: DataFrame, country: str = "Germany",
                             day: str = "2022-03-12") -> DataFrame:
    """All transactions of one merchant country on one day."""
    keys = distinct_companies(co).where(F.col("country") == country).select("company_id")
    p = payments(tx.where(time_text_between(f"{day} 00:00:00", f"{day} 23:59:59")))
    p = p.where(F.col("day") == F.lit(date.fromisoformat(day)))
    return (p.join(keys, p.business_id == keys.company_id, "left_semi")
            .select(F.col("id").alias("transaction_id"), "card_id",
                    F.col("business_id").alias("company_id"), F.col("ts").alias("timestamp"),
                    F.col("amt").alias("amount"),
                    F.when(F.col("approved"), 0).when(F.col("is_declined"), 1)
                    .alias("declined")))


def country_daily_sales(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Rows and total amount per merchant country and day."""
    p = payments(tx).where(F.col("day").isNotNull() & F.col("business_id").isNotNull())
    per_merchant_day = (p.groupBy(F.col("business_id").alias("company_id"), "day")
                        .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("total")))
    countries = distinct_companies(co).select("company_id", "country")
    return (per_merchant_day.join(countries, "company_id")
            .groupBy("country", F.col("day").alias("sales_date"))
            .agg(F.sum("n").alias("transactions"),
                 F.sum("total").cast(TOTAL).alias("total_sales")))


def merchant_scorecard(tx: DataFrame) -> DataFrame:
    """Volumes, approvals, declines, approved amount, decline rate and active period."""
    p = payments(tx).where(F.col("business_id").isNotNull())
    s = p.groupBy(F.col("business_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("approved"), 1)).alias("approved"),
        F.count(F.when(F.col("is_declined"), 1)).alias("declined"),
        F.coalesce(F.sum(F.when(F.col("approved"), F.col("amt"))), F.lit(0))
        .cast(TOTAL).alias("approved_amount"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"))
    both = F.col("approved") + F.col("declined")
    rate = F.when(both > 0, F.col("declined").cast("double") / both.cast("double"))
    return s.select("company_id", "transactions", "approved", "declined", "approved_amount",
                    rate.alias("decline_rate"), "first_time", "last_time")


def decline_reasons_by_merchant(tx: DataFrame) -> DataFrame:
    """Declined rows per merchant key and decline reason."""
    p = payments(tx).where("is_declined")
    return (p.groupBy(F.col("business_id").alias("company_id"), "decline_reason")
            .agg(F.count(F.lit(1)).alias("declined_count")))


def unusual_amounts(tx: DataFrame) -> DataFrame:
    """Rows more than three population standard deviations above their merchant's mean.

    The merchant statistics are one row per merchant and join back to the
    rows, which are spread so that a busy merchant fills no single task; a merchant whose amounts are all equal yields nothing, which the
    exact test ``amount * n > total`` guarantees despite floating point.
    """
    p = payments(tx).where(F.col("business_id").isNotNull()).select(
        "id", F.col("business_id").alias("company_id"), "amt")
    stats = (p.groupBy("company_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("total"),
                  F.stddev_pop(F.col("amt").cast("double")).alias("merchant_stddev"))
             .withColumn("merchant_mean", (F.col("total") / F.col("n")).cast("double")))
    joined = join_spread(p, stats, "company_id", "id")
    above = (F.col("amt") * F.col("n") > F.col("total")) & (
        F.col("amt").cast("double") > F.col("merchant_mean") + 3 * F.col("merchant_stddev"))
    return joined.where(above).select(
        "id", "company_id", F.col("amt").cast(MONEY).alias("amount"),
        "merchant_mean", "merchant_stddev")


def merchant_price_levels(tx: DataFrame, co: DataFrame) -> DataFrame:
    """Approved volume and mean ticket per merchant price position and category.

    Approved totals are reduced per merchant first, then joined to the
    merchant table and combined per (price position, category).
    """
    per_merchant = merchant_totals(tx, approved_only=True)
    merchants = distinct_companies(co).select("company_id", "merchant_price_position",
                                              "merchant_category")
    return (per_merchant.join(merchants, "company_id")
            .groupBy("merchant_price_position", "merchant_category")
            .agg(F.count(F.lit(1)).alias("merchants"), F.sum("n").alias("transactions"),
                 F.sum("total").alias("total"))
            .select("merchant_price_position", "merchant_category", "merchants", "transactions",
                    F.col("total").cast(TOTAL).alias("approved_amount"),
                    mean_half_up("total", "transactions").alias("avg_ticket")))
