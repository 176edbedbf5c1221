"""Customer reports.

Transactions are reduced per user (counts, sums, or the first few purchases
via a group limit) before they are joined with the user files, so the join
never carries raw transaction rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.money import MONEY, TOTAL, mean_half_up
from .common import distinct_users, payments


def _full_name():
    # concat is null when either part is null.
    return F.concat(F.col("name"), F.lit(" "), F.col("surname")).alias("full_name")


def _with_user_num(tx: DataFrame) -> DataFrame:
    return payments(tx).withColumn("user_num", parse.whole_number("user_id", signed=False)) \
        .where(F.col("user_num").isNotNull())


def frequent_users(tx: DataFrame, eu: DataFrame, am: DataFrame, more_than: int = 80) -> DataFrame:
    """Users with strictly more than ``more_than`` transactions (ids as exact text)."""
    counts = (tx.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than))
    users = distinct_users(eu, am)
    return (users.join(counts, users.id == counts.user_id)
            .select(F.col("id").alias("user_id"), "name", "surname", "origin"))


def vip_customers(tx: DataFrame, eu: DataFrame, am: DataFrame, over: int = 500) -> DataFrame:
    """Users whose approved spend is strictly above ``over``."""
    spend = (_with_user_num(tx).where("approved").groupBy("user_num")
             .agg(F.count(F.lit(1)).alias("num_purchases"), F.sum("amt").alias("total"),
                  F.max("amt").alias("max_purchase"))
             .where(F.col("total") > F.lit(over)))
    users = distinct_users(eu, am)
    return (spend.join(users, "user_num")
            .select(F.col("user_num").alias("user_id"), "origin", _full_name(), "email",
                    "num_purchases", mean_half_up("total", "num_purchases").alias("avg_ticket"),
                    F.col("max_purchase").cast(MONEY).alias("max_purchase"),
                    F.col("total").cast(MONEY).alias("total_spent")))


def _first_purchases(tx: DataFrame, n: int) -> DataFrame:
    """The first ``n`` timed purchases per user (time, then id ascending)."""
    timed = _with_user_num(tx).where(F.col("ts").isNotNull())
    # Rows repeated with a different amount tie on (time, id); the amount and
    # the flag text break such ties so the choice does not depend on the plan.
    w = Window.partitionBy("user_num").orderBy("ts", "id", "amt", "declined")
    return timed.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def first_purchases(tx: DataFrame, eu: DataFrame, am: DataFrame, n: int = 3) -> DataFrame:
    """Per user: the n-th purchase's day and amount and the mean of the first n."""
    first = _first_purchases(tx, n).groupBy("user_num").agg(
        F.max(F.when(F.col("rn") == n, F.col("day"))).alias("third_purchase_date"),
        F.max(F.when(F.col("rn") == n, F.col("amt"))).alias("third_purchase_amount"),
        F.count(F.lit(1)).alias("k"), F.sum("amt").alias("total"))
    users = distinct_users(eu, am)
    return (first.join(users, "user_num")
            .select(F.col("user_num").alias("user_id"), "origin", _full_name(), "email",
                    "third_purchase_date",
                    F.col("third_purchase_amount").cast(MONEY).alias("third_purchase_amount"),
                    mean_half_up("total", "k").alias("avg_first_three_trans")))


def nth_purchase_lifetime_average(tx: DataFrame, eu: DataFrame, am: DataFrame,
                                  n: int = 3) -> DataFrame:
    """The n-th purchase beside the user's lifetime mean; users with fewer are absent.

    The lifetime mean is its own aggregate, joined on the user, so the group
    limit on the purchase ranking stays in place.
    """
    nth = _first_purchases(tx, n).where(F.col("rn") == n).select(
        "user_num", F.col("day").alias("third_purchase_date"),
        F.col("amt").cast(MONEY).alias("third_purchase_amount"))
    lifetime = _with_user_num(tx).groupBy("user_num").agg(
        F.count(F.lit(1)).alias("k"), F.sum("amt").alias("total"))
    users = distinct_users(eu, am)
    return (nth.join(lifetime, "user_num").join(users, "user_num")
            .select(F.col("user_num").alias("user_id"), "origin", _full_name(), "email",
                    "third_purchase_date", "third_purchase_amount",
                    mean_half_up("total", "k").alias("lifetime_avg_amount")))


def user_spend_summary(tx: DataFrame) -> DataFrame:
    """Per numeric user id: purchases, approved purchases and spend, first and last time."""
    return _with_user_num(tx).groupBy(F.col("user_num").alias("user_id")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count(F.when(F.col("approved"), 1)).alias("approved_purchases"),
        F.coalesce(F.sum(F.when(F.col("approved"), F.col("amt"))), F.lit(0))
        .cast(TOTAL).alias("approved_spend"),
        F.min("ts").alias("first_purchase"), F.max("ts").alias("last_purchase"))


def monthly_sales_by_origin(tx: DataFrame, eu: DataFrame, am: DataFrame) -> DataFrame:
    """Approved rows and amount per calendar month and user origin."""
    per_user_month = (_with_user_num(tx).where(F.col("approved") & F.col("ts").isNotNull())
                      .groupBy("user_num", F.trunc("day", "month").alias("month"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("total")))
    users = distinct_users(eu, am).select("user_num", "origin")
    return (per_user_month.join(users, "user_num")
            .groupBy("month", "origin")
            .agg(F.sum("n").alias("transactions"), F.sum("total").cast(TOTAL).alias("total_amount")))


def purchase_retention(tx: DataFrame) -> DataFrame:
    """Share of each month's new buyers that buys again in each later month.

    A user belongs to the month of their first approved purchase.  Rows shrink
    to one per user and month before they are compared, so a user with a large
    share of all rows costs one row per task.
    """
    months = (_with_user_num(tx).where(F.col("approved") & F.col("ts").isNotNull())
              .select("user_num", F.trunc("day", "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("user_num"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.withColumn("cohort_month", cohort)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone in a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))
