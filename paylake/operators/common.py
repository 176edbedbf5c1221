"""Shared projections of the raw tables used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse


def payments(raw_tx: DataFrame, *extra: str) -> DataFrame:
    """Transactions with parsed fields next to the raw text ones.

    Adds ``amt`` (decimal cents, bad values 0), ``approved`` and ``is_declined``
    (booleans on the trimmed flag), ``ts`` (valid time or null) and ``day``.
    Catalyst prunes whatever a report does not use.
    """
    return raw_tx.select(
        "id", "card_id", "business_id", "user_id", "timestamp", "declined", "product_ids",
        "decline_reason", *extra,
        parse.amount("amount").alias("amt"),
        parse.is_approved("declined").alias("approved"),
        parse.is_declined("declined").alias("is_declined"),
        parse.event_time("timestamp").alias("ts"),
    ).withColumn("day", F.to_date("ts"))


def time_text_between(lo: str, hi: str, col: str = "timestamp") -> Column:
    """Text range that every valid time in [lo, hi] satisfies.

    Valid times have a fixed layout, so text order is time order.  The range
    is a plain column comparison, which Parquet can check against row-group
    statistics; the parsed time is still tested afterwards.
    """
    return (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))


def distinct_companies(raw_co: DataFrame) -> DataFrame:
    """One row per company_id.

    Rows that share a company_id are copies, so a distinct over all columns
    (a hash aggregate, combined map-side) leaves one row per key.
    """
    return raw_co.distinct()


def distinct_users(eu: DataFrame, am: DataFrame) -> DataFrame:
    """Users of both regional files, each distinct row once, tagged by origin.

    An id found in both files is two users.  ``user_num`` is the id read as a
    whole number, the key transactions join on.
    """
    both = (eu.withColumn("origin", F.lit("european"))
            .unionByName(am.withColumn("origin", F.lit("american"))))
    # Rows sharing an id within a file are copies, so distinct keeps one per (id, origin).
    return both.distinct().withColumn("user_num", parse.whole_number("id", signed=False))


def merchant_keys(tx: DataFrame, col: str = "business_id") -> DataFrame:
    """Distinct merchant keys seen in transactions.

    Computed as an aggregate, so duplicates collapse map-side before the
    shuffle and a merchant with a huge share of rows costs one row per task.
    """
    return tx.select(F.col(col).alias("company_id")).where(F.col("company_id").isNotNull()).distinct()


def mean_key(num_cents: Column, den: Column) -> Column:
    """An exact sort key for ``num_cents / den``: equal keys mean equal means.

    Long division in three steps gives the whole part and 36 decimal places.
    Different means over fewer than 10^18 rows each differ by more than that.
    """
    rest, rows = num_cents.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    parts = []
    for step in ("whole", "places", "more_places"):
        left = F.pmod(rest, rows)
        parts.append(((rest - left) / rows).cast("decimal(38,0)").alias(step))
        rest = (left * F.lit(10 ** 18).cast("decimal(38,0)")).cast("decimal(38,0)")
    return F.struct(*parts)


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str,
                parts: int = 32) -> DataFrame:
    """Join rows to a table with one row per key, each key's rows over ``parts`` tasks.

    A table that was just aggregated by the key is already dealt out by it, and
    then Spark cannot split a key that holds a large share of the rows.  So the
    rows of a key are parted by ``spread_by``, and its one row is repeated for
    every part.  Rows with a null key drop out.
    """
    copies = per_key.withColumn("_part", F.explode(F.expr(f"sequence(0, {parts - 1})")))
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    return rows.withColumn("_part", part).join(copies, [key, "_part"]).drop("_part")
