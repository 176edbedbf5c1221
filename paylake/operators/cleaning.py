"""Raw-to-silver cleaning transforms.

Each transform is a narrow projection of its input: no shuffle, no row
dropped, so they pipeline straight after the scan and Parquet reads only
the columns they touch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.money import MONEY, tax_inclusive
from ..sources.raw import POSITION
from ..sources.schemas import CARD_COLUMNS, TRANSACTION_COLUMNS, USER_COLUMNS

CLEAN_TRANSACTION_COLUMNS = [
    "transaction_id", "card_id", "company_id", "timestamp", "amount", "declined",
    "product_ids", "user_id", "lat", "longitude",
]

#: The raw columns that silver transactions are made from.
READ_TRANSACTION_COLUMNS = ["id", "card_id", "business_id", "timestamp", "amount", "declined",
                            "product_ids", "user_id", "lat", "longitude"]


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Typed silver transactions, one row per raw row.

    Bad or missing amounts become 0 (so means include them), bad times and
    flags become null, and the basket becomes an array of product numbers in
    which an unreadable item is a null element.
    """
    return raw.select(
        F.col("id").alias("transaction_id"),
        "card_id",
        F.col("business_id").alias("company_id"),
        parse.event_time("timestamp").alias("timestamp"),
        parse.amount("amount").alias("amount"),
        parse.declined_flag("declined").alias("declined"),
        parse.basket_numbers("product_ids").alias("product_ids"),
        parse.whole_number("user_id", signed=False).alias("user_id"),
        parse.number("lat").alias("lat"),
        parse.number("longitude").alias("longitude"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Silver products; a price or warehouse code that does not read is null."""
    return raw.select(
        parse.whole_number("id").alias("product_id"),
        F.col("product_name").alias("name"),
        parse.plain_decimal("price").alias("price"),
        "colour",
        parse.number("weight").alias("weight"),
        parse.whole_number(F.substring("warehouse_id", 4, 1 << 30)).alias("warehouse_id"),
        "category", "brand", "cost", "launch_date",
    )


def combine_users(by_origin: dict[str, DataFrame]) -> DataFrame:
    """Union regional user files, tagged by origin, duplicates kept."""
    frames = [
        df.select(parse.whole_number("id").alias("user_id"),
                  *[c for c in USER_COLUMNS if c != "id"],
                  F.lit(origin).alias("origin"))
        for origin, df in by_origin.items()
    ]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def clean_companies(raw: DataFrame) -> DataFrame:
    """The six declared merchant columns, unchanged."""
    return raw.select("company_id", "company_name", "phone", "email", "country", "website")


def clean_cards(raw: DataFrame) -> DataFrame:
    """Cards with ``id`` renamed ``card_id`` and moved last."""
    return raw.select(*[c for c in CARD_COLUMNS if c != "id"], F.col("id").alias("card_id"))


def transaction_product_bridge(raw: DataFrame) -> DataFrame:
    """One text pair per basket piece, trimmed, repeats and bad pieces kept."""
    return raw.select(F.col("id").alias("transaction_id"),
                      F.explode(parse.basket_pieces("product_ids")).alias("product_id"))


def with_tx_date(clean: DataFrame) -> DataFrame:
    """Silver transactions plus the day used to partition the fact table."""
    return clean.withColumn("tx_date", F.to_date("timestamp"))


def redate_transactions(clean: DataFrame, as_of: str = "2023-01-01 00:00:00",
                        seed: int = 0, max_days: int = 50) -> DataFrame:
    """Move every transaction to ``as_of`` minus a pseudo-random 0..max_days days.

    The shift is a hash of the transaction id and the seed, so rows sharing an
    id move together and reruns give the same output on any partitioning.
    """
    days = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(max_days + 1))
    anchor = F.lit(datetime.fromisoformat(as_of).isoformat(sep=" ")).cast("timestamp")
    return clean.withColumn("timestamp", anchor - F.make_dt_interval(days.cast("int")))


def distinct_products(raw: DataFrame) -> DataFrame:
    """One catalogue row per numeric product id (repeated rows are copies).

    The distinct covers all columns, so a join on the id shuffles its result
    anew and Spark can split a product that many rows name.
    """
    return (raw.select(parse.whole_number("id").alias("product_id"), "product_name", "price",
                       "colour")
            .where(F.col("product_id").isNotNull()).distinct())


def basket_item_rows(raw: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per readable basket item (``product_id``), with the given columns."""
    return (raw.select(*cols, F.explode(parse.basket_items("product_ids")).alias("product_id")))


def flatten_transactions(raw_tx: DataFrame, raw_products: DataFrame) -> DataFrame:
    """One row per basket item matched to a product, with ticket and prices.

    The ticket repeats on every item of a transaction, so it must not be
    summed.  Hot products are handled by adaptive skew-join splitting.
    """
    items = basket_item_rows(
        raw_tx,
        F.col("id").alias("transaction_id"),
        parse.event_day("timestamp").alias("timestamp"),
        parse.amount("amount").alias("total_ticket"))
    products = distinct_products(raw_products).select(
        "product_id", F.col("product_name"),
        parse.plain_decimal("price").alias("product_price"))
    return (items.join(products, "product_id")
            .select("transaction_id", "timestamp", "total_ticket",
                    F.col("product_id").alias("product_sku"), "product_name", "product_price",
                    tax_inclusive("product_price").alias("product_price_tax_inc")))


def deduplicate_transactions(raw_with_position: DataFrame) -> DataFrame:
    """Keep the last delivered version of each transaction id.

    ``max_by`` over the arrival position is an ordinary aggregate, so it is
    combined map-side: an id repeated many times never gathers in one task.
    The id is the one grouped by, so joins on it find the rows dealt out already.
    """
    values = [c for c in TRANSACTION_COLUMNS if c != "id"]
    return (raw_with_position.groupBy("id")
            .agg(F.max_by(F.struct(*values), F.col(POSITION)).alias("r"))
            .select(*["id" if c == "id" else f"r.{c}" for c in TRANSACTION_COLUMNS]))


def last_delivered(raw_with_position: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables with one row per primary key: the last in file order.

    American users count as delivered after European ones, so an id in both
    files keeps its American row.  Ids that read as the same number are one key.
    """
    def last(df: DataFrame, key: Column, order: Column) -> DataFrame:
        row = F.struct(*[c for c in df.columns if c != POSITION])
        return df.groupBy(key.alias("_key")).agg(F.max_by(row, order).alias("r")).select("r.*")

    src, at = raw_with_position, F.col(POSITION)
    american = F.col("_american")
    users = last(src["european_users"].withColumn("_american", F.lit(False)).unionByName(
        src["american_users"].withColumn("_american", F.lit(True))),
        parse.whole_number("id"), F.struct(american, at))
    return {
        "transactions": last(src["transactions"], F.col("id"), at),
        "companies": last(src["companies"], F.col("company_id"), at),
        "credit_cards": last(src["credit_cards"], F.col("id"), at),
        "products": last(src["products"], parse.whole_number("id"), at),
        "european_users": users.where(~american).drop("_american"),
        "american_users": users.where(american).drop("_american"),
    }


QUARANTINE_REASONS = ["bad_amount", "bad_basket", "bad_declined", "bad_timestamp", "missing_key"]


def validation_reasons() -> Column:
    """Sorted names of the checks a raw transaction fails (empty when valid)."""
    pieces = parse.basket_pieces("product_ids")
    checks = {
        "bad_amount": ~F.coalesce(F.trim("amount").rlike(parse.PLAIN_DECIMAL_RE), F.lit(False)),
        "bad_basket": F.col("product_ids").isNotNull()
        & F.exists(pieces, lambda x: ~x.rlike(parse.WHOLE_NUMBER_RE)),
        "bad_declined": ~F.coalesce(F.trim("declined").isin("0", "1"), F.lit(False)),
        "bad_timestamp": parse.event_time("timestamp").isNull(),
        "missing_key": F.col("card_id").isNull() | F.col("business_id").isNull()
        | F.col("user_id").isNull(),
    }
    flagged = F.array(*[F.when(checks[name], F.lit(name)) for name in QUARANTINE_REASONS])
    return F.filter(flagged, lambda x: x.isNotNull())


def split_invalid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, failing rows with ``reasons``); each row lands in exactly one."""
    tagged = raw.withColumn("reasons", validation_reasons())
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    invalid = tagged.where(F.size("reasons") > 0)
    return valid, invalid


def quarantine_invalid_transactions(raw: DataFrame) -> DataFrame:
    """``id`` and ``reasons`` of every raw row that fails validation."""
    return split_invalid(raw)[1].select("id", "reasons")


__all__ = [
    "CLEAN_TRANSACTION_COLUMNS", "MONEY", "READ_TRANSACTION_COLUMNS", "clean_transactions", "clean_products",
    "combine_users", "clean_companies", "clean_cards", "transaction_product_bridge",
    "with_tx_date", "redate_transactions", "distinct_products", "basket_item_rows",
    "flatten_transactions", "deduplicate_transactions", "last_delivered",
    "validation_reasons", "split_invalid", "quarantine_invalid_transactions",
]
