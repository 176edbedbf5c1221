"""Primary- and foreign-key checks.

Every check is an aggregate over the key (combined map-side) followed by an
anti join of distinct keys, so a hot key costs one row per task and the
joins carry distinct values only.  Only the violation rows are produced;
nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse

VIOLATION_SCHEMA = "table_name string, column_name string, kind string, key_value string, " \
                   "occurrences bigint"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def users_keys(eu: DataFrame, am: DataFrame) -> DataFrame:
    """User ids of both regional files together, one row per file row."""
    return eu.select("id").unionByName(am.select("id"))


#: Foreign keys: (child table, child column) -> (parent table, parent column).
RELATIONS = {
    ("transactions", "business_id"): ("companies", "company_id"),
    ("transactions", "card_id"): ("credit_cards", "id"),
    ("transactions", "user_id"): ("users", "id"),
    ("credit_cards", "user_id"): ("users", "id"),
    ("transactions", "product_ids"): ("products", "id"),
    ("card_changes", "card_id"): ("credit_cards", "id"),
}
PRIMARY_KEYS = {"transactions": "id", "companies": "company_id", "credit_cards": "id",
                "users": "id", "products": "id"}


def _entry(kind: str, column: str, value) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column_name"),
                    value.alias("k"))


def _counted(keys: DataFrame) -> DataFrame:
    """The values of a single column with the rows that hold each."""
    return keys.toDF("k").groupBy("k").agg(F.count(F.lit(1)).alias("occurrences"))


def _labelled(counts: DataFrame, table: str, column: str) -> DataFrame:
    return counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                         "k", "occurrences")


def primary_key_counts(src: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, k, occurrences`` of every primary-key value, null included."""
    tables = dict(src, users=users_keys(src["european_users"], src["american_users"]))
    return union_all([_labelled(_counted(tables[table].select(key)), table, key)
                      for table, key in PRIMARY_KEYS.items()])


def foreign_key_counts(src: dict[str, DataFrame], with_card_changes: bool = True) -> DataFrame:
    """``table_name, column_name, k, occurrences`` of every foreign-key value, null included.

    Each column is counted alone, so only the values of that column are read.
    Baskets count by trimmed, non-blank item; pieces are trimmed after a first
    count, when few are left.
    """
    frames = []
    for table, column in RELATIONS:
        if table == "card_changes" and not with_card_changes:
            continue
        if column == "product_ids":
            pieces = _counted(src[table].select(F.explode(F.split(column, ",", -1))))
            counts = pieces.groupBy(F.trim("k").alias("k")).agg(
                F.sum("occurrences").alias("occurrences")).where("k != ''")
        else:
            counts = _counted(src[table].select(column))
        frames.append(_labelled(counts, table, column))
    return union_all(frames)


def _relations(spark) -> DataFrame:
    rows = [(c, cc, p, pc) for (c, cc), (p, pc) in RELATIONS.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, "
                                       "parent_table string, parent_column string")


def parent_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Existing parent keys, labelled with each child relation that may point at them.

    Parent tables are scanned once each; the six-row relation list is
    broadcast, as its size is fixed.
    """
    parents = union_all([
        src["companies"].select(F.lit("companies").alias("parent_table"),
                                F.lit("company_id").alias("parent_column"),
                                F.col("company_id").alias("k")),
        src["credit_cards"].select(F.lit("credit_cards").alias("parent_table"),
                                   F.lit("id").alias("parent_column"), F.col("id").alias("k")),
        users_keys(src["european_users"], src["american_users"]).select(
            F.lit("users").alias("parent_table"), F.lit("id").alias("parent_column"),
            F.col("id").alias("k")),
        src["products"].select(F.lit("products").alias("parent_table"),
                               F.lit("id").alias("parent_column"), F.col("id").alias("k")),
    ]).where(F.col("k").isNotNull())
    relations = F.broadcast(_relations(src["transactions"].sparkSession))
    return (parents.join(relations, ["parent_table", "parent_column"])
            .select("table_name", "column_name", "k").distinct())


def primary_key_violations(src: dict[str, DataFrame]) -> DataFrame:
    """Primary-key counts that are a ``violation``: 'null' or 'duplicate'."""
    return primary_key_counts(src).where("k IS NULL OR occurrences > 1").withColumn(
        "violation", F.when(F.col("k").isNull(), "null").otherwise("duplicate"))


def foreign_key_violations(src: dict[str, DataFrame], with_card_changes: bool = True) -> DataFrame:
    """Foreign-key counts without a parent, null included; their ``violation`` is 'orphan'."""
    return foreign_key_counts(src, with_card_changes).join(
        parent_keys(src), ["table_name", "column_name", "k"], "left_anti").withColumn(
        "violation", F.lit("orphan"))


def duplicate_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Key values found on two or more rows, per keyed table."""
    return (primary_key_violations(src).where(F.col("violation") == "duplicate")
            .select("table_name", F.col("k").alias("key_value"), "occurrences"))


def null_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Rows without a key, per keyed table (a row even when 0)."""
    spark = src["transactions"].sparkSession
    tables = spark.createDataFrame([(t,) for t in PRIMARY_KEYS], "table_name string")
    nulls = (primary_key_counts(src).where(F.col("k").isNull())
             .select("table_name", F.col("occurrences").alias("n")))
    return (tables.join(nulls, "table_name", "left")
            .select("table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("null_key_rows")))


def orphan_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Foreign values pointing to no parent, per relation; a null value once."""
    return (foreign_key_violations(src)
            .select(F.concat_ws(".", "table_name", "column_name").alias("relation"),
                    F.col("k").alias("key_value")))


def audit_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Every primary- and foreign-key violation, one row each."""
    return (primary_key_violations(src)
            .unionByName(foreign_key_violations(src, with_card_changes=False))
            .select("table_name", "column_name", F.col("violation").alias("kind"),
                    F.col("k").alias("key_value"), "occurrences"))


def add_missing_parents(updates: DataFrame, cards: DataFrame, companies: DataFrame) -> DataFrame:
    """Card and merchant keys named by inserts but not on file."""
    inserts = updates.where(F.col("op") == "insert")
    missing_cards = (inserts.select(F.col("card_id").alias("k")).where(F.col("k").isNotNull())
                     .distinct().join(cards.select(F.col("id").alias("k")).distinct(), "k",
                                      "left_anti")
                     .select(F.lit("credit_cards").alias("table_name"),
                             F.col("k").alias("key_value")))
    missing_companies = (inserts.select(F.col("business_id").alias("k"))
                         .where(F.col("k").isNotNull()).distinct()
                         .join(companies.select(F.col("company_id").alias("k")).distinct(), "k",
                               "left_anti")
                         .select(F.lit("companies").alias("table_name"),
                                 F.col("k").alias("key_value")))
    return missing_cards.unionByName(missing_companies)


#: Parent tables with their key, as :func:`delete_parents` knows them.
PARENTS = {"companies": "company_id", "credit_cards": "id", "users": "id", "products": "id"}


def delete_parents(src: dict[str, DataFrame], requests: DataFrame | None = None) -> DataFrame:
    """What becomes of requests to delete merchants, cards, users and products.

    ``requests`` has ``table_name, key_value``; by default every key on file.
    ``used_by`` counts the transactions that name the key, and for users also
    their cards, but for those that these requests delete.  A request is
    ``unknown`` if the key is not on file, ``refused`` if something uses it, and
    else ``deleted``.  Uses are counted per key before they meet the requests.
    """
    tx, cards = src["transactions"], src["credit_cards"]
    tables = dict(src, users=users_keys(src["european_users"], src["american_users"]))
    on_file = union_all([tables[name].select(F.lit(name).alias("table_name"),
                                             F.col(key).alias("key_value"))
                         for name, key in PARENTS.items()]).where("key_value IS NOT NULL").distinct()
    asked = on_file if requests is None else requests.select("table_name", "key_value").distinct()
    items = F.array_distinct(F.coalesce(parse.basket_pieces("product_ids"),
                                        F.array().cast("array<string>")))
    named = [_entry("", table, F.col(column)) for table, column in (
        ("companies", "business_id"), ("credit_cards", "card_id"), ("users", "user_id"))]
    uses = (tx.select(F.explode(F.concat(F.array(*named), F.transform(
        items, lambda x: _entry("", "products", x)))).alias("e"))
        .groupBy(F.col("e.column_name").alias("table_name"), F.col("e.k").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("used_by")))
    counted = asked.join(on_file.withColumn("known", F.lit(True)), ["table_name", "key_value"],
                         "left").join(uses, ["table_name", "key_value"], "left")
    gone = counted.where("table_name = 'credit_cards' AND known AND used_by IS NULL").select(
        F.col("key_value").alias("id"))
    owners = cards.select("id", "user_id").distinct().join(gone, "id", "left_anti").groupBy(
        F.lit("users").alias("table_name"), F.col("user_id").alias("key_value")).agg(
        F.countDistinct("id").alias("cards"))
    used = F.coalesce("used_by", F.lit(0)) + F.coalesce("cards", F.lit(0))
    return counted.join(owners, ["table_name", "key_value"], "left").select(
        "table_name", "key_value", used.alias("used_by"),
        F.when(F.col("known").isNull(), "unknown").when(used > 0, "refused").otherwise("deleted")
        .alias("outcome"))


def key_only_rows(keys: DataFrame, table: DataFrame, key_col: str) -> DataFrame:
    """Rows holding only the key, every other column null, in the table's layout."""
    return keys.select(*[F.col("key_value").alias(c) if c == key_col
                         else F.lit(None).cast(table.schema[c].dataType).alias(c)
                         for c in table.columns])


# -- the publishing gate over silver tables ---------------------------------------

def _orphan_counts(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Distinct child values (``k``) without a parent, with the rows holding each."""
    counts = child.groupBy("k").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.join(parent.distinct(), "k", "left_anti")


def silver_violations(silver: dict[str, DataFrame]) -> DataFrame:
    """Blocking key violations of candidate silver tables.

    Primary keys must be present and unique; non-null foreign values must
    have a parent.  Null foreign values are allowed.
    """
    tx = silver["transactions_clean"]
    pks = {
        "transactions_clean": tx.select(F.col("transaction_id").cast("string").alias("k")),
        "companies_clean": silver["companies_clean"].select(F.col("company_id").alias("k")),
        "credit_cards_clean": silver["credit_cards_clean"].select(F.col("card_id").alias("k")),
        "users_combined": silver["users_combined"].select(F.col("user_id").cast("string").alias("k")),
        "products_clean": silver["products_clean"].select(F.col("product_id").cast("string")
                                                          .alias("k")),
    }
    frames = []
    for table, df in pks.items():
        counts = df.groupBy("k").agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(counts.where(F.col("k").isNull() | (F.col("occurrences") > 1))
                      .select(F.lit(f"pk:{table}").alias("relation"),
                              F.col("k").alias("key_value"), "occurrences"))
    fks = [
        ("transactions_clean.company_id", tx.select(F.col("company_id").alias("k")),
         pks["companies_clean"]),
        ("transactions_clean.card_id", tx.select(F.col("card_id").alias("k")),
         pks["credit_cards_clean"]),
        ("transactions_clean.user_id", tx.select(F.col("user_id").cast("string").alias("k")),
         pks["users_combined"]),
        ("credit_cards_clean.user_id",
         silver["credit_cards_clean"].select(
             F.coalesce(parse.whole_number("user_id", signed=False).cast("string"),
                        F.col("user_id")).alias("k")),
         pks["users_combined"]),
        ("transactions_clean.product_ids",
         tx.select(F.explode("product_ids").alias("k")).select(F.col("k").cast("string")),
         pks["products_clean"]),
    ]
    for rel, child, parent in fks:
        frames.append(_orphan_counts(child.where(F.col("k").isNotNull()),
                                     parent.where(F.col("k").isNotNull()))
                      .select(F.lit(f"fk:{rel}").alias("relation"), F.col("k").alias("key_value"),
                              "occurrences"))
    return union_all(frames)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blanks, distinct values, shortest and longest text.

    Columns become (column, value) rows that are counted map-side, so a value
    that fills a column costs one row per task, and distinct counts are exact.
    A column without values, or of an empty table, still has its row.
    """
    profiles = []
    for name, table in tables.items():
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in table.columns]))
        counted = table.select(cells.alias("cell")).select("cell.*").groupBy(
            "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        columns = table.sparkSession.createDataFrame(
            [(c, None, 0) for c in table.columns], "column_name string, value string, n long")
        size, blank = F.length("value"), F.trim("value") == ""
        profiles.append(counted.unionByName(columns).groupBy("column_name").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.min(size).alias("min_length"), F.max(size).alias("max_length"))
            .select(F.lit(name).alias("table_name"), "*"))
    return union_all(profiles)
