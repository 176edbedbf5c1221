"""Maintenance jobs: summaries kept current, exports, schema checks, read-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..operators import changes, cleaning, products, quality
from ..operators.common import payments
from ..sources.schemas import TRANSACTION_COLUMNS
from .store import TableStore


#: Header line, and values written and read back exactly (no space trimming).
CSV_EXACT = {"header": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def transaction_id_scan(stored: DataFrame) -> DataFrame:
    """Only the id column; on Parquet the scan reads that one column."""
    return stored.select("id")


def transaction_lookup(tx: DataFrame, ids: DataFrame | list[str]) -> DataFrame:
    """Rows whose id is listed (exact text), all copies included."""
    if isinstance(ids, list):
        return tx.where(F.col("id").isin(ids))
    return tx.join(ids.select("id").distinct(), "id", "left_semi")


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, in no set order; Spark stops reading once it has them."""
    return df.limit(n)


def describe_layer(spark: SparkSession, store: TableStore, layer: str,
                   names: tuple[str, ...]) -> DataFrame:
    """Column names and types of stored tables, read from their Parquet schemas."""
    rows = []
    for name in names:
        schema = store.read(layer, name).schema
        for i, field in enumerate(schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, "
                                       "data_type string")


def export_product_ranking(spark: SparkSession, tx: DataFrame, raw_products: DataFrame,
                           path: str) -> DataFrame:
    """Write the ranking as CSV with a header, best sellers first; return it read back.

    The global sort is a range shuffle, so the files are in order and each is
    sorted; reading them in name order returns the ranking in order.
    """
    ranking = products.product_sales_ranking(tx, raw_products)
    (ranking.orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
     .write.mode("errorifexists").options(**CSV_EXACT).csv(path))
    return (spark.read.schema(ranking.schema).options(**CSV_EXACT).csv(path)
            .orderBy(F.col("total_sold").desc(), F.col("product_id").asc()))


def refresh_daily_sales(spark: SparkSession, raw_with_position: DataFrame, updates: DataFrame,
                        store: TableStore, layer: str = "gold") -> DataFrame:
    """Build the daily summary, apply the change log, correct only the touched days.

    Only rows of changed ids, and of repeated ones that collapse when the log is
    applied, can alter a day.  Their amounts are added up before and after, and
    the summary moves by the difference.  No other value of a row is looked at.
    """
    raw = raw_with_position.drop("_position")
    store.write(layer, "daily_sales", day_totals(raw))
    ids = (updates.select("id")
           .unionByName(raw.groupBy("id").count().where("count > 1").select("id")).distinct())
    before = _times_and_amounts(raw_with_position).join(ids, "id", "left_semi")
    after = changes.apply_transaction_changes(before, _times_and_amounts(
        changes.distinct_changes(updates)))
    store.write(layer, "daily_sales", corrected_totals(store.read(layer, "daily_sales"), before,
                                                       after))
    return store.read(layer, "daily_sales").select("sales_date", "total_sales")


def _times_and_amounts(tx: DataFrame) -> DataFrame:
    """The rows with only what day totals need; the other transaction columns are null."""
    unused = set(TRANSACTION_COLUMNS) - {"id", "timestamp", "amount"}
    return tx.withColumns({c: F.lit(None).cast("string") for c in unused})


def day_totals(tx: DataFrame) -> DataFrame:
    """``sales_date, total_sales, payments`` of raw transactions with a valid time."""
    return (payments(tx).where(F.col("day").isNotNull()).groupBy(F.col("day").alias("sales_date"))
            .agg(F.sum("amt").cast(TOTAL).alias("total_sales"),
                 F.count(F.lit(1)).alias("payments")))


def corrected_totals(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored day totals moved by what some rows add up to after a change, less before.

    A day without any payment left disappears.
    """
    less = day_totals(before).select("sales_date", -F.col("total_sales"), -F.col("payments"))
    return (stored.union(day_totals(after)).union(less).groupBy("sales_date")
            .agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"),
                 F.sum("payments").alias("payments")).where("payments > 0"))


def refresh_daily_sales_batch(store: TableStore, layer: str, batch: DataFrame,
                              batch_id: int) -> None:
    """Correct the stored day totals for one delivery of the change log, exactly once.

    The rows of the ids it names are folded twice, with the log as known so far
    and with the delivery added.  So a change that comes late still counts in
    its place, and the summary ends up the same for any order of deliveries.
    """
    if store.marker_value(layer, "_batch_daily_sales") >= batch_id:
        return
    new = unseen_changes(store, layer, "transaction_changes",
                         changes.distinct_changes(batch)).select(*CHANGE_COLUMNS)
    log = store.appended(layer, "transaction_changes", new)
    new = store.spark.read.parquet(log["path"].split(",")[-1])
    ids = new.select("id").distinct()
    rows = store.read(layer, "transactions_base").join(ids, "id", "left_semi")
    after = changes.fold_changes(rows, store.frame(log).join(ids, "id", "left_semi"))
    before = rows
    if store.exists(layer, "transaction_changes"):
        known = store.read(layer, "transaction_changes").join(ids, "id", "left_semi")
        before = changes.fold_changes(rows, known)
    totals = corrected_totals(store.read(layer, "daily_sales"), before, after)
    store.publish(layer, [log, store.stage(layer, "daily_sales", totals),
                          store.marker("_batch_daily_sales", batch_id)])


CHANGE_COLUMNS = ["change_id", "op", "received_at", *TRANSACTION_COLUMNS]


def current_transactions(store: TableStore, layer: str) -> DataFrame:
    """The transactions as of the last applied change: base folded with the changes.

    Readers fold at read time (an aggregate per changed id and one join), so
    applying a batch only appends its change rows instead of rewriting the
    table; ``compact_transactions`` folds them into a new base.
    """
    base = store.read(layer, "transactions_base")
    if store.exists(layer, "transaction_changes"):
        return changes.fold_changes(base, store.read(layer, "transaction_changes"))
    return base


def unseen_changes(store: TableStore, layer: str, name: str, rows: DataFrame) -> DataFrame:
    """Rows whose change id the stored table does not hold yet."""
    if not store.exists(layer, name):
        return rows
    return rows.join(store.read(layer, name).select("change_id").distinct(), "change_id",
                     "left_anti")


def apply_change_batch(store: TableStore, layer: str, batch: DataFrame,
                       batch_id: int | None = None) -> bool:
    """Apply one batch of the change log, exactly once, by appending it.

    A change is known by its change id, so repeat deliveries add nothing, while
    a change that arrives after newer ones still takes its place in the order
    of the log.  A stream also passes its ``batch_id``; one already recorded is
    skipped whole.  Inserts naming unknown cards or merchants add key-only
    parent rows, and updates or deletes that find no row are reported in
    ``ignored_changes``.  Everything is published in one manifest, so a stop
    part way leaves the previous state.
    """
    if batch_id is not None and store.marker_value(layer, "_batch_transactions") >= batch_id:
        return False
    changes_now = unseen_changes(store, layer, "transaction_changes",
                          changes.distinct_changes(batch).select(*CHANGE_COLUMNS)) \
        .select(*CHANGE_COLUMNS)
    # Only the ids this batch names matter for what it finds present.
    present = current_transactions(store, layer).select("id") \
        .join(changes_now.select("id").distinct(), "id", "left_semi")
    ignored = unseen_changes(store, layer, "ignored_changes",
                      changes.ignored_changes(present, changes_now))
    entries = [store.appended(layer, "transaction_changes", changes_now),
               store.appended(layer, "ignored_changes",
                              ignored.select("change_id", "op", "received_at", "id"))]
    cards_t, companies_t = store.read(layer, "credit_cards"), store.read(layer, "companies")
    missing = quality.add_missing_parents(changes_now, cards_t, companies_t)
    entries.append(store.appended(layer, "credit_cards", quality.key_only_rows(
        missing.where(F.col("table_name") == "credit_cards"), cards_t, "id")))
    entries.append(store.appended(layer, "companies", quality.key_only_rows(
        missing.where(F.col("table_name") == "companies"), companies_t, "company_id")))
    if batch_id is not None:
        entries.append(store.marker("_batch_transactions", batch_id))
    store.publish(layer, entries)
    return True


def compact_transactions(store: TableStore, layer: str) -> None:
    """Fold the appended changes into a new base and keep only those that still count.

    Per id these are the last change and the last insert or delete.  An older
    change that arrives later is weighed against them and changes the outcome
    only if it would have done so in its proper place.
    """
    if not store.exists(layer, "transaction_changes"):
        return
    log = store.read(layer, "transaction_changes")
    merged = store.stage(layer, "transactions_base", current_transactions(store, layer))
    kept = store.stage(layer, "transaction_changes", changes.deciding_changes(log))
    store.publish(layer, [merged, kept])


def ensure_change_targets(store: TableStore, layer: str, raw_with_position: DataFrame,
                          cards: DataFrame, companies: DataFrame) -> None:
    """Publish the start tables for change merging once: last delivered row per id."""
    if store.exists(layer, "transactions_base"):
        return
    store.publish(layer, [
        store.stage(layer, "transactions_base",
                    cleaning.deduplicate_transactions(raw_with_position)),
        store.stage(layer, "credit_cards", cards),
        store.stage(layer, "companies", companies)])


def apply_transaction_changes_job(store: TableStore, raw_with_position: DataFrame,
                                  updates: DataFrame, cards: DataFrame, companies: DataFrame,
                                  layer: str = "silver") -> DataFrame:
    """Merge a change log into the stored transactions; a log applied before changes nothing."""
    ensure_change_targets(store, layer, raw_with_position, cards, companies)
    apply_change_batch(store, layer, updates)
    compact_transactions(store, layer)
    return store.read(layer, "transactions_base")
