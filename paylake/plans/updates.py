"""Published silver and gold brought up to date with changes, without a full refresh.

A batch of changes touches some transaction ids.  Their rows before and after
the change are all that differs, and everything else follows from these two:
the days that hold such a row are written anew and replace the stored ones,
units sold move by the difference of the two, and cards that either names get
their status again.  Tables of merchants, cards, users and products are small
beside the transactions and are written whole.

All tables are staged first.  Then one manifest notes what belongs where, and
the layers take it over.  A run that stops before that has changed nothing; one
that stops later is finished by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import whole_number
from ..operators import cards, changes, cleaning, quality
from . import gold, layers
from .maintenance import CHANGE_COLUMNS, unseen_changes
from .store import TableStore

#: The layer that notes an update on its way into the others, and the one with the applied logs.
PLANNED, LOGS = "update_in_progress", "applied_changes"

#: Column of each gold table that its control total adds up.
TOTALS = {"marketing_kpis": "avg_amount", "product_sales_ranking": "total_sold",
          "fact_transactions": "amount", "daily_sales": "total_sales",
          "transactions_flat": "product_price",
          "credit_card_status": "CASE WHEN card_status = 'inactive' THEN 1 END"}


def update_layers(store: TableStore, updates: DataFrame, card_changes: DataFrame) -> bool:
    """Carry a transaction change log and card corrections into silver and gold.

    The layers must come from :func:`layers.refresh_all_layers` with repaired
    silver.  Each change counts once by its id, and in its place even if later
    ones came before.  Returns false, with nothing changed, if there is no new
    change or if the keys would not hold.
    """
    _take_over(store)
    new = unseen_changes(store, LOGS, "change_ids", changes.distinct_changes(updates)
                         .select(*CHANGE_COLUMNS)).select(*CHANGE_COLUMNS)
    corrections = unseen_changes(store, LOGS, "cards", card_changes.distinct()) \
        .select(*card_changes.columns)
    if new.isEmpty() and corrections.isEmpty():
        return False
    logs = [store.appended(LOGS, "cards", corrections), _deciding_log(store, new),
            store.appended(LOGS, "change_ids", new.select("change_id"))]

    silver = {name: store.read("silver", name) for name in layers.SILVER_TABLES}
    before, after = _changed_rows(store, silver["transactions_clean"], store.frame(logs[1]), new)
    days = [r[0] for r in before.select("tx_date").union(after.select("tx_date")).distinct()
            .select(F.coalesce(F.col("tx_date").cast("string"), F.lit(""))).collect()]
    on_days = F.coalesce(F.col("tx_date").cast("string"), F.lit("")).isin(days)
    kept = silver["transactions_clean"].where(on_days).join(
        before.select("transaction_id"), "transaction_id", "left_anti")
    tx = store.with_days("silver", "transactions_clean",
                         kept.unionByName(after).select(after.columns), days, **layers.FACT_BY_DAY)
    planned = {"silver": [tx, *_parents(store, silver, store.frame(logs[0]), store.frame(tx),
                                        before, after)]}

    candidates = {e["table_name"]: store.frame(e) for e in planned["silver"]}
    violations = store.stage("reports", "silver_key_violations", quality.silver_violations(
        dict(candidates, transactions_clean=after)))
    store.publish("reports", [violations])
    if violations["row_count"]:
        return False
    planned["gold"] = [dict(tx, table_name="fact_transactions"),
                       *_gold(store, candidates, on_days, days, before, after)]
    store.publish(PLANNED, [dict(e, table_name=f"{layer}.{e['table_name']}")
                            for layer, entries in [*planned.items(), (LOGS, logs)]
                            for e in entries], replace_all=True)
    _take_over(store)
    return True


def _take_over(store: TableStore) -> None:
    """Publish the tables of a planned update; doing it again changes nothing."""
    planned = {name: e for name, e in store.current(PLANNED).items() if e["path"]}
    if not planned:
        return

    def entries(layer: str) -> list[dict]:
        return [dict(e, table_name=name.split(".")[1]) for name, e in planned.items()
                if name.split(".")[0] == layer]

    store.publish("silver", entries("silver"))
    kpis = layers.create_marketing_view(store.spark, store)  # a view over silver
    store.publish("gold", [*entries("gold"), store.marker("marketing_kpis", kpis.count())])
    store.publish(LOGS, entries(LOGS))
    store.publish(PLANNED, [store.marker("none", 0)], replace_all=True)


def _deciding_log(store: TableStore, new: DataFrame) -> dict:
    """Stage the applied log with the new changes; only changes that can still count stay."""
    old = store.read(LOGS, "transactions") if store.exists(LOGS, "transactions") else new.limit(0)
    return store.stage(LOGS, "transactions", changes.deciding_changes(old.unionByName(new)))


def _changed_rows(store: TableStore, tx: DataFrame, log: DataFrame,
                  new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver rows of the newly changed ids, as they are and as they will be."""
    ids = new.select("id").distinct()
    before = store.frame(store.stage("work", "before", tx.join(
        ids.withColumnRenamed("id", "transaction_id"), "transaction_id", "left_semi")))
    present = before.select(F.col("transaction_id").alias("id"), F.lit(True).alias("present"))
    # A change without an id is no one's; it must reach the key gate.
    changed = ids.withColumnRenamed("id", "changed")
    last = changes.last_changes(log.join(changed, F.col("id").eqNullSafe(F.col("changed")),
                                         "left_semi")).join(present, "id", "left")
    stands = (F.col("last_set_op") == "insert") | (F.col("last_set_op").isNull() & F.col("present"))
    after = cleaning.with_tx_date(cleaning.clean_transactions(last.where(stands).select("last_row.*")))
    return before, store.frame(store.stage("work", "after", after))


def _parents(store: TableStore, silver: dict[str, DataFrame], corrections: DataFrame,
             tx: DataFrame, before: DataFrame, after: DataFrame) -> list[dict]:
    """Stage the parent tables: corrected cards, and a row for exactly the keys that need one.

    A key that no export holds has a row only while something names it.
    """
    bronze = layers.bronze_sources(store)
    users = bronze["european_users"].select("id").union(bronze["american_users"].select("id"))
    on_file = {"companies_clean": bronze["companies"].select("company_id"),
               "credit_cards_clean": bronze["credit_cards"].select("id"),
               "users_combined": users.select(whole_number("id")),
               "products_clean": bronze["products"].select(whole_number("id"))}
    corrected, _ = cards.apply_card_corrections(
        silver["credit_cards_clean"].withColumnRenamed("card_id", "id"), corrections)
    tables = dict(silver, credit_cards_clean=corrected.withColumnRenamed("id", "card_id"))
    owners = tables["credit_cards_clean"]
    left, used = layers.named_parents(before, owners.limit(0)), layers.named_parents(tx, owners)
    staged = []
    for name, (key, named) in layers.named_parents(after, owners.limit(0)).items():
        table = tables[name]
        unused = layers.missing_keys(left[name][1], on_file[name].toDF("k"), "k").join(
            used[name][1], "key_value", "left_anti").withColumnRenamed("key_value", key)
        staged.append(store.stage("silver", name, table.join(unused, key, "left_anti")
                                  .select(table.columns).unionByName(quality.key_only_rows(
                                      layers.missing_keys(named, table, key), table, key))))
    return staged


def _gold(store: TableStore, silver: dict[str, DataFrame], on_days, days: list[str],
          before: DataFrame, after: DataFrame) -> list[dict]:
    """Stage the gold tables: changed days anew, units by difference, statuses of named cards."""
    tx = silver["transactions_clean"]
    changed = tx.where(on_days)
    daily = store.read("gold", "daily_sales").where(~F.col("sales_date").cast("string").isin(days))
    flat = gold.transactions_flat(changed, silver["products_clean"])

    moved = gold.units_sold(after).withColumn("moved", F.col("units")).unionByName(
        gold.units_sold(before).withColumn("moved", -F.col("units"))).groupBy("product_id").agg(
        F.sum("moved").alias("moved"))
    sold = store.read("gold", "product_sales_ranking").select("product_id", "total_sold").join(
        moved, "product_id", "full").select("product_id", (
            F.coalesce("total_sold", F.lit(0)) + F.coalesce("moved", F.lit(0))).alias("units"))

    named = before.select("card_id").union(after.select("card_id")).distinct().toDF("named")
    same = F.col("card_id").eqNullSafe(F.col("named"))  # rows without a card have a status too
    status = store.read("gold", "credit_card_status").join(named, same, "left_anti").unionByName(
        gold.card_status(tx.join(named, same, "left_semi")))
    return [
        store.stage("gold", "daily_sales", daily.unionByName(gold.daily_sales(changed))),
        store.with_days("gold", "transactions_flat", flat.withColumn("tx_date", F.col("timestamp")),
                        days, **layers.FLAT_BY_DAY),
        store.stage("gold", "product_sales_ranking", gold.ranking(silver["products_clean"], sold)),
        store.stage("gold", "credit_card_status", status)]


def control_totals(store: TableStore) -> DataFrame:
    """``table_name, row_count, control_total`` of every gold table, to compare two runs."""
    frames = {name: store.read("gold", name) for name in TOTALS if name != "marketing_kpis"}
    frames["marketing_kpis"] = layers.create_marketing_view(store.spark, store)
    rows = [df.select(F.expr(TOTALS[name]).cast("decimal(38,2)").alias("value")).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,2)").alias("control_total"))
        for name, df in frames.items()]
    return quality.union_all(rows)
