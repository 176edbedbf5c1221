"""Runnable jobs: each takes a session and the folder holding the raw exports.

These are the entry points a scheduler or a notebook calls.  They read the
exports, run one transform or job with its default arguments and return the
result as a DataFrame.  Jobs that write tables write under the shared folder
named by ``spark.checkpoint.dir``, one fresh folder per run.  With a ``root``
folder they keep their tables, stream checkpoints and finished steps there: a
rerun replaces its tables, and a stopped stream or refresh goes on.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import (cards, changes, cleaning, customers, features, merchants, models,
                         products, quality, sales, sharing, sketches, spellings)
from ..session import run_dir, shared_dir
from ..sources.raw import load_sources, read_raw
from ..streaming import jobs as streams
from . import layers, maintenance, updates
from .store import TableStore


#: The exports that hold tables; the others are change logs.
EXPORTED = ("transactions", "companies", "credit_cards", "european_users", "american_users",
            "products")


def _src(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return load_sources(spark, base)


def _tx(spark: SparkSession, base: str, with_position: bool = False) -> DataFrame:
    return read_raw(spark, base, "transactions", with_position=with_position)


def _store(spark: SparkSession, name: str, root: str | None = None) -> TableStore:
    """The job's tables: below ``root`` if given, else in a new folder."""
    return TableStore(spark, f"{root.rstrip('/')}/{name}" if root else run_dir(spark, name))


def _written(spark: SparkSession, layer: str, name: str, df: DataFrame,
             root: str | None = None) -> DataFrame:
    """Store ``df`` as a published table and return the stored rows."""
    store = _store(spark, name, root)
    store.write(layer, name, df)
    return store.read(layer, name)


# -- loading and layers -------------------------------------------------------------

def load_bronze_tables(spark, base, root=None):
    return layers.load_bronze_tables(spark, _src(spark, base), _store(spark, "bronze", root))


def load_csv_exports(spark, base, root=None):
    """Load a folder of CSV exports into the bronze tables; return the loaded transactions."""
    store = _store(spark, "bronze-from-csv", root)
    layers.load_bronze_tables(spark, load_sources(spark, base, "csv", EXPORTED), store)
    return store.read("bronze", "transactions")


def store_raw_transactions(spark, base, root=None):
    store = _store(spark, "raw-copy", root)
    store.write("bronze", "transactions_raw_native", _tx(spark, base))
    return store.read("bronze", "transactions_raw_native")


def transaction_id_scan(spark, base, root=None):
    store = _store(spark, "id-scan", root)
    store.write("bronze", "transactions_raw_native", _tx(spark, base))
    return maintenance.transaction_id_scan(store.read("bronze", "transactions_raw_native"))


def build_silver_layer(spark, base, root=None):
    return layers.build_silver_layer(spark, _src(spark, base), _store(spark, "silver", root))


def publish_with_key_gate(spark, base, root=None):
    return layers.publish_with_key_gate(spark, _src(spark, base), _store(spark, "gate", root))


def build_gold_layer(spark, base, root=None):
    return layers.build_gold_layer(spark, _src(spark, base), _store(spark, "gold", root))


def refresh_all_layers(spark, base, root=None, run_id="run"):
    """With a ``root``, a stopped run goes on under its ``run_id``; a new refresh needs a new one."""
    store = _store(spark, "refresh", root)
    return layers.refresh_all_layers(spark, _src(spark, base), store, run_id=run_id)


def refresh_all_layers_deduplicated(spark, base, root=None, run_id="run"):
    """The full refresh for exports with repeated keys or missing parents, repaired in silver."""
    return _refresh_repaired(spark, base, _store(spark, "refresh-deduplicated", root), run_id)


def _refresh_repaired(spark, base, store, run_id):
    delivered = {name: read_raw(spark, base, name, with_position=True) for name in EXPORTED}
    return layers.refresh_all_layers(
        spark, _src(spark, base), store, run_id,
        stage=lambda _, store: layers.stage_repaired_silver(delivered, store))


def update_all_layers(spark, base, root=None):
    """Publish all layers once, then carry the change log and the card corrections into them.

    With a ``root``, later runs bring in only what the logs hold since.
    """
    store = _store(spark, "update-layers", root)
    _refresh_repaired(spark, base, store, "first")
    updates.update_layers(store, read_raw(spark, base, "transaction_updates"),
                          read_raw(spark, base, "card_changes"))
    return updates.control_totals(store)


def describe_tables(spark, base, root=None):
    store = _store(spark, "describe", root)
    layers.build_silver_layer(spark, _src(spark, base), store)
    return maintenance.describe_layer(spark, store, "silver", layers.SILVER_TABLES)


def write_partitioned_fact(spark, base, root=None):
    store = _store(spark, "fact", root)
    entry = layers.write_partitioned_fact(store, cleaning.clean_transactions(_tx(spark, base)),
                                          layer="silver")
    store.publish("silver", [entry])
    return store.read("silver", "fact_transactions")


def export_product_ranking(spark, base):
    path = run_dir(spark, "export") + "/product_sales_ranking_csv"
    src = _src(spark, base)
    return maintenance.export_product_ranking(spark, src["transactions"], src["products"], path)


# -- cleaning -----------------------------------------------------------------------

def clean_transactions(spark, base, root=None):
    return _written(spark, "silver", "transactions_clean",
                    cleaning.clean_transactions(_tx(spark, base)), root=root)


def clean_products(spark, base, root=None):
    return _written(spark, "silver", "products_clean",
                    cleaning.clean_products(read_raw(spark, base, "products")), root=root)


def combine_users(spark, base, root=None):
    users = cleaning.combine_users({"european": read_raw(spark, base, "european_users"),
                                    "american": read_raw(spark, base, "american_users")})
    return _written(spark, "silver", "users_combined", users, root=root)


def clean_companies(spark, base, root=None):
    return _written(spark, "silver", "companies_clean",
                    cleaning.clean_companies(read_raw(spark, base, "companies")), root=root)


def clean_cards(spark, base, root=None):
    return _written(spark, "silver", "credit_cards_clean",
                    cleaning.clean_cards(read_raw(spark, base, "credit_cards")), root=root)


def transaction_product_bridge(spark, base, root=None):
    return _written(spark, "silver", "transaction_products",
                    cleaning.transaction_product_bridge(_tx(spark, base)), root=root)


def flatten_transactions(spark, base, root=None):
    return _written(spark, "gold", "transactions_flat", cleaning.flatten_transactions(
        _tx(spark, base), read_raw(spark, base, "products")), root=root)


def redate_transactions(spark, base, root=None):
    return _written(spark, "silver", "transactions_recent", cleaning.redate_transactions(
        cleaning.clean_transactions(_tx(spark, base))), root=root)


def deduplicate_transactions(spark, base, root=None):
    return _written(spark, "silver", "transactions_dedup",
                    cleaning.deduplicate_transactions(_tx(spark, base, with_position=True)), root=root)


def quarantine_invalid_transactions(spark, base, root=None):
    store = _store(spark, "quarantine", root)
    valid, invalid = cleaning.split_invalid(_tx(spark, base))
    store.publish("silver", [store.stage("silver", "transactions_valid", valid),
                             store.stage("silver", "transactions_quarantine", invalid)])
    return store.read("silver", "transactions_quarantine").select("id", "reasons")


# -- quality ------------------------------------------------------------------------

def audit_keys(spark, base):
    return quality.audit_keys(_src(spark, base))


def duplicate_keys(spark, base):
    return quality.duplicate_keys(_src(spark, base))


def null_keys(spark, base):
    return quality.null_keys(_src(spark, base))


def orphan_keys(spark, base):
    return quality.orphan_keys(_src(spark, base))


def profile_raw_tables(spark, base):
    """What the exports hold before any cleaning, change logs left out."""
    return quality.profile_tables({name: read_raw(spark, base, name) for name in EXPORTED})


def add_missing_parents(spark, base, root=None):
    """Store cards and merchants with a key-only row for each missing parent; list those."""
    src = _src(spark, base)
    store = _store(spark, "missing-parents", root)
    missing = quality.add_missing_parents(src["transaction_updates"], src["credit_cards"],
                                          src["companies"])
    store.write("silver", "missing_parents", missing)
    missing = store.read("silver", "missing_parents")
    store.publish("silver", [
        store.stage("silver", name, src[name].unionByName(quality.key_only_rows(
            missing.where(missing.table_name == name), src[name], key)))
        for name, key in (("credit_cards", "id"), ("companies", "company_id"))])
    return missing


def shared_iban_cards(spark, base):
    return cards.shared_iban_cards(read_raw(spark, base, "credit_cards"))


# -- row changes --------------------------------------------------------------------

def apply_transaction_changes(spark, base, root=None):
    return maintenance.apply_transaction_changes_job(
        _store(spark, "changes", root), _tx(spark, base, with_position=True),
        read_raw(spark, base, "transaction_updates"), read_raw(spark, base, "credit_cards"),
        read_raw(spark, base, "companies"))


def apply_changes_under_keys(spark, base, root=None):
    """Write the transactions after all changes that the keys allow; list each change's outcome."""
    src = _src(spark, base)
    parents = {"business_id": ("unknown_merchant", src["companies"].select("company_id")),
               "card_id": ("unknown_card", src["credit_cards"].select("id")),
               "user_id": ("unknown_user", quality.users_keys(src["european_users"],
                                                              src["american_users"]))}
    store = _store(spark, "changes-under-keys", root)
    outcomes = store.stage("silver", "change_outcomes", changes.changes_under_keys(
        src["transactions"], src["transaction_updates"], parents))
    judged = store.frame(outcomes)
    applied = changes.fold_changes(
        cleaning.deduplicate_transactions(_tx(spark, base, with_position=True)),
        judged.where("outcome = 'applied'"))
    store.publish("silver", [
        outcomes, store.stage("silver", "transactions", applied),
        store.stage("silver", "refused_changes", judged.where("outcome = 'refused'"))])
    return judged.select("change_id", "id", "op", "outcome", "reasons")


def derive_transaction_changes(spark, base, new_base, received_at=None, root=None):
    """Write the change log between the transactions of two export folders; list what changed.

    Of a repeated id the last row in file order counts.  ``received_at`` is the
    time that the changes bear, by default the present.
    """
    old, new = (cleaning.deduplicate_transactions(_tx(spark, folder, with_position=True))
                for folder in (base, new_base))
    store = _store(spark, "derived-changes", root)
    found = store.frame(store.stage("work", "differences", changes.export_changes(
        old, new, received_at or datetime.now())))
    store.write("bronze", "transaction_updates", found.drop("changed_columns"))
    return found.select("id", "op", "changed_columns")


def transaction_history(spark, base, root=None):
    return _written(spark, "silver", "transaction_history", changes.transaction_history(
        _tx(spark, base, with_position=True), read_raw(spark, base, "transaction_updates")),
        root=root)


def delete_parents_under_keys(spark, base, requests=None, root=None):
    """Write the parent tables without the keys that may go; by default, all unused ones."""
    src = _src(spark, base)
    store = _store(spark, "delete-parents", root)
    outcomes = store.stage("silver", "delete_outcomes", quality.delete_parents(src, requests))
    deleted = store.frame(outcomes).where("outcome = 'deleted'")
    files = {"companies": "companies", "credit_cards": "credit_cards", "products": "products",
             "european_users": "users", "american_users": "users"}
    store.publish("silver", [outcomes, *(store.stage("silver", name, src[name].join(
        deleted.where(deleted.table_name == table).select(
            deleted.key_value.alias(quality.PARENTS[table])), quality.PARENTS[table], "left_anti")
        .select(src[name].columns)) for name, table in files.items())])
    return store.read("silver", "delete_outcomes")


def share_pseudonymised_payments(spark, base, secret=None, root=None):
    """Write the tables for analysts; without a secret the tokens hold for this run alone."""
    store = _store(spark, "shared-payments", root)
    tables = sharing.pseudonymised(_src(spark, base), secret or secrets.token_hex(32))
    store.publish("shared", [store.stage("shared", name, df) for name, df in tables.items()])
    return store.read("shared", "transactions")


def apply_card_corrections(spark, base, root=None):
    corrected, unknown = cards.apply_card_corrections(read_raw(spark, base, "credit_cards"),
                                                      read_raw(spark, base, "card_changes"))
    store = _store(spark, "card-corrections", root)
    store.publish("silver", [store.stage("silver", "credit_cards", corrected),
                             store.stage("silver", "card_changes_unknown_card", unknown)])
    return store.read("silver", "credit_cards")


def drop_card_pan(spark, base, root=None):
    store = _store(spark, "drop-pan", root)
    store.write("silver", "credit_cards", read_raw(spark, base, "credit_cards"))
    store.write("silver", "credit_cards", cards.drop_card_pan(store.read("silver", "credit_cards")))
    return store.read("silver", "credit_cards")


def delete_transactions(spark, base, root=None):
    store = _store(spark, "delete", root)
    store.write("silver", "transactions", _tx(spark, base))
    ids = changes.delete_ids_from_log(read_raw(spark, base, "transaction_updates"))
    # The new version is written beside the old one, which readers keep using
    # until the manifest names the new folder.
    store.write("silver", "transactions",
                changes.delete_transactions(store.read("silver", "transactions"), ids))
    return store.read("silver", "transactions")


def transaction_lookup(spark, base, ids=None):
    tx = _tx(spark, base)
    if ids is None:
        # Read back the rows the change log touches.
        ids = read_raw(spark, base, "transaction_updates").select("id").distinct()
    return maintenance.transaction_lookup(tx, ids)


def preview_rows(spark, base):
    return maintenance.preview_rows(_tx(spark, base), 10)


def refresh_daily_sales(spark, base, root=None):
    store = _store(spark, "daily", root)
    return maintenance.refresh_daily_sales(
        spark, _tx(spark, base, with_position=True),
        read_raw(spark, base, "transaction_updates"), store)


# -- merchant reports ---------------------------------------------------------------

def _tx_co(spark, base):
    return _tx(spark, base), read_raw(spark, base, "companies")


def active_countries(spark, base):
    return merchants.active_countries(*_tx_co(spark, base))


def active_country_count(spark, base):
    return merchants.active_country_count(*_tx_co(spark, base))


def best_average_company(spark, base):
    return merchants.best_average_company(*_tx_co(spark, base))


def country_transactions(spark, base):
    return merchants.country_transactions(*_tx_co(spark, base))


def companies_above_average(spark, base):
    return merchants.companies_above_average(*_tx_co(spark, base))


def companies_without_transactions(spark, base):
    return merchants.companies_without_transactions(*_tx_co(spark, base))


def average_by_iban(spark, base):
    tx, co = _tx_co(spark, base)
    return merchants.average_by_iban(tx, read_raw(spark, base, "credit_cards"), co)


def transactions_in_band(spark, base):
    return merchants.transactions_in_band(*_tx_co(spark, base))


def company_volume_bands(spark, base):
    return merchants.company_volume_bands(*_tx_co(spark, base))


def marketing_summary(spark, base):
    """A view that reads the exports anew each time."""
    return layers.marketing_view_of_exports(spark, base, "marketing_summary", tiers=False)


def marketing_tiers(spark, base):
    """A view that reads the exports anew each time."""
    return layers.marketing_view_of_exports(spark, base, "marketing_kpis")


def country_day_transactions(spark, base):
    return merchants.country_day_transactions(*_tx_co(spark, base))


def country_daily_sales(spark, base):
    return merchants.country_daily_sales(*_tx_co(spark, base))


def merchant_scorecard(spark, base):
    return merchants.merchant_scorecard(_tx(spark, base))


def decline_reasons_by_merchant(spark, base):
    return merchants.decline_reasons_by_merchant(_tx(spark, base))


def merchant_price_levels(spark, base):
    return merchants.merchant_price_levels(*_tx_co(spark, base))


def unify_merchant_spellings(spark, base, root=None):
    """Write the merchants with one spelling per name, country and category; list what changed."""
    companies = read_raw(spark, base, "companies")
    store = _store(spark, "merchant-spellings", root)
    staged = store.stage("silver", "merchant_spellings", spellings.merchant_spellings(companies))
    store.publish("silver", [staged, store.stage("silver", "companies", spellings.unify_spellings(
        companies, store.frame(staged)))])
    return store.read("silver", "merchant_spellings")


def unusual_amounts(spark, base):
    return merchants.unusual_amounts(_tx(spark, base))


# -- card reports -------------------------------------------------------------------

def card_status(spark, base, root=None):
    return _written(spark, "gold", "credit_card_status", cards.card_status(_tx(spark, base)), root=root)


def active_card_count(spark, base):
    return cards.active_card_count(cards.card_status(_tx(spark, base)))


def linked_account_groups(spark, base):
    shared_dir(spark)  # the rounds write checkpoints
    return cards.linked_account_groups(read_raw(spark, base, "credit_cards"), _tx(spark, base))


def card_blocking_moments(spark, base):
    return cards.card_blocking_moments(_tx(spark, base))


def impossible_travel(spark, base):
    return cards.impossible_travel(_tx(spark, base, with_position=True))


def card_sessions(spark, base):
    return cards.card_sessions(_tx(spark, base))


def card_trailing_30d_spend(spark, base):
    return cards.card_trailing_30d_spend(_tx(spark, base))


# -- customer reports ---------------------------------------------------------------

def _users(spark, base):
    return read_raw(spark, base, "european_users"), read_raw(spark, base, "american_users")


def frequent_users(spark, base):
    return customers.frequent_users(_tx(spark, base), *_users(spark, base))


def vip_customers(spark, base):
    return customers.vip_customers(_tx(spark, base), *_users(spark, base))


def first_purchases(spark, base):
    return customers.first_purchases(_tx(spark, base), *_users(spark, base))


def nth_purchase_lifetime_average(spark, base):
    return customers.nth_purchase_lifetime_average(_tx(spark, base), *_users(spark, base))


def user_spend_summary(spark, base):
    return customers.user_spend_summary(_tx(spark, base))


def purchase_retention(spark, base):
    return customers.purchase_retention(_tx(spark, base))


def monthly_sales_by_origin(spark, base):
    return customers.monthly_sales_by_origin(_tx(spark, base), *_users(spark, base))


# -- product reports ----------------------------------------------------------------

def _tx_products(spark, base):
    return _tx(spark, base), read_raw(spark, base, "products")


def product_transaction_counts(spark, base):
    return products.product_transaction_counts(*_tx_products(spark, base))


def product_sales_ranking(spark, base, root=None):
    return _written(spark, "gold", "product_sales_ranking",
                    products.product_sales_ranking(*_tx_products(spark, base)), root=root)


def tax_inclusive_prices(spark, base):
    from ..functions.money import register_tax_function
    register_tax_function(spark)
    return products.tax_inclusive_prices(read_raw(spark, base, "products"))


def top_products(spark, base):
    return products.top_products(cleaning.flatten_transactions(*_tx_products(spark, base)))


def product_revenue(spark, base):
    return products.product_revenue(cleaning.flatten_transactions(*_tx_products(spark, base)))


def product_pair_counts(spark, base):
    return products.product_pair_counts(*_tx_products(spark, base))


def product_recommendations(spark, base, root=None):
    """Store the baskets and each product's neighbours, then rank products for every user."""
    store = _store(spark, "recommendations", root)
    tx, catalogue = _tx_products(spark, base)
    store.write("work", "baskets", products.approved_baskets(tx))
    baskets = store.read("work", "baskets")
    store.write("gold", "similar_products", products.similar_products(baskets, catalogue))
    store.write("gold", "product_recommendations", products.recommend_products(
        baskets, store.read("gold", "similar_products")))
    return store.read("gold", "product_recommendations")


# -- sales --------------------------------------------------------------------------

def daily_sales(spark, base, root=None):
    return _written(spark, "gold", "daily_sales", sales.daily_sales(_tx(spark, base)), root=root)


def daily_sales_change(spark, base):
    return sales.daily_sales_change(sales.daily_sales(_tx(spark, base)))


def year_to_date_sales(spark, base):
    return sales.year_to_date_sales(sales.daily_sales(_tx(spark, base)))


def sales_cube(spark, base, root=None):
    return _written(spark, "gold", "sales_cube", sales.sales_cube(*_tx_co(spark, base)), root=root)


def top_revenue_days(spark, base):
    return sales.top_revenue_days(_tx(spark, base))


def recent_transactions(spark, base):
    return sales.recent_transactions(_tx(spark, base))


def timestamp_range(spark, base):
    return sales.timestamp_range(_tx(spark, base))


# -- sketches and sampling ----------------------------------------------------------

def approx_distinct_users_per_merchant(spark, base):
    return sketches.approx_distinct_users_per_merchant(_tx(spark, base))


def approx_amount_quantiles_per_merchant(spark, base):
    return sketches.approx_amount_quantiles_per_merchant(_tx(spark, base))


def approx_top_products(spark, base):
    return sketches.approx_top_products(_tx(spark, base))


def sample_transactions_by_merchant(spark, base):
    return sketches.sample_transactions_by_merchant(_tx(spark, base, with_position=True))


# -- models -------------------------------------------------------------------------

def customer_segments(spark, base):
    return models.customer_segments(_tx(spark, base), *_users(spark, base))


def decline_features(spark, base, root=None):
    store = _store(spark, "decline-features", root)
    attempts = store.stage("work", "attempts",
                           features.payment_attempts(_tx(spark, base, with_position=True)))
    store.write("gold", "decline_features", features.decline_features(store.frame(attempts)))
    return store.read("gold", "decline_features")


def decline_prediction(spark, base):
    return models.decline_prediction(*_tx_co(spark, base))


def daily_sales_forecast(spark, base):
    return models.daily_sales_forecast(_tx(spark, base))


# -- streams ------------------------------------------------------------------------

def stream_daily_sales(spark, base, root=None):
    return streams.stream_daily_sales(spark, base, _store(spark, "stream-daily", root))


def stream_card_status(spark, base, root=None):
    return streams.stream_card_status(spark, base, _store(spark, "stream-status", root))


def stream_apply_transaction_changes(spark, base, root=None):
    return streams.stream_apply_transaction_changes(spark, base, _store(spark, "stream-changes", root))


def stream_refresh_daily_sales(spark, base, root=None):
    return streams.stream_refresh_daily_sales(spark, base, _store(spark, "stream-refresh", root))


def stream_merchant_totals(spark, base, root=None):
    return streams.stream_merchant_totals(spark, base, _store(spark, "stream-merchants", root))


def stream_hourly_volume(spark, base, root=None):
    return streams.stream_hourly_volume(spark, base, _store(spark, "stream-hourly", root))


def stream_quarantine_invalid_transactions(spark, base, root=None):
    return streams.stream_quarantine_invalid_transactions(spark, base,
                                                          _store(spark, "stream-quarantine", root))
