"""Table-writing jobs: reruns replace, the gate is all or nothing, streams count once."""

from __future__ import annotations

import tempfile

import pytest

from paylake.plans import layers
from paylake.plans.store import TableStore
from paylake.sources.raw import load_sources
from paylake.streaming import jobs as streams


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="paylake-store-"))


def counts(df):
    return sorted((r[0], r[1]) for r in df.collect())


def test_bronze_rerun_replaces(spark, small):
    store = fresh_store(spark)
    src = load_sources(spark, small)
    first = counts(layers.load_bronze_tables(spark, src, store))
    second = counts(layers.load_bronze_tables(spark, src, store))
    assert first == second
    assert store.read("bronze", "transactions").count() == src["transactions"].count()
    assert store.read("bronze", "users").where("region = 'European'").count() == \
        src["european_users"].count()


def test_gate_refusal_keeps_previous_silver(spark, small):
    store = fresh_store(spark)
    src = load_sources(spark, small)
    layers.build_silver_layer(spark, src, store)
    before = store.current("silver")
    violations = layers.publish_with_key_gate(spark, src, store)
    assert violations.count() > 0  # the samples repeat transaction ids
    assert store.current("silver") == before


def test_gate_publishes_clean_tables(spark, small):
    from pyspark.sql import functions as F
    store = fresh_store(spark)
    src = load_sources(spark, small)
    # Keep only rows whose keys hold, so the gate has nothing to refuse.
    cards = src["credit_cards"].dropDuplicates(["id"])
    companies = src["companies"].dropDuplicates(["company_id"])
    users_eu = src["european_users"].dropDuplicates(["id"])
    users_am = src["american_users"].dropDuplicates(["id"]).join(users_eu.select("id"), "id",
                                                                  "left_anti")
    products = src["products"].dropDuplicates(["id"])
    users_all = users_eu.select("id").union(users_am.select("id"))
    tx = (src["transactions"].dropDuplicates(["id"])
          .join(companies.select(F.col("company_id").alias("business_id")), "business_id",
                "left_semi")
          .join(cards.select(F.col("id").alias("card_id")), "card_id", "left_semi")
          .join(users_all.select(F.col("id").alias("user_id")), "user_id", "left_semi")
          .withColumn("product_ids", F.lit("1"))
          .where("trim(user_id) = user_id"))
    cards = cards.withColumn("user_id", F.lit(None).cast("string"))
    clean = dict(src, transactions=tx, credit_cards=cards, companies=companies,
                 european_users=users_eu, american_users=users_am,
                 products=products.where("id = '1'"))
    assert layers.publish_with_key_gate(spark, clean, store).count() == 0
    assert store.read("silver", "transactions_clean").count() == tx.count()


def test_gold_counts_match_queries(spark, small):
    from paylake.plans import runs
    store = fresh_store(spark)
    src = load_sources(spark, small)
    got = dict(layers.build_gold_layer(spark, src, store).collect())
    assert got["product_sales_ranking"] == runs.product_sales_ranking(spark, small).count()
    assert got["marketing_kpis"] == runs.marketing_tiers(spark, small).count()
    assert got["fact_transactions"] == src["transactions"].count()
    again = dict(layers.build_gold_layer(spark, src, store).collect())
    assert again == got


def test_refresh_resumes_after_stop(spark, small):
    src = load_sources(spark, small)
    whole = fresh_store(spark)
    full = counts(layers.refresh_all_layers(spark, src, whole, run_id="a").select(
        "layer", "table_name"))
    stopped = fresh_store(spark)
    layers.load_bronze_tables(spark, src, stopped)
    layers._finish_step(stopped, "b", "bronze")
    resumed = counts(layers.refresh_all_layers(spark, src, stopped, run_id="b").select(
        "layer", "table_name"))
    assert resumed == full


@pytest.mark.parametrize("job", [streams.stream_daily_sales, streams.stream_merchant_totals,
                                 streams.stream_card_status])
def test_stream_rerun_counts_once(spark, small, job):
    store = fresh_store(spark)
    first = sorted(map(repr, job(spark, small, store).collect()))
    second = sorted(map(repr, job(spark, small, store).collect()))
    assert first == second


def test_stream_skips_applied_batch(spark, small):
    store = fresh_store(spark)
    once = sorted(streams.stream_daily_sales(spark, small, store).collect())
    batch = spark.read.parquet(store.current("stream")["daily_sales"]["path"])
    # A retried batch with an id already recorded changes nothing.
    streams._upsert(store, "stream", "daily_sales", ["sales_date"], batch.limit(1), 0)
    assert sorted(store.read("stream", "daily_sales").collect()) == once


def test_gold_matches_raw_queries(spark, data_dir):
    from compare import diff, spark_rows
    from paylake.plans import runs
    folder = f"{data_dir}/odd"
    store = fresh_store(spark)
    layers.build_gold_layer(spark, load_sources(spark, folder), store)
    pairs = {"product_sales_ranking": runs.product_sales_ranking,
             "credit_card_status": runs.card_status, "daily_sales": runs.daily_sales,
             "transactions_flat": runs.flatten_transactions}
    for table, query in pairs.items():
        assert diff(spark_rows(store.read("gold", table)), spark_rows(query(spark, folder))) == ""
    assert diff(spark_rows(spark.table("gold_marketing_kpis")),
                spark_rows(runs.marketing_tiers(spark, folder))) == ""


def test_marketing_view_follows_silver(spark, small):
    from pyspark.sql import functions as F
    store = fresh_store(spark)
    src = load_sources(spark, small)
    layers.build_gold_layer(spark, src, store)
    before = spark.table("gold_marketing_kpis").count()
    # Republish silver with one merchant's rows removed; the view follows.
    gone = spark.table("gold_marketing_kpis").first().company_id
    layers.build_silver_layer(spark, dict(src, transactions=src["transactions"].where(
        F.col("business_id") != gone)), store)
    assert spark.table("gold_marketing_kpis").count() == before - 1
