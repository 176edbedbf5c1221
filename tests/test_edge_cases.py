"""Reports on hand-made exports whose answers are worked out by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

import pytest

from fixtures import write_edge_exports
from paylake.plans import runs


@pytest.fixture(scope="module")
def edge():
    return write_edge_exports(tempfile.mkdtemp(prefix="paylake-edge-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_best_average_counts_declined(spark, edge):
    assert rows(runs.best_average_company(spark, edge), "company_name", "avg_amount") == \
        [("c2", D("412.50"))]


def test_companies_above_average_uses_all_rows(spark, edge):
    assert rows(runs.companies_above_average(spark, edge), "company_name") == [("c1",), ("c2",)]


def test_idle_merchant_despite_null_key(spark, edge):
    assert rows(runs.companies_without_transactions(spark, edge), "company_id") == [("c3",)]


def test_marketing_tiers_cut_is_strict(spark, edge):
    got = rows(runs.marketing_tiers(spark, edge), "company_id", "avg_amount", "client_tier")
    assert got == [("c1", D("250.00"), "standard"), ("c2", D("350.00"), "premium")]


def test_card_status_needs_three_declines(spark, edge):
    got = rows(runs.card_status(spark, edge), "card_id", "card_status")
    assert got == [("k1", "inactive"), ("k2", "active"), ("k3", "active")]
    assert runs.active_card_count(spark, edge).first()[0] == 2


def test_product_counts_differ_by_purpose(spark, edge):
    assert rows(runs.product_transaction_counts(spark, edge), "product_id", "total_sells") == \
        [("1", 3), ("2", 3)]
    assert rows(runs.product_sales_ranking(spark, edge), "product_id", "total_sold") == \
        [(1, 4), (2, 3), (3, 0)]
    assert rows(runs.top_products(spark, edge), "product_sku", "total_sales") == [(1, 4), (2, 3)]


def test_tax_inclusive_price(spark, edge):
    got = rows(runs.tax_inclusive_prices(spark, edge), "product_id", "price", "price_tax_inc")
    assert got == [(1, D("0.50"), D("0.61")), (2, D("10.00"), D("12.10")), (3, None, None)]
    assert spark.sql("SELECT calculate_tax(CAST(0.50 AS DECIMAL(18,2)))").first()[0] == D("0.61")


def test_daily_series(spark, edge):
    daily = [r[1] for r in rows(runs.daily_sales(spark, edge), "sales_date", "total_sales")]
    assert daily == [D(x) for x in ("100", "600", "650", "1000", "0", "50")]
    change = [r[1] for r in rows(runs.daily_sales_change(spark, edge), "sales_date",
                                 "percentage_change")]
    assert change == [None, D("500.00"), D("8.33"), D("53.85"), D("-100.00"), None]
    ytd = [r[1] for r in rows(runs.year_to_date_sales(spark, edge), "sales_date",
                              "accumulated_sales")]
    assert ytd == [D(x) for x in ("100", "700", "650", "1650", "1650", "1700")]


def test_vip_counts_approved_spend_only(spark, edge):
    assert rows(runs.vip_customers(spark, edge), "user_id", "total_spent") == [(2, D("750.00"))]


def test_third_purchase_queries_differ(spark, edge):
    got = rows(runs.first_purchases(spark, edge), "user_id", "third_purchase_amount",
               "avg_first_three_trans")
    assert got == [(1, D("300.00"), D("200.00")), (2, None, D("375.00")), (3, None, D("25.00"))]
    got = rows(runs.nth_purchase_lifetime_average(spark, edge), "user_id",
               "third_purchase_amount", "lifetime_avg_amount")
    assert got == [(1, D("300.00"), D("400.00"))]


def test_null_merchant_is_audited_not_blocking(spark, edge):
    audit = rows(runs.audit_keys(spark, edge), "table_name", "column_name", "kind", "key_value")
    assert ("transactions", "business_id", "orphan", None) in audit
    violations = rows(runs.publish_with_key_gate(spark, edge), "relation", "key_value")
    assert not any(r[0] == "fk:transactions_clean.company_id" for r in violations)


def test_change_log_fold(spark, edge):
    got = {r["id"]: r["amount"] for r in runs.apply_transaction_changes(spark, edge).collect()}
    # t2 deleted; t9 update ignored, then inserted and updated; t1 deleted and
    # re-inserted; t3 updated and deleted at the same instant (change id decides).
    assert got == {"t1": "111", "t4": "1000", "t5": "400", "t6": "350", "t7": "n/a", "t8": "50",
                   "t9": "8"}
    streamed = {r["id"]: r["amount"]
                for r in runs.stream_apply_transaction_changes(spark, edge).collect()}
    assert streamed == got


def test_ignored_changes_are_reported(spark, edge):
    from paylake.operators import changes
    from paylake.sources.raw import read_raw
    tx = read_raw(spark, edge, "transactions")
    ignored = changes.ignored_changes(tx, read_raw(spark, edge, "transaction_updates"))
    assert rows(ignored, "change_id", "op") == [(2, "update")]


def test_missing_parents_for_inserts(spark, edge):
    assert rows(runs.add_missing_parents(spark, edge), "table_name", "key_value") == \
        [("companies", "c9"), ("credit_cards", "k9")]


def test_retention_by_first_month(spark, edge):
    got = rows(runs.purchase_retention(spark, edge), "months_since", "cohort_size",
               "active_users", "retention")
    assert got == [(0, 2, 2, 1.0), (1, 2, 1, 0.5)]


def test_profile_counts_cells(spark):
    from paylake.operators import quality
    table = spark.createDataFrame([("é", None), ("E ", None), ("é", None), (" ", None), ("", None)],
                                  "a string, b string")
    got = quality.profile_tables({"t": table, "empty": table.limit(0)}).collect()
    assert {tuple(r) for r in got} == {
        ("t", "a", 5, 0, 2, 4, 0, 2), ("t", "b", 5, 5, 0, 0, None, None),
        ("empty", "a", 0, 0, 0, 0, None, None), ("empty", "b", 0, 0, 0, 0, None, None)}


def test_mean_keys_tell_close_means_apart(spark):
    from pyspark.sql import functions as F
    from paylake.operators.common import mean_key
    n = 10 ** 16  # rows per name, far more than a mean's leading decimals can tell apart
    means = spark.createDataFrame([(n + 1, n), (n + 2, n + 1), (2 * n + 2, 2 * n), (-1, 3)],
                                  "cents long, n long")
    a, b, same, low = (r.k for r in means.select(mean_key(F.col("cents"), F.col("n"))
                                                 .alias("k")).collect())
    assert a > b > low and a == same


def test_hot_keys_are_spread_over_join_tasks(spark):
    from pyspark.sql import functions as F
    from paylake.operators.common import join_spread
    sales = spark.range(2000).select(F.col("id").cast("string").alias("id"), F.when(
        F.col("id") > 20, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("shop"))
    totals = sales.groupBy("shop").agg(F.count(F.lit(1)).alias("n"))
    spread = join_spread(sales, totals.hint("merge"), "shop", "id")
    assert "hashpartitioning(shop" in (text := spread._jdf.queryExecution().toString())
    assert "_part" in text.split("SortMergeJoin", 1)[1].splitlines()[0]
    assert rows(spread, "id", "shop", "n") == rows(sales.join(totals, "shop"), "id", "shop", "n")
