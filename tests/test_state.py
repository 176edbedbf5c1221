"""Jobs that keep state between runs: change logs, views and stores."""

from __future__ import annotations

import tempfile

import pytest

from paylake.operators import quality
from paylake.plans import layers, maintenance, runs
from paylake.plans.store import TableStore
from paylake.sources.raw import load_sources, read_raw


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="paylake-state-")


@pytest.fixture(scope="module")
def whole(spark, small):
    """The result of applying the full change log in one run."""
    return rows(runs.apply_transaction_changes(spark, small))


@pytest.mark.parametrize("newest_first", [False, True])
def test_logs_in_any_order_equal_one_run(spark, small, root, whole, newest_first):
    log = read_raw(spark, small, "transaction_updates")
    middle = sorted(r.change_id for r in log.select("change_id").distinct().collect())
    middle = middle[len(middle) // 2]
    parts = [log.where(f"change_id < {middle}"), log.where(f"change_id >= {middle}")]
    store = TableStore(spark, root)
    raw = [read_raw(spark, small, "transactions", with_position=True),
           read_raw(spark, small, "credit_cards"), read_raw(spark, small, "companies")]
    for part in [*(reversed(parts) if newest_first else parts), parts[0]]:
        # Each run compacts, so the other log arrives after a compaction.
        got = maintenance.apply_transaction_changes_job(store, raw[0], part, raw[1], raw[2])
    assert rows(got) == whole


def test_rerun_under_a_root_replaces(spark, small, root):
    first = rows(runs.clean_products(spark, small, root=root))
    assert rows(runs.clean_products(spark, small, root=root)) == first
    store = TableStore(spark, f"{root}/products_clean")
    assert store.version("silver") == 2


def test_stream_goes_on_under_a_root(spark, small, root):
    first = rows(runs.stream_daily_sales(spark, small, root=root))
    assert rows(runs.stream_daily_sales(spark, small, root=root)) == first


def test_marketing_view_shows_new_files(spark, small, root):
    for name in ("transactions", "companies"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    view = runs.marketing_summary(spark, root)
    merchant = view.first().company_id
    query = f"SELECT avg_amount FROM marketing_summary WHERE company_id = '{merchant}'"
    before = spark.sql(query).first()
    (spark.read.parquet(f"{small}/transactions.parquet").where(f"business_id = '{merchant}'")
     .selectExpr("* EXCEPT (amount, declined)", "'99999.00' AS amount", "'0' AS declined")
     .write.mode("append").parquet(f"{root}/transactions.parquet"))
    assert spark.sql(query).first().avg_amount > before.avg_amount


def test_stores_in_one_session_keep_their_views(spark, small, root):
    sources = load_sources(spark, small)
    mine, other = (TableStore(spark, f"{root}/{n}") for n in ("a", "b"))
    layers.build_gold_layer(spark, sources, mine)
    name = mine.view("gold", "marketing_kpis")
    before = spark.table(name).count()
    layers.build_silver_layer(spark, dict(sources, transactions=sources["transactions"].limit(0)),
                              other)
    assert spark.table(name).count() == before > 0
    second = spark.newSession()
    assert layers.create_marketing_view(second, TableStore(second, mine.root)).count() == before


def test_missing_parents_are_on_file_afterwards(spark, data_dir, root):
    small = f"{data_dir}/sf0.01"
    missing = runs.add_missing_parents(spark, small, root=root)
    assert missing.count() > 0
    store = TableStore(spark, f"{root}/missing-parents")
    sources = dict(load_sources(spark, small), credit_cards=store.read("silver", "credit_cards"),
                   companies=store.read("silver", "companies"))
    assert quality.add_missing_parents(sources["transaction_updates"], sources["credit_cards"],
                                       sources["companies"]).count() == 0


def test_repaired_exports_publish_every_layer(spark, data_dir, root):
    folder = f"{data_dir}/odd"
    got = rows(runs.refresh_all_layers_deduplicated(spark, folder, root=root))
    store = TableStore(spark, f"{root}/refresh-deduplicated")
    assert set(store.current("silver")) == set(layers.SILVER_TABLES)
    assert set(store.current("gold")) == set(layers.GOLD_TABLES)
    tx = store.read("silver", "transactions_clean")
    raw = read_raw(spark, folder, "transactions")
    assert tx.count() == raw.select("id").distinct().count() < raw.count()
    american = {r[0] for r in read_raw(spark, folder, "american_users").select("id").collect()}
    users = store.read("silver", "users_combined").where("origin = 'european'").collect()
    assert not american & {str(r.user_id) for r in users}
    assert rows(runs.refresh_all_layers_deduplicated(spark, folder, root=root)) == got
