"""Layers kept up to date by changes equal layers built anew."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from paylake.operators import cards
from paylake.plans import layers, runs, updates
from paylake.plans.store import TableStore
from paylake.sources.raw import RAW_TABLES, read_raw

EXPORTS = ("companies", "european_users", "american_users", "products", "transaction_updates",
           "card_changes")


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def folder(spark, data_dir):
    """The odd sample with all valid times moved into one month, so that days hold several rows."""
    root = tempfile.mkdtemp(prefix="paylake-month-")
    for name in RAW_TABLES:
        table = read_raw(spark, f"{data_dir}/odd", name)
        if "timestamp" in table.columns:
            table = table.withColumn("timestamp", F.regexp_replace(
                "timestamp", "^20[0-9]{2}-[0-9]{2}-(0[1-9]|1[0-9]) ", "2021-03-$1 "))
            table = table.where("timestamp IS NULL OR timestamp NOT LIKE '20__-__-2_ %'")
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def rebuilt(spark, folder):
    """A full refresh of exports in which the changes are already applied."""
    root = tempfile.mkdtemp(prefix="paylake-rebuilt-")
    for name in EXPORTS:
        read_raw(spark, folder, name).write.parquet(f"{root}/{name}.parquet")
    runs.apply_transaction_changes(spark, folder).write.parquet(f"{root}/transactions.parquet")
    corrected, _ = cards.apply_card_corrections(read_raw(spark, folder, "credit_cards"),
                                                read_raw(spark, folder, "card_changes"))
    corrected.write.parquet(f"{root}/credit_cards.parquet")
    runs.refresh_all_layers_deduplicated(spark, root, root=root)
    return TableStore(spark, f"{root}/refresh-deduplicated")


@pytest.fixture
def store(spark, folder, published):
    """A copy of the layers as they are before any change."""
    copy = TableStore(spark, tempfile.mkdtemp(prefix="paylake-update-"))
    for layer in ("bronze", "silver", "gold"):
        copy.publish(layer, list(published.current(layer).values()))
    return copy


@pytest.fixture(scope="module")
def published(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-published-"))
    runs._refresh_repaired(spark, folder, store, "first")
    return store


def assert_same_layers(store, rebuilt):
    for layer, names in (("silver", layers.SILVER_TABLES), ("gold", layers.GOLD_TABLES)):
        for name in names:
            if name == "marketing_kpis":
                got, want = (layers.create_marketing_view(s.spark, s) for s in (store, rebuilt))
            else:
                got, want = (s.read(layer, name) for s in (store, rebuilt))
            assert rows(got) == rows(want), name
        counts = [{n: e["row_count"] for n, e in s.current(layer).items()}
                  for s in (store, rebuilt)]
        assert counts[0] == counts[1]


def test_update_equals_a_full_run(spark, folder, rebuilt):
    root = tempfile.mkdtemp(prefix="paylake-update-")
    first = rows(runs.update_all_layers(spark, folder, root=root))
    store = TableStore(spark, f"{root}/update-layers")
    assert_same_layers(store, rebuilt)
    version = store.version("silver")
    assert rows(runs.update_all_layers(spark, folder, root=root)) == first
    assert store.version("silver") == version  # nothing new, nothing written


def test_late_changes_and_a_stop_while_publishing(spark, folder, store, rebuilt, monkeypatch):
    log, corrections = (read_raw(spark, folder, n) for n in ("transaction_updates", "card_changes"))
    assert updates.update_layers(store, log.where("change_id % 3 = 1"), corrections.limit(0))
    before = store.current("silver")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(layers, "create_marketing_view", stop)
        with pytest.raises(RuntimeError):
            updates.update_layers(store, log, corrections.where("change_id % 2 = 0"))
    assert store.current("silver") != before
    assert updates.update_layers(store, log, corrections)
    assert_same_layers(store, rebuilt)


def test_other_days_keep_their_files(spark, folder, store):
    tx = store.read("gold", "fact_transactions")
    one = tx.where("tx_date IS NOT NULL").first()
    others = tx.where(F.col("tx_date") != one.tx_date).selectExpr("_metadata.file_path").distinct()
    files = rows(others)
    log = read_raw(spark, folder, "transaction_updates").limit(1).selectExpr(
        "* EXCEPT (op, id)", "'delete' AS op", f"'{one.transaction_id}' AS id")
    assert updates.update_layers(store, log, read_raw(spark, folder, "card_changes").limit(0))
    now = store.current("gold")["fact_transactions"]
    assert now["row_count"] == tx.count() - 1
    new = now["path"].split(",")[-1]
    assert {r[0] for r in spark.read.parquet(new).select("tx_date").distinct().collect()} <= {
        one.tx_date}
    assert len(files) > 1 and rows(others.sparkSession.read.parquet(now["path"].split(",")[0]).where(
        F.col("tx_date") != one.tx_date).selectExpr("_metadata.file_path").distinct()) == files


def test_a_change_without_an_id_refuses_the_update(spark, folder, store):
    before = store.current("silver"), store.current("gold")
    log = read_raw(spark, folder, "transaction_updates").limit(1).selectExpr(
        "* EXCEPT (op, id)", "'insert' AS op", "CAST(NULL AS STRING) AS id")
    assert not updates.update_layers(store, log, read_raw(spark, folder, "card_changes").limit(0))
    assert (store.current("silver"), store.current("gold")) == before
