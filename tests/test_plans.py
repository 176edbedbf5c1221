"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from paylake.plans import runs
from paylake.sources.raw import read_raw
from paylake.sources.schemas import CSV_SEPARATORS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [n for n, f in inspect.getmembers(runs, inspect.isfunction)
                 if f.__module__ == runs.__name__ and not n.startswith("_")
                 and not n.startswith("stream_")
                 and n not in ("load_bronze_tables", "build_silver_layer", "build_gold_layer",
                               "publish_with_key_gate", "refresh_all_layers", "refresh_all_layers_deduplicated",
                               "describe_tables",
                               "write_partitioned_fact", "export_product_ranking",
                               "refresh_daily_sales", "store_raw_transactions",
                               "transaction_id_scan", "linked_account_groups",
                               "customer_segments", "decline_prediction",
                               "daily_sales_forecast")]


def inputs(spark, small, name) -> list[str]:
    """The folders that a job reads: one of exports, and for some jobs another kind or a second."""
    if name == "derive_transaction_changes":
        return [small, small]
    if name != "load_csv_exports":
        return [small]
    folder = tempfile.mkdtemp(prefix="paylake-csv-")
    for table in runs.EXPORTED:
        read_raw(spark, small, table).write.options(
            header="true", sep=CSV_SEPARATORS[table], escape='"').csv(f"{folder}/{table}.csv")
    return [folder]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, small, name):
    text = plan(getattr(runs, name)(spark, *inputs(spark, small, name)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_card_status_limits_groups_before_shuffle(spark, small):
    from paylake.operators import cards
    from paylake.sources.raw import read_raw
    text = plan(cards.card_status(read_raw(spark, small, "transactions")))
    assert "WindowGroupLimit" in text


def test_first_purchases_limits_groups(spark, small):
    assert "WindowGroupLimit" in plan(runs.first_purchases(spark, small))


def test_time_range_reaches_the_scan(spark, small):
    df = runs.recent_transactions(spark, small)
    df.collect()
    text = plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_projection_prunes_columns(spark, small):
    df = runs.timestamp_range(spark, small)
    df.collect()
    assert "ReadSchema: struct<timestamp:string>" in plan(df)


def test_merchant_totals_combine_before_shuffle(spark, small):
    text = plan(runs.marketing_tiers(spark, small))
    assert text.count("HashAggregate") >= 2


def test_running_totals_are_added_up_before_the_shuffle(spark, small):
    text = plan(runs.card_trailing_30d_spend(spark, small))
    assert "partial_sum" in text and "partial_max" not in text
