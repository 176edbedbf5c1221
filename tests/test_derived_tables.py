"""Change logs between exports, spellings, training rows and the sales cube."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from fixtures import write_edge_exports
from paylake.operators import changes, cleaning, spellings
from paylake.plans import runs
from paylake.plans.store import TableStore
from paylake.sources.raw import read_raw


def rows(df):
    return sorted(map(repr, df.collect()))


def last_rows(spark, folder):
    return cleaning.deduplicate_transactions(
        read_raw(spark, folder, "transactions", with_position=True))


def test_derived_changes_turn_the_old_export_into_the_new(spark, data_dir):
    old, new = f"{data_dir}/odd", tempfile.mkdtemp(prefix="paylake-later-")
    runs.apply_transaction_changes(spark, old).write.parquet(f"{new}/transactions.parquet")
    root = tempfile.mkdtemp(prefix="paylake-derived-")
    found = runs.derive_transaction_changes(spark, old, new, datetime(2023, 5, 1), root=root)
    assert {r.op for r in found.collect()} == {"insert", "update", "delete"}
    assert not found.where("(op = 'update') <> (size(changed_columns) > 0)").count()
    log = TableStore(spark, f"{root}/derived-changes").read("bronze", "transaction_updates")
    assert log.columns == read_raw(spark, old, "transaction_updates").columns
    assert rows(changes.fold_changes(last_rows(spark, old), log)) == rows(last_rows(spark, new))


def test_an_export_equals_itself(spark, small):
    assert runs.derive_transaction_changes(spark, small, small).count() == 0


def test_spellings_are_unified_once_and_for_all(spark):
    # Names made up for the test; the second has its accent as a character of its own.
    second = "Zoe\u0308 ltd "
    names = ["Zo\u00eb Ltd", second, "ZOE LTD", "ZOE LTD", "Zo e Ltd", "  ", None, "Tea-Co", "Tea Co"]
    df = spark.createDataFrame([(str(i), n, None, "Food") for i, n in enumerate(names)],
                               "company_id string, company_name string, country string, "
                               "merchant_category string")
    found = spellings.merchant_spellings(df)
    assert {(r.spelling, r.preferred, r.merchants) for r in found.collect()} == {
        ("Zo\u00eb Ltd", "ZOE LTD", 1), (second, "ZOE LTD", 1)}
    unified = spellings.unify_spellings(df, found)
    assert unified.count() == len(names) and not spellings.merchant_spellings(unified).count()


def test_later_attempts_change_no_earlier_features(spark, small):
    whole = runs.decline_features(spark, small)
    cut = "2022-01-01 12:00:00"
    folder = tempfile.mkdtemp(prefix="paylake-early-")
    last_rows(spark, small).where(f"timestamp <= '{cut}'").coalesce(1).write.parquet(
        f"{folder}/transactions.parquet")
    early = runs.decline_features(spark, folder)
    assert 0 < early.count() < whole.count()
    assert rows(early) == rows(whole.where(whole.time <= cut))


def test_cube_subtotals_add_up(spark):
    folder = write_edge_exports(os.path.join(tempfile.mkdtemp(prefix="paylake-cube-"), "exports"))
    cube = runs.sales_cube(spark, folder).collect()
    assert len({r.grouped_by for r in cube}) == 8
    for measure in ("transactions", "total_sales", "approved_sales"):
        sums = {}
        for r in cube:
            sums[r.grouped_by] = sums.get(r.grouped_by, 0) + r[measure]
        assert len(set(sums.values())) == 1


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplicated_rows_meet_where_they_are(spark, small):
    old, new = last_rows(spark, small), last_rows(spark, small).withColumnRenamed("lat", "new_lat")
    assert plan(old.hint("merge").join(new, "id")).count("Exchange hashpartitioning") == 2
