"""Queries without one exact answer, checked against brute force or bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from paylake.functions import parse
from paylake.plans import runs
from paylake.sources.raw import read_raw


@pytest.fixture(scope="module")
def mid(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_users_within_bound(spark, mid):
    from pyspark.sql import functions as F
    tx = read_raw(spark, mid, "transactions")
    exact = dict(tx.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
                 .groupBy("business_id").agg(F.countDistinct("user_id")).collect())
    got = dict(runs.approx_distinct_users_per_merchant(spark, mid).collect())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[key] - n) <= allowed


def test_quantiles_are_amounts_with_close_ranks(spark, mid):
    from pyspark.sql import functions as F
    tx = read_raw(spark, mid, "transactions").where(F.col("business_id").isNotNull())
    amounts = defaultdict(list)
    for key, amt in tx.select("business_id", parse.amount("amount")).collect():
        amounts[key].append(amt)
    for row in runs.approx_amount_quantiles_per_merchant(spark, mid).collect():
        values = sorted(amounts[row.company_id])
        n = len(values)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_proportional(spark, mid):
    first = runs.sample_transactions_by_merchant(spark, mid).collect()
    again = runs.sample_transactions_by_merchant(spark, mid).collect()
    assert sorted(first) == sorted(again)
    tx = read_raw(spark, mid, "transactions")
    sizes = Counter(r.business_id for r in tx.select("business_id").collect())
    kept = Counter(r.business_id for r in first)
    whole = Counter((r.id, r.business_id, r.amount) for r in
                    tx.select("id", "business_id", "amount").collect())
    assert not Counter((r.id, r.business_id, r.amount) for r in first) - whole
    for key, n in sizes.items():
        f = 0.01
        assert abs(kept[key] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_top_products_within_error(spark, mid):
    from paylake.operators.cleaning import basket_item_rows
    items = Counter(r.product_id for r in basket_item_rows(read_raw(spark, mid, "transactions"))
                    .collect())
    got = {r.product_id: r.units_estimate for r in runs.approx_top_products(spark, mid).collect()}
    total = sum(items.values())
    kth = sorted(items.values(), reverse=True)[9]
    for pid, est in got.items():
        assert abs(est - items[pid]) <= 0.001 * total
    for pid, n in items.items():
        if n > kth + 0.002 * total:
            assert pid in got


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_linked_groups_match_union_find(spark, small):
    cards = read_raw(spark, small, "credit_cards").collect()
    tx = read_raw(spark, small, "transactions").select("card_id", "user_id").collect()
    edges = [("c|" + c.id, "u|" + c.user_id) for c in cards if c.user_id is not None]
    edges += [("c|" + c.id, "i|" + c.iban) for c in cards if c.iban is not None]
    edges += [("c|" + t.card_id, "u|" + t.user_id) for t in tx
              if t.card_id is not None and t.user_id is not None]
    find = _components(edges)
    members = defaultdict(set)
    for c in cards:
        members[find("c|" + c.id)].add(c.id)
    want = {cid: (min(members[find("c|" + cid)]), len(members[find("c|" + cid)]))
            for cid in {c.id for c in cards}}
    got = {r.card_id: (r.group_id, r.group_cards)
           for r in runs.linked_account_groups(spark, small).collect()}
    assert got == want


def test_redate_is_repeatable_and_spread(spark, mid):
    rows = runs.redate_transactions(spark, mid).select("transaction_id", "timestamp").collect()
    as_of = datetime(2023, 1, 1)
    shift = {}
    for r in rows:
        d = (as_of - r.timestamp).days
        assert 0 <= d <= 50 and r.timestamp.time() == as_of.time()
        assert shift.setdefault(r.transaction_id, d) == d
    counts = Counter(shift.values())
    assert len(shift) >= 10_000
    assert all(0.01 <= counts[d] / len(shift) <= 0.03 for d in range(51))


def test_preview_is_a_sub_bag(spark, small):
    got = runs.preview_rows(spark, small).collect()
    whole = Counter(read_raw(spark, small, "transactions").collect())
    assert len(got) == 10 and not Counter(got) - whole


def test_describe_lists_silver_types(spark, small):
    got = {(r.table_name, r.column_name): r.data_type
           for r in runs.describe_tables(spark, small).collect()}
    assert got[("transactions_clean", "amount")] == "decimal(18,2)"
    assert got[("transactions_clean", "product_ids")] == "array<bigint>"
    assert got[("transactions_clean", "timestamp")] == "timestamp"
    assert got[("credit_cards_clean", "card_id")] == "string"
    assert got[("users_combined", "origin")] == "string"


def test_decline_scores_rank_declines_first(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    folder = f"{data_dir}/sf0.1"
    scores = runs.decline_prediction(spark, folder)
    labels = (read_raw(spark, folder, "transactions")
              .select("id", parse.declined_flag("declined").cast("double").alias("label"),
                      parse.event_time("timestamp").alias("ts"))
              .where(F.col("label").isNotNull() & (F.col("ts") >= F.lit("2022-07-01"))))
    # Ids repeat, so score and label are paired by position within each id.
    first = scores.groupBy("id").agg(F.avg("decline_probability").alias("p"))
    joined = labels.join(first, "id")
    assert scores.count() == labels.count()
    assert scores.where("decline_probability < 0 OR decline_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(joined)
    assert auc >= 0.65
    again = runs.decline_prediction(spark, folder)
    assert sorted(scores.collect()) == sorted(again.collect())


def test_segments_cover_buyers(spark, mid):
    seg = runs.customer_segments(spark, mid)
    rows = seg.collect()
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    assert len({(r.user_id, r.origin) for r in rows}) == len(rows)
    top = [r.monetary for r in rows if r.segment_label == "top"]
    low = [r.monetary for r in rows if r.segment_label == "lapsed"]
    assert sum(top) / len(top) > sum(low) / len(low)


def test_forecast_covers_next_days(spark, mid):
    rows = runs.daily_sales_forecast(spark, mid).orderBy("sales_date").collect()
    assert len(rows) == 30
    last = runs.daily_sales(spark, mid).agg({"sales_date": "max"}).first()[0]
    assert (rows[0].sales_date - last).days == 1
    assert all(r.forecast_sales >= 0 for r in rows)
