"""Changes and deletions under keys, pseudonyms and the corrected daily summary."""

from __future__ import annotations

import hashlib
import hmac
import tempfile

from pyspark.sql import functions as F

from paylake.operators import changes
from paylake.plans import maintenance, runs
from paylake.plans.store import TableStore
from paylake.sources.raw import read_raw


def rows(df):
    return sorted(map(repr, df.collect()))


def test_changes_one_after_another(spark, data_dir):
    """Each change judged in turn, on a log in which ids come back again and again."""
    folder = tempfile.mkdtemp(prefix="paylake-changes-")
    for name in ("transactions", "companies", "credit_cards", "european_users", "american_users",
                 "products", "card_changes"):
        read_raw(spark, f"{data_dir}/odd", name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    ids = [r.id for r in read_raw(spark, folder, "transactions").limit(2).collect()]
    log = read_raw(spark, f"{data_dir}/odd", "transaction_updates").selectExpr(
        "* EXCEPT (id)", f"CASE change_id % 4 WHEN 0 THEN '{ids[0]}' WHEN 1 THEN '{ids[1]}' "
        "WHEN 2 THEN 'new' ELSE id END AS id")
    log.coalesce(1).write.parquet(f"{folder}/transaction_updates.parquet")

    def keys(name, column="id"):
        return {r[0] for r in read_raw(spark, folder, name).select(column).collect()} | {None}

    on_file = keys("transactions") - {None}
    known = {"business_id": (keys("companies", "company_id"), "unknown_merchant"),
             "card_id": (keys("credit_cards"), "unknown_card"),
             "user_id": (keys("european_users") | keys("american_users"), "unknown_user")}
    want, changes = {}, {r.change_id: r for r in read_raw(spark, folder, "transaction_updates").collect()}
    for r in sorted(changes.values(), key=lambda r: (r.received_at, r.change_id)):
        reasons = [] if r.op == "delete" else [
            reason for column, (values, reason) in known.items() if r[column] not in values]
        if r.op == "insert" and r.id in on_file:
            reasons.append("duplicate_id")
        if r.op != "insert" and r.id not in on_file:
            want[r.change_id] = "ignored", []
            continue
        want[r.change_id] = "refused" if reasons else "applied", sorted(reasons)
        if not reasons and r.op != "update":
            (on_file.add if r.op == "insert" else on_file.discard)(r.id)
    root = tempfile.mkdtemp(prefix="paylake-changes-")
    got = runs.apply_changes_under_keys(spark, folder, root=root)
    assert {r.change_id: (r.outcome, r.reasons) for r in got.collect()} == want
    assert {outcome for outcome, _ in want.values()} == {"applied", "refused", "ignored"}
    stored = TableStore(spark, f"{root}/changes-under-keys").read("silver", "transactions")
    assert {r.id for r in stored.collect()} == on_file and stored.count() == len(on_file)


def test_history_ends_with_the_current_rows(spark, data_dir):
    history = runs.transaction_history(spark, f"{data_dir}/odd")
    current = runs.apply_transaction_changes(spark, f"{data_dir}/odd")
    assert rows(history.where("valid_to IS NULL").select(current.columns)) == rows(current)


def test_pseudonyms_join_and_follow_the_secret(spark, small):
    root = tempfile.mkdtemp(prefix="paylake-shared-")
    got = runs.share_pseudonymised_payments(spark, small, secret="made up for the test", root=root)
    raw = {r.id: r.card_id for r in read_raw(spark, small, "transactions").collect()}
    key = hashlib.sha256(b"card:made up for the test").digest()
    for r in got.collect():
        card = raw[r.id]
        assert r.card_token == (card and hmac.new(key, card.encode(), "sha256").hexdigest())
    store = TableStore(spark, f"{root}/shared-payments")
    cards, users = store.read("shared", "credit_cards"), store.read("shared", "users")
    assert got.join(cards, "card_token").count() > 0.9 * got.count()
    assert cards.join(users, "user_token").count() > 0.9 * cards.count()
    other = runs.share_pseudonymised_payments(spark, small, secret="another")
    assert not other.join(got.select("card_token"), "card_token", "left_semi").count()


def test_a_requested_parent_in_use_stays(spark, small):
    tx = read_raw(spark, small, "transactions").where("card_id IS NOT NULL").first()
    asked = spark.createDataFrame([("credit_cards", tx.card_id), ("companies", "nowhere"),
                                   ("companies", "nowhere")], "table_name string, key_value string")
    root = tempfile.mkdtemp(prefix="paylake-parents-")
    got = runs.delete_parents_under_keys(spark, small, asked, root=root).collect()
    assert sorted((r.table_name, r.outcome) for r in got) == [
        ("companies", "unknown"), ("credit_cards", "refused")]
    kept = TableStore(spark, f"{root}/delete-parents").read("silver", "credit_cards")
    assert rows(kept) == rows(read_raw(spark, small, "credit_cards"))


def test_daily_summary_for_any_order_of_deliveries(spark, small):
    want = rows(runs.refresh_daily_sales(spark, small))
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-daily-"))
    log = read_raw(spark, small, "transaction_updates")
    start = maintenance.cleaning.deduplicate_transactions(
        read_raw(spark, small, "transactions", with_position=True))
    store.publish("s", [store.stage("s", "transactions_base", start),
                        store.stage("s", "daily_sales", maintenance.day_totals(start))])
    for number, part in enumerate(("% 3 = 2", "% 3 = 0", "> 0", "> 0")):
        maintenance.refresh_daily_sales_batch(store, "s", log.where(f"change_id {part}"), number)
    maintenance.refresh_daily_sales_batch(store, "s", log, 2)  # a repeated batch
    assert rows(store.read("s", "daily_sales").select("sales_date", "total_sales")) == want


def test_only_changed_ids_are_put_in_order(spark, small):
    history = changes.transaction_history(
        read_raw(spark, small, "transactions", with_position=True),
        read_raw(spark, small, "transaction_updates"))
    text = history._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in text and "LeftAnti" in text


def test_daily_refresh_reads_times_and_amounts_alone(spark, small):
    raw = read_raw(spark, small, "transactions", with_position=True)
    unread = raw.withColumn("lat", F.raise_error(F.lit("not needed")).cast("string"))
    log = read_raw(spark, small, "transaction_updates")
    found = [maintenance.refresh_daily_sales(spark, df, log, TableStore(
        spark, tempfile.mkdtemp(prefix="paylake-days-"))) for df in (raw, unread)]
    assert rows(found[0]) == rows(found[1]) != []
