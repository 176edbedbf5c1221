"""Streams fed file by file, stopped and resumed, end equal to the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import diff, spark_rows
from paylake.plans import runs
from paylake.plans.store import TableStore
from paylake.streaming import jobs as streams

PARTS = 4


@pytest.fixture(scope="module")
def landing(small):
    """The sample split into arrival-ordered files, plus the other exports."""
    folder = tempfile.mkdtemp(prefix="paylake-landing-")
    table = pq.read_table(f"{small}/transactions.parquet")
    os.makedirs(f"{folder}/all/transactions.parquet")
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        pq.write_table(table.slice(i * step, step),
                       f"{folder}/all/transactions.parquet/part-{i:03d}.parquet")
    for name in ("transaction_updates", "companies", "credit_cards", "card_changes",
                 "european_users", "american_users", "products"):
        shutil.copy(f"{small}/{name}.parquet", f"{folder}/all/{name}.parquet")
    return folder


def _stage(landing: str, folder: str, parts: int) -> str:
    """``folder`` with the first ``parts`` transaction files arrived."""
    os.makedirs(f"{folder}/transactions.parquet", exist_ok=True)
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        target = f"{folder}/transactions.parquet/{name}"
        if not os.path.exists(target):
            shutil.copy(f"{landing}/all/transactions.parquet/{name}", target)
    return folder


CASES = [
    (streams.stream_daily_sales, runs.daily_sales),
    (streams.stream_merchant_totals, None),
    (streams.stream_card_status, runs.card_status),
    (streams.stream_hourly_volume, None),
    (streams.stream_quarantine_invalid_transactions, runs.quarantine_invalid_transactions),
]


@pytest.mark.parametrize("job,batch", CASES, ids=[c[0].__name__ for c in CASES])
def test_resumed_stream_equals_batch(spark, landing, job, batch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-stream-"))
    arrived = tempfile.mkdtemp(prefix="paylake-arrived-")
    _stage(landing, arrived, 2)
    job(spark, arrived, store)          # first run sees two files, then stops
    _stage(landing, arrived, PARTS)     # the rest arrive
    got = spark_rows(job(spark, arrived, store))
    again = spark_rows(job(spark, arrived, store))  # a rerun with nothing new
    whole = f"{landing}/all"
    if batch is None:
        want = spark_rows(job(spark, whole, TableStore(spark, tempfile.mkdtemp())))
    else:
        want = spark_rows(batch(spark, whole))
    assert diff(got, want) == ""
    assert diff(again, want) == ""


def test_change_log_streamed_in_batches(spark, small):
    """The log split in arrival order over three files, one micro-batch each."""
    import pyarrow.compute as pc
    folder = tempfile.mkdtemp(prefix="paylake-changes-")
    for name in ("transactions", "companies", "credit_cards", "card_changes", "european_users",
                 "american_users", "products"):
        shutil.copy(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    log = pq.read_table(f"{small}/transaction_updates.parquet")
    order = pc.sort_indices(log, sort_keys=[("received_at", "ascending"),
                                            ("change_id", "ascending")])
    log = log.take(order)
    os.makedirs(f"{folder}/transaction_updates.parquet")
    step = -(-log.num_rows // 3)
    for i in range(3):
        part = log.slice(i * step, step)
        if i == 2:  # a change delivered again in a later file
            part = pa_concat(part, log.slice(0, 1))
        pq.write_table(part, f"{folder}/transaction_updates.parquet/part-{i:03d}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-stream-"))
    got = spark_rows(streams.stream_apply_transaction_changes(spark, folder, store,
                                                              files_per_batch=1))
    want = spark_rows(runs.apply_transaction_changes(spark, small))
    assert diff(got, want) == ""


def pa_concat(a, b):
    import pyarrow as pa
    return pa.concat_tables([a, b])


def test_compaction_keeps_results_and_later_batches(spark, landing):
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-stream-"))
    arrived = tempfile.mkdtemp(prefix="paylake-arrived-")
    _stage(landing, arrived, 2)
    first = spark_rows(streams.stream_card_status(spark, arrived, store))
    streams.compact_latest(store, "stream", "card_status_changes", ["card_id"])
    assert diff(spark_rows(streams.current_card_status(store)), first) == ""
    assert "," not in store.current("stream")["card_status_changes"]["path"]
    _stage(landing, arrived, PARTS)
    got = spark_rows(streams.stream_card_status(spark, arrived, store))
    assert diff(got, spark_rows(runs.card_status(spark, f"{landing}/all"))) == ""


def test_card_status_stream_runs_inside_spark(spark, landing, monkeypatch):
    plans, run = [], streams._run

    def recorded(*args):
        query = run(*args)
        plans.append(query._jsq.explainInternal(False))
        return query

    monkeypatch.setattr(streams, "_run", recorded)
    monkeypatch.setattr(streams, "SEGMENTS", 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-stream-"))
    arrived = tempfile.mkdtemp(prefix="paylake-arrived-")
    for parts in range(1, PARTS + 1):
        _stage(landing, arrived, parts)
        got = spark_rows(streams.stream_card_status(spark, arrived, store))
        # The second batch appends a folder, the third writes one for all cards.
        folders = store.current("stream")["card_status_changes"]["path"].split(",")
        assert len(folders) == (2 if parts % 2 == 0 else 1)
    assert diff(got, spark_rows(runs.card_status(spark, f"{landing}/all"))) == ""
    assert plans and not any("Pandas" in plan for plan in plans)
