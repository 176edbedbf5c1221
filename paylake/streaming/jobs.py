"""Structured Streaming versions of the maintenance jobs.

Every job reads an export folder as a file stream and writes through
``foreachBatch`` into a :class:`TableStore` layer.  Each micro-batch publishes
its table version together with the batch id in one manifest, and a batch
whose id is already recorded is skipped; with the stream checkpoint this
makes every batch take effect exactly once, also when a batch is retried or
the job restarts.

Lateness: the aggregating jobs keep per-key state without a watermark (the
keys are days, merchants or hours, bounded by the calendar and the merchant
list), so rows arriving weeks or months late still count in their own day or
hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.money import TOTAL
from ..operators import cards, cleaning
from ..operators.common import payments
from ..plans import maintenance
from ..plans.store import TableStore
from ..sources.raw import POSITION, read_raw, table_path
from ..sources.schemas import RAW_SCHEMAS, TRANSACTION_COLUMNS


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None,
                with_position: bool = False) -> DataFrame:
    """The export ``name`` under ``base`` as a file stream, in arrival order of files."""
    path = table_path(base, name)
    # A glob lets a single export file be streamed as well as a folder of files.
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(path[:-1] + "[" + path[-1] + "]")
    if with_position:
        df = df.withColumn(POSITION, F.struct(F.col("_metadata.file_path").alias("file"),
                                              F.col("_metadata.row_index").alias("row")))
    return df


def _run(df: DataFrame, store: TableStore, name: str, handler, output_mode: str = "append"):
    """Run ``handler(batch, batch_id)`` once per micro-batch until the input is drained."""
    query = (df.writeStream.outputMode(output_mode)
             .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def _once(store: TableStore, layer: str, name: str, batch_id: int) -> bool:
    """True when this batch has not been applied yet."""
    return store.marker_value(layer, f"_batch_{name}") < batch_id


def _upsert(store: TableStore, layer: str, table: str, keys: list[str], batch: DataFrame,
            batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``batch`` (absolute values), keep the rest."""
    if not _once(store, layer, table, batch_id):
        return
    if store.exists(layer, table):
        old = store.read(layer, table)
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    else:
        merged = batch
    entry = store.stage(layer, table, merged)
    store.publish(layer, [entry, store.marker(f"_batch_{table}", batch_id)])


def _append_latest(store: TableStore, layer: str, table: str, batch: DataFrame,
                   batch_id: int) -> None:
    """Append the batch's updated rows, tagged with the batch id."""
    if not _once(store, layer, table, batch_id):
        return
    entry = store.appended(layer, table, batch.withColumn("batch_id", F.lit(batch_id)))
    store.publish(layer, [entry, store.marker(f"_batch_{table}", batch_id)])


def latest_per_key(appended: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent appended row per key (the update-mode value is absolute)."""
    values = [c for c in appended.columns if c not in keys and c != "batch_id"]
    latest = appended.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_latest(store: TableStore, layer: str, table: str, keys: list[str]) -> None:
    """Rewrite an appended table as one segment holding the latest row per key.

    Readers see the same values before and after; later appends continue on
    top because the batch id is kept.  Run it while the stream is stopped
    (one writer per layer).
    """
    appended = store.read(layer, table)
    values = [c for c in appended.columns if c not in keys]
    latest = (appended.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
              .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]))
    store.publish(layer, [store.stage(layer, table, latest)])


# -- aggregates kept current ----------------------------------------------------------

def stream_daily_sales(spark: SparkSession, base: str, store: TableStore,
                       layer: str = "stream") -> DataFrame:
    """Daily totals maintained from the transaction stream; late rows update old days."""
    p = payments(read_stream(spark, base, "transactions")).where(F.col("day").isNotNull())
    totals = p.groupBy(F.col("day").alias("sales_date")).agg(
        F.sum("amt").cast(TOTAL).alias("total_sales"))
    _run(totals, store, "daily_sales",
         lambda b, i: _upsert(store, layer, "daily_sales", ["sales_date"], b, i), "update")
    return store.read(layer, "daily_sales")


def stream_merchant_totals(spark: SparkSession, base: str, store: TableStore,
                           layer: str = "stream") -> DataFrame:
    """Running rows and approved amount per merchant key.

    The merchants' running totals live in the streaming state store; each
    micro-batch appends the totals of the merchants it touched, and a read
    takes the latest per merchant, so no batch rewrites every merchant.
    """
    p = payments(read_stream(spark, base, "transactions")).where(F.col("business_id").isNotNull())
    totals = p.groupBy(F.col("business_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(F.col("approved"), F.col("amt"))), F.lit(0))
        .cast(TOTAL).alias("approved_amount"))
    _run(totals, store, "merchant_totals",
         lambda b, i: _append_latest(store, layer, "merchant_totals", b, i), "update")
    return latest_per_key(store.read(layer, "merchant_totals"), ["company_id"])


def stream_hourly_volume(spark: SparkSession, base: str, store: TableStore,
                         allowed_lateness: str | None = None,
                         layer: str = "stream") -> DataFrame:
    """Rows and amount per event-time hour; late rows count in their own hour.

    By default there is no watermark: the state is one row per hour (under
    9,000 a year), so every late row, however late, updates its hour.  Pass
    ``allowed_lateness`` (for example ``"90 days"``) to bound the state
    instead; rows later than that are then dropped by Spark.
    """
    p = payments(read_stream(spark, base, "transactions")).where(F.col("ts").isNotNull())
    if allowed_lateness:
        p = p.withWatermark("ts", allowed_lateness)
    hourly = (p.groupBy(F.window("ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum("amt").cast(TOTAL).alias("total_amount"))
              .select(F.col("w.start").alias("window_start"), "transactions", "total_amount"))
    _run(hourly, store, "hourly_volume",
         lambda b, i: _upsert(store, layer, "hourly_volume", ["window_start"], b, i), "update")
    return store.read(layer, "hourly_volume")


# -- card status ----------------------------------------------------------------------

#: Folders of appended statuses after which a batch writes the statuses of all cards as one.
SEGMENTS = 20


def _update_status(store: TableStore, layer: str, batch: DataFrame, batch_id: int) -> None:
    """Append the cards whose latest three rows changed, with these rows and the new status."""
    name = "card_status_changes"
    if not _once(store, layer, name, batch_id):
        return
    rows = payments(batch).select("card_id", "ts", "id", "declined", F.lit(True).alias("arrived"))
    merge = False
    if store.exists(layer, name):
        merge = store.current(layer)[name]["path"].count(",") + 1 >= SEGMENTS
        known = latest_per_key(store.read(layer, name), ["card_id"])
        rows = rows.unionByName(known.select("card_id", F.inline("latest"),
                                             F.lit(False).alias("arrived")))
    statuses = cards.status_of_latest(
        rows.withColumn("is_declined", parse.is_declined("declined")), 3,
        F.collect_list(F.struct("ts", "id", "declined")).alias("latest"),
        F.max("arrived").alias("arrived"))
    if merge:
        entry = store.stage(layer, name, statuses.drop("arrived")
                            .withColumn("batch_id", F.lit(batch_id)))
    else:
        entry = store.appended(layer, name, statuses.where("arrived").drop("arrived")
                               .withColumn("batch_id", F.lit(batch_id)))
    store.publish(layer, [entry, store.marker(f"_batch_{name}", batch_id)])


def stream_card_status(spark: SparkSession, base: str, store: TableStore,
                       layer: str = "stream") -> DataFrame:
    """Card status kept current from the latest three rows stored with it.

    A micro-batch sends at most three rows per card, which meet the card's stored
    ones, so a late row changes the status only if it ranks among the card's latest
    three.  Every batch appends the statuses of the cards that changed; the current
    status of a card is its latest appended one.
    """
    _run(read_stream(spark, base, "transactions"), store, "card_status",
         lambda b, i: _update_status(store, layer, b, i))
    return current_card_status(store, layer)


def current_card_status(store: TableStore, layer: str = "stream") -> DataFrame:
    """The latest appended status per card."""
    changes_all = store.read(layer, "card_status_changes")
    # The null-card group is its own key; max_by keeps one status per card.
    return (changes_all.groupBy("card_id")
            .agg(F.max_by("card_status", "batch_id").alias("card_status")))


# -- validation -----------------------------------------------------------------------

def _quarantine_batch(store: TableStore, layer: str, batch: DataFrame, batch_id: int) -> None:
    if not _once(store, layer, "transactions_valid", batch_id):
        return
    valid, invalid = cleaning.split_invalid(batch)
    entries = [store.appended(layer, "transactions_valid", valid),
               store.appended(layer, "transactions_quarantine", invalid)]
    store.publish(layer, entries + [store.marker("_batch_transactions_valid", batch_id)])


def stream_quarantine_invalid_transactions(spark: SparkSession, base: str, store: TableStore,
                                           layer: str = "stream") -> DataFrame:
    """Valid rows appended onward, failing rows appended to quarantine with reasons."""
    src = read_stream(spark, base, "transactions")
    _run(src, store, "quarantine", lambda b, i: _quarantine_batch(store, layer, b, i))
    return store.read(layer, "transactions_quarantine").select("id", "reasons")


# -- change log -----------------------------------------------------------------------

def stream_apply_transaction_changes(spark: SparkSession, base: str, store: TableStore,
                                     files_per_batch: int | None = None,
                                     layer: str = "stream") -> DataFrame:
    """Apply the change log as it arrives, each change exactly once.

    The table starts as the last delivered row per id.  Each micro-batch
    appends its accepted changes (merge on read, see
    :func:`paylake.plans.maintenance.apply_change_batch`); the returned
    table folds them into the start rows.
    """
    maintenance.ensure_change_targets(
        store, layer, read_raw(spark, base, "transactions", with_position=True),
        read_raw(spark, base, "credit_cards"), read_raw(spark, base, "companies"))
    src = read_stream(spark, base, "transaction_updates", files_per_batch)
    _run(src, store, "transaction_changes",
         lambda b, i: maintenance.apply_change_batch(store, layer, b, i))
    return maintenance.current_transactions(store, layer).select(*TRANSACTION_COLUMNS)


def stream_refresh_daily_sales(spark: SparkSession, base: str, store: TableStore,
                               files_per_batch: int | None = None,
                               layer: str = "stream") -> DataFrame:
    """Daily totals of the transactions, corrected by the change log as it arrives.

    The totals start from the last delivered row per id.  Each micro-batch then
    moves the days that its changes touch and leaves the others as stored.
    """
    if not store.exists(layer, "daily_sales"):
        start = store.stage(layer, "transactions_base", cleaning.deduplicate_transactions(
            read_raw(spark, base, "transactions", with_position=True)))
        store.publish(layer, [start, store.stage(layer, "daily_sales",
                                                 maintenance.day_totals(store.frame(start)))])
    _run(read_stream(spark, base, "transaction_updates", files_per_batch), store, "refresh_daily",
         lambda b, i: maintenance.refresh_daily_sales_batch(store, layer, b, i))
    return store.read(layer, "daily_sales").select("sales_date", "total_sales")
