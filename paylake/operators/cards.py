"""Card operators: status, shared IBANs, linked groups, sessions, trailing spend,
and corrections to the card table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse
from ..functions.money import MONEY, TOTAL
from ..functions.prefix import keyed_running, previous_value
from .cleaning import deduplicate_transactions
from .common import join_spread, payments


def latest_rows_order():
    """Newest first: valid time descending (invalid last), id, declined text."""
    return [F.col("ts").desc_nulls_last(), F.col("id").desc(), F.col("declined").desc()]


def card_status(tx: DataFrame, last_n: int = 3) -> DataFrame:
    """``inactive`` when a card's latest ``last_n`` rows were all declined.

    ``row_number() <= n`` lets Spark keep only n rows per card in each task
    before the shuffle (a group limit), so a very busy card sends n rows, not
    its history.  Rows without a card form one group.
    """
    return status_of_latest(payments(tx), last_n)


def status_of_latest(rows: DataFrame, last_n: int, *extra: Column) -> DataFrame:
    """``card_id, card_status`` and ``extra`` aggregates, from each card's latest ``last_n`` rows."""
    w = Window.partitionBy("card_id").orderBy(*latest_rows_order())
    latest = rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= last_n)
    counts = latest.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_declined"), 1)).alias("d"), *extra)
    status = F.when((F.col("n") == last_n) & (F.col("d") == last_n), F.lit("inactive")) \
        .otherwise(F.lit("active"))
    return counts.withColumn("card_status", status).select(
        "card_id", "card_status", *counts.columns[3:])


def active_card_count(status: DataFrame) -> DataFrame:
    """Number of cards whose status is active."""
    return status.agg(F.count(F.when(F.col("card_status") == "active", 1))
                      .alias("active_credit_card"))


def shared_iban_cards(cards: DataFrame) -> DataFrame:
    """IBANs behind two or more distinct card ids, with the sorted ids."""
    pairs = cards.where(F.col("iban").isNotNull()).select("iban", "id").distinct()
    return (pairs.groupBy("iban")
            .agg(F.count(F.lit(1)).alias("card_count"),
                 F.sort_array(F.collect_list("id")).alias("card_ids"))
            .where(F.col("card_count") >= 2))


# -- linked account groups ---------------------------------------------------------

def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    moved = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.unionByName(low.select("u", F.col("m").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _signature(edges: DataFrame):
    """Count and 64-bit hash sum of an edge set, in one small aggregate job."""
    return tuple(edges.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node.

    Alternates large-star and small-star rounds (Kiveris et al., 2014), which
    converge in a logarithmic number of rounds.  Each round is a grouped
    minimum and a join, so a hub node is reduced map-side and never gathered.
    Every round's edges are written as a reliable checkpoint in the session's
    checkpoint folder, which cuts the lineage and lets the next round and the
    convergence test read them instead of recomputing.  The edge sets of two
    rounds are compared by count and hash sum.
    """
    e = (edges.select(F.col("u").cast("string"), F.col("v").cast("string"))
         .where(F.col("u") != F.col("v")).distinct().checkpoint())
    before = _signature(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        after = _signature(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select(F.col("v").alias("node"))) \
        .distinct()
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def linked_account_groups(cards: DataFrame, tx: DataFrame) -> DataFrame:
    """Cards joined through shared owners, IBANs or observed card-user pairs."""
    card = F.concat(F.lit("c|"), F.col("id"))
    edges = (cards.where(F.col("user_id").isNotNull())
             .select(card.alias("u"), F.concat(F.lit("u|"), "user_id").alias("v"))
             .unionByName(cards.where(F.col("iban").isNotNull())
                          .select(card.alias("u"), F.concat(F.lit("i|"), "iban").alias("v")))
             .unionByName(tx.where(F.col("card_id").isNotNull() & F.col("user_id").isNotNull())
                          .select(F.concat(F.lit("c|"), "card_id").alias("u"),
                                  F.concat(F.lit("u|"), "user_id").alias("v")))
             .distinct())
    comp = connected_components(edges)
    ids = cards.select(F.col("id").alias("card_id")).distinct() \
        .withColumn("node", F.concat(F.lit("c|"), "card_id"))
    labelled = ids.join(comp, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    groups = labelled.groupBy("component").agg(
        F.min("card_id").alias("group_id"), F.count(F.lit(1)).alias("group_cards"))
    return labelled.join(groups, "component").select("card_id", "group_id", "group_cards")


# -- time-ordered card activity -----------------------------------------------------

def session_starts(rows: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """Add ``start_ts``: the row's time when more than the gap separates it from
    the previous row of its key, else null.

    Rows are grouped in gap-wide time buckets per key.  The previous row is the
    previous one in the same bucket or, for a bucket's first row, the last row
    of the bucket before; anything older is more than a gap away.  So a task
    holds one bucket of one key, and only the per-bucket latest times move
    again, one row per key and bucket.
    """
    width = gap_minutes * 60 * 1_000_000
    bucketed = rows.withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
    w = Window.partitionBy(key, "_b").orderBy(ts)
    with_prev = bucketed.withColumn("_prev", F.lag(ts).over(w))
    last_of_bucket = bucketed.groupBy(key, "_b").agg(F.max(ts).alias("_prev_bucket"))
    shifted = last_of_bucket.select(F.col(key).alias("_k"), (F.col("_b") + 1).alias("_kb"),
                                    "_prev_bucket")
    joined = with_prev.join(shifted, (F.col(key) == F.col("_k")) & (F.col("_b") == F.col("_kb")),
                            "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.when(prev.isNull() | (F.col(ts) > prev + gap), F.col(ts))
    return joined.withColumn("start_ts", starts).drop("_b", "_prev", "_k", "_kb", "_prev_bucket")


def card_sessions(tx: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per card, split where more than ``gap_minutes`` pass without a row.

    A row starts a session when the previous row of its card is more than the
    gap before it; each row then belongs to the latest start at or before it,
    a running maximum per card computed in hour buckets.  Neither step gathers
    a card's whole history in one task, so a very busy card is spread out.
    """
    p = payments(tx).where(F.col("card_id").isNotNull() & F.col("ts").isNotNull()) \
        .select("card_id", "ts", "amt")
    rows = session_starts(p, "card_id", "ts", gap_minutes)
    owned = keyed_running(rows, ["card_id"], "ts", {"session_start": "start_ts"}, "max",
                          bucket_seconds=3600)
    return (owned.groupBy("card_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amt").cast(TOTAL).alias("total_amount"))
        .select("card_id", "session_start", "session_end", "transactions", "total_amount"))


def card_trailing_30d_spend(tx: DataFrame, days: int = 30) -> DataFrame:
    """Each row with its card's total and count over (t - days, t].

    Every row adds its amount at t and removes it at t + days; the trailing
    total is the running sum of these events, computed per card in hour
    buckets so no single task holds a busy card's whole history.  The export
    is scanned once and each row yields both events.
    """
    p = payments(tx).where(F.col("card_id").isNotNull() & F.col("ts").isNotNull())
    span = F.make_dt_interval(F.lit(days))
    # The removal needs no id, and a row's own amount is the one that it adds.
    event = F.inline(F.array(
        F.struct("id", F.col("ts").alias("at"), F.col("amt").alias("d_amt"), F.lit(1).alias("d_n")),
        F.struct(F.lit(None).cast("string").alias("id"), (F.col("ts") + span).alias("at"),
                 (-F.col("amt")).alias("d_amt"), F.lit(-1).alias("d_n"))))
    run = keyed_running(p.select("card_id", event), ["card_id"], "at",
                        {"spend_30d": "d_amt", "count_30d": "d_n"}, "sum",
                        bucket_seconds=3600)
    return run.where("d_n = 1").select(
        "id", "card_id", F.col("at").alias("timestamp"), F.col("d_amt").cast(MONEY).alias("amount"),
        F.col("spend_30d").cast(TOTAL).alias("spend_30d"),
        F.col("count_30d").cast("bigint").alias("count_30d"))


def card_blocking_moments(tx: DataFrame, min_declines: int = 3) -> DataFrame:
    """Cards that look blocked: only declines since their last approved payment.

    Per card, the last approved time; then the declined attempts after it.
    A card is listed when at least ``min_declines`` declines follow and no
    approval does: ``blocked_since`` is the first of those declines.  Both
    steps are per-card aggregates, so a busy card is combined map-side, and
    its rows are spread where they meet the last approved time.
    """
    p = payments(tx).where(F.col("card_id").isNotNull() & F.col("ts").isNotNull())
    last_ok = p.groupBy("card_id").agg(
        F.max(F.when(F.col("approved"), F.col("ts"))).alias("last_approved"))
    after = (join_spread(p, last_ok, "card_id", "id")
             .where(F.col("last_approved").isNull() | (F.col("ts") > F.col("last_approved"))))
    blocked = after.groupBy("card_id", "last_approved").agg(
        F.min(F.when(F.col("is_declined"), F.col("ts"))).alias("blocked_since"),
        F.count(F.when(F.col("is_declined"), 1)).alias("declined_after"))
    return blocked.where(F.col("declined_after") >= min_declines) \
        .select("card_id", "last_approved", "blocked_since", "declined_after")


EARTH_RADIUS_KM = 6371


def impossible_travel(raw_with_position: DataFrame, max_speed: float = 900) -> DataFrame:
    """Payments too far from the card's previous one for the time between.

    ``max_speed`` is in km/h, over the great circle between the two places.
    Approved and declined attempts count, each id by its last delivered row;
    those without a card, a valid time or a place on earth are left out.
    """
    tx = deduplicate_transactions(raw_with_position).select(
        "id", "card_id", parse.event_time("timestamp").alias("time"),
        parse.number("lat").alias("lat"), parse.number("longitude").alias("lon")).where(
        "card_id IS NOT NULL AND time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180")
    pairs = previous_value(tx, ["card_id"], ["time", "id"], F.to_date("time"),
                           F.struct("id", "time", "lat", "lon"), "previous")

    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    before = F.col("previous")
    chord = half_chord(F.col("lat"), before["lat"]) + F.cos(F.radians("lat")) * F.cos(
        F.radians(before["lat"])) * half_chord(F.col("lon"), before["lon"])
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))
    hours = (F.unix_timestamp("time") - F.unix_timestamp(before["time"])) / 3600
    return pairs.withColumn("distance_km", distance).where(F.col("distance_km") > hours * max_speed) \
        .select("id", "card_id", before["id"].alias("previous_id"), "time",
                before["time"].alias("previous_time"), "distance_km")


# -- corrections -------------------------------------------------------------------

def apply_card_corrections(cards: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corrected cards, changes naming unknown cards).

    The latest non-null IBAN and PIN per card (by change time, then change id)
    replace the stored ones; a null in a change leaves the value as it is.
    """
    base = cards.distinct()  # rows sharing an id are copies
    order = F.struct("changed_at", "change_id")
    latest = changes.groupBy(F.col("card_id").alias("id")).agg(
        F.max_by("iban", F.when(F.col("iban").isNotNull(), order)).alias("new_iban"),
        F.max_by("pin", F.when(F.col("pin").isNotNull(), order)).alias("new_pin"))
    corrected = (base.join(latest, "id", "left")
                 .withColumn("iban", F.coalesce("new_iban", "iban"))
                 .withColumn("pin", F.coalesce("new_pin", "pin"))
                 .select(*cards.columns))
    unknown = changes.join(base.select(F.col("id").alias("card_id")), "card_id", "left_anti")
    return corrected, unknown


def drop_card_pan(cards: DataFrame) -> DataFrame:
    """The card table without the card number."""
    return cards.drop("pan")
