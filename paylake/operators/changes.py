"""Applying change logs to the transaction table.

The merge is a fold per id expressed as aggregates: the last change, and the
last insert or delete, decide each id's final row.  Both are ``max_by``
aggregates, combined map-side, so an id changed many times costs one row per
task, and the start table meets the changes in a single join of unique keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prefix import previous_value, running_count
from ..sources.schemas import TRANSACTION_COLUMNS
from .cleaning import deduplicate_transactions


def change_order():
    """Changes apply in order of arrival time, then change id."""
    return F.struct("received_at", "change_id")


def distinct_changes(updates: DataFrame) -> DataFrame:
    """Rows delivered twice share a change id and count once.

    A second delivery is a copy of the first, so a distinct over all columns
    keeps one row per change id.
    """
    return updates.distinct()


def last_changes(changes: DataFrame) -> DataFrame:
    """Per id ``last_row``, the last change's values, and ``last_set_op``.

    The latter is the last insert or delete, null if there are only updates.
    """
    order = change_order()
    return changes.groupBy("id").agg(
        F.max_by(F.struct(*TRANSACTION_COLUMNS), order).alias("last_row"),
        F.max_by("op", F.when(F.col("op").isin("insert", "delete"), order)).alias("last_set_op"))


def fold_changes(start: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to ``start`` (one row per id, the 19 text columns).

    insert sets the row; update replaces a present row and is ignored when the
    id is absent; delete removes a present row.  Per id the outcome is:
    the last insert/delete decides presence (delete: gone; insert: present,
    holding the last change, which is that insert or a later update); with
    only updates, a present start row takes the last update.

    Rows of ids without changes pass through an anti join against the changed
    ids, which adaptive execution broadcasts when the change set is small, so
    the start table is neither shuffled nor rewritten for a small batch.
    """
    per_id = last_changes(changes)
    changed = per_id.select("id")
    untouched = start.join(changed, "id", "left_anti").select(*TRANSACTION_COLUMNS)
    before = start.join(changed, "id", "left_semi").select(
        "id", F.struct(*TRANSACTION_COLUMNS).alias("start_row"))
    merged = per_id.join(before, "id", "left")
    final = (F.when(F.col("last_set_op") == "delete", F.lit(None))
             .when(F.col("last_set_op") == "insert", F.col("last_row"))
             .when(F.col("start_row").isNotNull(), F.col("last_row")))
    changed_rows = merged.select(final.alias("r")).where(F.col("r").isNotNull()).select("r.*")
    return untouched.unionByName(changed_rows)


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per id the last change and the last insert or delete, all that a fold looks at."""
    order = change_order()
    row = F.struct(*changes.columns)
    last = changes.groupBy("id").agg(
        F.max_by(row, order).alias("last"),
        F.max_by(row, F.when(F.col("op").isin("insert", "delete"), order)).alias("last_set"))
    return (last.select(F.explode(F.array_distinct(F.array("last", "last_set"))).alias("c"))
            .where(F.col("c").isNotNull()).select("c.*"))


def apply_transaction_changes(raw_with_position: DataFrame, updates: DataFrame) -> DataFrame:
    """The transaction table after the whole change log, one row per id."""
    start = deduplicate_transactions(raw_with_position)
    return fold_changes(start, distinct_changes(updates))


def ignored_changes(start_ids: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates and deletes that found no row when they arrived, for reporting.

    Each change looks back to the last insert or delete before it on the same
    id; without one, the start table decides.
    """
    ch = distinct_changes(updates).select("change_id", "op", "received_at", "id")
    w = (Window.partitionBy("id").orderBy("received_at", "change_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.last(F.when(F.col("op").isin("insert", "delete"), F.col("op")), ignorenulls=True)
    seen = ch.withColumn("prior_set_op", prior.over(w))
    marked = seen.join(start_ids.select("id").distinct().withColumn("in_start", F.lit(True)),
                       "id", "left")
    present = F.when(F.col("prior_set_op") == "insert", True) \
        .when(F.col("prior_set_op") == "delete", False) \
        .otherwise(F.coalesce(F.col("in_start"), F.lit(False)))
    return (marked.where(F.col("op").isin("update", "delete") & ~present)
            .select("change_id", "op", "received_at", "id"))


def delete_transactions(raw: DataFrame, ids: DataFrame | list[str]) -> DataFrame:
    """Every row whose id is not listed; all copies of a listed id go."""
    if isinstance(ids, list):
        return raw.where(~F.col("id").isin(ids)) if ids else raw
    return raw.join(ids.select("id").distinct(), "id", "left_anti").select(*raw.columns)


def delete_ids_from_log(updates: DataFrame) -> DataFrame:
    """Ids that the change log deletes."""
    return updates.where(F.col("op") == "delete").select("id").distinct()


#: Changes of one id that are put in order together: those of one day.
_DAY = "CAST(received_at AS DATE)"


def changes_under_keys(on_file: DataFrame, updates: DataFrame,
                       parents: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Every change once, with ``outcome`` and ``reasons``, under the declared keys.

    ``on_file`` holds the ids at the start.  ``parents`` maps a foreign key column
    to the reason for refusing it and the keys it may name.  An update or delete
    of an absent id is ``ignored``; an insert of a present one, or a value that no
    parent has, is ``refused``; all else is ``applied``.

    Whether an id is present follows from the last change before that settles it:
    after an insert with known parents it is, whether or not that insert was a
    duplicate, and after a delete it is not.  So no change has to wait for the
    outcome of another.
    """
    log = distinct_changes(updates)
    reasons = []
    for column, (reason, keys) in parents.items():
        # Unknown keys are few, while a known one may stand in a third of the log.
        unknown = log.select(F.col(column).alias("_key")).where("_key IS NOT NULL").distinct().join(
            keys.toDF("_key"), "_key", "left_anti").withColumn(reason, F.lit(True))
        log = log.join(unknown, F.col(column) == F.col("_key"), "left").drop("_key")
        reasons.append(F.when((F.col("op") != "delete") & F.col(reason), F.lit(reason)))
    named = F.array_compact(F.array(*reasons))
    settles = F.when(F.col("op") == "delete", False).when(
        (F.col("op") == "insert") & (F.size(named) == 0), True)
    log = previous_value(log, ["id"], ["received_at", "change_id"], F.expr(_DAY), settles, "present")
    start = on_file.select("id").distinct().withColumn("at_first", F.lit(True))
    present = F.coalesce("present", "at_first", F.lit(False))
    log = log.join(start, "id", "left").withColumn("present", present)
    duplicate = F.when((F.col("op") == "insert") & F.col("present"), F.lit("duplicate_id"))
    log = log.withColumn("reasons", F.array_sort(F.array_compact(F.array(duplicate, *reasons))))
    ignored = (F.col("op") != "insert") & ~F.col("present")
    outcome = (F.when(ignored, "ignored").when(F.size("reasons") > 0, "refused")
               .otherwise("applied"))
    return log.withColumn("outcome", outcome).select(
        *updates.columns, "outcome",
        F.when(F.col("outcome") == "refused", F.col("reasons"))
        .otherwise(F.array().cast("array<string>")).alias("reasons"))


def transaction_history(raw_with_position: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each transaction, with the time span in which it was valid.

    The last delivered row is an id's first version, valid from the start.  An
    insert, or an update of a present id, ends the version before and begins a
    new one; a delete only ends it.  ``valid_to`` is null while a version stands.
    Ids that no change names keep their one version and are not put in order.
    """
    order = ["received_at", "change_id"]
    # Both joins below read the same shuffled rows, as long as neither has a filter of its own.
    on_file = deduplicate_transactions(raw_with_position.where("id IS NOT NULL"))
    nameless = deduplicate_transactions(raw_with_position.where("id IS NULL"))
    changed = updates.select("id").distinct()
    first = on_file.join(changed, "id", "left_semi").select(
        F.lit(None).cast("long").alias("change_id"), F.lit("insert").alias("op"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), *TRANSACTION_COLUMNS)
    events = first.unionByName(distinct_changes(updates).select(first.columns))
    # The first versions come before all changes, in a day of their own.
    day = F.coalesce(F.expr(_DAY), F.lit("0001-01-01").cast("date"))
    settles = F.when(F.col("op") != "update", F.col("op") == "insert")
    events = previous_value(events, ["id"], order, day, settles, "present")
    events = events.where((F.col("op") == "insert") | F.col("present"))
    begins = F.col("op") != "delete"
    events = running_count(events, ["id"], order, day, begins, "version")
    events = previous_value(events, ["id"], order, day, F.col("received_at"), "valid_to", back=True)
    versions = events.where(begins).select(
        *TRANSACTION_COLUMNS, F.col("version").cast("int").alias("version"),
        F.col("received_at").cast("timestamp").alias("valid_from"),
        F.col("valid_to").cast("timestamp").alias("valid_to"))
    never = F.lit(None).cast("timestamp")
    return versions.unionByName(on_file.join(changed, "id", "left_anti").unionByName(nameless).select(
        *TRANSACTION_COLUMNS, F.lit(1).alias("version"), never.alias("valid_from"),
        never.alias("valid_to")))


def export_changes(old: DataFrame, new: DataFrame, received_at: datetime) -> DataFrame:
    """The change log that turns one export of the transactions into a later one.

    Both hold each id once.  Values compare as exact text, and null equals only
    null.  Inserts and updates carry the full new row, deletes only the id;
    ``changed_columns`` names what an update changes, in alphabetical order.
    """
    row = F.struct(*TRANSACTION_COLUMNS)
    both = old.select("id", row.alias("old")).join(new.select("id", row.alias("new")), "id", "full")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
        for c in sorted(TRANSACTION_COLUMNS)]))
    op = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
          .when(F.size(differs) > 0, "update"))
    return both.withColumn("op", op).where("op IS NOT NULL").select(
        F.monotonically_increasing_id().alias("change_id"), "op",
        F.lit(received_at).alias("received_at"), "id",
        *[F.col(f"new.{c}").alias(c) for c in TRANSACTION_COLUMNS if c != "id"],
        F.when(F.col("op") == "update", differs).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))
