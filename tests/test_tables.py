"""Delimited-text loads and catalog table changes."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylake.plans import layers, tables
from paylake.plans.store import TableStore
from paylake.sources import raw
from paylake.sources.schemas import CSV_SEPARATORS, RAW_SCHEMAS


def test_csv_exports_load_like_parquet(spark, small):
    folder = tempfile.mkdtemp(prefix="paylake-csv-")
    for name, sep in CSV_SEPARATORS.items():
        (raw.read_raw(spark, small, name).coalesce(1).write
         .options(header="true", sep=sep, quote='"', escape='"',
                  ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
         .csv(f"{folder}/{name}.csv"))
    # A delimited file cannot tell an empty field from a missing one; both read as null.
    for name in CSV_SEPARATORS:
        want = Counter(tuple(None if v == "" else v for v in r)
                       for r in raw.read_raw(spark, small, name).collect())
        got = Counter(tuple(r) for r in raw.read_raw(spark, folder, name, fmt="csv").collect())
        assert got == want, name


def test_tagged_load_sets_region(spark, small):
    folder = tempfile.mkdtemp(prefix="paylake-csv-")
    for name in ("european_users", "american_users"):
        raw.read_raw(spark, small, name).write.option("header", "true").csv(f"{folder}/{name}")
    users = raw.csv_load_tagged(spark, {"European": f"{folder}/european_users",
                                        "American": f"{folder}/american_users"},
                                RAW_SCHEMAS["european_users"])
    counts = dict(users.groupBy("region").count().collect())
    assert counts == {"European": raw.read_raw(spark, small, "european_users").count(),
                      "American": raw.read_raw(spark, small, "american_users").count()}


def test_external_table_reads_in_place(spark, small):
    folder = tempfile.mkdtemp(prefix="paylake-csv-")
    raw.read_raw(spark, small, "companies").write.option("header", "true").csv(f"{folder}/co")
    declared = raw.register_external_csv(spark, "companies_raw_ext", f"{folder}/co",
                                         RAW_SCHEMAS["companies"])
    assert declared.count() == raw.read_raw(spark, small, "companies").count()
    assert raw.table_scan(spark, "companies_raw_ext", ["company_id"]).columns == ["company_id"]
    inferred = raw.register_external_csv(spark, "companies_raw_inferred", f"{folder}/co")
    assert inferred.count() == declared.count()


def test_row_changes(spark, small):
    tx = raw.read_raw(spark, small, "transactions")
    target = tx.select("id").first().id
    updated = tables.update_where(tx, F.col("id") == target, {"amount": F.lit("1.00")})
    assert {r.amount for r in updated.where(F.col("id") == target).collect()} == {"1.00"}
    assert updated.where(F.col("id") != target).exceptAll(tx.where(F.col("id") != target)) \
        .count() == 0
    kept = tables.delete_where(tx, F.col("business_id") == "b-0000007")
    assert kept.count() == tx.where(F.col("business_id").isNull()
                                    | (F.col("business_id") != "b-0000007")).count()
    # A made-up row with only some columns; the rest are null.
    new = spark.createDataFrame([("T-NEW", "CcU-00000001")], "id string, card_id string")
    grown = tables.insert_rows(tx, new)
    assert grown.count() == tx.count() + 1
    assert grown.where("id = 'T-NEW'").first().amount is None


def test_create_table_as_replaces_from_itself(spark, small):
    base = tempfile.mkdtemp(prefix="paylake-wh-")
    tables.create_namespace(spark, "paylake_test_silver")
    name = "paylake_test_silver.cards"
    cards = raw.read_raw(spark, small, "credit_cards")
    tables.create_table_as(spark, cards, name, base)
    assert "pan" in spark.table(name).columns
    # The new content reads the table it replaces.
    tables.create_table_as(spark, tables.drop_column(spark.table(name), "pan"), name, base)
    described = [r.col_name for r in tables.describe_table(spark, name).collect()]
    assert "pan" not in described and described[0] == "id"
    assert spark.table(name).count() == cards.count()
    renamed = tables.rename_column(spark.table(name), "id", "card_id")
    assert renamed.columns[0] == "card_id"
    spark.catalog.setCurrentDatabase("default")


def test_recreate_table_is_empty(spark):
    base = tempfile.mkdtemp(prefix="paylake-wh-")
    df = tables.recreate_table(spark, "paylake_empty_companies", RAW_SCHEMAS["companies"],
                               f"{base}/companies")
    assert df.count() == 0 and df.columns == RAW_SCHEMAS["companies"].fieldNames()


def test_export_sorted_round_trip(spark, small):
    from paylake.plans import runs
    path = tempfile.mkdtemp(prefix="paylake-export-") + "/ranking"
    ranking = runs.product_sales_ranking(spark, small)
    tables.export_sorted(ranking, path, [F.col("total_sold").desc(), "product_id"])
    back = (spark.read.schema(ranking.schema)
            .options(header="true", ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false").csv(path))
    assert Counter(back.collect()) == Counter(ranking.collect())
    exported = runs.export_product_ranking(spark, small).collect()
    totals = [r.total_sold for r in exported]
    assert totals == sorted(totals, reverse=True)


@pytest.fixture
def by_day(spark):
    """Forty rows on forty days."""
    return spark.range(40).selectExpr(
        "CAST(id AS STRING) AS transaction_id",
        "date_add(DATE'2021-01-01', CAST(id AS INT)) AS tx_date")


def test_day_folders_are_listed_once(spark, by_day):
    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-listed-"))
    entry = store.stage("gold", "flat", by_day, partition_by=["tx_date"], **layers.FLAT_BY_DAY)
    spark.sparkContext.setJobGroup("read-by-day", "a second reading")
    table = store.frame(entry)
    listings = spark.sparkContext.statusTracker().getJobIdsForGroup("read-by-day")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(listings) == []
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, by_day.collect()))


def test_rows_dealt_out_by_day_are_computed_once(spark, by_day):
    computed = spark.sparkContext.accumulator(0)

    def note(value):
        computed.add(1)
        return value

    store = TableStore(spark, tempfile.mkdtemp(prefix="paylake-once-"))
    rows = by_day.withColumn("transaction_id", F.udf(note, "string")("transaction_id"))
    entry = store.stage("gold", "flat", rows, partition_by=["tx_date"], **layers.FLAT_BY_DAY)
    assert entry["row_count"] == 40 and computed.value == 40
