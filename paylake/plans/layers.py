"""Bronze, silver and gold jobs over a :class:`TableStore`.

* bronze: the raw exports stored as text Parquet, users of both regions in one
  table tagged by ``region``;
* silver: the cleaning transforms, published together (optionally behind the
  key gate);
* gold: reporting tables computed from the typed silver tables, so they read
  compact typed columns and never re-parse text.

Every job replaces its tables on a rerun; nothing is appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import PLAIN_DECIMAL_RE, whole_number
from ..operators import cleaning, quality
from ..sources.raw import POSITION, table_path
from . import gold
from .store import TableStore

BRONZE_TABLES = ("transactions", "companies", "credit_cards", "users", "products")
SILVER_TABLES = ("transactions_clean", "products_clean", "users_combined", "companies_clean",
                 "credit_cards_clean")
GOLD_TABLES = ("marketing_kpis", "product_sales_ranking", "credit_card_status",
               "fact_transactions", "daily_sales", "transactions_flat")


def _counts(spark: SparkSession, staged: list[dict], order) -> DataFrame:
    by_name = {e["table_name"]: e["row_count"] for e in staged}
    rows = [(n, int(by_name[n])) for n in order if n in by_name]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def bronze_frames(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw exports as they are, users of both regions in one tagged table."""
    users = (src["european_users"].withColumn("region", F.lit("European"))
             .unionByName(src["american_users"].withColumn("region", F.lit("American"))))
    return {"transactions": src["transactions"], "companies": src["companies"],
            "credit_cards": src["credit_cards"], "users": users, "products": src["products"]}


def load_bronze_tables(spark: SparkSession, src: dict[str, DataFrame],
                       store: TableStore) -> DataFrame:
    """Store the raw exports unchanged as the bronze layer."""
    staged = [store.stage("bronze", n, df) for n, df in bronze_frames(src).items()]
    store.publish("bronze", staged)
    return _counts(spark, staged, BRONZE_TABLES)


def bronze_sources(store: TableStore) -> dict[str, DataFrame]:
    """Raw-shaped inputs read back from the bronze layer."""
    users = store.read("bronze", "users")
    return {
        "transactions": store.read("bronze", "transactions"),
        "companies": store.read("bronze", "companies"),
        "credit_cards": store.read("bronze", "credit_cards"),
        "european_users": users.where(F.col("region") == "European").drop("region"),
        "american_users": users.where(F.col("region") == "American").drop("region"),
        "products": store.read("bronze", "products"),
    }


def silver_frames(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "transactions_clean": cleaning.clean_transactions(src["transactions"]),
        "products_clean": cleaning.clean_products(src["products"]),
        "users_combined": cleaning.combine_users({"european": src["european_users"],
                                                  "american": src["american_users"]}),
        "companies_clean": cleaning.clean_companies(src["companies"]),
        "credit_cards_clean": cleaning.clean_cards(src["credit_cards"]),
    }


def stage_silver(src: dict[str, DataFrame], store: TableStore) -> list[dict]:
    return [store.stage("silver", n, df) for n, df in silver_frames(src).items()]


def stage_repaired_silver(delivered: dict[str, DataFrame], store: TableStore) -> list[dict]:
    """Silver with one row per primary key and a parent for every foreign key.

    Transactions are stored by day, so that later changes can replace single days.

    ``delivered`` are the raw tables with their file positions.  Keys that
    transactions or cards name but no table holds get a row of their own, null
    but for the key.
    """
    read = delivered["transactions"].select(*cleaning.READ_TRANSACTION_COLUMNS, POSITION)
    frames = silver_frames(cleaning.last_delivered(dict(delivered, transactions=read)))
    staged = [write_partitioned_fact(store, frames["transactions_clean"], "silver",
                                     "transactions_clean")]
    tx = store.frame(staged[0])
    for name, (key, named) in named_parents(tx, frames["credit_cards_clean"]).items():
        staged.append(store.stage("silver", name, frames[name].unionByName(quality.key_only_rows(
            missing_keys(named, frames[name], key), frames[name], key))))
    return staged


def named_parents(tx: DataFrame, cards: DataFrame) -> dict[str, tuple[str, DataFrame]]:
    """Silver table -> its key column, and the distinct keys that rows name.

    Transactions name merchants, cards, users and products, and cards name users.
    """
    owners = cards.select(whole_number("user_id", signed=False))
    keys = {"companies_clean": ("company_id", tx.select("company_id")),
            "credit_cards_clean": ("card_id", tx.select("card_id")),
            "users_combined": ("user_id", tx.select("user_id").union(owners)),
            "products_clean": ("product_id", tx.select(F.explode("product_ids")))}
    return {name: (key, named.toDF("key_value").where("key_value IS NOT NULL").distinct())
            for name, (key, named) in keys.items()}


def missing_keys(named: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """The named keys that a table does not hold."""
    return named.join(table.select(F.col(key).alias("key_value")), "key_value", "left_anti")


def build_silver_layer(spark: SparkSession, src: dict[str, DataFrame],
                       store: TableStore) -> DataFrame:
    """Clean the five silver tables and publish them together."""
    staged = stage_silver(src, store)
    store.publish("silver", staged)
    store.register_views("silver")
    return _counts(spark, staged, SILVER_TABLES)


def publish_with_key_gate(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
                          stage: Callable = stage_silver) -> DataFrame:
    """Publish silver only when its keys hold; return the blocking violations.

    The candidates are written first and checked as written, so the check
    and the publish see the same rows.  On any violation nothing is published
    and the previous silver tables keep reading as before.  ``stage`` writes
    the candidates.
    """
    staged = stage(src, store)
    candidates = {e["table_name"]: store.frame(e) for e in staged}
    violations = quality.silver_violations(candidates)
    report = store.stage("reports", "silver_key_violations", violations)
    if report["row_count"] == 0:
        store.publish("silver", staged)
        store.register_views("silver")
    store.publish("reports", [report])
    return spark.read.parquet(report["path"])


def gold_frames(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tx = silver["transactions_clean"]
    return {
        "product_sales_ranking": gold.product_sales_ranking(tx, silver["products_clean"]),
        "credit_card_status": gold.card_status(tx),
        "daily_sales": gold.daily_sales(tx),
        "transactions_flat": gold.transactions_flat(tx, silver["products_clean"]),
    }


#: How the fact table is dealt out: days, and merchants within days.
FACT_BY_DAY = {"gather_by": "tx_date", "sort_within": ["tx_date", "company_id", "timestamp"]}


def write_partitioned_fact(store: TableStore, clean: DataFrame, layer: str = "gold",
                           name: str = "fact_transactions") -> dict:
    """Write the fact table partitioned by day, rows clustered by merchant.

    A shuffle by day leaves few files in each day's folder.  Their rows are
    sorted by merchant, so row groups and pages cover a narrow range of
    merchants that Parquet statistics can skip.  Spark splits a day that holds
    a large share of the rows over several tasks.  Rows without a time land in
    the null-day partition.
    """
    return store.stage(layer, name, cleaning.with_tx_date(clean), partition_by=["tx_date"],
                       **FACT_BY_DAY)


#: How the flat item table is dealt out within days.
FLAT_BY_DAY = {"gather_by": "tx_date", "sort_within": ["tx_date"]}


def write_flat_by_day(store: TableStore, flat: DataFrame) -> dict:
    """Stage the flat item table, partitioned by day like the transactions."""
    return store.stage("gold", "transactions_flat", flat.withColumn("tx_date", F.col("timestamp")),
                       partition_by=["tx_date"], **FLAT_BY_DAY)


def build_gold_layer(spark: SparkSession, src: dict[str, DataFrame],
                     store: TableStore) -> DataFrame:
    """Build silver, then the six gold tables from it; the marketing table is a view."""
    build_silver_layer(spark, src, store)
    return build_gold_from(spark, store)


def build_gold_from(spark: SparkSession, store: TableStore) -> DataFrame:
    """The gold tables from the published silver tables."""
    silver = {name: store.read("silver", name) for name in SILVER_TABLES}
    frames = gold_frames(silver)
    stored = store.current("silver")["transactions_clean"]
    if stored["partitioned_by"]:
        # Silver transactions lie by day and merchant already: they are the fact table.
        staged = [dict(stored, table_name="fact_transactions"),
                  write_flat_by_day(store, frames.pop("transactions_flat"))]
    else:
        staged = [write_partitioned_fact(store, silver["transactions_clean"])]
    staged += [store.stage("gold", n, df) for n, df in frames.items()]
    kpis = create_marketing_view(spark, store)
    # The view has no folder; the manifest records it with its current size.
    staged.append({"table_name": "marketing_kpis", "path": "", "row_count": kpis.count(),
                   "partitioned_by": ""})
    store.publish("gold", staged)
    return _counts(spark, staged, GOLD_TABLES)


MARKETING_VIEW_SQL = """
WITH approved AS (
    SELECT company_id, count(*) AS n, sum(amount) AS total
    FROM {transactions}
    WHERE declined = 0 AND company_id IS NOT NULL
    GROUP BY company_id
),
merchants AS (
    SELECT DISTINCT company_id, company_name, phone, country FROM {companies}
),
rounded AS (
    SELECT a.*, CAST(200 * abs(a.total) + a.n AS DECIMAL(38,0)) DIV CAST(2 * a.n AS DECIMAL(38,0))
               AS cents
    FROM approved a
)
SELECT r.company_id, m.company_name, m.phone, m.country,
       CAST(CAST(sign(r.total) * r.cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS avg_amount,
       CASE WHEN r.total > {cut} * r.n THEN 'premium' ELSE 'standard' END AS client_tier
FROM rounded r JOIN merchants m ON r.company_id = m.company_id
ORDER BY client_tier, avg_amount DESC, company_id
"""


def create_marketing_view(spark: SparkSession, store: TableStore,
                          name: str = "gold_marketing_kpis", cut: int = 250) -> DataFrame:
    """The marketing tiers as a named view over silver, re-evaluated on every read.

    The view is SQL text over the store's own silver names, which publishing
    silver re-points, so it always reads that store's current tables.  Besides
    ``name``, which the latest store in the session holds, it gets a name with
    the store's tag.  Another session opens it by calling this function.
    """
    store.register_views("silver")
    text = MARKETING_VIEW_SQL.format(cut=cut, transactions=store.view("silver", "transactions_clean"),
                                     companies=store.view("silver", "companies_clean"))
    for view in (name, store.view("gold", "marketing_kpis")):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text}")
    return spark.table(store.view("gold", "marketing_kpis"))


#: Raw transactions in the columns that the marketing view reads.
_RAW_PAYMENTS_SQL = """(
    SELECT business_id AS company_id, CASE WHEN trim(declined) = '0' THEN 0 END AS declined,
           coalesce(CASE WHEN trim(amount) RLIKE r'{decimal}' THEN try_cast(round(try_cast(
               trim(amount) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END, 0) AS amount
    FROM parquet.`{path}`)"""


def marketing_view_of_exports(spark: SparkSession, base: str, name: str, cut: int = 250,
                              tiers: bool = True) -> DataFrame:
    """The marketing tiers as a named view over the raw exports.

    The view is SQL text over the folder, so files that arrive later show on
    the next read.
    """
    payments = _RAW_PAYMENTS_SQL.format(decimal=PLAIN_DECIMAL_RE,
                                        path=table_path(base, "transactions"))
    text = MARKETING_VIEW_SQL.format(cut=cut, transactions=payments,
                                     companies=f"parquet.`{table_path(base, 'companies')}`")
    if not tiers:
        text = f"SELECT company_id, company_name, phone, country, avg_amount FROM ({text})"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return spark.table(name)


def refresh_all_layers(spark: SparkSession, src: dict[str, DataFrame], store: TableStore,
                       run_id: str, stage: Callable = stage_silver) -> DataFrame:
    """Raw to bronze, silver (behind the key gate) and gold, resumable by ``run_id``.

    Each finished step is recorded under the run; a restarted run skips the
    steps already recorded, so it ends with the same tables as an
    uninterrupted one.  When the gate refuses, silver and gold stay as they
    were and gold is not rebuilt.  ``stage`` writes the silver candidates.
    """
    done = _finished_steps(store, run_id)
    if "bronze" not in done:
        load_bronze_tables(spark, src, store)
        _finish_step(store, run_id, "bronze")
    raw = bronze_sources(store)
    if "gate" not in done:
        audit = quality.audit_keys(raw)
        store.write("reports", "key_audit", audit)
        violations = publish_with_key_gate(spark, raw, store, stage)
        _finish_step(store, run_id, "gate", blocked=violations.limit(1).count() > 0)
    blocked = _finished_steps(store, run_id).get("gate", False)
    if not blocked and "gold" not in done:
        build_gold_from(spark, store)
        _finish_step(store, run_id, "gold")
    frames = [store.counts(layer) for layer in ("bronze", "silver", "gold")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _finished_steps(store: TableStore, run_id: str) -> dict[str, bool]:
    try:
        rows = (store.spark.read.schema("step string, blocked boolean")
                .json(f"{store.root}/_runs/{run_id}/*").collect())
    except AnalysisException:
        return {}
    return {r.step: bool(r.blocked) for r in rows}


def _finish_step(store: TableStore, run_id: str, step: str, blocked: bool = False) -> None:
    (store.spark.createDataFrame([(step, blocked)], "step string, blocked boolean").coalesce(1)
     .write.mode("overwrite").json(f"{store.root}/_runs/{run_id}/{step}"))
