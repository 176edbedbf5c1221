"""Catalog tables and row changes expressed as DataFrame rewrites.

Parquet tables in the session catalog cannot be updated in place, so row
changes are transforms (``update_where``, ``delete_where``, ``insert_rows``)
whose result replaces the table.  ``create_table_as`` replaces a table even
when the new content is computed from the table itself: it writes to a fresh
folder first and only then repoints the catalog entry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database (a layer) if absent and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def recreate_table(spark: SparkSession, name: str, schema: StructType, path: str) -> DataFrame:
    """Drop a table if present and create it empty with the declared schema."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns and types of a catalog table."""
    fields = spark.table(name).schema
    rows = [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in fields]
    return spark.createDataFrame(rows, "col_name string, data_type string, comment string")


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; columns the new rows omit become null."""
    return table.unionByName(rows, allowMissingColumns=True).select(*table.columns)


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` holds (a null condition changes nothing)."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in values.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def drop_column(df: DataFrame, column: str) -> DataFrame:
    return df.drop(column)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    return df.withColumnRenamed(old, new)


def create_table_as(spark: SparkSession, df: DataFrame, name: str, base_path: str,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing any previous content.

    The rows go to a fresh folder under ``base_path`` before the catalog entry
    moves, so ``df`` may read the table it replaces, and readers see the old
    rows until the new ones are complete.  The old folder is left in place.
    The swap of the catalog entry itself is two catalog calls, not atomic;
    :class:`paylake.plans.store.TableStore` gives all-or-nothing publishing.
    """
    path = f"{base_path.rstrip('/')}/{name.replace('.', '/')}/{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The entry is external (it names a path), so dropping it keeps every file;
    # re-creating it picks up the new schema, which a location change would not.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def export_sorted(df: DataFrame, path: str, order: list[Column | str]) -> None:
    """Write a sorted CSV with a header; values keep their surrounding spaces."""
    (df.orderBy(*order).write.mode("errorifexists")
     .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
              escape='"')
     .csv(path))
