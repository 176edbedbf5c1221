"""Readers for the raw exports, as Parquet or delimited text.

The readers never infer types: every export column stays text exactly as
delivered (blanks stay blank, ``'007'`` stays ``'007'``).  Parsing happens
once, in the cleaning transforms, with explicit rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .schemas import CSV_SEPARATORS, RAW_SCHEMAS

RAW_TABLES = ("transactions", "transaction_updates", "companies", "credit_cards",
              "card_changes", "european_users", "american_users", "products")

#: Column holding a row's arrival position, added on request.
POSITION = "_position"


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, base: str, name: str, fmt: str | None = None,
             with_position: bool = False) -> DataFrame:
    """Read one raw export with its declared schema.

    Without a format, Parquet is read if the folder holds it, else CSV.
    ``with_position`` adds ``_position``, a struct of file path and row index
    within the file, so "last delivered" can be decided by arrival order
    without relying on how Spark splits the files into partitions.
    """
    if fmt is None:
        try:
            return read_raw(spark, base, name, "parquet", with_position)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return read_raw(spark, base, name, "csv", with_position)
    schema = RAW_SCHEMAS[name]
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
        if with_position:
            df = df.withColumn(POSITION, F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row")))
        return df
    if fmt == "csv":
        return csv_load(spark, path, schema, CSV_SEPARATORS.get(name, ","), with_position)
    raise ValueError(f"unsupported format {fmt!r}")


def load_sources(spark: SparkSession, base: str, fmt: str | None = None,
                 names=RAW_TABLES) -> dict[str, DataFrame]:
    """All raw exports under ``base`` as lazily read DataFrames."""
    return {name: read_raw(spark, base, name, fmt) for name in names}


def csv_load(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
             with_position: bool = False) -> DataFrame:
    """Delimited text with one header line and ``"`` quoting, read by position.

    Quoted fields may hold separators, doubled quotes and line breaks, and come
    back as they are; an empty field is null.  A field that holds a quote must
    stand in quotes, as these tell where a record ends.  Large files are read in parts.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
               "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
    records = csv_records(spark, path).where("row > 1 AND value != ''")
    return records.select(F.from_csv("value", schema.toDDL(), options).alias("r"), "file", "row") \
        .select(*[F.nullif(f"r.{f.name}", F.lit("")).alias(f.name)
                  if isinstance(f.dataType, StringType) else f"r.{f.name}" for f in schema],
                *[F.struct("file", "row").alias(POSITION)] * with_position)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of delimited text files: ``file, row`` (number of its first line), ``value``.

    A line break ends a record unless an odd number of quotes stands before it
    in the file.  Files are read in parts, so lines and quotes are first counted
    per part.  A part without a record of several lines is then taken line by
    line; only the other parts are shuffled, to follow their quotes in order.
    """
    # Ids grow by one from line to line of a part, as one task reads it from start to end.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"),
        (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit(""))))
        .bitwiseAND(1).alias("odd"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(
        F.min("id").alias("first"), F.count("*").alias("n"), F.sum("odd").alias("odds")).select(
        "*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("odds").over(before), F.lit(0)).alias("odds_before"))
    # Both readings must divide the files alike.
    row = F.when((F.col("id") >= F.col("first")) & (F.col("id") < F.col("first") + F.col("n")),
                 F.col("rows_before") + F.col("id") - F.col("first") + 1).otherwise(
        F.raise_error(F.lit("the text files were divided anew while they were read")).cast("long"))
    placed = lines.join(F.broadcast(parts), ["file", "part"], "left").withColumn("row", row)
    plain = F.coalesce((F.col("odds") == 0) & (F.col("odds_before") % 2 == 0), F.lit(True))

    so_far = Window.partitionBy("file", "part").orderBy("row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    followed = placed.where(~plain).select("file", "row", "value", "odd", (
        F.col("odds_before") + F.sum("odd").over(so_far) - F.col("odd")).alias("opened"))
    whole = (F.col("opened") % 2 == 0) & (F.col("odd") == 0)
    # The first line of a longer record has an even number of odd lines before it, the others one more.
    joined = followed.where(~whole).groupBy(
        "file", (F.col("opened") + (F.col("opened") + 1) % 2).alias("opened")).agg(
        F.array_sort(F.collect_list(F.struct("row", "value"))).alias("lines")).select(
        "file", F.col("lines")[0]["row"].alias("row"), F.array_join("lines.value", "\n").alias("value"))
    return placed.where(plain).select("file", "row", "value").unionByName(
        followed.where(whole).select("file", "row", "value")).unionByName(joined)


def csv_load_tagged(spark: SparkSession, paths: dict[str, str], schema: StructType,
                    tag_col: str = "region", sep: str = ",") -> DataFrame:
    """Several files into one table, with a constant tag per file."""
    frames = [csv_load(spark, p, schema, sep).withColumn(tag_col, F.lit(tag))
              for tag, p in paths.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def register_external_csv(spark: SparkSession, name: str, path: str,
                          schema: StructType | None = None, sep: str = ",") -> DataFrame:
    """Query text files in place under a catalog name.

    Without a schema the columns are inferred, which costs a scan and is only
    meant for exploration; loading jobs pass the declared schema.
    """
    options = {"header": "true", "sep": sep, "quote": '"', "escape": '"'}
    if schema is None:
        options["inferSchema"] = "true"
        spark.catalog.createTable(name, path=path, source="csv", **options)
    else:
        spark.catalog.createTable(name, path=path, source="csv", schema=schema, **options)
    return spark.table(name)


def table_scan(spark: SparkSession, name: str, columns: list[str]) -> DataFrame:
    """Read some columns of a catalog table; Parquet reads only those columns."""
    return spark.table(name).select(*columns)
