"""Access to the corpus tables, and tables that jobs keep between steps."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

from paylake.session import run_dir

_ARCHIVE = "paylake-workers.zip"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of exports, for jobs whose tasks run Python."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per session.

    Functions that run in tasks import their modules there, so the workers
    need the package even where it is not installed on every machine.
    """
    context = spark.sparkContext
    if any(str(f).endswith(_ARCHIVE) for f in context.listFiles):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="paylake-"), _ARCHIVE)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for top, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(top, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(target)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows below the shared folder and read them back.

    Later steps start from the files: a lost executor costs no earlier step,
    and joins with the table get a shuffle of their own that Spark can split.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
