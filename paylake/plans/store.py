"""Published tables with all-or-nothing replacement.

Plain Parquet cannot be updated in place, and Spark refuses to overwrite a
table it is reading.  Each write therefore goes to a fresh folder, and a
layer's *manifest* names the folder that is current for every table.  A
manifest version is one small JSON file written in a single task, so a
publish is visible completely or not at all; readers resolve names through
the newest manifest and keep reading the old folders until then.

A table partitioned by one column can have some partitions replaced: the new
ones go to a folder of their own, and the manifest tells which partitions of
the older folders no longer count.

One writer per layer is assumed.  Old folders stay on disk until a cleanup
job removes them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version long, table_name string, path string, row_count long, " \
                  "partitioned_by string, replaced string"


class TableStore:
    """Tables of one warehouse root, grouped in layers (bronze, silver, gold)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Tables by day have many folders, whose files are listed once; no folder is written again.
        self._listed: dict[str, DataFrame] = {}

    # -- reading -----------------------------------------------------------------
    def _latest_version(self, layer: str) -> int | None:
        """Newest manifest version, from the folder listing alone.

        Each version is a folder ``v=<n>``; listing them as a partitioned
        file source and asking for the partition value reads no file content.
        Folders of unfinished writes hold no JSON file and are not counted.
        """
        try:
            listing = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
                       .load(f"{self.root}/{layer}/_manifest"))
        except AnalysisException:
            return None
        return listing.agg(F.max("v")).first()[0]

    def current(self, layer: str) -> dict[str, dict]:
        """Table name -> its entry in the newest manifest."""
        latest = self._latest_version(layer)
        if latest is None:
            return {}
        rows = (self.spark.read.schema(MANIFEST_SCHEMA)
                .json(f"{self.root}/{layer}/_manifest/v={latest:08d}")
                .collect())  # one small row per table
        return {r.table_name: {"table_name": r.table_name, "path": r.path, "row_count": r.row_count,
                               "partitioned_by": r.partitioned_by, "version": r.version,
                               "replaced": r.replaced}
                for r in rows}

    def version(self, layer: str) -> int:
        return self._latest_version(layer) or 0

    def read(self, layer: str, name: str) -> DataFrame:
        entry = self.current(layer).get(name)
        if entry is None or not entry["path"]:
            raise KeyError(f"{layer}.{name} is not a published table")
        return self.frame(entry)

    def frame(self, entry: dict) -> DataFrame:
        """The rows of a table entry, published or only staged."""
        paths, column = entry["path"].split(","), entry.get("partitioned_by")
        if not column:
            # An appended table lists one folder per append.
            return self.spark.read.parquet(*paths)
        replaced = json.loads(entry.get("replaced") or "{}")
        parts = []
        for path in paths:
            if path not in self._listed:
                self._listed[path] = self.spark.read.parquet(path)
            part = self._listed[path]
            if path in replaced:
                # Replaced partitions are pruned, not read.
                part = part.where(~F.coalesce(F.col(column).cast("string"), F.lit("")).isin(
                    replaced[path]))
            if replaced:
                # A folder that holds only rows without a day has no typed partition column.
                part = part.withColumn(column, F.col(column).cast("date"))
            parts.append(part)
        return reduce(DataFrame.unionAll, parts)

    def exists(self, layer: str, name: str) -> bool:
        entry = self.current(layer).get(name)
        return entry is not None and bool(entry["path"])

    # -- writing -----------------------------------------------------------------
    def stage(self, layer: str, name: str, df: DataFrame,
              partition_by: list[str] | None = None, sort_within: list[str] | None = None,
              gather_by: str | None = None) -> dict:
        """Write ``df`` to a fresh folder; nothing is visible until ``publish``.

        Rows that share a value of ``gather_by`` are written by one task, or by
        several if they are many.
        """
        path = f"{self.root}/{layer}/{name}/{uuid.uuid4().hex}"
        out = df
        if gather_by:
            out = out.hint("rebalance", F.col(gather_by))
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        # Parquet footers hold the row counts, so this count reads no data pages.
        stored = self.spark.read.schema(df.schema).parquet(path)
        if partition_by:
            self._listed[path] = stored
        return {"table_name": name, "path": path, "row_count": stored.count(),
                "partitioned_by": ",".join(partition_by or [])}

    def publish(self, layer: str, staged: list[dict], replace_all: bool = False) -> int:
        """Make staged tables current together; other tables of the layer stay."""
        tables = {} if replace_all else dict(self.current(layer))
        version = self.version(layer) + 1
        for entry in staged:
            old = tables.get(entry["table_name"], entry)
            for path in set(old["path"].split(",")) - set(entry["path"].split(",")):
                self._listed.pop(path, None)
            tables[entry["table_name"]] = entry
        rows = [(version, name, t["path"], int(t["row_count"]), t.get("partitioned_by") or "",
                 t.get("replaced") or "") for name, t in sorted(tables.items())]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/{layer}/_manifest/v={version:08d}"))
        return version

    def appended(self, layer: str, name: str, df: DataFrame) -> dict:
        """Stage ``df`` as an addition to the table's current folders."""
        entry = self.stage(layer, name, df)
        old = self.current(layer).get(name)
        if old is not None and old["path"]:
            entry = {**entry, "path": old["path"] + "," + entry["path"],
                     "row_count": int(old["row_count"]) + int(entry["row_count"])}
        return entry

    def with_days(self, layer: str, name: str, df: DataFrame, days: list[str], **kwargs) -> dict:
        """Stage ``df`` in place of some days of a table partitioned by day.

        ``days`` are dates as text, ``''`` for rows without one; days that
        ``df`` has no rows for become empty.  All other days stay in their files.
        """
        old = self.current(layer)[name]
        if not days:
            return old
        new = self.stage(layer, name, df, partition_by=[old["partitioned_by"]], **kwargs)
        folders, replaced = old["path"].split(","), json.loads(old["replaced"] or "{}")
        entry = {**new, "path": ",".join(folders + [new["path"]] * (new["row_count"] > 0)),
                 "replaced": json.dumps({f: sorted({*replaced.get(f, ()), *days})
                                         for f in folders})}
        return {**entry, "row_count": self.frame(entry).count()}

    @staticmethod
    def marker(name: str, value: int) -> dict:
        """A manifest entry without data, e.g. the last micro-batch applied."""
        return {"table_name": name, "path": "", "row_count": int(value), "partitioned_by": ""}

    def marker_value(self, layer: str, name: str, default: int = -1) -> int:
        entry = self.current(layer).get(name)
        return default if entry is None else int(entry["row_count"])

    def write(self, layer: str, name: str, df: DataFrame, **kwargs) -> dict:
        """Stage and publish one table."""
        entry = self.stage(layer, name, df, **kwargs)
        self.publish(layer, [entry])
        return entry

    def counts(self, layer: str) -> DataFrame:
        """``layer, table_name, row_count`` of the current tables."""
        rows = [(layer, n, int(t["row_count"])) for n, t in sorted(self.current(layer).items())
                if not n.startswith("_")]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count long")

    def view(self, layer: str, name: str) -> str:
        """SQL name of a table; stores in one session do not share names."""
        tag = hashlib.sha256(self.root.encode()).hexdigest()[:8]
        return f"{layer}_{tag}_{name}"

    def register_views(self, layer: str) -> None:
        """Name every current table of a layer for SQL, as ``view`` spells it.

        Views defined by SQL text over these names look them up on each read,
        so they follow when a publish re-points a name.
        """
        for name, entry in self.current(layer).items():
            if entry["path"]:
                self.frame(entry).createOrReplaceTempView(self.view(layer, name))
