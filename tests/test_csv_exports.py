"""CSV exports with everything that quoted fields may hold."""

from __future__ import annotations

import random
import tempfile

from paylake.plans import runs
from paylake.sources.raw import POSITION, csv_load
from paylake.sources.schemas import CSV_SEPARATORS, RAW_SCHEMAS


def write_csv(path, rows, header, sep, draw):
    """CSV by its rules alone: fields stand in quotes if they must, and sometimes if they need not."""
    def field(value):
        value = value or ""
        if any(c in value for c in f'{sep}"\n\r') or draw.random() < 0.3:
            return '"' + value.replace('"', '""') + '"'
        return value

    with open(path, "w", encoding="utf-8", newline="") as f:
        for row in [header, *rows]:
            f.write(sep.join(map(field, row)) + "\n")


def awkward_rows(draw, name, columns, count):
    """Made-up values with all that is awkward in CSV."""
    pieces = ["a", "é", " ", "007", ";", ",", '"', "\n", "\r\n", "\\", "\t", "#", "null", "'"]
    return [[f"{name}-{i}", *(None if draw.random() < 0.1 else "".join(
        draw.choices(pieces, k=draw.randint(0, 5))) for _ in columns[1:])] for i in range(count)]


def test_large_file_is_read_in_parts(spark):
    draw = random.Random(3)
    path = tempfile.mkdtemp(prefix="paylake-csv-") + "/companies.csv"
    schema = RAW_SCHEMAS["companies"]
    rows = awkward_rows(draw, "companies", schema.names, 400)
    write_csv(path, rows, schema.names, ",", draw)
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Parts of a few records each, so that most of them start within quotes or a record.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        got = csv_load(spark, path, schema, ",", with_position=True)
        scan = got._jdf.queryExecution().sparkPlan().collectLeaves().apply(0)
        assert scan.execute().getNumPartitions() > 20
        in_order = [tuple(r)[:-1] for r in sorted(got.collect(), key=lambda r: r[POSITION])]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert in_order == [tuple(v or None for v in row) for row in rows]


def test_every_value_survives(spark):
    draw = random.Random(7)
    folder = tempfile.mkdtemp(prefix="paylake-csv-")
    tables = {}
    for name in runs.EXPORTED:
        columns = RAW_SCHEMAS[name].names
        tables[name] = awkward_rows(draw, name, columns, 200)
        write_csv(f"{folder}/{name}.csv", tables[name], columns, CSV_SEPARATORS[name], draw)
    root = tempfile.mkdtemp(prefix="paylake-csv-")
    for _ in range(2):  # a rerun replaces
        got = runs.load_csv_exports(spark, folder, root=root)
        assert sorted(map(tuple, got.collect())) == sorted(
            tuple(v or None for v in row) for row in tables["transactions"])
    # Any other job reads the folder as it is.
    assert runs.clean_companies(spark, folder).count() == 200
