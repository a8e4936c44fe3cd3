"""Preparation from a CSV file that declares no types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from homesift.plans import extract, prepare
from homesift.sources import files
from tests.oracle import assert_same_rows, duck


def test_prepared_rows_from_the_file_alone(spark, tables):
    found = prepare.prepare_from_csv(spark, tables)
    assert found.dtypes == prepare.prepare_extract(spark, tables).dtypes
    assert_same_rows(found, duck(tables), prepare.PREPARED_SQL)


def test_order_and_empty_columns_change_nothing(spark, sf01, tmp_path):
    raw = extract.saved_extract(spark, sf01)
    path = str(tmp_path / "turned")
    files.write_csv(raw.select(*reversed(raw.columns), F.lit(None).cast("string").alias("note")).orderBy(F.desc("sale_id")), path)
    found = prepare.prepare_file(spark, path)
    want = prepare.prepare_extract(spark, sf01)
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_types_follow_from_all_values(spark, tmp_path):
    """Made-up values: the odd one of each column comes last."""
    rows = [(1, "1", "07", "2", "2017-01-31", None, " Y"), (2, "2.5", "8", "x", "2016-02-29", None, ""), (3, None, None, None, None, None, "Y")]
    frame = spark.createDataFrame(rows, "a int, b string, c string, d string, e string, f string, g string")
    files.write_csv(frame.coalesce(1), str(tmp_path / "mixed"))
    found = files.read_undeclared_csv(spark, str(tmp_path / "mixed"))
    assert dict(found.dtypes) == {"a": "bigint", "b": "double", "c": "string", "d": "string", "e": "date", "f": "void", "g": "string"}
    assert [tuple(r) for r in found.orderBy("a").collect()] == [
        (1, 1.0, "07", "2", dt.date(2017, 1, 31), None, " Y"), (2, 2.5, "8", "x", dt.date(2016, 2, 29), None, ""), (3, None, None, None, None, None, "Y")]
    files.write_csv(frame.withColumn("e", F.lit("2017-02-30")), str(tmp_path / "no-date"))
    assert dict(files.read_undeclared_csv(spark, str(tmp_path / "no-date")).dtypes)["e"] == "string"
