"""CSV I/O with declared or inferred types and the saved extract that later runs are served from.

CSV is written as a folder of part files with one header line each and no index column, and
read back with the declared schema. Files that nobody declared a schema for can be read by the types
that all their values fit. Whitespace trimming is
off in both directions and quotes are doubled, so text keeps its commas, quotes, accents and
leading or trailing spaces; nulls are written as unquoted empty fields and empty strings as
``""``, so they stay distinct.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homesift import schemas
from homesift.session import new_attempt, save_once, shared_folder, stage_folder

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# Nulls are written as nothing and empty text as two quotes. On reading, a field with nothing in
# it takes the null value, which must differ from the empty text that two quotes stand for.
WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and no index; fails rather than overwrite an existing folder."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a declared schema; multi-line quoted fields are allowed."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


# What the text of a value can be read as. Numbers with leading zeros or over 18 digits are codes and stay text.
INTEGER_TEXT = r"^(0|-?[1-9][0-9]{0,17})$"
DECIMAL_TEXT = r"^-?(0|[1-9][0-9]*)[.][0-9]+([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def inferred_types(texts: DataFrame) -> dict[str, str]:
    """The type that every value of each text column fits: bigint, double, date or string.

    One pass over all rows. A column without any value is ``void``, Spark's type of a bare null, which takes
    the type of whatever it is combined with.
    """
    def kind(name: str):
        value = F.col(f"`{name}`")
        return (F.when(value.isNull(), None).when(value.rlike(INTEGER_TEXT), 0).when(value.rlike(DECIMAL_TEXT), 1)
                .when(value.rlike(DATE_TEXT) & value.try_cast("date").isNotNull(), 2).otherwise(3))

    columns = texts.columns
    found = texts.agg(*[f(kind(c)).alias(f"{tag}{i}") for i, c in enumerate(columns) for tag, f in (("lo", F.min), ("hi", F.max))]).first()
    names = {(None, None): "void", (0, 0): "bigint", (0, 1): "double", (1, 1): "double", (2, 2): "date"}
    return {c: names.get((found[f"lo{i}"], found[f"hi{i}"]), "string") for i, c in enumerate(columns)}


def read_undeclared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line whose column types follow from all of its values. Text is not trimmed."""
    texts = spark.read.options(**READ_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    types = inferred_types(texts)
    return texts.select(*[
        (F.lit(None) if types[c] == "void" else F.col(f"`{c}`").cast(types[c])).alias(c) for c in texts.columns])


def csv_roundtrip(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV to a fresh attempt under ``folder`` and read it back with its schema."""
    target = new_attempt(folder)
    write_csv(df, target)
    return read_csv(df.sparkSession, target, df.schema)


def cache_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Shared folder of a saved table keyed by the input location only, not its content."""
    fs_key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/homesift-cache/{name}/{fs_key}"


def cached_extract(
    spark: SparkSession, tables_dir: str, folder: str | None = None, refresh: bool = False
) -> DataFrame:
    """The extract, built on the first run and served from its saved copy afterwards.

    Later runs read the saved copy even if the tables changed, until ``refresh`` rebuilds it
    into a new attempt. A write cut short is never served: only committed attempts are read.
    """
    from homesift.plans.extract import acquire_extract

    target = folder or cache_folder(spark, tables_dir, "extract")
    saved = save_once(spark, target, lambda: acquire_extract(spark, tables_dir), refresh=refresh)
    return saved.select(*schemas.EXTRACT_COLUMNS)


# Jobs -------------------------------------------------------------------------------------


def acquire_cached_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract served from its saved copy (built on first use)."""
    return cached_extract(spark, tables_dir)


def extract_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract written as CSV and read back with its declared schema."""
    from homesift.plans.extract import acquire_extract

    return csv_roundtrip(acquire_extract(spark, tables_dir), stage_folder(spark, tables_dir, "extract_csv"))
