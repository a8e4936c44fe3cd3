"""Small helpers shared by the text operators: table reads, saved steps, free column names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.session import shared_folder

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This ends the lineage: a lost executor costs a re-read of the table, not the steps that
    made it. Every call writes a new folder, so runs never see each other's tables.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/homesift-llm/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], base: str) -> str:
    """``base``, or ``base`` with underscores added until no column in ``taken`` has that name."""
    used = {name.lower() for name in taken}
    while base.lower() in used:
        base += "_"
    return base


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
