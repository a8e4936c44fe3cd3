"""Cleaning and feature derivation: raw extract to prepared home sales.

``tidy`` is structural cleaning in a fixed order (ids set aside, land-use filter, unused
columns, zero-fills, sparse columns measured after the fills, duplicates merged, incomplete
rows dropped). ``derive`` is one projection of recodes and derived features.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift import preset, schemas
from homesift.functions import scalar
from homesift.operators import clean
from homesift.operators import relational as rel
from homesift.plans import extract
from homesift.session import new_attempt, save_once, stage_folder
from homesift.sources import files

_HERE = os.path.dirname(os.path.abspath(__file__))


def _sql(name: str) -> str:
    with open(os.path.join(_HERE, "sql", name), encoding="utf-8") as handle:
        return handle.read()


def clean_columns(raw: DataFrame) -> DataFrame:
    """The extract with its cleaned columns, before any row is merged or dropped as incomplete."""
    keyed = raw.withColumnRenamed("id", "record_id")
    dropped_ids = [c for c in rel.id_columns(raw.columns) if c != "id"]
    df = keyed.drop(*dropped_ids)
    df = rel.filter_equals(df, "propertylandusedesc", preset.SINGLE_FAMILY)
    df = rel.drop_columns(df, preset.UNUSED_COLUMNS)
    df = clean.fill_missing(
        df,
        {**{c: 0.0 for c in preset.ZERO_FILL_COLUMNS}, **{c: "0" for c in preset.ZERO_FILL_TEXT_COLUMNS}},
    )
    return clean.drop_sparse_columns(df, preset.MAX_NULL_SHARE, keep=preset.KEY)


def complete_rows(cleaned: DataFrame) -> DataFrame:
    return clean.drop_null_rows(cleaned, [c for c in cleaned.columns if c not in preset.KEY])


def tidy(raw: DataFrame) -> DataFrame:
    """Structural cleaning of the extract; ``record_id`` and ``sale_id`` ride along as the key."""
    df = complete_rows(clean.drop_duplicate_rows(clean_columns(raw), preset.KEY))
    return df.select(*preset.KEY, *[c for c in df.columns if c not in preset.KEY])


def derive(tidied: DataFrame) -> DataFrame:
    """Recode and derive: county names, integer flag, spa text, age, degrees, value per sq ft."""
    out = []
    for name in tidied.columns:
        col = F.col(name)
        if name == "fips":
            out.append(scalar.recode_values(col, preset.COUNTY_NAMES).alias("county"))
        elif name == "taxdelinquencyflag":
            out.append(scalar.flag_to_int(col).alias(name))
        elif name in ("latitude", "longitude"):
            out.append(scalar.rescale(col, 1_000_000).alias(name))
        elif name == "calculatedfinishedsquarefeet":
            out.append(col.alias("sq_ft"))
        elif name == "yearbuilt":
            continue
        else:
            out.append(col)
    out.append(scalar.cast_to_label(F.col("hashottuborspa")).alias("hot_tub_or_spa"))
    out.append(scalar.age_at(preset.AS_OF_YEAR, F.col("yearbuilt")).alias("age"))
    out.append(
        scalar.safe_ratio(F.col("taxvaluedollarcnt"), F.col("calculatedfinishedsquarefeet")).alias("taxval_sqft")
    )
    return tidied.select(*out)


def prepare(raw: DataFrame) -> DataFrame:
    return derive(tidy(raw))


def prepared(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """The prepared home sales, built once per input and code version and then read back.

    Saving the table cuts the lineage: every later job starts from these files instead of
    re-running the joins, and a lost executor re-reads files rather than recomputing them.
    """
    folder = stage_folder(spark, tables_dir, "prepared")
    return save_once(spark, folder, lambda: prepare(extract.saved_extract(spark, tables_dir)), refresh)


def dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared rows with the ``transactiondate`` of their sale, which the cleaning drops."""
    dates = extract.saved_extract(spark, tables_dir).select("sale_id", "transactiondate").distinct()
    return prepared(spark, tables_dir).join(dates, "sale_id")


def prepare_file(spark: SparkSession, path: str) -> DataFrame:
    """Prepared home sales from a CSV extract that declares no types.

    The flag and the land use are compared as text, so they are text whatever their values look like.
    """
    raw = files.read_undeclared_csv(spark, path)
    texts = ["taxdelinquencyflag", "propertylandusedesc"]
    rows = prepare(raw.withColumns({c: F.col(c).cast("string") for c in texts}))
    return rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in schemas.PREPARED_FIELDS])


# Jobs -------------------------------------------------------------------------------------


def prepare_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared rows, built from the extract's CSV file alone."""
    target = new_attempt(stage_folder(spark, tables_dir, "extract_csv"))
    files.write_csv(extract.saved_extract(spark, tables_dir), target)
    return prepare_file(spark, target)


def tidy_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural cleaning of the raw extract."""
    return tidy(extract.saved_extract(spark, tables_dir))


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recoded and derived columns of the cleaned extract."""
    return derive(tidy(extract.saved_extract(spark, tables_dir)))


def prepare_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry job: raw tables to prepared home sales, saved as the table later jobs read."""
    return prepared(spark, tables_dir).select(*schemas.PREPARED_COLUMNS)


TIDY_SQL = f"WITH extract AS ({extract.EXTRACT_SQL})\n" + _sql("tidy.sql")
PREPARED_SQL = f"WITH extract AS ({extract.EXTRACT_SQL}),\ntidied AS ({_sql('tidy.sql')})\n" + _sql("prepared.sql")
