"""The extract and its parts against SQL over the same tables, and hand-built edge cases."""

from __future__ import annotations

import datetime as dt

from homesift import schemas
from homesift.operators import relational as rel
from homesift.plans import extract
from tests.oracle import assert_same_rows, duck


def test_latest_sales_matches_sql(spark, tables):
    assert_same_rows(extract.latest_txn_per_parcel(spark, tables), duck(tables), extract.LATEST_SALES_SQL)


def test_enriched_parcels_match_sql(spark, tables):
    assert_same_rows(extract.enrich_descriptions(spark, tables), duck(tables), extract.ENRICHED_PARCELS_SQL)


def test_extract_matches_sql(spark, tables):
    out = extract.acquire_extract(spark, tables)
    assert out.schema == schemas.EXTRACT
    assert_same_rows(out, duck(tables), extract.EXTRACT_SQL)


def test_latest_keeps_ties_and_applies_cutoff_after(spark):
    d = dt.date
    rows = [(1, d(2017, 1, 5)), (1, d(2017, 6, 1)), (2, d(2017, 3, 1)), (2, d(2017, 3, 1)),
            (3, d(2017, 2, 1)), (3, d(2018, 1, 15)), (4, None)]
    df = spark.createDataFrame(rows, "key long, day date")
    latest = rel.latest_per_key(df, "key", "day")
    kept = rel.filter_on_or_before(latest, "day", d(2017, 12, 31))
    got = sorted((r.key, r.day) for r in kept.collect())
    assert got == [(1, d(2017, 6, 1)), (2, d(2017, 3, 1)), (2, d(2017, 3, 1))]


def test_lookup_with_null_and_unmatched_codes(spark):
    base = spark.createDataFrame([(1, 10), (2, None), (3, 99), (3, 99)], "id long, code int")
    lookup = spark.createDataFrame([(10, " Ten ")], "code int, descr string")
    out = rel.lookup_enrich(base, {"x": (lookup, "code", "descr")})
    got = sorted((r.id, r.descr) for r in out.collect())
    assert got == [(1, " Ten "), (2, None), (3, None), (3, None)]


def test_tidy_matches_sql(spark, tables):
    from homesift.plans import prepare

    assert_same_rows(prepare.tidy_extract(spark, tables), duck(tables), prepare.TIDY_SQL)


def test_prepared_matches_sql(spark, tables):
    from homesift.plans import prepare

    out = prepare.prepare_extract(spark, tables)
    assert [f.name for f in out.schema.fields] == schemas.PREPARED_COLUMNS
    assert [f.dataType for f in out.schema.fields] == [t for _, t in schemas.PREPARED_FIELDS]
    assert_same_rows(out, duck(tables), prepare.PREPARED_SQL)
    assert_same_rows(prepare.derive_features(spark, tables), duck(tables), prepare.PREPARED_SQL)
