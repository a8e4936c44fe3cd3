"""Physical-plan properties: broadcasts only below a checked size, no needless shuffles."""

from __future__ import annotations

from homesift.operators import relational as rel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_below_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).selectExpr("id", "CAST(id % 7 AS INT) AS code")
        small = spark.range(7).selectExpr("CAST(id AS INT) AS code", "CAST(id AS STRING) AS descr")
        hinted = rel.lookup_enrich(facts, {"x": (small, "code", "descr")})
        assert "BroadcastHashJoin" in _plan(hinted)
        capped = facts.join(rel.broadcast_if_small(small, max_rows=3), "code", "left")
        assert "BroadcastHashJoin" not in _plan(capped)
        assert sorted(r.descr for r in hinted.collect()) == sorted(str(i % 7) for i in range(1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_adds_no_shuffle_when_partitions_suffice(spark):
    parallelism = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=parallelism)
    assert rel.spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = rel.spread(narrow)
    assert spread.rdd.getNumPartitions() == parallelism
    assert sorted(r.id for r in spread.collect()) == list(range(1000))


def test_extract_filters_reach_the_parcels_scan(spark, sf01):
    from homesift.plans import extract

    plan = _plan(extract.acquire_extract(spark, sf01))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)" in plan
