"""Bucketed storage: the enrichment joins need no exchange and give the same rows."""

from cadastra.operators.enrich import enrich_tables
from cadastra.plans.bucketed import BucketedTables, write_bucketed
from cadastra.sources.tables import RegistryTables
from tests.compare import normalise


def test_bucketed_join_has_no_exchange(spark, sf001):
    landing = RegistryTables(spark, sf001)
    write_bucketed(spark, landing, "registro_teste", buckets=8)
    b = BucketedTables(spark, "registro_teste", landing)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = enrich_tables(b)
        plan = wide._jdf.queryExecution().executedPlan().toString()
        # the two big joins are sort-merge joins straight over the buckets
        assert plan.count("SortMergeJoin") == 2
        assert plan.count("Exchange hashpartitioning") == 0
        got = normalise(wide.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exp = normalise(enrich_tables(landing).collect())
    assert got == exp
