"""Merging a batch moves the batch, not the table that it is merged into."""

from __future__ import annotations

from deskpulse.operators.cleaning import stored_matches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_of_a_batch_leave_the_stored_table_in_place(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored, keys = spark.range(1000).withColumnRenamed("id", "a"), spark.range(10).withColumnRenamed("id", "b")
        found = stored_matches(stored, "a", keys.union(keys), "b", 20)
        assert "hashpartitioning" not in _plan(found)
        assert found.count() == 10
        assert "hashpartitioning" in _plan(stored_matches(stored, "a", keys, "b", 1 << 40))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
