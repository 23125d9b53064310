"""Physical-plan properties the jobs rely on at scale: pruned scans, bucketed windows."""

from __future__ import annotations

import re

from deskpulse.operators.interactions import build_interactions
from deskpulse.plans import conversation_queries as C
from deskpulse.plans import rules_queries as Q
from deskpulse.plans.common import Tables
from deskpulse.sources.tables import MESSAGE_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_sentiment_scan_reads_only_the_columns_it_needs(spark, sf0001):
    schemas = _read_schemas(_plan(Q.score_sentiment(spark, sf0001)))
    assert schemas
    for s in schemas:
        assert "arrived_at" not in s and "response_tweet_id" not in s


def test_session_windows_are_keyed_by_customer_and_bucket(spark, sf0001):
    plan = _plan(C.customer_sessions(spark, sf0001))
    row_windows = [w for w in re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan) if "author_id" in w]
    assert row_windows
    # Row-level windows carry the time bucket; only the per-bucket summary is windowed by customer.
    assert sum("_bucket" in w for w in row_windows) >= 2


def test_pairing_shuffles_the_log_once(spark, tmp_path):
    # made-up messages
    rows = [(i, i, "a", i % 2 == 0, None, f"late bus {i}", None, i - 1, None) for i in range(1, 9)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "support_messages.parquet"))
    messages = Tables(spark, str(tmp_path)).messages
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build_interactions(messages))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
