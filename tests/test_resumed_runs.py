"""Second runs of the incremental jobs, rows without a readable time, and the follow-up reports on small rows."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from deskpulse.operators import followups, ordering
from deskpulse.operators.interactions import build_interactions
from deskpulse.plans import incremental as inc
from deskpulse.sources.tables import MESSAGE_SCHEMA

DAY = dt.datetime(2017, 10, 2, 12)


def message(seq, author, text, day=0, answers=None, brand=False, arrived=DAY, created=None):
    at = created or (dt.datetime(2017, 10, 2, 9) + dt.timedelta(days=day)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return seq, seq, author, not brand, at, text, None, answers, arrived


def pairs(df):
    return sorted((r.tweet_id_customer, r.tweet_id_support) for r in df.select("tweet_id_customer", "tweet_id_support").collect())


def test_a_day_that_lands_in_two_parts(spark, tmp_path):
    rows = [message(1, "c1", "help"), message(2, "B", "yes?", answers=1, brand=True),
            message(3, "c2", "broken"), message(4, "B", "sorry", answers=3, brand=True)]
    table = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    inc.upsert_interactions(spark, table.filter("seq <= 2"), str(tmp_path))
    assert pairs(inc.upsert_interactions(spark, table, str(tmp_path))) == pairs(build_interactions(table)) == [(1, 2), (3, 4)]


def test_archived_deliveries_stay_when_another_is_edited(spark, tmp_path, sf0001):
    lexicon = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(name, rows):
        pq.write_table(spark.createDataFrame(rows, MESSAGE_SCHEMA).toArrow(), inbox / name)

    deliver("a.parquet", [message(1, "c1", "help"), message(2, "B", "yes?", answers=1, brand=True)])
    deliver("b.parquet", [message(3, "c2", "broken")])
    inc.refresh_stage_tables(spark, str(inbox), lexicon, str(tmp_path / "stages"))
    (inbox / "a.parquet").rename(tmp_path / "archived.parquet")
    deliver("b.parquet", [message(3, "c2", "broken"), message(4, "B", "sorry", answers=3, brand=True)])
    table, action = inc.refresh_stage_tables(spark, str(inbox), lexicon, str(tmp_path / "stages"))
    assert action == "full" and pairs(table) == [(1, 2), (3, 4)]


def test_case_table_goes_on_where_it_stopped(spark, tmp_path):
    schema = ("author_id_customer string, seq_customer bigint, seq_support bigint, nature_of_support_request string, "
              "sentiment_label string, resolved boolean")
    tagged = spark.createDataFrame([(f"c{i % 3}", i, i + 1, "billing", "Negative", i % 2 == 0) for i in range(1, 41)], schema)
    inc.upsert_customer_states(spark, tagged.filter("seq_support <= 20"), str(tmp_path / "two"))
    twice = inc.upsert_customer_states(spark, tagged, str(tmp_path / "two"))
    again = inc.upsert_customer_states(spark, tagged, str(tmp_path / "two"))
    once = inc.upsert_customer_states(spark, tagged, str(tmp_path / "one"), batches=1)
    assert sorted(twice.collect()) == sorted(once.collect()) == sorted(again.collect())


def test_rows_without_a_time_are_kept(spark):
    rows = [("c", dt.datetime(2017, 10, 2), 1, True), ("c", None, 2, True), ("c", dt.datetime(2017, 10, 5), 3, True)]
    table = spark.createDataFrame(rows, "k string, at timestamp, i int, f boolean")
    counted = {r.i: r.n for r in ordering.running_count(table, "k", "at", "i", "f", "n").collect()}
    assert counted == {2: 1, 1: 2, 3: 3}


def test_reopened_after_a_resolved_pair(spark):
    rows = [message(1, "c1", "thank you, resolved"), message(2, "B", "great", answers=1, brand=True),
            message(3, "c1", "my order is broken", day=7), message(4, "c2", "thank you, resolved"),
            message(5, "B", "great", answers=4, brand=True), message(6, "c2", "broken again", day=8),
            message(7, "c2", "still broken", day=1, answers=5), message(8, "c3", "thank you, resolved"),
            message(9, "B", "great", answers=8, brand=True), message(10, "c3", "broken", created="soon")]
    found = followups.customer_reopen_rate(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    assert [(r.brand, r.customers, r.reopened) for r in found] == [("B", 3, 1)]
    assert abs(found[0].reopen_rate - 1 / 3) < 1e-12


def test_backlog_at_the_end_of_each_day(spark):
    rows = [message(1, "c1", "@nobody @B help"), message(2, "B", "yes?", day=2, answers=1, brand=True),
            message(3, "c2", "@B thank you, resolved", day=1), message(4, "c3", "no handle", day=4),
            message(5, "c4", "@B quick"), message(6, "B", "done", answers=5, brand=True)]
    found = followups.brand_backlog_daily(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()
    first = dt.date(2017, 10, 2)
    got = sorted(((r.brand or "", (r.day - first).days, r.waiting) for r in found))
    assert got == [("", 4, 1), ("B", 0, 1), ("B", 1, 2), ("B", 2, 1), ("B", 4, 1)]
    assert all(r.waiting_open <= r.waiting for r in found)
