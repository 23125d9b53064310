"""Contact plan and outcome reports: against SQL, and on small rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows
from deskpulse.operators.outcomes import with_next_message
from deskpulse.plans import contact_plan


def test_next_message_with_ties_and_gaps(spark):
    messages = [("a", at, i) for i, at in enumerate([5, 9, 9, 10, 11, 35, 90])] + [("b", 7, 50), ("b", 7, 49)]
    pairs = [("a", at, at) for at in (-3, 5, 8, 9, 10, 11, 12, 34, 35, 89, 90, 95)] + [("b", 6, 1), ("b", 7, 2), ("c", 1, 3)]
    want = {(c, at): min(((t, i) for o, t, i in messages if o == c and t > at), default=None) for c, at, _ in pairs}
    for span in (1, 10, 1000):
        got = with_next_message(spark.createDataFrame(pairs, "customer string, at bigint, n int"),
                                spark.createDataFrame(messages, "customer string, at bigint, tweet_id int"), span).collect()
        assert {(r.customer, r.at): r.next and tuple(r.next) for r in got} == want and len(got) == len(pairs)


PAIRS = ("author_id_customer string, landed date, seq_customer int, seq_support int, tweet_id_customer bigint, tweet_id_support bigint, "
         "channel string, issue_status string, high_priority boolean")


def test_days_in_several_runs_equal_one_run(spark, tmp_path):
    start = dt.date(2024, 1, 1)
    days = {"a": [0, 0, 3, 6, 7, 13, 14, 20, 30], "b": [5, 11, 12], "A": [29], "c": [0, 8, 15, 21]}
    rows = [(c, start + dt.timedelta(d), 100 - i, i, i, i, "email_reply", "escalated", i % 2 == 0) for c, own in days.items() for i, d in enumerate(own)]
    pairs = spark.createDataFrame(rows, PAIRS)
    whole = contact_plan.plan_contacts(spark, pairs, str(tmp_path / "one")).toPandas()
    got = {(r.customer_id, (r.contact_day - start).days) for r in whole.itertuples()}
    assert got == {("a", 0), ("a", 7), ("a", 14), ("a", 30), ("b", 5), ("b", 12), ("A", 29), ("c", 0), ("c", 8), ("c", 15)}
    assert whole[(whole.customer_id == "a") & (whole.contact_day == start)].tweet_id_customer.tolist() == [1]

    folder = str(tmp_path / "many")
    for until in (0, 4, 12, 13, 25):
        contact_plan.plan_contacts(spark, pairs, folder, until=start + dt.timedelta(until))
    contact_plan.decide_days(spark, pairs, folder, start + dt.timedelta(7), start + dt.timedelta(8))  # a day again
    assert_same_rows(contact_plan.plan_contacts(spark, pairs, folder).toPandas(), whole)
    assert_same_rows(contact_plan.plan_contacts(spark, pairs, folder).toPandas(), whole)


def test_no_pairs_no_contacts(spark, tmp_path):
    assert contact_plan.plan_contacts(spark, spark.createDataFrame([], PAIRS), str(tmp_path / "none")).count() == 0
