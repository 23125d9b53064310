"""Choosing the customers to contact moves keys, not texts."""

from __future__ import annotations

from deskpulse.operators.actions import first_open_customers


def test_first_open_pairs_are_found_without_moving_texts(spark):
    # made-up pairs; the support id may be missing
    rows = [("a", 5, 6, 50, 60, "later"), ("a", 1, 2, 10, 20, "first"), ("b", 3, 4, 30, None, "no id"), ("c", 7, 8, 70, 80, "third"),
            (None, 9, 10, 90, 100, "last")]
    pairs = spark.createDataFrame(rows, "author_id_customer string, seq_customer long, seq_support long, tweet_id_customer long, "
                                        "tweet_id_support long, text_customer string")
    assert [r["text_customer"] for r in first_open_customers(pairs, 3).collect()] == ["first", "no id", "third"]
    assert {r["text_customer"] for r in first_open_customers(pairs, None).collect()} == {"first", "no id", "third", "last"}
    plan = first_open_customers(pairs, 3)._jdf.queryExecution().optimizedPlan().toString()
    below = next(line for line in plan.split("Window [", 1)[1].splitlines() if "Project [" in line)
    assert "seq_customer" in below and "text_customer" not in below
