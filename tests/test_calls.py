"""Call slots against a slot-by-slot simulation on random calls."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from deskpulse.operators.calls import schedule_calls

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SLOT = dt.timedelta(minutes=30)


def simulated(calls):
    """{(brand, id): slot start}, by going through the slots one by one."""
    out = {}
    for brand in {c[0] for c in calls}:
        left, at = [c for c in calls if c[0] == brand], START
        while left:
            waiting = [c for c in left if c[3] <= at]
            if waiting:
                best = min(waiting, key=lambda c: (not c[2], c[3], c[1]))
                out[brand, best[1]] = at
                left.remove(best)
            at += SLOT
    return out


@pytest.mark.parametrize("seed", range(4))
def test_slots_equal_a_simulation(spark, seed):
    rng = random.Random(seed)
    calls = []
    for brand, count, hours in (("A", 120, 30), ("a", 60, 60), ("b", 40, 2), ("c", 1, 1)):
        for i in range(count):  # whole half hours and ties are common
            minutes = rng.choice([rng.randrange(hours * 60), 30 * rng.randrange(hours * 2)])
            calls.append((brand, i, rng.random() < (0.2, 0.5, 0.8, 0.0)[seed], START + dt.timedelta(minutes=minutes)))
    rows = spark.createDataFrame(calls, "brand string, tweet_id_customer bigint, high_priority boolean, ready_at timestamp")
    got = schedule_calls(rows).selectExpr("brand", "tweet_id_customer", "unix_seconds(call_at) AS at").collect()
    assert len(got) == len(calls)
    assert {(r.brand, r.tweet_id_customer): r["at"] for r in got} == {k: int(v.timestamp()) for k, v in simulated(calls).items()}


def test_no_calls(spark):
    rows = spark.createDataFrame([], "brand string, tweet_id_customer bigint, high_priority boolean, ready_at timestamp")
    assert schedule_calls(rows).count() == 0
