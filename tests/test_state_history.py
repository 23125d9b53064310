"""Stored state periods: late messages correct them, and batches in any number of runs give one table."""

from __future__ import annotations

import datetime as dt
import random

from comparison import assert_same_rows

from deskpulse.plans import state_history as hist

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_batches_equal_a_plain_walk(spark, tmp_path):
    rng = random.Random(3)
    rows = []  # made-up states; some messages share a time, some land days late
    for i in range(300):
        at = START + dt.timedelta(hours=rng.randrange(120))
        day = (at + dt.timedelta(days=rng.choice([0, 0, 0, 0, 3]))).date()
        rows.append((rng.choice("aAbc"), at, i, rng.choice(["refund", "other"]), "neutral", rng.random() < 0.3, day))
    states = spark.createDataFrame(rows, hist.MESSAGE_SCHEMA)

    want = []
    for author in "aAbc":
        newest = {at: (i, state) for _, at, i, *state, _ in sorted(r for r in rows if r[0] == author)}
        changes = []
        for at in sorted(newest):
            if not changes or changes[-1][1] != newest[at][1]:
                changes.append((at, newest[at][1]))
        ends = [at for at, _ in changes[1:]] + [None]
        want += [(author, at, end, *state) for (at, state), end in zip(changes, ends)]
    want = spark.createDataFrame(want, hist.PERIOD_SCHEMA.replace(", day date", "")).toPandas()

    folder = str(tmp_path / "history")
    hist.update_history(spark, states, folder, until=dt.date(2024, 1, 2))
    hist.update_history(spark, states, folder, until=dt.date(2024, 1, 4))
    assert_same_rows(hist.update_history(spark, states, folder).toPandas(), want)
    hist.apply_day(spark, folder, dt.date(2024, 1, 3))
    assert_same_rows(hist.update_history(spark, states, folder).toPandas(), want)


def test_no_messages(spark, tmp_path):
    assert hist.update_history(spark, spark.createDataFrame([], hist.MESSAGE_SCHEMA), str(tmp_path / "none")).count() == 0
