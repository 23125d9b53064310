"""The two model jobs end to end with small models, and the parts that order, split and spell their rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd
import pytest

from comparison import data_dir
from deskpulse.operators import sampling as smp
from deskpulse.operators.actions import ACTION_COLUMNS
from deskpulse.operators.features import model_input
from deskpulse.operators.models import TrainingError, load_model
from deskpulse.plans import personality_job, resolution_job
from deskpulse.plans.common import Tables
from deskpulse.sources.tables import MESSAGE_SCHEMA


def test_model_input_keeps_the_text(spark):
    rows = spark.createDataFrame([(" My  app\nis DOWN ", "technical issue", "neutral"), ("", "other", "positive")],
                                 "text_customer string, nature_of_support_request string, sentiment_label string")
    assert [r[0] for r in rows.select(model_input()).collect()] == [
        " My  app\nis DOWN  issue: technical issue sentiment: neutral", " issue: other sentiment: positive"]


def test_stratified_split_gives_leftovers_to_the_largest_remainders(spark):
    sizes = {"a": 7, "b": 7, "c": 3, "d": 1, "e": 23}
    rows = [(k, i) for k, n in sizes.items() for i in range(n)]
    got = smp.stratified_split(spark.createDataFrame(rows, "label string, id int"), "label", ["id"], 0.2, seed=1).collect()
    total = len(rows)
    tests = math.ceil(0.2 * total)
    want = {k: tests * n // total for k, n in sizes.items()}
    for k in sorted(sizes, key=lambda k: (-(tests * sizes[k] % total), k))[:tests - sum(want.values())]:
        want[k] += 1
    assert len(got) == total
    assert {k: sum(r.label == k and r.split == "test" for r in got) for k in sizes} == want


def test_personality_job(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    pm, report = personality_job.run_personality_job(spark, t.posts, t.stop_words, str(tmp_path / "job"), more_than=60, n=50, max_features=500, max_iter=30)
    split = pm.split.toPandas()
    kept = Counter(split.mbti)
    usable = Counter(r.mbti for r in t.posts.dropna().collect())
    assert set(kept) == {k for k, n in usable.items() if n > 60} and set(kept.values()) == {50}
    assert Counter(split[split.split == "test"].mbti) == {k: 10 for k in kept}
    rows = report.toPandas().set_index("label")
    assert set(kept) <= set(rows.index) and (rows.loc[list(kept), "support"] == 10).all()
    assert rows.loc["accuracy", "support"] == 10 * len(kept) and rows.loc["accuracy", "f1"] > 1 / len(kept)
    scored = personality_job.predict_posts(load_model(pm.model_path), t.posts).toPandas()
    assert len(scored) == sum(usable.values()) and set(scored.predicted_mbti) <= set(kept) and scored.confidence.between(0, 1).all()
    with pytest.raises(TrainingError, match="at least two"):
        personality_job.run_personality_job(spark, t.posts, t.stop_words, str(tmp_path / "none"))


def test_cross_validation_keeps_copies_together(spark, tmp_path):
    words = {"intj": "orbit prism", "infp": "meadow velvet", "estp": "engine gravel"}  # made-up posts
    rows = [(100 * k + i, f"{own} {own.split()[i % 2]} item {'abcdefghij'[i % 10] * 3}", mbti) for k, (mbti, own) in enumerate(words.items()) for i in range(40)]
    rows += [(900 + i, rows[i][1], "infp") for i in range(3)]  # the same text under another type
    posts = spark.createDataFrame(rows, "post_id bigint, body string, mbti string")
    stop_words = spark.createDataFrame([("the",)], "word string")
    run = {k: personality_job.cross_validate(spark, posts, stop_words, str(tmp_path / k), more_than=20, n=40, max_iter=20).toPandas() for k in "ab"}
    got = run["a"].set_index("post_id")
    assert sorted(got.index) == sorted(r[0] for r in rows) and got.fold.between(0, 4).all()
    assert (got.mbti == got.predicted_mbti)[:900].mean() > 0.9
    assert run["b"].set_index("post_id").sort_index().equals(got.sort_index())
    by_text = got.join(pd.Series({r[0]: r[1] for r in rows}, name="body")).groupby("body")
    assert (by_text.fold.nunique() == 1).all() and (by_text.predicted_mbti.nunique() == 1).all()
    with pytest.raises(TrainingError, match="at least two"):
        personality_job.cross_validate(spark, posts, stop_words, str(tmp_path / "none"), more_than=500)


def test_resolution_follows_telling_words(spark, tmp_path):
    start, rows = dt.datetime(2024, 1, 1), []

    def say(author, inbound, at, text, answers=None):
        rows.append((len(rows), len(rows), author, inbound, at.strftime("%a %b %d %H:%M:%S +0000 %Y"), text, None, answers, at))
        return len(rows) - 1

    for i in range(300):  # made-up chats: those about a kettle end well
        at = start + dt.timedelta(hours=3 * i)
        asked = say(str(i), True, at, f"my {'kettle' if i % 3 else 'toaster'} is broken, order {i}")
        say("Brand", False, at + dt.timedelta(minutes=5), "we look into it", asked)
        say(str(i), True, at + dt.timedelta(days=1 if i % 3 else 8), "thanks" if i % 2 or i % 3 else "still waiting")
    t = Tables(spark, data_dir("sf0.001"))
    folder = str(tmp_path / "job")
    got = resolution_job.predict_resolution(spark, spark.createDataFrame(rows, MESSAGE_SCHEMA), t.lexicon, folder).toPandas()
    assert len(got) > 40 and got.tweet_id_customer.min() > 3 * 200
    assert (got.resolved_next == (got.tweet_id_customer // 3 % 3 > 0)).all()
    assert got[got.resolved_next].probability.min() > 0.8 and got[~got.resolved_next].probability.max() < 0.2
    assert load_model(f"{folder}/model")
