"""Samplers, reports and classifiers: brute-force checks, round trips and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from deskpulse.operators import models
from deskpulse.operators import sampling as smp
from deskpulse.operators.metrics import classification_report
from deskpulse.operators.sketches import approx_heavy_hitters

# Made-up corpus for the tests: each class uses its own words, plus shared
# filler, an empty text, a repeated text under two labels and a long text.
WORDS = {"alpha": ["refund", "charged", "money"], "beta": ["login", "password", "locked"],
         "gamma": ["parcel", "courier", "tracking"]}


def _corpus(spark, per_class=40):
    rows, i = [], 0
    for label, words in WORDS.items():
        for k in range(per_class):
            text = " ".join(words[(k + j) % 3] for j in range(3 + k % 4)) + " please help"
            rows.append((i, label, text))
            i += 1
    rows += [(i, "alpha", ""), (i + 1, "beta", "please help"), (i + 2, "gamma", "please help"),
             (i + 3, "alpha", " ".join(["refund"] * 400))]
    return spark.createDataFrame(rows, "id long, label string, text string")


def test_logistic_regression_learns_disjoint_words_and_survives_a_reload(spark, tmp_path):
    df = _corpus(spark)
    split = smp.stratified_split(df, "label", ["id"], 0.25, seed=7)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    classes = models.training_classes(train, "label")
    total = float(train.count())
    model = models.fit_text_classifier(train.withColumn("w", F.lit(1.0)).withColumnRenamed("w", "weight"),
                                       "id", "text", "label", models.logistic_regression(total, 200),
                                       classes, predicted="pred")
    preds = models.predict(model, test, ["id", "label"], "pred", "pred").toPandas()
    clear = preds[~preds["id"].isin([120, 121, 122])]
    assert (clear["label"] == clear["pred"]).mean() >= 0.95
    path = models.save_model(model, str(tmp_path / "m"))
    again = models.predict(models.load_model(path), test, ["id"], "pred", "pred").toPandas()
    merged = preds.merge(again, on="id", suffixes=("", "_re"))
    assert (merged["pred"] == merged["pred_re"]).all()
    assert (merged["confidence"] == merged["confidence_re"]).all()


def test_forest_separates_disjoint_words(spark):
    df = _corpus(spark)
    split = smp.shuffle_split(df, ["id"], 0.2, seed=3)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    classes = models.training_classes(train, "label")
    model = models.fit_text_classifier(train, "id", "text", "label", models.random_forest(20, 10, 1),
                                       classes, predicted="pred")
    preds = models.predict(model, test, ["id", "label"], "pred", "pred").toPandas()
    clear = preds[~preds["id"].isin([120, 121, 122])]
    assert (clear["label"] == clear["pred"]).mean() >= 0.9


def test_classification_report_matches_brute_force(spark):
    truth = ["a", "a", "a", "b", "b", "c", "c", "c", "c", None]
    pred = ["a", "b", "a", "b", "d", "c", "a", "c", "c", "a"]
    pairs = [(t, p) for t, p in zip(truth, pred) if t is not None]
    df = spark.createDataFrame(pairs, "t string, p string")
    got = {r["label"]: r for r in classification_report(df, "t", "p").collect()}
    labels = sorted({t for t, _ in pairs} | {p for _, p in pairs})
    n = len(pairs)
    stats = {}
    for c in labels:
        tp = sum(1 for t, p in pairs if t == c and p == c)
        sup = sum(1 for t, _ in pairs if t == c)
        npred = sum(1 for _, p in pairs if p == c)
        prec = tp / npred if npred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 0.0 if prec + rec == 0 else 2 * prec * rec / (prec + rec)
        stats[c] = (prec, rec, f1, sup)
        r = got[c]
        assert math.isclose(r["precision"], prec) and math.isclose(r["recall"], rec)
        assert math.isclose(r["f1"], f1) and r["support"] == sup
    acc = sum(1 for t, p in pairs if t == p) / n
    assert math.isclose(got["accuracy"]["f1"], acc) and got["accuracy"]["support"] == n
    macro_f1 = sum(s[2] for s in stats.values()) / len(stats)
    weighted_f1 = sum(s[2] * s[3] for s in stats.values()) / n
    assert math.isclose(got["macro avg"]["f1"], macro_f1)
    assert math.isclose(got["weighted avg"]["f1"], weighted_f1)


def test_samplers_keep_their_counts(spark):
    df = _corpus(spark, per_class=25)
    boot = smp.bootstrap_classes(df, "label", "id", n=60, seed=5).toPandas()
    assert Counter(boot["label"]) == {"alpha": 60, "beta": 60, "gamma": 60}
    assert boot.groupby("label")["draw"].nunique().eq(60).all()
    ids = {r["id"]: r["label"] for r in df.collect()}
    assert all(ids[i] == lab for i, lab in zip(boot["id"], boot["label"]))
    under = smp.undersample_classes(df, "label", ["id"], seed=5).toPandas()
    assert Counter(under["label"]) == {"alpha": 26, "beta": 26, "gamma": 26}
    split = smp.shuffle_split(df, ["id"], 0.2, seed=5).toPandas()
    assert (split["split"] == "test").sum() == math.ceil(0.2 * len(split))
    again = smp.shuffle_split(df, ["id"], 0.2, seed=5).toPandas()
    assert split.sort_values("id")["split"].tolist() == again.sort_values("id")["split"].tolist()


def test_hash_sample_takes_exactly_the_rows_asked_for(spark):
    df = _corpus(spark, per_class=25)
    some = {r["id"] for r in smp.hash_sample(df, ["id"], 30, seed=5).collect()}
    assert len(some) == 30
    assert some == {r["id"] for r in smp.hash_sample(df.repartition(5), ["id"], 30, seed=5).collect()}
    assert smp.hash_sample(df, ["id"], 1000, seed=5).count() == df.count()


def test_heavy_hitters_are_found_within_the_error_bound(spark):
    # made-up keys: "a" holds a fifth of the rows, "b" 0.13%, "c" 0.085%; the rest appear once
    rows = 200_000
    key = (F.when(F.col("id") < 40_000, "a").when(F.col("id") < 40_260, "b").when(F.col("id") < 40_430, "c")
           .otherwise(F.col("id").cast("string")))
    got = {r["key"]: r["messages_est"] for r in approx_heavy_hitters(spark.range(rows).select(key.alias("key")), "key").collect()}
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 40_000) <= 20 and abs(got["b"] - 260) <= 20
    assert approx_heavy_hitters(spark.range(0).select(key.alias("key")), "key").count() == 0


def test_a_forest_gets_no_column_for_a_term_of_a_single_row(spark):
    # made-up texts, each with a code of its own
    rows = [(i, f"{'refund late' if i % 2 else 'thanks great'} code{i}", "ab"[i % 2]) for i in range(60)]
    train = spark.createDataFrame(rows, "id int, text string, label string")
    model = models.fit_text_classifier(train, "id", "text", "label", models.random_forest(5, 5, 1), ["a", "b"])
    assert len(model.stages[1].vocabulary) == 64
    assert model.stages[-2].numFeatures == 4
    unseen = spark.createDataFrame([(1, "refund code999"), (2, "great code3")], "id int, text string")
    assert {r["id"]: r["predicted"] for r in models.predict(model, unseen, ["id"]).collect()} == {1: "b", 2: "a"}


def test_a_vocabulary_reaches_the_model_in_one_call(spark, monkeypatch):
    def one_by_one(*_):
        pytest.fail("a large vocabulary takes one call a term")

    df = _corpus(spark)
    monkeypatch.setattr(CountVectorizerModel, "_new_java_array", one_by_one)
    classes = models.training_classes(df, "label")
    model = models.fit_text_classifier(df, "id", "text", "label", models.random_forest(3, 4), classes)
    (counts,) = [s for s in model.stages if isinstance(s, CountVectorizerModel)]
    assert counts.vocabulary == sorted({w for words in WORDS.values() for w in words} | {"please", "help"})


def test_a_large_training_table_is_dealt_out_evenly(spark):
    df = spark.range(10)
    assert models.spread(df, "id", 1_000).rdd.getNumPartitions() == 16
    assert models.spread(df, "id", 150_000).rdd.getNumPartitions() % 12 == 0
