"""Entry points of the model-based next-best-action job and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import models
from deskpulse.operators.actions import PAIR_KEY
from deskpulse.operators.metrics import classification_report
from deskpulse.plans import model_job as mj
from deskpulse.plans.common import REPORT_AS_OF, Tables


def _tagged(spark: SparkSession, root: str, name: str) -> DataFrame:
    t = Tables(spark, root)
    return mj.tagged_with_channel(spark, t.messages, t.lexicon, t.folder(name))


def _trained(spark: SparkSession, root: str, name: str) -> mj.ChannelModel:
    t = Tables(spark, root)
    return mj.train_channel_model(spark, t.messages, t.lexicon, t.folder(name))


def _scored(model, cm: mj.ChannelModel) -> DataFrame:
    selected = mj.selected_customers(cm.tagged)
    return mj.score_selected(model, selected).select(
        F.col("author_id_customer").cast("string").alias("customer_id"),
        "predicted_channel", "confidence")


def channel_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved pairs balanced by rule channel (each cut to the smallest channel)."""
    return mj.training_set(_tagged(spark, root, "channel_training")).select(*PAIR_KEY, "channel")


def channel_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The balanced channel set with a fifth of its rows marked test."""
    training = mj.training_set(_tagged(spark, root, "channel_split"))
    return mj.train_test(training).select(*PAIR_KEY, "channel", "split")


def train_channel_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the channel forest (saved in the run folder) and predict its held-out rows."""
    return mj.test_predictions(_trained(spark, root, "channel_forest"))


def predict_channel_with_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Channel and confidence of the in-memory model for the selected customers."""
    cm = _trained(spark, root, "channel_predict")
    return _scored(cm.model, cm)


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """The same scores from the model saved to storage and loaded back."""
    cm = _trained(spark, root, "channel_saved")
    return _scored(models.load_model(cm.model_path), cm)


def channel_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the forest on held-out rows."""
    preds = mj.test_predictions(_trained(spark, root, "channel_report"))
    return classification_report(preds, "channel", "predicted_channel")


def _model_job(spark: SparkSession, root: str) -> mj.ModelJobOutput:
    t = Tables(spark, root)
    return mj.run_model_job(spark, t.messages, t.lexicon, t.folder("model_job"), REPORT_AS_OF)


def next_best_action_model(spark: SparkSession, root: str) -> DataFrame:
    """The model job's ten-column result for the first 1,000 customers."""
    return _model_job(spark, root).result


def channel_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (rule channel, model channel) among those the model job actions."""
    out = _model_job(spark, root)
    rule = out.selected.select(F.col("author_id_customer").cast("string").alias("customer_id"),
                               F.col("channel").alias("rule_channel"))
    joined = out.result.select("customer_id", F.col("channel").alias("model_channel")).join(
        rule, "customer_id")
    return joined.groupBy("rule_channel", "model_channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))


def dispatch_queue(spark: SparkSession, root: str) -> DataFrame:
    """The model job's records as a send queue ordered by send time (CSV written sorted)."""
    return mj.dispatch_queue(_model_job(spark, root).result)
