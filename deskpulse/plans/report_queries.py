"""Entry points of the service reports, data-quality checks and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.rules import choose_channel, documented_channel
from deskpulse.functions.text import is_resolved, issue_type
from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators import actions as act
from deskpulse.operators import followups
from deskpulse.operators import reports as rep
from deskpulse.operators import sketches as sk
from deskpulse.operators.cleaning import clean_messages, customer_messages
from deskpulse.operators.interactions import build_interactions as _interactions
from deskpulse.operators.metrics import classification_report
from deskpulse.operators.sampling import sample_per_group
from deskpulse.operators.sentiment import tag_customer_messages as _tag_customers
from deskpulse.plans.common import Tables
from deskpulse.sources.landing import validate_messages


def customer_reopen_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who open a new issue within seven days after a resolved pair."""
    return followups.customer_reopen_rate(Tables(spark, root).messages)


def brand_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Customer messages still unanswered at the end of each day, per brand."""
    return followups.brand_backlog_daily(Tables(spark, root).messages)


def issue_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a brand gets far more messages about one issue than in the week before: likely outages."""
    t = Tables(spark, root)
    return followups.issue_spikes(t.messages, t.cut)


def issue_sentiment_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per issue type and sentiment label, with unresolved pairs and customers."""
    t = Tables(spark, root)
    return rep.issue_sentiment_matrix(act.tag_interactions(t.messages, t.lexicon))


def brand_reply_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: replies sent, messages answered, customers served and open pairs."""
    return rep.brand_reply_summary(Tables(spark, root).messages)


def unanswered_customer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customer messages that no brand answered directly."""
    return rep.unanswered_customer_messages(Tables(spark, root).messages)


def multi_reply_messages(spark: SparkSession, root: str) -> DataFrame:
    """Customer messages answered more than once."""
    return rep.multi_reply_messages(_interactions(Tables(spark, root).messages))


def dangling_replies(spark: SparkSession, root: str) -> DataFrame:
    """Messages answering an id that appears nowhere in the log."""
    return rep.dangling_replies(Tables(spark, root).messages)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once, and whether cleaning loses them."""
    return rep.duplicate_deliveries(Tables(spark, root).messages)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: messages, pairs, unresolved pairs, issues, first and last time."""
    return rep.customer_activity(Tables(spark, root).messages)


def reply_latency_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile reply delay per brand."""
    return rep.reply_latency_by_brand(_interactions(Tables(spark, root).messages))


def daily_issue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Customer messages per creation day and issue type, with unresolved counts."""
    cust = customer_messages(clean_messages(Tables(spark, root).messages))
    return rep.daily_issue_trend(cust.select(parse_created_at("created_at").alias("created_ts"),
                                             issue_type("text").alias("nature_of_support_request"),
                                             is_resolved("text").alias("resolved")))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day: messages, late arrivals and the largest lag in hours."""
    return rep.late_arrival_report(Tables(spark, root).messages)


def first_response_breaches(spark: SparkSession, root: str) -> DataFrame:
    """First reply delay per customer message and whether it missed one hour."""
    return rep.first_response_breaches(Tables(spark, root).messages)


def brand_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Replies per brand and hour with distinct customers answered."""
    return rep.brand_hourly_load(Tables(spark, root).messages)


def sentiment_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Customer messages per sentiment tenth, split by resolved flag."""
    t = Tables(spark, root)
    return rep.sentiment_histogram(_tag_customers(t.messages, t.lexicon))


def review_sample_per_issue(spark: SparkSession, root: str, k: int = 50, seed: int = 42) -> DataFrame:
    """A reproducible sample of up to k unresolved pairs per issue type."""
    t = Tables(spark, root)
    open_pairs = act.tag_interactions(t.messages, t.lexicon).where(~F.col("resolved"))
    sample = sample_per_group(open_pairs, "nature_of_support_request",
                              ["tweet_id_customer", "tweet_id_support"], k, seed)
    return sample.select("tweet_id_customer", "tweet_id_support", "nature_of_support_request",
                         "text_customer", "text_support")


def channel_rule_vs_prose_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the documented channel rule against the coded one (as truth)."""
    t = Tables(spark, root)
    open_pairs = act.tag_interactions(t.messages, t.lexicon).where(~F.col("resolved"))
    judged = open_pairs.select(
        choose_channel("customer_sentiment", "nature_of_support_request").alias("truth"),
        documented_channel("sentiment_label", "nature_of_support_request").alias("prediction"))
    return classification_report(judged, "truth", "prediction")


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per (delivered row, failed check); clean and quarantine tables are written."""
    t = Tables(spark, root)
    return validate_messages(spark, t.messages, t.folder("validated")).reasons


def approx_distinct_customers_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct customers answered per brand."""
    return sk.approx_distinct_customers_per_brand(_interactions(Tables(spark, root).messages))


def approx_sentiment_quantiles_per_brand(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median and 90th percentile of customer sentiment per brand."""
    t = Tables(spark, root)
    return sk.approx_sentiment_quantiles_per_brand(act.tag_interactions(t.messages, t.lexicon))


def approx_reply_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch 50th, 90th and 99th percentile reply delay per brand."""
    return sk.approx_reply_latency_quantiles(_interactions(Tables(spark, root).messages))


def approx_heavy_customers(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Customers writing more than a share of all customer messages, by a mergeable sketch."""
    cust = customer_messages(clean_messages(Tables(spark, root).messages))
    return sk.approx_heavy_hitters(cust, "author_id", share)
