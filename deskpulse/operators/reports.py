"""Service reports over the message log: workload, quality checks and latency.

All are grouped aggregations with map-side partial aggregation, so a hot
brand or customer costs one partial row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import is_resolved, issue_type
from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators.cleaning import (clean_messages, customer_messages, first_deliveries,
                                          support_messages)
from deskpulse.policy import DEFAULT_POLICY, Policy


def _count():
    return F.count(F.lit(1)).cast("bigint")


def issue_sentiment_matrix(tagged: DataFrame) -> DataFrame:
    """Pairs per (issue, sentiment label), unresolved pairs and distinct customers."""
    return tagged.groupBy(F.col("nature_of_support_request").alias("issue"), "sentiment_label").agg(
        _count().alias("pairs"),
        F.count_if(~F.col("resolved")).cast("bigint").alias("unresolved"),
        F.count_distinct("author_id_customer").cast("bigint").alias("customers"))


def brand_reply_summary(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per brand: replies sent, customer messages answered, customers served, open pairs."""
    cleaned = clean_messages(messages)
    cust = customer_messages(cleaned).select(
        F.col("tweet_id").alias("_answered"), F.col("author_id").alias("_customer"),
        is_resolved("text", policy).alias("_resolved"))
    replies = support_messages(cleaned).select(F.col("author_id").alias("brand"), "in_response_to_tweet_id")
    return replies.join(cust, F.col("in_response_to_tweet_id") == F.col("_answered"), "left").groupBy("brand").agg(
        _count().alias("replies"),
        F.count_distinct("_answered").cast("bigint").alias("answered"),
        F.count_distinct("_customer").cast("bigint").alias("customers"),
        F.count_if(~F.col("_resolved")).cast("bigint").alias("open_pairs"))


def unanswered_customer_messages(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cleaned customer messages with no cleaned brand reply."""
    cleaned = clean_messages(messages)
    answered = support_messages(cleaned).select(F.col("in_response_to_tweet_id").alias("tweet_id"))
    open_msgs = customer_messages(cleaned).join(answered, "tweet_id", "left_anti")
    return open_msgs.select("tweet_id", "author_id", "created_at",
                            issue_type("text", policy).alias("issue"))


def multi_reply_messages(interactions: DataFrame) -> DataFrame:
    """Customer messages answered more than once, with reply and brand counts."""
    return (interactions.groupBy(F.col("tweet_id_customer").alias("tweet_id"),
                                 F.col("author_id_customer").alias("author_id"))
            .agg(_count().alias("replies"),
                 F.count_distinct("author_id_support").cast("bigint").alias("brands"))
            .where(F.col("replies") >= 2))


def dangling_replies(messages: DataFrame) -> DataFrame:
    """First copies that answer an id present in no row of the log."""
    known = messages.select(F.col("tweet_id").alias("_known")).distinct()
    firsts = first_deliveries(messages).where(F.col("in_response_to_tweet_id").isNotNull())
    return (firsts.join(known, F.col("in_response_to_tweet_id") == F.col("_known"), "left_anti")
            .select("tweet_id", "author_id", "inbound", "in_response_to_tweet_id"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Ids delivered more than once; whether cleaning loses them; whether copies differ."""
    distinct_texts = F.count_distinct("text")
    has_null = F.count_if(F.col("text").isNull()) > 0
    return (messages.groupBy("tweet_id").agg(
        _count().alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by(F.col("text").isNull(), F.col("seq")).alias("lost"),
        ((distinct_texts > 1) | ((distinct_texts >= 1) & has_null)).alias("texts_differ"))
        .where(F.col("copies") >= 2))


def customer_activity(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per customer: messages, pairs, unresolved pairs, distinct issues, first and last time.

    Replies are counted per message before the join, so a message stays one row.
    """
    cleaned = clean_messages(messages)
    replies = (support_messages(cleaned).where(F.col("in_response_to_tweet_id").isNotNull())
               .groupBy(F.col("in_response_to_tweet_id").alias("tweet_id")).agg(_count().alias("replies")))
    pairs = F.coalesce("replies", F.lit(0))
    ts = parse_created_at("created_at")
    return customer_messages(cleaned).join(replies, "tweet_id", "left").groupBy("author_id").agg(
        _count().alias("messages"),
        F.sum(pairs).alias("pairs"),
        F.sum(F.when(is_resolved("text", policy), 0).otherwise(pairs)).alias("unresolved"),
        F.count_distinct(issue_type("text", policy)).cast("bigint").alias("issues"),
        F.min(ts).alias("first_at"), F.max(ts).alias("last_at"))


def pair_latencies(interactions: DataFrame) -> DataFrame:
    """Seconds from customer message to reply per pair; pairs with an unparsable time left out."""
    lat = (F.unix_seconds(parse_created_at("created_at_support"))
           - F.unix_seconds(parse_created_at("created_at_customer")))
    return (interactions.select(F.col("author_id_support").alias("brand"), lat.alias("latency"))
            .where(F.col("latency").isNotNull()))


def reply_latency_by_brand(interactions: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and maximum reply delay per brand."""
    return pair_latencies(interactions).groupBy("brand").agg(
        _count().alias("pairs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY latency)").cast("bigint").alias("p90"),
        F.max("latency").cast("bigint").alias("max_latency"))


def daily_issue_trend(tagged_customers_with_time: DataFrame) -> DataFrame:
    """Customer messages per creation day and issue, with unresolved counts."""
    df = tagged_customers_with_time.where(F.col("created_ts").isNotNull())
    return df.groupBy(F.to_date("created_ts").alias("day"),
                      F.col("nature_of_support_request").alias("issue")).agg(
        _count().alias("messages"), F.count_if(~F.col("resolved")).cast("bigint").alias("unresolved"))


def late_arrival_report(messages: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per creation day: first copies, how many landed late, and the largest lag in hours."""
    firsts = first_deliveries(messages).withColumn("created_ts", parse_created_at("created_at"))
    firsts = firsts.where(F.col("created_ts").isNotNull())
    lag = (F.unix_micros("arrived_at") - F.unix_micros("created_ts")) / F.lit(1_000_000.0)
    return (firsts.withColumn("lag", lag)
            .groupBy(F.to_date("created_ts").alias("created_date")).agg(
                _count().alias("messages"),
                F.count_if(F.col("lag") > late_after_seconds).cast("bigint").alias("late_messages"),
                (F.max("lag") / F.lit(3600.0)).alias("max_lag_hours")))


def first_response_breaches(messages: DataFrame, target_seconds: int = 3600) -> DataFrame:
    """First brand reply delay per customer message and whether it missed the target."""
    cleaned = clean_messages(messages)
    cust = customer_messages(cleaned).select("tweet_id", "author_id",
                                             parse_created_at("created_at").alias("_c_ts"))
    rep = support_messages(cleaned).select(
        F.col("in_response_to_tweet_id").alias("tweet_id"),
        F.col("tweet_id").alias("_r_id"), F.col("author_id").alias("_r_author"),
        parse_created_at("created_at").alias("_r_ts"))
    joined = cust.join(rep, "tweet_id", "left")
    delay = F.unix_seconds("_r_ts") - F.unix_seconds("_c_ts")
    best = F.min(F.when(delay.isNotNull(),
                        F.struct(delay.alias("d"), F.col("_r_id").alias("i"), F.col("_r_author").alias("a"))))
    agg = joined.groupBy("tweet_id", "author_id").agg(best.alias("_b"))
    secs = F.col("_b.d").cast("bigint")
    return agg.select("tweet_id", "author_id", F.col("_b.a").alias("first_brand"),
                      secs.alias("first_reply_seconds"),
                      (secs.isNull() | (secs > target_seconds)).alias("breached"))


def brand_hourly_load(messages: DataFrame) -> DataFrame:
    """Replies per brand and UTC hour, with distinct customers answered."""
    cleaned = clean_messages(messages)
    rep = support_messages(cleaned).select(
        F.col("author_id").alias("brand"),
        F.date_trunc("hour", parse_created_at("created_at")).alias("hour"),
        "in_response_to_tweet_id").where(F.col("hour").isNotNull())
    cust = customer_messages(cleaned).select(F.col("tweet_id").alias("_cid"),
                                             F.col("author_id").alias("_cust"))
    joined = rep.join(cust, F.col("in_response_to_tweet_id") == F.col("_cid"), "left")
    return joined.groupBy("brand", "hour").agg(
        _count().alias("replies"), F.count_distinct("_cust").cast("bigint").alias("customers_answered"))


def sentiment_histogram(tagged_customers: DataFrame) -> DataFrame:
    """Customer messages per sentiment tenth and resolved flag; 1.0 falls in 0.9."""
    s = F.col("customer_sentiment")
    bucket = F.when(s >= 1.0, F.lit(0.9)).otherwise(F.floor(s * 10).cast("double") / 10.0)
    return tagged_customers.groupBy(bucket.alias("bucket"), "resolved").agg(_count().alias("messages"))
