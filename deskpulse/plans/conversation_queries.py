"""Entry points of the customer-timeline and conversation-thread jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import issue_type
from deskpulse.operators import actions as act
from deskpulse.operators import conversations as conv
from deskpulse.operators import reports as rep
from deskpulse.operators.cleaning import clean_messages
from deskpulse.operators.sentiment import cleaned_customer_messages, with_sentiment
from deskpulse.plans.common import Tables
from deskpulse.sources.files import write_parquet


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's messages grouped into sessions split by 30 minutes of silence."""
    return conv.customer_sessions(clean_messages(Tables(spark, root).messages))


def _scored_with_time(t: Tables) -> DataFrame:
    cust = cleaned_customer_messages(t.messages).select("tweet_id", "author_id", "created_at", "text")
    return with_sentiment(cust, t.lexicon)


def customer_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each returning customer's first and last message and the change."""
    return conv.sentiment_shift(_scored_with_time(Tables(spark, root)))


def issue_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of issue-type moves from a customer's message to their next one."""
    t = Tables(spark, root)
    cust = cleaned_customer_messages(t.messages).select("tweet_id", "author_id", "created_at", "text")
    return conv.issue_transitions(cust.withColumn("nature_of_support_request", issue_type("text")))


def _threads(t: Tables) -> tuple[DataFrame, DataFrame]:
    cleaned = t.cut(clean_messages(t.messages))
    return cleaned, conv.reconstruct_threads(cleaned, t.cut)


def thread_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Conversation root and reply depth of every cleaned message."""
    return _threads(Tables(spark, root))[1]


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per conversation: size, customer turns, brands, depth, span, last speaker."""
    cleaned, threads = _threads(Tables(spark, root))
    return conv.thread_summary(cleaned, threads)


def conversation_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation as 'Customer:' / 'Support_agent:' lines in time order."""
    cleaned, threads = _threads(Tables(spark, root))
    return conv.conversation_transcripts(cleaned, threads)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer: activity, sessions, sentiment, breaches and open issue (written)."""
    t = Tables(spark, root)
    # Cleaning is idempotent, so every part reads the log cleaned once; the
    # checkpoint keeps its tweet_id partitioning, so re-cleaning it does not
    # shuffle again.
    msgs = cleaned = t.cut(clean_messages(t.messages))
    tagged = act.tag_interactions(msgs, t.lexicon)
    activity = rep.customer_activity(msgs).select("author_id", "messages", "pairs", "unresolved")
    sessions = conv.customer_sessions(cleaned).groupBy("author_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"))
    cust = cleaned_customer_messages(msgs).select("tweet_id", "author_id", "created_at", "text")
    scored = with_sentiment(cust, t.lexicon)
    shift = F.when(F.col("messages") >= 2, F.col("last_sentiment") - F.col("first_sentiment"))
    sentiment = conv.sentiment_summary(scored).select("author_id", "mean_sentiment", shift.alias("sentiment_shift"))
    breached = rep.first_response_breaches(msgs).groupBy("author_id").agg(
        F.count_if("breached").cast("bigint").alias("breached"))
    first_open = act.first_open_pair_per_customer(act.decide_open_pairs(tagged)).select(
        F.col("author_id_customer").alias("author_id"),
        F.col("nature_of_support_request").alias("open_issue"), F.col("channel").alias("open_channel"))
    profile = (activity.join(sessions, "author_id", "left").join(sentiment, "author_id", "left")
               .join(breached, "author_id", "left")
               .join(first_open, "author_id", "left")
               .select("author_id", "messages", "pairs", "unresolved",
                       F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                       "mean_sentiment", "sentiment_shift",
                       F.coalesce("breached", F.lit(0)).cast("bigint").alias("breached"),
                       "open_issue", "open_channel"))
    path = write_parquet(profile, f"{t.folder('customer_profile')}/profile")
    return spark.read.parquet(path)
