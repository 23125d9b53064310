"""What happens after a reply, and what still waits for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.text import is_resolved, issue_type
from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators.cleaning import clean_messages, customer_messages, support_messages
from deskpulse.operators.interactions import pair_replies

HANDLE = "@([A-Za-z0-9_]+)"


def customer_reopen_rate(messages: DataFrame, within_seconds: int = 7 * 86_400) -> DataFrame:
    """Per brand and issue of resolved pairs: how many customers soon open a new issue.

    A new issue is an unresolved customer message that answers no brand.  Time
    is cut into spans of ``within_seconds``: one in the reply's own span that
    is later, or one in the next span that is not too late, reopens the pair.
    So each pair meets two summaries, not all messages of its customer.
    """
    cleaned = clean_messages(messages)
    pairs = pair_replies(cleaned).filter(is_resolved("text_customer")).select(
        F.col("author_id_support").alias("brand"), issue_type("text_customer").alias("issue"),
        F.col("author_id_customer").alias("customer"), F.unix_seconds(parse_created_at("created_at_support")).alias("at"))
    pairs = pairs.dropna(subset=["at"]).withColumn("span", F.floor(F.col("at") / within_seconds))
    opened = customer_messages(cleaned).filter(~is_resolved("text"))
    brands = support_messages(cleaned).select(F.col("tweet_id").alias("in_response_to_tweet_id"))
    opened = opened.join(brands, "in_response_to_tweet_id", "left_anti").select(
        F.col("author_id").alias("customer"), F.unix_seconds(parse_created_at("created_at")).alias("new")).dropna()
    spans = opened.groupBy("customer", F.floor(F.col("new") / within_seconds).alias("span")).agg(
        F.min("new").alias("first"), F.max("new").alias("last"))
    after = spans.select("customer", (F.col("span") - 1).alias("span"), F.col("first").alias("next"))
    met = pairs.join(spans.drop("first"), ["customer", "span"], "left").join(after, ["customer", "span"], "left")
    soon = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(
        F.col("next") <= F.col("at") + within_seconds, F.lit(False))
    customers = met.groupBy("brand", "issue", "customer").agg(F.max(soon).alias("again"))
    counts = customers.groupBy("brand", "issue").agg(F.count("*").alias("customers"), F.count_if("again").alias("reopened"))
    return counts.withColumn("reopen_rate", F.col("reopened") / F.col("customers"))


def addressed_brands(customers: DataFrame, replies: DataFrame) -> DataFrame:
    """(tweet_id, brand): the first brand account that each message addresses, for those that address one."""
    brands = replies.select(F.col("author_id").alias("brand")).distinct()
    handles = customers.select("tweet_id", F.posexplode(F.regexp_extract_all("text", F.lit(HANDLE), F.lit(1))).alias("place", "brand"))
    return handles.join(brands, "brand").groupBy("tweet_id").agg(F.min_by("brand", "place").alias("brand"))


def issue_spikes(messages: DataFrame, cut, hours: int = 168, least: int = 5, factor: int = 3) -> DataFrame:
    """Per brand, issue and hour: customer messages, how many were to be expected, and whether that is a spike.

    Expected is the mean of the ``hours`` before, empty ones included; hours
    without so long a past are left out.  A spike has ``least`` or more
    messages and over ``factor`` times the expected ones.  ``cut`` stores the
    hourly counts, which are read twice.
    """
    cleaned = clean_messages(messages).withColumn("at", F.unix_seconds(parse_created_at("created_at"))).dropna(subset=["at"])
    customers = customer_messages(cleaned)
    issues = customers.select("tweet_id", issue_type("text").alias("issue"), F.expr("at div 3600").alias("hour"))
    counts = cut(issues.join(addressed_brands(customers, support_messages(cleaned)), "tweet_id")
                 .groupBy("brand", "issue", "hour").agg(F.count("*").alias("messages")))
    first = counts.agg(F.min("hour")).first()[0]
    past = Window.partitionBy("brand", "issue").orderBy("hour").rangeBetween(-hours, -1)
    known = counts.withColumn("past", F.coalesce(F.sum("messages").over(past), F.lit(0)))
    spike = (F.col("messages") >= least) & (F.col("messages") * hours > F.col("past") * factor)
    return known.filter(F.col("hour") >= F.lit(first) + hours).select(
        "brand", "issue", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "messages",
        (F.col("past") / hours).alias("expected"), spike.alias("spike"))


def brand_backlog_daily(messages: DataFrame) -> DataFrame:
    """Per brand and day: customer messages without a reply at the end of the day.

    A message belongs to the first brand account its text addresses.  It adds
    one on the day it is created and takes one off on the day of its first
    reply; running sums give the backlog on days of change, which then holds
    until the next change.
    """
    cleaned = clean_messages(messages).withColumn("day", F.to_date(parse_created_at("created_at"))).dropna(subset=["day"])
    waiting, replies = customer_messages(cleaned), support_messages(cleaned)
    addressed = addressed_brands(waiting, replies)
    first = replies.groupBy(F.col("in_response_to_tweet_id").alias("tweet_id")).agg(F.min("day").alias("reply_day"))
    waiting = (waiting.select("tweet_id", "day", (~is_resolved("text")).cast("bigint").alias("open"))
               .join(addressed, "tweet_id", "left").join(first, "tweet_id", "left")
               .filter("reply_day is null or reply_day > day"))
    changes = waiting.select("brand", F.explode(F.array(
        F.struct("day", F.lit(1).cast("bigint").alias("n"), "open"),
        F.struct(F.col("reply_day").alias("day"), F.lit(-1).cast("bigint").alias("n"), (-F.col("open")).alias("open")))).alias("c"))
    changes = changes.select("brand", "c.*").dropna(subset=["day"]).groupBy("brand", "day").agg(F.sum("n").alias("n"), F.sum("open").alias("open"))
    order = Window.partitionBy("brand").orderBy("day")
    held = changes.select("brand", "day", F.sum("n").over(order).alias("waiting"), F.sum("open").over(order).alias("waiting_open"),
                          F.date_sub(F.lead("day").over(order), 1).alias("until")).filter("waiting > 0")
    days = cleaned.select("day").distinct()
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    held = held.withColumn("day", F.explode(F.sequence("day", F.coalesce("until", last))))
    return held.join(days, "day", "left_semi").select("brand", "day", "waiting", "waiting_open")
