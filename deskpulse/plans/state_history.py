"""Every customer's issue state with the period it held, kept current day by day.

Each batch holds the messages that arrived on one day.  It writes the whole
history of the customers who have a message in it, made from all their messages
so far, so one that lands late corrects periods stored before.  Other customers'
histories stay as they are: of each customer, those of the last batch count.  A
batch overwrites only its own day, so running it again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators.cleaning import clean_messages, customer_messages, stored_matches
from deskpulse.operators.sentiment import tag_messages
from deskpulse.sources.files import read_text, write_text

STATE = ["issue", "sentiment_label", "resolved"]
MESSAGE_SCHEMA = "author_id string, at timestamp, tweet_id bigint, issue string, sentiment_label string, resolved boolean, day date"
PERIOD_SCHEMA = "author_id string, valid_from timestamp, valid_to timestamp, issue string, sentiment_label string, resolved boolean, day date"


def customer_states(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The state that each customer message reports, with its time and the UTC day on which it arrived."""
    tagged = tag_messages(customer_messages(clean_messages(messages)), lexicon)
    return tagged.select("author_id", parse_created_at("created_at").alias("at"), "tweet_id", F.col("nature_of_support_request").alias("issue"),
                         "sentiment_label", "resolved", F.to_date("arrived_at").alias("day")).dropna(subset=["at"])


def state_periods(states: DataFrame) -> DataFrame:
    """(author_id, valid_from, valid_to, state): the longest stretches of messages with the same state.

    Of messages with the same author and time, the one with the largest id
    counts.  The rows move once; those of one customer are sorted together, on
    disk if they are many.
    """
    states = states.repartition("author_id").groupBy("author_id", "at").agg(
        F.max(F.struct("tweet_id", F.struct(*STATE).alias("state")))["state"].alias("state"))
    order = Window.partitionBy("author_id").orderBy("at")
    changes = states.withColumn("before", F.lag("state").over(order)).filter("before is null or state != before")
    return changes.select("author_id", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"), "state.*")


def apply_day(spark: SparkSession, folder: str, day: dt.date) -> None:
    """Write the histories, as of the end of ``day``, of customers with a message that arrived on it."""
    known = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/messages").filter(F.col("day") <= F.lit(day))
    new = known.filter(F.col("day") == F.lit(day))
    state_periods(stored_matches(known, "author_id", new.select("author_id").distinct(), "author_id", new.count())).write.mode("overwrite").parquet(f"{folder}/periods/day={day}")


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The current periods of all customers."""
    periods = spark.read.schema(PERIOD_SCHEMA).parquet(f"{folder}/periods")
    last = periods.groupBy("author_id").agg(F.max("day").alias("day"))
    return periods.join(last, ["author_id", "day"], "left_semi").drop("day")


def update_history(spark: SparkSession, states: DataFrame, folder: str, until: dt.date | None = None) -> DataFrame:
    """Apply the last applied day again, as more may have arrived on it, and each later one up to ``until``."""
    done = read_text(spark, f"{folder}/_applied")
    if done:
        states = states.filter(F.col("day") >= F.lit(dt.date.fromisoformat(json.loads(done)["day"])))
    if until is not None:
        states = states.filter(F.col("day") <= F.lit(until))
    states.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/messages")
    stored = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/messages")
    if done:
        stored = stored.filter(F.col("day") >= F.lit(dt.date.fromisoformat(json.loads(done)["day"])))
    for (day,) in stored.select("day").distinct().orderBy("day").collect():
        apply_day(spark, folder, day)
        write_text(spark, f"{folder}/_applied", json.dumps({"day": day.isoformat()}))
    if read_text(spark, f"{folder}/_applied") is None:
        return spark.createDataFrame([], PERIOD_SCHEMA).drop("day")
    return stored_history(spark, folder)
