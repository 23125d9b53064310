"""Whom to contact each day, with a pause between contacts of one customer.

Each run decides the days that no run decided before, in order, and adds their
contacts to a stored table with one partition a day.  A day's decisions depend
on those of the days before it: from the stored table a run reads the contacts
of the last ``pause`` days, and within the run each customer's days are gone
through in order.  A customer has one row a day by then, however many pairs
landed, so nobody's history fills a task.

A run that stopped half-way decides its days again and overwrites their
partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.actions import decide_open_pairs
from deskpulse.operators.cleaning import clean_messages, customer_messages
from deskpulse.operators.interactions import pair_replies
from deskpulse.operators.sentiment import TAG_COLUMNS, tag_messages
from deskpulse.sources.files import read_text, write_text

CONTACT_SCHEMA = ("customer_id string, tweet_id_customer bigint, tweet_id_support bigint, channel string, issue_status string, "
                  "high_priority boolean, contact_day date")


def landed_open_pairs(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Open pairs with their decisions, ``ready_at``, when the later message of the pair arrived, and ``landed``, its UTC day."""
    cleaned = clean_messages(messages).withColumn("arrived_support", F.col("arrived_at")).withColumnRenamed("arrived_at", "arrived_customer")
    tagged = pair_replies(cleaned, tag_messages(customer_messages(cleaned), lexicon), [*TAG_COLUMNS, "arrived_customer"], ["arrived_support"])
    return decide_open_pairs(tagged).withColumn("ready_at", F.greatest("arrived_customer", "arrived_support")).withColumn("landed", F.to_date("ready_at"))


def stored_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CONTACT_SCHEMA).parquet(f"{folder}/contacts")


def last_decided(spark: SparkSession, folder: str) -> dt.date | None:
    text = read_text(spark, f"{folder}/_decided")
    return dt.date.fromisoformat(json.loads(text)["day"]) if text else None


def decide_days(spark: SparkSession, pairs: DataFrame, folder: str, first: dt.date, last: dt.date, pause: int = 7) -> None:
    """Write the contacts of all days from ``first`` to ``last``; earlier days must be decided."""
    pair = F.struct("seq_customer", "seq_support", "tweet_id_customer", "tweet_id_support", "channel", "issue_status", "high_priority")
    daily = pairs.filter(F.col("landed").between(F.lit(first), F.lit(last))).groupBy(
        F.col("author_id_customer").alias("customer_id"), F.col("landed").alias("day")).agg(F.min(pair).alias("pair"))
    days = daily.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("day", "pair"))).alias("days"))
    if last_decided(spark, folder):
        recent = stored_contacts(spark, folder).filter(
            (F.col("contact_day") < F.lit(first)) & (F.col("contact_day") > F.lit(first - dt.timedelta(pause))))
        days = days.join(recent.groupBy("customer_id").agg(F.max("contact_day").alias("before")), "customer_id", "left")
    else:
        days = days.withColumn("before", F.lit(None).cast("date"))

    def decide(contacts, day):
        free = F.coalesce(F.date_diff(day, F.try_element_at(contacts, F.lit(-1))) >= pause, F.lit(True))
        return F.when(free, F.concat(contacts, F.array(day))).otherwise(contacts)

    contacts = F.aggregate(F.transform("days", lambda d: d["day"]), F.array_compact(F.array("before")), decide)
    chosen = days.withColumn("contacts", contacts).select("customer_id", F.explode(F.filter(
        "days", lambda d: F.array_contains("contacts", d["day"]))).alias("d"))
    chosen.select("customer_id", "d.pair.tweet_id_customer", "d.pair.tweet_id_support", "d.pair.channel", "d.pair.issue_status",
                  "d.pair.high_priority", F.col("d.day").alias("contact_day")).repartition("contact_day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("contact_day").parquet(f"{folder}/contacts")


def plan_contacts(spark: SparkSession, pairs: DataFrame, folder: str, pause: int = 7, until: dt.date | None = None) -> DataFrame:
    """Decide every day after the last decided one, up to ``until``; returns the whole stored table.

    ``until`` must be a day that is over: pairs that land on a decided day afterwards
    are not looked at again.  By default it is the newest day on which a pair landed.
    """
    done = last_decided(spark, folder)
    new = pairs if done is None else pairs.filter(F.col("landed") > F.lit(done))
    if until is not None:
        new = new.filter(F.col("landed") <= F.lit(until))
    first, last = new.agg(F.min("landed"), F.max("landed")).first()
    if first is not None:
        decide_days(spark, new, folder, first, last, pause)
        write_text(spark, f"{folder}/_decided", json.dumps({"day": last.isoformat()}))
    elif done is None:
        return spark.createDataFrame([], CONTACT_SCHEMA)
    return stored_contacts(spark, folder)
