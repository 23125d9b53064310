"""Landing and validation of the delivered message log.

Landing keeps every delivered row byte for byte, adds the parsed creation
time and writes one typed Parquet table (partitioned by arrival day, so
incremental jobs read only new days).  Validation sets aside rows that fail
a check, each with its reasons, and keeps the rest as the clean table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.timefmt import parse_created_at
from deskpulse.sources.files import scan_csv_in_file_order, write_parquet
from deskpulse.sources.tables import MESSAGE_SCHEMA

LANDED_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields] + ["created_ts"]


@dataclass
class Landed:
    table: DataFrame
    path: str
    null_inbound: int
    bad_created_at: int


def with_created_ts(messages: DataFrame) -> DataFrame:
    return messages.withColumn("created_ts", parse_created_at("created_at"))


def land_message_log(spark: SparkSession, messages: DataFrame, folder: str) -> Landed:
    """Write the delivered rows with ``created_ts`` as Parquet and count failed parses."""
    landed = (with_created_ts(messages.select(*[f.name for f in MESSAGE_SCHEMA.fields]))
              .withColumn("arrival_date", F.to_date("arrived_at")))
    path = f"{folder}/landed"
    landed.write.mode("overwrite").partitionBy("arrival_date").parquet(path)
    table = spark.read.parquet(path).select(*LANDED_COLUMNS)
    counts = table.agg(F.count_if(F.col("inbound").isNull()).alias("null_inbound"),
                       F.count_if(F.col("created_ts").isNull()).alias("bad_created_at")).first()
    spark.createDataFrame([(int(counts[0]), int(counts[1]))], "null_inbound long, bad_created_at long") \
        .write.mode("overwrite").json(f"{folder}/landing_checks")
    return Landed(table, path, int(counts[0]), int(counts[1]))


CSV_DELIVERY_SCHEMA = T.StructType([MESSAGE_SCHEMA[c] for c in (
    "tweet_id", "author_id", "inbound", "created_at", "text", "response_tweet_id", "in_response_to_tweet_id")])


def land_csv_deliveries(spark: SparkSession, inbox: str, folder: str) -> DataFrame:
    """Land the log from the CSV files in ``inbox``, the form in which it is published.

    ``position`` counts the delivered rows from 1 through all files in name
    order.  Every row is kept, with its text as delivered; an empty field is
    null and ``""`` an empty text.
    """
    rows = scan_csv_in_file_order(spark, inbox, CSV_DELIVERY_SCHEMA, "position")
    rows = rows.select((F.col("position") + 1).alias("position"), *CSV_DELIVERY_SCHEMA.names)
    return spark.read.parquet(write_parquet(rows, f"{folder}/landed"))


REASONS = ["repeat_delivery", "null_text", "null_inbound", "bad_created_at", "dangling_reply"]


def failed_checks(messages: DataFrame) -> DataFrame:
    """Every delivered row with the array of checks it fails (empty when clean).

    Ids are reduced to one row each (smallest seq) by an aggregation with
    map-side combine; the rows then join that table twice, on their own id
    (repeat check) and on the id they answer (dangling check).  A hot id
    only sends one partial row per map task to the shuffle, and AQE splits
    a skewed join partition.  Rows that answer nothing meet their own id, so
    they do not share the null key.
    """
    ids = messages.groupBy("tweet_id").agg(F.min("seq").alias("_first_seq"))
    parents = ids.select(F.col("tweet_id").alias("_parent_id"))
    rows = (messages.join(ids, "tweet_id", "left")
            .join(parents, F.coalesce("in_response_to_tweet_id", "tweet_id") == F.col("_parent_id"), "left"))
    checks = [
        ("repeat_delivery", F.col("seq") > F.col("_first_seq")),
        ("null_text", F.col("text").isNull()),
        ("null_inbound", F.col("inbound").isNull()),
        ("bad_created_at", parse_created_at("created_at").isNull()),
        ("dangling_reply", F.col("in_response_to_tweet_id").isNotNull() & F.col("_parent_id").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return rows.withColumn("reasons", reasons).drop("_first_seq", "_parent_id")


@dataclass
class Validated:
    reasons: DataFrame
    clean_path: str
    quarantine_path: str
    counts: dict


def validate_messages(spark: SparkSession, messages: DataFrame, folder: str) -> Validated:
    """Split the log into a clean table and a quarantine table with reasons."""
    checked = failed_checks(messages)
    checked.write.mode("overwrite").parquet(f"{folder}/_checked")
    checked = spark.read.parquet(f"{folder}/_checked")
    cols = [f.name for f in MESSAGE_SCHEMA.fields]
    checked.where(F.size("reasons") == 0).select(*cols).write.mode("overwrite").parquet(f"{folder}/clean")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{folder}/quarantine")
    reasons = (spark.read.parquet(f"{folder}/quarantine")
               .select("seq", "tweet_id", F.explode("reasons").alias("reason")))
    counts = {r["reason"]: r["n"] for r in
              reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    return Validated(reasons, f"{folder}/clean", f"{folder}/quarantine", counts)
