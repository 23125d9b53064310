"""Structured Streaming jobs over message files as they are delivered.

The source is a folder that receives Parquet files of the message log, each
a run of ``seq``; Spark's file source takes them in arrival order, up to a fixed
number of bytes per micro-batch, so many small files cost no more batches than
a few large ones.  Every job keeps its progress and state in
a checkpoint folder, so a stopped job restarts at the next unprocessed file
and its sink never sees a batch twice.

* Landing is a stateless projection into a Parquet file sink (exactly once).
* First-copy cleaning anti-joins each batch with the ids stored by earlier
  ones.  Spark's own streaming ``dropDuplicates`` keeps whichever copy a
  micro-batch meets first, but the log's rule is "smallest seq wins, then
  drop textless messages", and a textless first copy must keep a later copy
  with text out.
* Pairing is a stream-stream join of the cleaned table with itself: unmatched
  sides wait in Spark's join state, so each pair is emitted once, whichever
  side lands first.
* Hourly issue counts are a streaming aggregation whose changed rows
  are merged into a stored table after every batch.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.rules import high_priority
from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators.cleaning import customer_messages, first_deliveries, support_messages
from deskpulse.operators.sentiment import tag_messages
from deskpulse.policy import DEFAULT_POLICY, Policy
from deskpulse.sources.files import list_names, move
from deskpulse.sources.tables import MESSAGE_SCHEMA

FIRST_COPY_COLUMNS = ["seq", "tweet_id", "author_id", "inbound", "text", "in_response_to_tweet_id"]
LANDED_STREAM_COLUMNS = ["seq", "tweet_id", "author_id", "inbound", "created_at", "text", "created_ts"]
PAIR_SIDE_COLUMNS = ["tweet_id", "author_id", "text"]
BATCH_BYTES = 1 << 30  # of files, a micro-batch


def _batches(reader, files_per_batch: int | None):
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option("maxFilesPerTrigger", files_per_batch)


def message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The delivered message files in ``folder`` as a stream, up to ``BATCH_BYTES`` or ``files_per_batch`` files a batch."""
    return _batches(spark.readStream.schema(MESSAGE_SCHEMA), files_per_batch).parquet(folder)


STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def state_settings():
    """Session settings for a query that starts: state on local disk, in few files.

    Every partition of a join or count writes its state files in every batch, even
    without rows, so a new checkpoint gets two partitions a core at most.  Messages
    wait in RocksDB, one store a partition, and not on the heap.  A checkpoint keeps
    the settings that it began with.
    """
    spark = SparkSession.active()
    parts = "spark.sql.shuffle.partitions"
    few = min(int(spark.conf.get(parts)), 2 * spark.sparkContext.defaultParallelism)
    before = {key: spark.conf.get(key, None) for key in (parts, *STATE_CONF)}
    try:
        for key, value in {parts: str(few), **STATE_CONF}.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(writer, checkpoint: str) -> None:
    """Process every file delivered so far, then stop (restartable from ``checkpoint``)."""
    with state_settings():
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(writer, checkpoint: str, every: str = "1 minute"):
    """Start the query as a long-running job that looks for new files ``every`` interval.

    Same checkpoint semantics as :func:`run_available`: a catch-up run and a
    continuous run may take turns on one checkpoint.  Returns the running query.
    """
    with state_settings():
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=every).start()


# -- landing -----------------------------------------------------------------

def land_stream(stream: DataFrame):
    """Every delivered row once, with its parsed creation time."""
    return stream.withColumn("created_ts", parse_created_at("created_at")).select(*LANDED_STREAM_COLUMNS)


def land_messages(stream: DataFrame, out: str, checkpoint: str) -> None:
    run_available(land_stream(stream).writeStream.format("parquet").option("path", out), checkpoint)


# -- first copies -------------------------------------------------------------

def add_first_copies(table: str):
    """A foreachBatch function that adds the first copies of unseen ids to ``table``.

    Rows with text go to ``table/batch=<n>``; ids whose first copy has none are
    kept beside them in a hidden folder.  Both are written aside and moved into
    place, the visible rows last.  A batch that is in place is not written again,
    so a restart adds nothing twice and readers never see half a batch.
    """
    textless = f"{table}/_textless"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"batch={batch_id}"
        if name in list_names(spark, table):
            return
        aside = f"{table}/_aside/{uuid.uuid4().hex}"
        firsts = first_deliveries(batch)
        for folder in (table, textless):
            earlier = [n for n in list_names(spark, folder) if n.startswith("batch=") and n != name]
            if earlier:
                firsts = firsts.join(spark.read.parquet(*[f"{folder}/{n}" for n in earlier]).select("tweet_id"), "tweet_id", "left_anti")
        firsts.select(*batch.columns, F.col("text").isNull().alias("textless")).write.partitionBy("textless").parquet(aside)
        for flag, folder in (("true", textless), ("false", table)):
            if f"textless={flag}" in list_names(spark, aside) and name not in list_names(spark, folder):
                move(spark, f"{aside}/textless={flag}", f"{folder}/{name}")

    return add


def clean_to(stream: DataFrame, out: str, checkpoint: str, columns: list[str] | None = None) -> None:
    """Write each id's smallest-seq copy, if it has text, to the cleaned table ``out``."""
    first = stream.select(*(columns or FIRST_COPY_COLUMNS))
    run_available(first.writeStream.foreachBatch(add_first_copies(out)), checkpoint)


def cleaned_stream(spark: SparkSession, table: str, columns: list[str] | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The cleaned table as a stream for jobs that go on from it."""
    schema = T.StructType([MESSAGE_SCHEMA[c] for c in columns or FIRST_COPY_COLUMNS])
    return _batches(spark.readStream.schema(schema), files_per_batch).option("recursiveFileLookup", True).parquet(table)


# -- pairing ------------------------------------------------------------------

def pair_stream(stream: DataFrame, customers: DataFrame | None = None, extra_columns=()) -> DataFrame:
    """Customer message x direct brand reply pairs of a cleaned stream, each once.

    ``customers`` may be the customer side already tagged or filtered, so that
    only messages which can matter wait in the join; its ``extra_columns`` are
    carried after the pair.
    """
    asked = customer_messages(stream) if customers is None else customers
    asked = asked.select(*[F.col(c).alias(f"{c}_customer") for c in PAIR_SIDE_COLUMNS], *extra_columns)
    replies = support_messages(stream).dropna(subset=["in_response_to_tweet_id"]).select(
        *[F.col(c).alias(f"{c}_support") for c in PAIR_SIDE_COLUMNS], "in_response_to_tweet_id")
    return asked.join(replies, F.col("tweet_id_customer") == F.col("in_response_to_tweet_id")).drop("in_response_to_tweet_id")


PAIR_STREAM_COLUMNS = ["tweet_id_customer", "tweet_id_support", "author_id_customer",
                       "author_id_support", "text_customer", "text_support"]


def pairs(stream: DataFrame) -> DataFrame:
    return pair_stream(stream).select(*PAIR_STREAM_COLUMNS)


def high_priority_alerts(stream: DataFrame, lexicon: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Open pairs whose customer message is a negative one about a critical issue."""
    tagged = tag_messages(customer_messages(stream), lexicon, policy=policy)
    hot = tagged.where(~F.col("resolved") & high_priority("nature_of_support_request", "sentiment_label", policy))
    extra = ["nature_of_support_request", "customer_sentiment"]
    return pair_stream(stream, hot, extra).select(
        "tweet_id_customer", "tweet_id_support", "author_id_customer", F.col("nature_of_support_request").alias("issue"),
        "customer_sentiment")


# -- hourly counts -------------------------------------------------------------

def hourly_issue_counts(first: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Streaming counts per (creation hour, issue) of first-copy customer messages."""
    cust = first.where(F.col("inbound") == F.lit(True))
    tagged = tag_messages(cust, lexicon)
    hour = F.date_trunc("hour", parse_created_at("created_at"))
    return (tagged.withColumn("hour", hour).where(F.col("hour").isNotNull())
            .groupBy("hour", F.col("nature_of_support_request").alias("issue"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(~F.col("resolved")).alias("unresolved")))


def merge_counts(spark: SparkSession, table: str):
    """A foreachBatch function that upserts changed count rows into ``table``.

    Each batch writes a new version ``table/v=<batch>`` from the latest
    earlier version plus the batch's changed rows; a rerun of a batch
    rewrites the same version, so replays change nothing.
    """
    def versions():
        return sorted(int(d[2:]) for d in list_names(spark, table) if d.startswith("v="))

    def merge(changed: DataFrame, batch_id: int) -> None:
        earlier = [v for v in versions() if v < batch_id]
        rows = changed.select("hour", "issue", F.col("messages").cast("bigint"),
                              F.col("unresolved").cast("bigint"))
        if earlier:
            old = spark.read.parquet(f"{table}/v={earlier[-1]}")
            rows = old.join(rows, ["hour", "issue"], "left_anti").unionByName(rows)
        rows.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return merge


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    found = sorted(int(d[2:]) for d in list_names(spark, table) if d.startswith("v="))
    if not found:
        raise RuntimeError(f"no batch has been merged into {table} yet")
    return spark.read.parquet(f"{table}/v={found[-1]}")
