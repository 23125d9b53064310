"""Cleaning of the delivered message log.

Delivery repeats a message now and then.  The first delivered copy (smallest
``seq``) wins, and only afterwards are textless messages dropped, so an id
whose first copy had no text disappears even if a later copy has text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["tweet_id", "author_id", "inbound", "created_at", "text",
                   "response_tweet_id", "in_response_to_tweet_id"]
SENT_KEYS = 10_000_000  # keys of one batch that may be sent to every task


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per key in the given order.

    A ``row_number() == 1`` window: Spark plans it with a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key sends at most one
    row per map task across the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c) if isinstance(c, str) else c for c in order])
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def first_deliveries(messages: DataFrame, key: str = "tweet_id", order: str = "seq") -> DataFrame:
    """One row per message id: its first delivered copy, text null or not."""
    return first_per_key(messages, key, [order])


def clean_messages(messages: DataFrame) -> DataFrame:
    """First delivered copy per id, kept only when its text is not null."""
    return first_deliveries(messages).where(F.col("text").isNotNull())


def stored_matches(stored: DataFrame, column: str, keys: DataFrame, key: str, count: int) -> DataFrame:
    """Rows of a growing table whose ``column`` is among the at most ``count`` keys of a batch.

    The keys go to every task and the stored rows stay where they are, so what
    is shuffled grows with the batch and not with the table.
    """
    keys = keys.select(F.col(key).alias("_key"))
    return stored.join(F.broadcast(keys) if count <= SENT_KEYS else keys, F.col(column) == F.col("_key"), "left_semi")


def customer_messages(df: DataFrame) -> DataFrame:
    """Messages written by customers (inbound true); null inbound is neither side."""
    return df.where(F.col("inbound") == F.lit(True))


def support_messages(df: DataFrame) -> DataFrame:
    """Messages written by brand accounts (inbound false)."""
    return df.where(F.col("inbound") == F.lit(False))


def direction(col="inbound"):
    c = F.col(col)
    return F.when(c, F.lit("customer")).when(~c, F.lit("support")).otherwise(F.lit("unknown"))


def split_by_direction_counts(messages: DataFrame) -> DataFrame:
    """Messages per direction raw, after first-copy dedup, and after the text filter."""
    raw = messages.groupBy(direction().alias("direction")).agg(F.count(F.lit(1)).alias("raw"))
    first = first_deliveries(messages)
    after = first.groupBy(direction().alias("direction")).agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(F.col("text").isNotNull()).alias("cleaned"))
    return (raw.join(after, "direction", "full")
            .select("direction",
                    F.coalesce("raw", F.lit(0)).cast("bigint").alias("raw"),
                    F.coalesce("deduped", F.lit(0)).cast("bigint").alias("deduped"),
                    F.coalesce("cleaned", F.lit(0)).cast("bigint").alias("cleaned")))
