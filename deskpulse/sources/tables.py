"""Declared schemas and readers of the desk's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("inbound", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("response_tweet_id", T.StringType()),
    T.StructField("in_response_to_tweet_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("mbti", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("is_modifier", T.BooleanType()),
])

STOP_WORD_SCHEMA = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "support_messages": MESSAGE_SCHEMA,
    "labelled_posts": POST_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "stop_words": STOP_WORD_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the desk's Parquet tables under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "support_messages")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon")


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labelled_posts")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
