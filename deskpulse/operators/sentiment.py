"""Sentiment scoring and tagging of customer messages.

The lexicon is a fixed table that does not grow with the log.  It is collected
once and shipped inside the plan as a map literal, so scoring is a narrow
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.rules import sentiment_label
from deskpulse.functions.sentiment import lexicon_map_literal, score_text
from deskpulse.functions.text import issue_type, is_resolved
from deskpulse.operators.cleaning import clean_messages, customer_messages
from deskpulse.policy import DEFAULT_POLICY, Policy

TAG_COLUMNS = ["customer_sentiment", "sentiment_label", "nature_of_support_request", "resolved"]


def _lexicon_rows(lexicon: DataFrame):
    rows = (lexicon.select(F.lower("word").alias("word"), "polarity", "intensity", "is_modifier")
            .where(F.col("word").isNotNull()).collect())
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r[0]):
        if r[0] not in seen:
            seen.add(r[0])
            out.append((r[0], r[1] or 0.0, 1.0 if r[2] is None else r[2], bool(r[3])))
    return out


def with_sentiment(df: DataFrame, lexicon: DataFrame, text: str = "text",
                   out: str = "customer_sentiment",
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the lexicon sentiment score of ``text`` as ``out``."""
    lex = lexicon_map_literal(_lexicon_rows(lexicon))
    return df.withColumn(out, score_text(text, lex, policy))


def tag_messages(df: DataFrame, lexicon: DataFrame, text: str = "text",
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add sentiment score and label, issue type and resolved flag of ``text``."""
    scored = with_sentiment(df, lexicon, text, "customer_sentiment", policy=policy)
    return (scored
            .withColumn("sentiment_label", sentiment_label("customer_sentiment", policy))
            .withColumn("nature_of_support_request", issue_type(text, policy))
            .withColumn("resolved", is_resolved(text, policy)))


def cleaned_customer_messages(messages: DataFrame) -> DataFrame:
    return customer_messages(clean_messages(messages))


def score_sentiment(messages: DataFrame, lexicon: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sentiment of every cleaned customer message."""
    cust = cleaned_customer_messages(messages).select("tweet_id", "author_id", "text")
    return with_sentiment(cust, lexicon, policy=policy).select(
        "tweet_id", "author_id", "customer_sentiment")


def tag_customer_messages(messages: DataFrame, lexicon: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sentiment, label, issue and resolved flag of every cleaned customer message."""
    cust = cleaned_customer_messages(messages).select("tweet_id", "author_id", "text")
    return tag_messages(cust, lexicon, policy=policy).select("tweet_id", "author_id", *TAG_COLUMNS)
