"""Tagged pairs, open-issue selection and next-best-action records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import rules
from deskpulse.functions.text import word_count
from deskpulse.operators.cleaning import clean_messages, customer_messages, first_per_key
from deskpulse.operators.interactions import INTERACTION_COLUMNS, pair_replies
from deskpulse.operators.sentiment import TAG_COLUMNS, tag_messages
from deskpulse.policy import DEFAULT_POLICY, MODEL_REASONING, RULE_REASONING, Policy

PAIR_KEY = ["tweet_id_customer", "tweet_id_support"]
PAIR_ORDER = ["seq_customer", "seq_support"]
RULE_RESULT_COLUMNS = ["customer_id", "channel", "send_time", "message", "reasoning",
                       "chat_log", "issue_status"]
ACTION_COLUMNS = RULE_RESULT_COLUMNS[:5]
MODEL_RESULT_COLUMNS = RULE_RESULT_COLUMNS + ["confidence_score", "chat_length", "high_priority"]


def tag_interactions(messages: DataFrame, lexicon: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every interaction with the tags of its customer message.

    Customer messages are tagged before the join, so a message answered
    twice is scored once.
    """
    cleaned = clean_messages(messages)
    tagged_customers = tag_messages(customer_messages(cleaned), lexicon, policy=policy)
    return pair_replies(cleaned, tagged_customers, TAG_COLUMNS)


def with_rule_channel(tagged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The tagged table with the rule's channel placed before ``resolved``."""
    cols = INTERACTION_COLUMNS + ["customer_sentiment", "sentiment_label",
                                  "nature_of_support_request"]
    return tagged.select(*cols,
                         rules.choose_channel("customer_sentiment", "nature_of_support_request",
                                              policy).alias("channel"),
                         "resolved")


def decide_open_pairs(tagged: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Unresolved tagged pairs with channel, expected status and priority added."""
    open_pairs = tagged.where(~F.col("resolved"))
    channel = rules.choose_channel("customer_sentiment", "nature_of_support_request", policy)
    return (open_pairs
            .withColumn("channel", channel)
            .withColumn("issue_status", rules.issue_status("channel", "sentiment_label", policy))
            .withColumn("high_priority",
                        rules.high_priority("nature_of_support_request", "sentiment_label", policy)))


def first_open_pair_per_customer(decided: DataFrame) -> DataFrame:
    """Each customer's first unresolved pair in delivery order (seq_customer, seq_support)."""
    return first_per_key(decided, "author_id_customer", PAIR_ORDER)


def first_customers(first_pairs: DataFrame, n: int | None) -> DataFrame:
    """The n customers whose first open pair was delivered earliest (all when n is None).

    ``orderBy().limit()`` plans as a per-partition top-n and a merge of
    n rows per partition, so no task ever holds more than n rows.
    """
    if n is None:
        return first_pairs
    return first_pairs.orderBy(*PAIR_ORDER).limit(n)


def first_open_customers(decided: DataFrame, n: int | None) -> DataFrame:
    """First open pair of up to n customers, from a stored table of decided pairs.

    Only keys move to find the pairs; the texts are then read for those n alone.
    """
    if n is None:
        return first_open_pair_per_customer(decided)
    keys = first_customers(first_open_pair_per_customer(decided.select("author_id_customer", *PAIR_ORDER, *PAIR_KEY)), n)
    first = keys.select(*[F.col(c).alias(f"_{c}") for c in PAIR_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAIR_KEY]
    return first_customers(decided.join(first, same, "left_semi"), n)


def select_customers(messages: DataFrame, lexicon: DataFrame, n: int | None = 1000,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decided first open pair of up to n customers, with all pair columns."""
    decided = decide_open_pairs(tag_interactions(messages, lexicon, policy), policy)
    return first_customers(first_open_pair_per_customer(decided), n)


def rule_actions(selected: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The seven-column result of the rule job from the selected pairs."""
    issue, label = F.col("nature_of_support_request"), F.col("sentiment_label")
    return selected.select(
        F.col("author_id_customer").cast("string").alias("customer_id"),
        F.col("channel"),
        rules.send_time(F.col("author_id_customer"), as_of, policy).alias("send_time"),
        rules.contact_message("channel", issue, policy).alias("message"),
        rules.reasoning(RULE_REASONING, label, issue, F.col("channel")).alias("reasoning"),
        rules.chat_log("text_customer", "text_support").alias("chat_log"),
        F.col("issue_status"),
    )


def model_actions(scored: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY,
                  keep=()) -> DataFrame:
    """The ten-column result of the model job; ``scored`` carries predicted_channel and confidence.

    ``keep`` names columns of ``scored`` carried after the result columns.
    """
    issue, label = F.col("nature_of_support_request"), F.col("sentiment_label")
    ch = F.col("predicted_channel")
    return scored.select(
        F.col("author_id_customer").cast("string").alias("customer_id"),
        ch.alias("channel"),
        rules.send_time(F.col("author_id_customer"), as_of, policy).alias("send_time"),
        rules.contact_message(ch, issue, policy).alias("message"),
        rules.reasoning(MODEL_REASONING, label, issue, ch).alias("reasoning"),
        rules.chat_log("text_customer", "text_support").alias("chat_log"),
        rules.issue_status(ch, label, policy).alias("issue_status"),
        F.col("confidence").alias("confidence_score"),
        word_count("text_customer").alias("chat_length"),
        rules.high_priority(issue, label, policy).alias("high_priority"),
        *[F.col(c) for c in keep],
    )
