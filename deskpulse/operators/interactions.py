"""Pairing of customer messages with the brand replies that answer them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.cleaning import (MESSAGE_COLUMNS, clean_messages, customer_messages,
                                          support_messages)

INTERACTION_COLUMNS = (
    [f"{c}_customer" for c in MESSAGE_COLUMNS]
    + [f"{c}_support" for c in MESSAGE_COLUMNS]
    + ["seq_customer", "seq_support"]
)


def _suffixed(df: DataFrame, suffix: str, extra=()) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}_{suffix}") for c in MESSAGE_COLUMNS + ["seq"]],
                     *[F.col(c) for c in extra])


def pair_replies(cleaned: DataFrame, customers: DataFrame | None = None,
                 extra_columns=(), reply_columns=(), stored: bool = False) -> DataFrame:
    """One row per (customer message, direct brand reply) of cleaned messages.

    An inner equi-join of customers on ``tweet_id`` with replies on
    ``in_response_to_tweet_id``.  The customer side arrives hash-partitioned
    on ``tweet_id`` from the cleaning step, so only the reply side is
    shuffled for the join.  ``customers`` may be the customer side already
    enriched (for example tagged) so per-message work runs once per message,
    not once per reply; ``extra_columns`` of it are carried after the pair,
    and so are ``reply_columns`` of the replies.

    The join leaves out customer messages without an id, and Spark moves that
    filter below the cleaning step.  Replies with an id are filtered alike, so
    that both sides share one shuffle of the log.  ``stored`` rows were cleaned
    before and need none.
    """
    cust = customer_messages(cleaned) if customers is None else customers
    c = _suffixed(cust, "customer", extra_columns)
    if not stored:
        has_id = F.col("tweet_id").isNotNull()
        cleaned = cleaned.where(has_id).unionByName(cleaned.where(~has_id))
    s = _suffixed(support_messages(cleaned), "support", reply_columns)
    pairs = c.join(s, c["tweet_id_customer"] == s["in_response_to_tweet_id_support"], "inner")
    return pairs.select(*INTERACTION_COLUMNS, *extra_columns, *reply_columns)


def build_interactions(messages: DataFrame) -> DataFrame:
    """The interaction table from the raw message log."""
    return pair_replies(clean_messages(messages))
