"""What became of contacts: next messages, cases and the work of single agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.text import is_resolved, issue_type
from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators.cleaning import customer_messages
from deskpulse.operators.interactions import pair_replies
from deskpulse.operators.ordering import DAY_SECONDS
from deskpulse.operators.sentiment import tag_messages

SIGNATURE = r"(?s).*\^([A-Za-z]+)"


def _seconds(column: str):
    return F.unix_seconds(parse_created_at(column))


def with_next_message(pairs: DataFrame, messages: DataFrame, span_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``next``: the customer's first message strictly later than the pair.

    ``pairs`` has customer and at (seconds), ``messages`` customer, at, tweet_id
    and whatever else ``next`` shall hold.  Equal times go to the smaller id.
    Rows are ordered within spans of time, and a pair that is the last of its
    span takes the first message of the next span that has one.  So a busy
    customer's rows spread over as many tasks as they have spans.
    """
    message = F.struct("at", "tweet_id", *[c for c in messages.columns if c not in ("customer", "at", "tweet_id")])
    events = pairs.withColumn("_pair", F.lit(True)).unionByName(
        messages.select("customer", "at", message.alias("_message")), allowMissingColumns=True)
    events = events.withColumn("_span", F.floor(F.col("at") / span_seconds))
    later = Window.partitionBy("customer", "_span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    firsts = events.groupBy("customer", "_span").agg(F.min("_message").alias("_first"))
    after = Window.partitionBy("customer").orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("customer", "_span", F.min("_first").over(after).alias("_after"))
    found = events.withColumn("next", F.min("_message").over(later)).filter("_pair").join(firsts, ["customer", "_span"])
    return found.select(*pairs.columns, F.coalesce("next", "_after").alias("next"))


def predicted_status_outcomes(decided: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per channel and predicted status of open pairs: what their customers wrote next.

    Pairs whose reply has no readable time are left out, and so are messages
    without one.
    """
    pairs = decided.select(F.col("author_id_customer").alias("customer"), _seconds("created_at_support").alias("at"),
                           "channel", "issue_status").dropna(subset=["at"])
    messages = customer_messages(cleaned).select(F.col("author_id").alias("customer"), _seconds("created_at").alias("at"), "tweet_id",
                                                 is_resolved("text").alias("resolved")).dropna(subset=["at"])
    resolved = F.col("next.resolved")
    outcome = F.when(resolved, "resolved").when(~resolved, "still open").otherwise("silent")
    counts = with_next_message(pairs, messages).groupBy("channel", "issue_status", outcome.alias("outcome")).agg(F.count("*").alias("pairs"))
    total = F.sum("pairs").over(Window.partitionBy("channel", "issue_status"))
    return counts.withColumn("share", F.col("pairs") / total)


def support_cases(cleaned: DataFrame, threads: DataFrame) -> DataFrame:
    """One row per conversation that a customer opened, from its root to their last word.

    Messages without a readable time are ignored.  Each conversation is summed
    up per author before its parts meet.
    """
    rows = (cleaned.join(threads.select("tweet_id", "root_id").dropna(), "tweet_id")
            .withColumn("at", _seconds("created_at")).dropna(subset=["at"]))
    first = F.min(F.when(~F.col("inbound"), F.struct("at", "tweet_id", F.col("author_id").alias("brand"))))
    last = F.max(F.when(F.col("inbound"), F.struct("at", "tweet_id", is_resolved("text").alias("resolved"))))
    opened = F.max(F.when(F.col("inbound") & (F.col("tweet_id") == F.col("root_id")), F.struct("at", issue_type("text").alias("issue"))))
    authors = rows.groupBy("root_id", "author_id").agg(first.alias("first"), last.alias("last"), opened.alias("opened"))
    own = F.when(F.col("opened").isNotNull(), F.struct("author_id", "opened", "last"))
    cases = authors.groupBy("root_id").agg(F.min("first").alias("first"), F.max(own).alias("own")).filter("own is not null")
    opened_at = F.col("own.opened.at")
    status = F.when(F.col("first").isNull(), "unanswered").when(F.col("own.last.resolved"), "resolved").otherwise("open")
    return cases.withColumn("status", status).select(
        "root_id", F.col("own.author_id").alias("customer_id"), F.col("first.brand").alias("brand"), F.col("own.opened.issue").alias("issue"), "status",
        F.timestamp_seconds(opened_at).alias("opened_at"), (F.col("first.at") - opened_at).alias("first_reply_seconds"),
        F.when(F.col("status") == "resolved", F.col("own.last.at") - opened_at).alias("resolution_seconds"))


def agent_scorecard(cleaned: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per brand and agent signature (``^MM``): replies, customers, and how customers reacted.

    A reaction is a message by the customer of the pair that answers the reply.
    Replies without a signature are left out.
    """
    tagged = tag_messages(customer_messages(cleaned), lexicon)
    pairs = pair_replies(cleaned, tagged, ["customer_sentiment"]).select(
        F.col("author_id_support").alias("brand"), F.upper(F.regexp_extract("text_support", SIGNATURE, 1)).alias("agent"),
        F.col("author_id_customer").alias("customer"), F.col("tweet_id_support").alias("reply"), F.col("customer_sentiment").alias("before"))
    reactions = tagged.dropna(subset=["in_response_to_tweet_id"]).groupBy(
        F.col("in_response_to_tweet_id").alias("reply"), F.col("author_id").alias("customer")).agg(
        F.max("customer_sentiment").alias("after"), F.max("resolved").alias("resolved"))
    met = pairs.filter("agent != ''").join(reactions, ["reply", "customer"], "left")
    return met.groupBy("brand", "agent").agg(
        F.count("*").alias("replies"), F.count_distinct("customer").alias("customers"), F.count("after").alias("reacted"),
        F.count_if("resolved").alias("resolved"), F.count_if(F.col("after") > F.col("before")).alias("improved"))
