"""Customer timelines and conversation threads over the cleaned message log.

* Sessions, sentiment shift and issue transitions order each customer's
  messages by (creation time, id).  The "previous message" and running
  session number come from :mod:`deskpulse.operators.ordering`, which splits
  a busy customer by day instead of sending all of it to one task.
* Thread roots are found by pointer jumping: every non-root message keeps
  a pointer to an ancestor and the distance to it, and each round replaces
  the pointer by the ancestor's own pointer, doubling the distance covered.
  A chain of length d is resolved in about log2(d) + 1 shuffle joins, and
  only still-pending rows take part in a join.  A round that resolves no new
  row proves that the rest sit on or lead into a reply cycle; they get null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators.cleaning import customer_messages
from deskpulse.operators.ordering import running_count, with_previous

SESSION_GAP_SECONDS = 1800


def _created(df: DataFrame, name: str = "created") -> DataFrame:
    return df.withColumn(name, parse_created_at("created_at"))


def customer_sessions(cleaned: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per (customer, contact session); a gap over ``gap_seconds`` starts a new one."""
    cust = _created(customer_messages(cleaned)).select("tweet_id", "author_id", "created")
    prev = with_previous(cust, "author_id", "created", "tweet_id", ["created"])
    gap = F.unix_micros("created") - F.unix_micros("prev_created")
    flagged = prev.withColumn(
        "_start", F.col("prev_created").isNull() | (gap > F.lit(gap_seconds * 1_000_000)))
    numbered = running_count(flagged, "author_id", "created", "tweet_id", "_start", "session_no")
    return numbered.groupBy("author_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("created").alias("session_start"), F.max("created").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("messages"))


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Each customer's scored messages: their number, mean score, and first and last score.

    ``scored`` has tweet_id, author_id, created_at and customer_sentiment.
    First and last come from min/max of a (time, id, score) struct, which
    Spark aggregates partially on the map side, so a busy customer costs one
    row per map task in the shuffle.
    """
    key = F.struct("created", "tweet_id", "customer_sentiment")
    agg = _created(scored).groupBy("author_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"), F.avg("customer_sentiment").alias("mean_sentiment"),
        F.min(key).alias("_first"), F.max(key).alias("_last"))
    return agg.select("author_id", "messages", "mean_sentiment",
                      F.col("_first.customer_sentiment").alias("first_sentiment"),
                      F.col("_last.customer_sentiment").alias("last_sentiment"))


def sentiment_shift(scored: DataFrame) -> DataFrame:
    """First and last message score of every customer with two or more scored messages."""
    shift = F.col("last_sentiment") - F.col("first_sentiment")
    return sentiment_summary(scored).where(F.col("messages") >= 2).select(
        "author_id", "messages", "first_sentiment", "last_sentiment", shift.alias("shift"), (shift > 0).alias("improved"))


def issue_transitions(tagged: DataFrame) -> DataFrame:
    """Counts of (issue of a message, issue of the same customer's next message)."""
    t = _created(tagged).select("tweet_id", "author_id", "created",
                                F.col("nature_of_support_request").alias("issue"))
    prev = with_previous(t, "author_id", "created", "tweet_id", ["tweet_id", "issue"])
    pairs = prev.where(F.col("prev_tweet_id").isNotNull())
    return pairs.groupBy(F.col("prev_issue").alias("from_issue"), F.col("issue").alias("to_issue")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct("author_id").cast("bigint").alias("customers"))


def reply_links(cleaned: DataFrame) -> DataFrame:
    """(tweet_id, parent): the parent is the cleaned message it answers, else null.

    A message that answers nothing meets itself in the join, so the many of
    them spread over all tasks instead of sharing the null key.
    """
    ids = cleaned.select(F.col("tweet_id").alias("parent"))
    answers = F.col("in_response_to_tweet_id")
    return cleaned.select("tweet_id", answers).join(
        ids, F.coalesce(answers, "tweet_id") == F.col("parent"), "left").select(
        "tweet_id", F.when(answers.isNotNull(), F.col("parent")).alias("parent"))


def reconstruct_threads(cleaned: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Root and depth of every cleaned message; null for messages on or into a cycle.

    ``cut`` stores a round's state and returns it re-read (a reliable
    checkpoint), so the plan of each round starts from stored data.
    """
    links = reply_links(cleaned)
    roots = links.where(F.col("parent").isNull()).select(
        "tweet_id", F.col("tweet_id").alias("root_id"), F.lit(0).alias("depth"))
    state = cut(links.where(F.col("parent").isNotNull()).select(
        "tweet_id", F.col("parent").alias("anc"), F.lit(1).alias("dist"), F.lit(False).alias("done")))
    done_count = 0
    while True:
        look = state.select(F.col("tweet_id").alias("_id"), F.col("anc").alias("_anc"),
                            F.col("dist").alias("_dist"), F.col("done").alias("_done"))
        pending = state.where(~F.col("done"))
        stepped = pending.join(look, F.col("anc") == F.col("_id"), "left").select(
            "tweet_id",
            F.coalesce("_anc", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
            (F.col("_id").isNull() | F.col("_done")).alias("done"))
        state = cut(state.where(F.col("done")).unionByName(stepped))
        now_done = state.where(F.col("done")).count()
        if now_done == done_count:
            break
        done_count = now_done
    resolved = state.select("tweet_id",
                            F.when(F.col("done"), F.col("anc")).alias("root_id"),
                            F.when(F.col("done"), F.col("dist")).alias("depth"))
    return roots.unionByName(resolved).select(
        "tweet_id", F.col("root_id").cast("bigint"), F.col("depth").cast("int"))


def _thread_rows(cleaned: DataFrame, threads: DataFrame) -> DataFrame:
    return _created(cleaned.join(threads.where(F.col("root_id").isNotNull()), "tweet_id"))


def thread_summary(cleaned: DataFrame, threads: DataFrame) -> DataFrame:
    """Per conversation: size, customer turns, brands, depth, span and who spoke last."""
    rows = _thread_rows(cleaned, threads)
    last = F.max(F.struct("created", "tweet_id", "inbound"))
    agg = rows.groupBy("root_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count_if(F.col("inbound") == F.lit(True)).cast("bigint").alias("customer_messages"),
        F.count_distinct(F.when(F.col("inbound") == F.lit(False), F.col("author_id")))
        .cast("bigint").alias("brands"),
        F.max("depth").cast("int").alias("max_depth"),
        F.min("created").alias("first_at"), F.max("created").alias("last_at"),
        last.alias("_last"))
    root_rows = cleaned.select(
        F.col("tweet_id").alias("root_id"),
        F.when(F.col("inbound") == F.lit(True), F.col("author_id")).alias("customer_id"))
    return agg.join(root_rows, "root_id", "left").select(
        "root_id", "customer_id", "messages", "customer_messages", "brands", "max_depth",
        "first_at", "last_at",
        F.coalesce(F.col("_last.inbound") == F.lit(True), F.lit(False)).alias("ends_with_customer"))


def conversation_transcripts(cleaned: DataFrame, threads: DataFrame) -> DataFrame:
    """Each conversation as one text: 'Customer: ' / 'Support_agent: ' lines in time order.

    The transcript is one value per conversation, so its messages meet in
    one task by design; only the (order key, line) pairs travel.
    """
    rows = _thread_rows(cleaned, threads)
    speaker = (F.when(F.col("inbound") == F.lit(True), F.lit("Customer: "))
               .when(F.col("inbound") == F.lit(False), F.lit("Support_agent: ")))
    line = F.when(speaker.isNotNull(),
                  F.struct("created", "depth", "tweet_id", F.concat(speaker, F.col("text")).alias("line")))
    agg = rows.groupBy("root_id").agg(F.array_sort(F.collect_list(line)).alias("_lines"))
    lines = F.transform("_lines", lambda x: x["line"])
    return agg.select("root_id", F.size("_lines").cast("bigint").alias("turns"),
                      F.array_join(lines, "\n").alias("transcript"))
