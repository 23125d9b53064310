"""Entry points of the message-log jobs: cleaning, pairing, tagging and rule actions.

Each takes a session and the folder holding the desk's tables and returns a
DataFrame.  Jobs that must leave files behind write them to a fresh folder
under the shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.functions.text import word_count
from deskpulse.operators import actions as act
from deskpulse.operators.cleaning import clean_messages, customer_messages
from deskpulse.operators.cleaning import split_by_direction_counts as _split_counts
from deskpulse.operators.interactions import build_interactions as _build_interactions
from deskpulse.operators.sentiment import score_sentiment as _score_sentiment
from deskpulse.operators.sentiment import tag_customer_messages as _tag_customer_messages
from deskpulse.plans.common import REPORT_AS_OF, Tables
from deskpulse.plans.rule_job import run_rule_job
from deskpulse.sources.files import read_csv, read_json, write_csv, write_json
from deskpulse.sources.landing import land_message_log as _land

RESULT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in act.RULE_RESULT_COLUMNS])
ACTION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in act.ACTION_COLUMNS])


def build_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interaction table: each cleaned customer message with each direct brand reply."""
    t = Tables(spark, root)
    out = t.folder("interactions")
    pairs = _build_interactions(t.messages)
    pairs.write.mode("overwrite").parquet(f"{out}/interactions")
    written = spark.read.parquet(f"{out}/interactions")
    write_csv(written, f"{out}/interaction_table_csv")
    return written


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment of every cleaned customer message."""
    t = Tables(spark, root)
    return _score_sentiment(t.messages, t.lexicon)


def tag_customer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment, label, issue type and resolved flag of every cleaned customer message."""
    t = Tables(spark, root)
    return _tag_customer_messages(t.messages, t.lexicon)


def tag_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Tagged table: every interaction with the tags of its customer message; written as CSV."""
    t = Tables(spark, root)
    out = t.folder("tagged")
    act.tag_interactions(t.messages, t.lexicon).write.mode("overwrite").parquet(f"{out}/tagged")
    written = spark.read.parquet(f"{out}/tagged")
    write_csv(written, f"{out}/tagged_interactions_csv")
    return written


def tag_interactions_with_channel(spark: SparkSession, root: str) -> DataFrame:
    """The model job's tagged table: tags plus the rule channel of every pair (written as CSV)."""
    t = Tables(spark, root)
    out = t.folder("tagged_with_channel")
    full = act.with_rule_channel(act.tag_interactions(t.messages, t.lexicon))
    full.write.mode("overwrite").parquet(f"{out}/tagged")
    written = spark.read.parquet(f"{out}/tagged")
    write_csv(written, f"{out}/tagged_interactions_csv")
    return written.select("tweet_id_customer", "tweet_id_support", "author_id_customer",
                          "customer_sentiment", "sentiment_label", "nature_of_support_request",
                          "channel", "resolved")


def open_pair_actions(spark: SparkSession, root: str) -> DataFrame:
    """Channel, expected status and priority of every unresolved tagged pair."""
    t = Tables(spark, root)
    decided = act.decide_open_pairs(act.tag_interactions(t.messages, t.lexicon))
    return decided.select("tweet_id_customer", "tweet_id_support", "author_id_customer",
                          "channel", "issue_status", "high_priority")


def open_issue_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's first open pair in delivery order, with no cap on customers."""
    t = Tables(spark, root)
    decided = act.decide_open_pairs(act.tag_interactions(t.messages, t.lexicon))
    first = act.first_open_pair_per_customer(decided)
    return first.select(F.col("author_id_customer").alias("customer_id"),
                        "tweet_id_customer", "tweet_id_support",
                        F.col("nature_of_support_request").alias("issue"),
                        "sentiment_label", "customer_sentiment", "channel")


def next_best_action_rules(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the rule job's seven-column result for the first 1,000 customers."""
    t = Tables(spark, root)
    return run_rule_job(spark, t.messages, t.lexicon, t.folder("rule_job"), REPORT_AS_OF).result


def export_actions_json(spark: SparkSession, root: str) -> DataFrame:
    """The rule job's five-field contact records, written as JSON and read back."""
    t = Tables(spark, root)
    out = run_rule_job(spark, t.messages, t.lexicon, t.folder("rule_job"), REPORT_AS_OF)
    return read_json(spark, out.actions_json, ACTION_SCHEMA)


def export_result_csv(spark: SparkSession, root: str) -> DataFrame:
    """The rule job's seven-column result, written as CSV and read back unchanged."""
    t = Tables(spark, root)
    out = run_rule_job(spark, t.messages, t.lexicon, t.folder("rule_job"), REPORT_AS_OF)
    return read_csv(spark, out.result_csv, RESULT_SCHEMA)


def high_priority_queue(spark: SparkSession, root: str) -> DataFrame:
    """Selected customers whose open issue is critical and whose sentiment is negative."""
    t = Tables(spark, root)
    out = run_rule_job(spark, t.messages, t.lexicon, t.folder("rule_job"), REPORT_AS_OF)
    sel = out.selected.where(F.col("high_priority"))
    return sel.select(F.col("author_id_customer").cast("string").alias("customer_id"),
                      F.col("nature_of_support_request").alias("issue"),
                      "customer_sentiment", "channel", "issue_status")


def action_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rule actions per channel and expected status, with high-priority counts."""
    t = Tables(spark, root)
    out = run_rule_job(spark, t.messages, t.lexicon, t.folder("rule_job"), REPORT_AS_OF)
    return out.selected.groupBy("channel", "issue_status").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("high_priority")).alias("high_priority"))


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Resolved pairs excluded, open pairs and customers, customers actioned and actions per status."""
    t = Tables(spark, root)
    out = run_rule_job(spark, t.messages, t.lexicon, t.folder("rule_job"), REPORT_AS_OF)
    tagged_counts = out.tagged.agg(
        F.count_if(F.col("resolved")).alias("resolved_pairs_excluded"),
        F.count_if(~F.col("resolved")).alias("unresolved_pairs"),
        F.count_distinct(F.when(~F.col("resolved"), F.col("author_id_customer")))
        .alias("customers_with_open_issue"))
    metrics = tagged_counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).cast("bigint").alias("value"))
        for name in ["resolved_pairs_excluded", "unresolved_pairs", "customers_with_open_issue"]
    ])).alias("m")).select("m.*")
    actioned = out.result.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
        F.lit("customers_actioned").alias("metric"), "value")
    statuses = out.result.groupBy("issue_status").agg(F.count(F.lit(1)).cast("bigint").alias("value")
                                                      ).select(F.concat(F.lit("status:"), "issue_status").alias("metric"), "value")
    return metrics.unionByName(actioned).unionByName(statuses)


def build_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Text the channel model reads: customer text, issue and sentiment label."""
    from deskpulse.operators.features import model_input

    t = Tables(spark, root)
    tagged = act.tag_interactions(t.messages, t.lexicon)
    return tagged.select("tweet_id_customer", "tweet_id_support", model_input().alias("model_input"))


def count_words(spark: SparkSession, root: str) -> DataFrame:
    """Word count of every cleaned customer message (the model job's chat length)."""
    t = Tables(spark, root)
    cust = customer_messages(clean_messages(t.messages))
    return cust.select("tweet_id", word_count("text").alias("chat_length"))


def split_by_direction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per direction raw, after dedup and after dropping textless rows."""
    return _split_counts(Tables(spark, root).messages)


def land_message_log(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivered log as one typed Parquet table with parsed creation times."""
    t = Tables(spark, root)
    return _land(spark, t.messages, t.folder("landed")).table
