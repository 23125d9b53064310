"""Will a customer with an open issue soon report it resolved?  Learned from past contacts.

An open pair counts as resolved if its customer's next message comes within
``within`` seconds of the reply and is a closing one.  The newest pairs are
held out, and the model learns only from pairs whose outcome was known before
the first of them, as it would be in use.  It reads the customer's text with
its issue and sentiment, and nothing that was written after the reply.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import is_resolved
from deskpulse.functions.timefmt import parse_created_at
from deskpulse.operators import models
from deskpulse.operators.actions import PAIR_KEY, decide_open_pairs, tag_interactions
from deskpulse.operators.cleaning import clean_messages, customer_messages
from deskpulse.operators.features import model_input
from deskpulse.operators.ordering import DAY_SECONDS, nth_latest
from deskpulse.operators.outcomes import with_next_message
from deskpulse.operators.sampling import hash_sample
from deskpulse.sources.files import write_parquet

WITHIN = 7 * DAY_SECONDS


def pairs_with_outcome(messages: DataFrame, lexicon: DataFrame, within: int = WITHIN) -> DataFrame:
    """(pair key, at, text, outcome) of open pairs old enough for their outcome to be known."""
    cleaned = clean_messages(messages)
    sent = F.unix_seconds(parse_created_at("created_at"))
    newest = cleaned.agg(F.max(sent)).first()[0]
    pairs = decide_open_pairs(tag_interactions(messages, lexicon)).select(
        F.col("author_id_customer").alias("customer"), F.unix_seconds(parse_created_at("created_at_support")).alias("at"),
        *PAIR_KEY, model_input().alias("text")).filter(F.col("at") <= F.lit(newest).cast("bigint") - within)
    said = customer_messages(cleaned).select(F.col("author_id").alias("customer"), sent.alias("at"), "tweet_id",
                                             is_resolved("text").alias("resolved")).dropna(subset=["at"])
    soon = F.col("next.resolved") & (F.col("next.at") <= F.col("at") + within)
    return with_next_message(pairs, said).select(*PAIR_KEY, "at", "text", F.when(soon, "resolved").otherwise("open").alias("outcome"))


def predict_resolution(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, folder: str, within: int = WITHIN,
                       held_out: int = 5, fit_rows: int = 200_000, max_features: int = 10_000, max_iter: int = 100,
                       seed: int = 42) -> DataFrame:
    """Probability of a resolved outcome for the newest pairs, one in ``held_out``; the model is saved in the folder.

    The model is fitted on at most ``fit_rows`` of the earlier pairs, those with
    the smallest hashes of their ids.
    """
    pairs = spark.read.parquet(write_parquet(pairs_with_outcome(messages, lexicon, within), f"{folder}/pairs"))
    count = pairs.count()
    if not count:
        raise models.TrainingError("no open pair is old enough for its outcome to be known")
    ties = ["tweet_id_support", "tweet_id_customer"]
    first = nth_latest(pairs, "at", ties, -(-count // held_out))
    train = hash_sample(pairs.filter(F.col("at") < first["at"] - within), PAIR_KEY, fit_rows, seed)
    train = spark.read.parquet(write_parquet(train.withColumn("pair", F.concat_ws(":", *PAIR_KEY)).withColumn("weight", F.lit(1.0)),
                                             f"{folder}/train"))
    classes = models.training_classes(train, "outcome", "set of earlier pairs")
    model = models.fit_text_classifier(train, "pair", "text", "outcome", models.logistic_regression(train.count(), max_iter), classes,
                                       max_features=max_features)
    models.save_model(model, f"{folder}/model")
    test = pairs.filter(F.struct("at", *ties) >= F.struct(*[F.lit(first[c]).cast("bigint").alias(c) for c in ("at", *ties)]))
    probability = F.round(vector_to_array("probability")[classes.index("resolved")], 6)
    return model.transform(test).select("tweet_id_customer", "tweet_id_support", (F.col("outcome") == "resolved").alias("resolved_next"),
                                        probability.alias("probability"))
