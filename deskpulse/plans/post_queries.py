"""Entry points of the labelled-post corpus jobs and the text feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import features as feat
from deskpulse.operators import sampling as smp
from deskpulse.operators.cleaning import clean_messages, customer_messages
from deskpulse.operators.sentiment import tag_customer_messages as _tag_customers
from deskpulse.operators.models import load_model
from deskpulse.plans import personality_job as pj
from deskpulse.plans.common import Tables

MAX_FEATURES = 10_000
MORE_THAN = 200
DRAWS_PER_CLASS = 1000
TEST_SHARE = 0.2
SEED = 42


def _clean(spark, root):
    return feat.clean_posts(Tables(spark, root).posts)


def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Usable posts with links, non-letters and case removed from the body."""
    return _clean(spark, root)


def post_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable posts per personality type, largest first."""
    return smp.class_counts(_clean(spark, root), "mbti").select("mbti", "posts", "rank")


def smallest_class(spark: SparkSession, root: str) -> DataFrame:
    """The personality type with the fewest usable posts, and its size."""
    return smp.smallest_class(_clean(spark, root), "mbti")


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """The personality types present among usable posts."""
    return smp.distinct_labels(_clean(spark, root), "mbti")


def frequent_posts(spark: SparkSession, root: str, more_than: int = MORE_THAN) -> DataFrame:
    return smp.filter_frequent_classes(_clean(spark, root), "mbti", more_than)


def filter_frequent_classes(spark: SparkSession, root: str) -> DataFrame:
    """Usable posts of types with more than 200 usable posts."""
    return frequent_posts(spark, root)


def bootstrap(spark: SparkSession, root: str, more_than: int = MORE_THAN,
              n: int = DRAWS_PER_CLASS, seed: int = SEED) -> DataFrame:
    frequent = frequent_posts(spark, root, more_than)
    return smp.bootstrap_classes(frequent, "mbti", "post_id", n, seed).select("mbti", "draw", "post_id")


def bootstrap_classes(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 1,000 draws with replacement per frequent personality type."""
    return bootstrap(spark, root)


def stratified(spark: SparkSession, root: str, more_than: int = MORE_THAN,
               n: int = DRAWS_PER_CLASS, seed: int = SEED) -> DataFrame:
    drawn = bootstrap(spark, root, more_than, n, seed)
    return smp.stratified_split(drawn, "mbti", ["mbti", "draw"], TEST_SHARE, seed).select(
        "mbti", "draw", "post_id", "split")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Train/test split of the balanced corpus keeping each type's share; a fifth for test."""
    return stratified(spark, root)


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Row weights giving every frequent personality type equal total weight."""
    return smp.balanced_class_weights(frequent_posts(spark, root), "mbti")


def duplicate_post_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned bodies shared by several posts, a leak check before splitting."""
    return feat.duplicate_post_bodies(_clean(spark, root))


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Full-vocabulary TF-IDF of every cleaned customer message, long form."""
    cust = customer_messages(clean_messages(Tables(spark, root).messages))
    weights, _ = feat.tfidf_long(cust, "tweet_id", "text", unique=True)
    return weights


def tfidf_capped_vectors(spark: SparkSession, root: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """TF-IDF of cleaned posts without stop words over the most frequent terms, long form."""
    t = Tables(spark, root)
    weights, _ = feat.tfidf_long(feat.clean_posts(t.posts), "post_id", "clean_body", t.stop_words,
                                 max_features)
    return weights


def post_vocabulary(spark: SparkSession, root: str, max_features: int = MAX_FEATURES) -> DataFrame:
    """The capped post vocabulary with totals, document frequencies, idf and rank."""
    t = Tables(spark, root)
    posts = feat.clean_posts(t.posts)
    counts = feat.term_counts(posts, "post_id", "clean_body", t.stop_words)
    vocab = feat.vocabulary(counts, posts.count(), max_features)
    return feat.ranked_vocabulary(vocab)


def top_terms_per_issue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k terms with the largest summed TF-IDF weight per issue type."""
    t = Tables(spark, root)
    cust = customer_messages(clean_messages(t.messages))
    weights, _ = feat.tfidf_long(cust, "tweet_id", "text", unique=True)
    issues = _tag_customers(t.messages, t.lexicon).select(
        "tweet_id", F.col("nature_of_support_request").alias("issue"))
    scores = weights.join(issues, "tweet_id").groupBy("issue", "term").agg(F.sum("weight").alias("score"))
    return feat.top_terms(scores, "issue", "score", k)


def top_terms_per_type(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent non-stop-word terms per personality type."""
    t = Tables(spark, root)
    posts = feat.clean_posts(t.posts)
    counts = feat.term_counts(posts, "post_id", "clean_body", t.stop_words)
    totals = (counts.join(posts.select("post_id", "mbti"), "post_id")
              .groupBy("mbti", "term").agg(F.sum("count").cast("bigint").alias("total")))
    return feat.top_terms(totals, "mbti", "total", k)


def train_personality_logreg(spark: SparkSession, root: str) -> DataFrame:
    """Fit the personality classifier (saved in the run folder) and predict the test split."""
    t = Tables(spark, root)
    pm = pj.train_personality_model(spark, t.posts, t.stop_words, t.folder("personality_logreg"))
    return pj.test_predictions(pm)


def personality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The whole labelled-post job; returns the written classification report."""
    t = Tables(spark, root)
    _, report = pj.run_personality_job(spark, t.posts, t.stop_words, t.folder("personality"))
    return report


def predict_personality(spark: SparkSession, root: str) -> DataFrame:
    """Every usable post scored by the personality model after a save and reload."""
    t = Tables(spark, root)
    pm, _ = pj.run_personality_job(spark, t.posts, t.stop_words, t.folder("personality"))
    return pj.predict_posts(load_model(pm.model_path), t.posts)


def cross_validate_personality(spark: SparkSession, root: str) -> DataFrame:
    """Every post of a frequent type predicted by a model that never saw its text; the report is written."""
    t = Tables(spark, root)
    return pj.cross_validate(spark, t.posts, t.stop_words, t.folder("personality_folds"))
