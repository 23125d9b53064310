"""The personality-type text classifier, end to end.

Usable posts are cleaned, types with too few posts are dropped, every kept
type is bootstrapped to exactly ``n`` draws, and the draws are split so each
type keeps its share of test rows.  A capped TF-IDF (stop words removed,
vocabulary and idf from the train rows) feeds a weighted multinomial
logistic regression.  The fitted model is saved in the run folder and the
classification report of the test rows is written next to it.

Copies of a post can land on both sides of the split, because the bootstrap
runs before it; the report therefore overstates real-world accuracy.
``cross_validate`` measures that: it predicts every post by a model that has
seen neither the post nor a copy of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.hashing import uniform_int
from deskpulse.operators import models
from deskpulse.operators import sampling as smp
from deskpulse.operators.features import clean_posts
from deskpulse.operators.metrics import classification_report
from deskpulse.sources.files import write_csv, write_parquet

MORE_THAN = 200
DRAWS_PER_CLASS = 1000
TEST_SHARE = 0.2
SEED = 42
MAX_FEATURES = 10_000
MAX_ITER = 1000
DRAW_KEY = ["mbti", "draw"]


def _land(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return spark.read.parquet(path)


def balanced_draws(posts: DataFrame, more_than: int = MORE_THAN, n: int = DRAWS_PER_CLASS,
                   seed: int = SEED) -> DataFrame:
    """Cleaned posts of frequent types, drawn exactly n times per type with replacement."""
    frequent = smp.filter_frequent_classes(clean_posts(posts), "mbti", more_than)
    return smp.bootstrap_classes(frequent, "mbti", "post_id", n, seed)


def split_draws(draws: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    return smp.stratified_split(draws, "mbti", DRAW_KEY, test_share, seed)


@dataclass
class PersonalityModel:
    folder: str
    split: DataFrame
    model_path: str
    model: object

    @property
    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def fit_draws(train: DataFrame, stop_words: DataFrame, classes: list[str], max_features: int = MAX_FEATURES,
              max_iter: int = MAX_ITER):
    """The text classifier fitted on drawn posts, each type with equal total weight."""
    weights = smp.balanced_class_weights(train, "mbti").select("mbti", "weight")
    weighted = (train.join(F.broadcast(weights), "mbti")
                .withColumn("_draw_key", F.concat_ws(":", "mbti", F.col("draw").cast("string"))))
    total = weighted.agg(F.sum("weight")).first()[0]
    return models.fit_text_classifier(weighted, "_draw_key", "clean_body", "mbti",
                                      models.logistic_regression(total, max_iter), classes,
                                      stop_words, max_features, predicted="predicted_mbti")


def train_personality_model(spark: SparkSession, posts: DataFrame, stop_words: DataFrame,
                            folder: str, more_than: int = MORE_THAN, n: int = DRAWS_PER_CLASS,
                            test_share: float = TEST_SHARE, seed: int = SEED,
                            max_features: int = MAX_FEATURES,
                            max_iter: int = MAX_ITER) -> PersonalityModel:
    """Balance, split and fit; the model is saved under ``folder/model``."""
    split = _land(spark, split_draws(balanced_draws(posts, more_than, n, seed), test_share, seed)
                  .select("mbti", "draw", "post_id", "clean_body", "split"), f"{folder}/split")
    train = split.where(F.col("split") == "train")
    classes = models.training_classes(train, "mbti", "personality training set")
    model = fit_draws(train, stop_words, classes, max_features, max_iter)
    path = models.save_model(model, f"{folder}/model")
    return PersonalityModel(folder, split, path, model)


def test_predictions(pm: PersonalityModel, model=None) -> DataFrame:
    return models.predict(model or pm.model, pm.test_rows, ["mbti", "draw", "post_id"],
                          "predicted_mbti", "predicted_mbti", conf=None)


def run_personality_job(spark: SparkSession, posts: DataFrame, stop_words: DataFrame, folder: str,
                        **params) -> tuple[PersonalityModel, DataFrame]:
    """Train, then write the classification report of the test rows (Parquet and CSV)."""
    pm = train_personality_model(spark, posts, stop_words, folder, **params)
    report = _land(spark, classification_report(test_predictions(pm), "mbti", "predicted_mbti"),
                   f"{folder}/classification_report")
    write_csv(report, f"{folder}/classification_report_csv")
    return pm, report


def predict_posts(model, posts: DataFrame) -> DataFrame:
    """Predicted type and confidence of every usable post."""
    return models.predict(model, clean_posts(posts), ["post_id"], "predicted_mbti", "predicted_mbti")


def cross_validate(spark: SparkSession, posts: DataFrame, stop_words: DataFrame, folder: str, folds: int = 5,
                   more_than: int = MORE_THAN, n: int = DRAWS_PER_CLASS, seed: int = SEED,
                   max_features: int = MAX_FEATURES, max_iter: int = MAX_ITER) -> DataFrame:
    """Each post of a frequent type with the type that a model fitted on the other folds gives it.

    Posts with equal text share a fold.  The classification report of all
    predictions is written to the folder.  If the other folds have posts of one
    type only, that type is the prediction.
    """
    frequent = smp.filter_frequent_classes(clean_posts(posts), "mbti", more_than)
    dealt = _land(spark, frequent.select("post_id", "mbti", "clean_body", uniform_int(seed, "fold", 0, folds - 1, "clean_body").cast("int").alias("fold")),
                  f"{folder}/folds")
    models.training_classes(dealt, "mbti", "set of posts of frequent types")
    for fold in range(folds):
        own, others = dealt.where(F.col("fold") == fold), dealt.where(F.col("fold") != fold)
        types = smp.distinct_labels(others, "mbti").orderBy("mbti").toPandas()["mbti"].tolist()
        if len(types) > 1:
            draws = _land(spark, smp.bootstrap_classes(others, "mbti", "post_id", n, seed).select("mbti", "draw", "post_id", "clean_body"),
                          f"{folder}/draws/{fold}")
            found = models.predict(fit_draws(draws, stop_words, types, max_features, max_iter), own, ["post_id", "mbti", "fold"],
                                   "predicted_mbti", "predicted_mbti", conf=None)
        else:
            found = own.select("post_id", "mbti", "fold", F.lit(types[0] if types else None).cast("string").alias("predicted_mbti"))
        write_parquet(found, f"{folder}/predictions/part={fold}")
    predictions = spark.read.parquet(f"{folder}/predictions").drop("part")
    write_parquet(classification_report(predictions, "mbti", "predicted_mbti"), f"{folder}/classification_report")
    return predictions
