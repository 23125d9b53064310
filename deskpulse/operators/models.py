"""Text classifiers on MLlib: TF-IDF features, random forest and logistic regression.

Feature rule (shared by both models): lowercased runs of two or more
letters, digits or underscores; weight ``count x (ln((1 + N) / (1 + df)) + 1)``
over the N training rows, L2-normalised per row.  MLlib's ``IDF`` leaves
out the ``+ 1``, so vocabulary and idf come from a distributed aggregation
of the training rows (the same one behind the long-form TF-IDF tables) and
are applied with ``CountVectorizerModel`` and ``ElementwiseProduct``.  Only
model-sized data reaches the driver: the vocabulary with its idf and the
class list.

A fitted model is a plain ``PipelineModel``: it saves and loads with MLlib's
writer and scores any DataFrame that has the text column, on the executors.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, IndexToString, Normalizer,
                                RegexTokenizer, VectorSlicer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import FEATURE_TOKEN_PATTERN
from deskpulse.operators.features import term_counts, vocabulary

LABEL_INDEX = "_label_index"
FEATURES = "_features"
# Partitions of every training table, whatever the cluster: bootstrap samples follow them.
# A large table gets a number that deals out evenly on 6, 8, 12 or 24 cores, as each pass ends with its last task.
FIT_PARTITIONS = 16
LARGE_FIT_ROWS, LARGE_FIT_PARTITIONS = 100_000, 24


class TrainingError(ValueError):
    """The training rows cannot produce a classifier (empty, or a single class)."""


def training_classes(train: DataFrame, label: str, what: str = "training set") -> list[str]:
    """Sorted classes of the training rows; at least two are required."""
    classes = sorted(r[0] for r in train.where(F.col(label).isNotNull()).select(label).distinct().collect())
    if len(classes) < 2:
        raise TrainingError(
            f"the {what} has {len(classes)} class(es) {classes}; a classifier needs at least two")
    return classes


def with_label_index(df: DataFrame, label: str, classes: list[str]) -> DataFrame:
    """Class index in alphabetical class order, as MLlib's label column."""
    return df.withColumn(LABEL_INDEX, (F.array_position(F.array(*[F.lit(c) for c in classes]),
                                                        F.col(label)) - 1).cast("double"))


def count_stage(terms: list[str], tokens: str, out: str) -> CountVectorizerModel:
    """Counts of ``terms``, as ``CountVectorizerModel.from_vocabulary`` makes it.

    That function hands the terms to the JVM one call each, which takes longer
    than many passes of a fit.  Tokens hold no spaces, so here they go in one text.
    """
    spaces = SparkContext.getOrCreate()._jvm.java.util.regex.Pattern.compile(" ")
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel",
                                                         spaces.split(" ".join(terms)))
    model.setInputCol(tokens).setOutputCol(out)
    return model._set(vocabSize=len(terms))


def tfidf_stages(train: DataFrame, n: int, key: str, text: str, stop_words: DataFrame | None = None,
                 max_features: int | None = None, recurring: bool = False) -> list:
    """Fitted feature stages for the ``n`` training rows: tokens, counts, idf scaling, L2 norm.

    Stop words are left out of the vocabulary, and only its terms are counted.
    With ``recurring`` the classifier gets the columns of terms that two or more
    training rows have; the weights are still scaled over the whole vocabulary.
    """
    counts = term_counts(train, key, text, stop_words)
    vocab = vocabulary(counts, n, max_features)
    rows = vocab.terms.select("term", "idf", "df").orderBy("term").collect()
    if not rows:
        raise TrainingError("the training rows have no tokens, so there is no vocabulary")
    terms = [r[0] for r in rows]
    stages = [RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=FEATURE_TOKEN_PATTERN,
                             gaps=False, toLowercase=True, minTokenLength=1)]
    stages += [
        count_stage(terms, "_tokens", "_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense([float(r[1]) for r in rows]),
                           inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol=FEATURES),
    ]
    kept = [i for i, r in enumerate(rows) if r[2] > 1]
    if recurring and 0 < len(kept) < len(rows):
        stages[-1].setOutputCol("_weights")
        stages.append(VectorSlicer(inputCol="_weights", outputCol=FEATURES, indices=kept))
    return stages


def fit_text_classifier(train: DataFrame, key: str, text: str, label: str, classifier,
                        classes: list[str], stop_words: DataFrame | None = None,
                        max_features: int | None = None, predicted: str = "predicted") -> PipelineModel:
    """Fit feature stages plus ``classifier``; the model adds ``predicted`` (class name).

    A forest holds every training row as one number per column, so it gets only
    the terms that recur.  Most terms of a large log are numbers and codes found
    in one row: a split on one would set that row apart and tell nothing of others.
    """
    n = train.count()
    stages = tfidf_stages(train, n, key, text, stop_words, max_features, isinstance(classifier, RandomForestClassifier))
    stages += [classifier,
               IndexToString(inputCol="prediction", outputCol=predicted, labels=classes)]
    return Pipeline(stages=stages).fit(spread(with_label_index(train, label, classes), key, n))


def spread(df: DataFrame, key: str, n: int) -> DataFrame:
    """Deal a training table of ``n`` rows out by its row key, in the same way on every cluster.

    A training set of a few MB lands as one or two files, so every pass of an
    iterative fit would run as one or two tasks.
    """
    return df.repartition(LARGE_FIT_PARTITIONS if n > LARGE_FIT_ROWS else FIT_PARTITIONS, key).sortWithinPartitions(key)


def random_forest(trees: int = 100, max_depth: int = 30, seed: int = 42) -> RandomForestClassifier:
    """Gini forest on bootstrap samples with sqrt(features) per split (MLlib caps depth at 30).

    Deep trees take one pass over the data per level.  Node ids are cached
    on the executors (checkpointed every 10 levels under the session's
    checkpoint folder) so the growing trees are not shipped with each pass,
    and 1 GB of split statistics lets one pass split more nodes.
    """
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL_INDEX, numTrees=trees,
                                  maxDepth=max_depth, impurity="gini", bootstrap=True,
                                  featureSubsetStrategy="sqrt", subsamplingRate=1.0, seed=seed,
                                  cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=1024)


def logistic_regression(weight_total: float, max_iter: int = 1000, c: float = 1.0,
                        weight_col: str = "weight") -> LogisticRegression:
    """Multinomial L2 logistic regression with strength C on summed row weights, unstandardised.

    MLlib averages the weighted loss over the weight total, so C on the
    summed loss is ``regParam = 1 / (C x weight total)``.
    """
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_INDEX, weightCol=weight_col,
                              family="multinomial", maxIter=max_iter, elasticNetParam=0.0,
                              regParam=1.0 / (c * weight_total), standardization=False,
                              fitIntercept=True)


def confidence(probability: str = "probability", decimals: int = 4) -> Column:
    """Probability of the most likely class, rounded half-even."""
    return F.bround(F.array_max(vector_to_array(F.col(probability))), decimals)


def predict(model: PipelineModel, df: DataFrame, keep, predicted: str = "predicted",
            out: str = "predicted", conf: str | None = "confidence") -> DataFrame:
    """Score ``df``: its ``keep`` columns, the predicted class and (optionally) its probability."""
    scored = model.transform(df)
    cols = [F.col(c) for c in keep] + [F.col(predicted).alias(out)]
    if conf:
        cols.append(confidence().alias(conf))
    return scored.select(*cols)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
