"""Text quality from supervised subword embeddings.

A text is the average of learned vectors of its hashed word and character
n-grams; a softmax over that average gives the class.  Vectors and softmax are
trained together by stochastic gradient descent in numpy.  Only the text is an
input of a score.

Training uses at most ``per_class`` labelled documents of each class, those
with the smallest seeded hash of their id; everything is scored.  Because
average and softmax are linear, a trained model is one number per n-gram
bucket, and scoring reads each text once.

Null and empty texts have no n-grams and score what the bias alone gives.
Documents without a label, or whose label is neither 0 nor 1, are not learned
from.  Training fails with a clear error unless both classes have documents.
All columns of the documents are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import text as tx
from deskpulse.sources.tables import read_table

BUCKET_BITS = 18
CHARACTERS = (2, 4)
WORDS = (1, 2)


def _buckets(data: np.ndarray, offsets: np.ndarray):
    """(buckets, offsets) per kind of n-gram; each kind has its own hash."""
    shift = np.uint64(64 - BUCKET_BITS)
    for n in CHARACTERS:
        count = max(len(data) - n + 1, 0)
        gram = np.full(count, n, np.uint64)
        for i in range(n):
            gram = (gram << np.uint64(8)) | data[i:i + count]
        sizes = np.maximum(np.diff(offsets) - n + 1, 0)
        starts = np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
        inside = starts + np.arange(len(starts))
        yield ((gram * np.uint64(0x9E3779B97F4A7C15)) >> shift)[inside].astype(np.int64), np.append(0, np.cumsum(sizes))
    starts, ends, rows = tx.find_words(data, offsets, tx.WHITE_SPACE)
    words = tx.hash_words(*tx.word_bytes(data, starts, ends))
    for n in WORDS:
        grams = tx.hash_ngrams(words, n)
        inside = rows[:len(grams)] == rows[n - 1:n - 1 + len(grams)]
        yield (grams[inside] >> shift).astype(np.int64), np.searchsorted(rows[:len(grams)][inside], np.arange(len(offsets)))


def ngram_shares(texts: pa.Array) -> pa.Array:
    """Each text as the buckets it uses and the share of its n-grams in each."""
    out = []
    for low, high, data, offsets in tx.text_blocks(texts):
        kinds = list(_buckets(data, offsets))
        for row in range(high - low):
            found, counts = np.unique(np.concatenate([b[o[row]:o[row + 1]] for b, o in kinds]), return_counts=True)
            out.append({"buckets": found.astype(np.int32), "shares": (counts / max(counts.sum(), 1)).astype(np.float32)})
    return pa.array(out, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


@dataclass
class QualityModel:
    """One logit per n-gram bucket and a bias: the trained network, folded together."""

    logits: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Probability of class 1 for each text."""
        out = [np.empty(0)]
        for _, _, data, offsets in tx.text_blocks(texts):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, cuts in _buckets(data, offsets):
                total += tx.sum_by_row(self.logits[buckets].astype(np.float64), cuts)
                count += np.diff(cuts)
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -50, 50))))
        return pa.array(np.concatenate(out), pa.float64())


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], classes: np.ndarray, size: int = 10, epochs: int = 8,
        batch: int = 16, rate: float = 20.0, seed: int = 7) -> QualityModel:
    """Train n-gram vectors of ``size`` numbers and a two-class softmax; the rate falls linearly to zero."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size))
    weights, bias = np.zeros((size, 2)), np.zeros(2)
    steps, step = epochs * -(-len(classes) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(classes))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            sizes = np.array([len(buckets[r]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), sizes)
            used, place = np.unique(np.concatenate([buckets[r] for r in rows]), return_inverse=True)
            mixture = np.zeros((len(rows), len(used)))
            mixture[owner, place] = np.concatenate([shares[r] for r in rows])
            hidden = mixture @ vectors[used]
            logits = hidden @ weights + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), classes[rows]] -= 1
            pace = rate * (1 - step / steps) / len(rows)
            back = error @ weights.T
            weights -= pace * (hidden.T @ error)
            bias -= 0.01 * pace * error.sum(0)
            vectors[used] -= pace * (mixture.T @ back)
            step += 1
    return QualityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                        text_col: str = "text", per_class: int = 1500, seed: int = 7) -> QualityModel:
    """Fit on a bounded sample of the labelled documents."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    order = F.xxhash64("id", F.lit(seed))
    chosen = [known.filter(F.col("label") == k).orderBy(order, "id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shares = F.arrow_udf(ngram_shares, "struct<buckets:array<int>,shares:array<float>>")
    rows = texts.join(chosen[0].unionByName(chosen[1]), "id").select("id", "label", shares("text").alias("s")).toArrow()
    classes = rows["label"].to_numpy()
    if len(set(classes.tolist())) < 2:
        raise ValueError("the labelled documents are of one class or none; a quality model needs both")
    rows = rows.sort_by([("id", "ascending")])
    found = rows["s"].combine_chunks()
    buckets, kept = ([x.values.to_numpy() for x in found.field(name)] for name in ("buckets", "shares"))
    return fit(buckets, kept, rows["label"].to_numpy(), seed=seed)


def _score(model: QualityModel):
    return F.arrow_udf(lambda texts: model.score(texts), "double")


def with_quality_score(docs: DataFrame, model: QualityModel, column: str = "quality_score",
                       text_col: str = "text") -> DataFrame:
    """Add the probability that the text is of good quality."""
    return docs.withColumn(column, _score(model)(F.col(text_col)))


def drop_low_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``."""
    return docs.filter(_score(model)(F.col(text_col)) >= threshold)


def held_out(fold: int = 0, folds: int = 5, id_col: str = "doc_id"):
    """True for the share of ids kept out of training."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality_model(docs, labels.filter(~held_out()))
    scored = with_quality_score(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
