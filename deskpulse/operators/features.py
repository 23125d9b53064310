"""Text features: model input strings and TF-IDF weights in long form.

TF-IDF here is ``count x (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per
row, over lowercased runs of two or more letters, digits or underscores.
The long form ``(id, term, weight)`` is built from two aggregations: term
counts per (row, term) and document frequencies per term (map-side combined,
so a term present in every row costs one partial row per map task).  A
capped vocabulary is at most ``max_features`` rows and is broadcast; the
full vocabulary is joined by a shuffle join, apart from terms in very many
rows, which are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.text import clean_post, feature_tokens


def model_input(text: str = "text_customer", issue: str = "nature_of_support_request",
                label: str = "sentiment_label") -> Column:
    """``{text} issue: {issue} sentiment: {label}``, the text unchanged."""
    return F.concat(F.col(text), F.lit(" issue: "), F.col(issue), F.lit(" sentiment: "), F.col(label))


HOT_ROWS = 1_000_000
TASK_ROWS = 50_000


def row_term_counts(df: DataFrame, key: str, text: str, n_rows: int) -> DataFrame:
    """(key, term, count) of every token of every row, counted within the row.

    A row becomes many, so a task gets about ``TASK_ROWS`` of the ``n_rows`` rows, however many there are.
    """
    rows = df.select(key, text).repartition(n_rows // TASK_ROWS + 1, key)
    tokens = rows.select(key, F.array_sort(feature_tokens(text)).alias("_tokens"))
    first = F.transform("_tokens", lambda t, i: F.when((i == 0) | (t != F.get("_tokens", i - 1)), i))
    runs = tokens.select(key, "_tokens", F.array_compact(first).alias("_starts"))
    counted = F.transform("_starts", lambda s, i: F.struct(
        F.get("_tokens", s).alias("term"), (F.coalesce(F.get("_starts", i + 1), F.size("_tokens")) - s).cast("bigint").alias("count")))
    return runs.select(key, F.inline(counted))


def term_counts(df: DataFrame, key: str, text: str, stop_words: DataFrame | None = None) -> DataFrame:
    """(key, term, count) of every token of every row, stop words removed; rows with the same key count as one."""
    toks = df.select(key, F.explode(feature_tokens(text)).alias("term"))
    if stop_words is not None:
        stops = stop_words.select(F.lower("word").alias("term")).distinct()
        toks = toks.join(stops, "term", "left_anti")
    return toks.groupBy(key, "term").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


@dataclass
class Vocabulary:
    terms: DataFrame
    rows: int
    capped: bool


def vocabulary(counts: DataFrame, n_rows: int, max_features: int | None = None) -> Vocabulary:
    """Terms with total count, document frequency, idf and rank (largest total first)."""
    stats = counts.groupBy("term").agg(F.sum("count").cast("bigint").alias("total"),
                                       F.count(F.lit(1)).cast("bigint").alias("df"))
    if max_features is not None:
        stats = stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    idf = F.log((F.lit(1.0) + F.lit(float(n_rows))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    terms = stats.withColumn("idf", idf)
    return Vocabulary(terms, n_rows, max_features is not None)


def ranked_vocabulary(vocab: Vocabulary) -> DataFrame:
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return vocab.terms.withColumn("rank", F.row_number().over(w)).select("term", "total", "df", "idf", "rank")


def _with_idf(counts: DataFrame, vocab: Vocabulary, key: str, hot_rows: int) -> DataFrame:
    """Counts with the idf of their terms.

    Terms in more than ``hot_rows`` rows take it from a broadcast table.  In the
    shuffle join their rows then have a key that no term equals, as it begins
    with a space, so they are spread over all tasks.
    """
    if vocab.capped:
        return counts.join(F.broadcast(vocab.terms.select("term", "idf")), "term")
    hot = vocab.terms.where(F.col("df") > hot_rows).select("term", F.col("idf").alias("_hot"))
    met = F.when(F.col("_hot").isNull(), F.col("term")).otherwise(F.concat(F.lit(" "), F.coalesce(F.col(key).cast("string"), F.lit(""))))
    others = vocab.terms.select(F.col("term").alias("_met"), F.col("idf").alias("_idf"))
    return (counts.join(F.broadcast(hot), "term", "left").withColumn("_met", met).join(others, "_met", "left")
            .select(key, "term", "count", F.coalesce("_hot", "_idf").alias("idf")))


def tfidf_weights(counts: DataFrame, vocab: Vocabulary, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """L2-normalised TF-IDF weights (key, term, weight) over the vocabulary's terms."""
    raw = _with_idf(counts, vocab, key, hot_rows).withColumn("_w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("_w") / norm).alias("weight"))


def tfidf_long(df: DataFrame, key: str, text: str, stop_words: DataFrame | None = None,
               max_features: int | None = None, unique: bool = False) -> tuple[DataFrame, Vocabulary]:
    """TF-IDF in long form of ``text`` for every row of ``df`` (N = all rows).

    ``unique`` says that no two rows have the same key; without stop words, terms are then counted row by row.
    """
    n = df.count()
    counts = row_term_counts(df, key, text, n) if unique and stop_words is None else term_counts(df, key, text, stop_words)
    vocab = vocabulary(counts, n, max_features)
    return tfidf_weights(counts, vocab, key), vocab


def top_terms(scores: DataFrame, group: str, score: str, k: int = 10) -> DataFrame:
    """The k highest-scoring terms per group, ties by term; rank 1 is the highest.

    ``row_number() <= k`` plans with a partial group limit before the shuffle,
    so each map task sends at most k rows per group.  Scores are compared
    at 9 decimals, so sums that are equal up to floating-point rounding
    count as ties and fall back to the term order.
    """
    w = Window.partitionBy(group).orderBy(F.desc(F.round(score, 9)), F.asc("term"))
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(group, "rank", "term", score))


def clean_posts(posts: DataFrame) -> DataFrame:
    """Usable posts (body and label present) with the cleaned body."""
    return (posts.where(F.col("body").isNotNull() & F.col("mbti").isNotNull())
            .select("post_id", clean_post("body").alias("clean_body"), "mbti"))


def duplicate_post_bodies(cleaned: DataFrame) -> DataFrame:
    """Non-empty cleaned bodies shared by several posts: count, labels, first post."""
    return (cleaned.where(F.col("clean_body") != "")
            .groupBy("clean_body").agg(F.count(F.lit(1)).cast("bigint").alias("posts"),
                                       F.count_distinct("mbti").cast("bigint").alias("labels"),
                                       F.min("post_id").alias("first_post"))
            .where(F.col("posts") >= 2))
