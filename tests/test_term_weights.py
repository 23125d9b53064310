"""TF-IDF of large tables: no task holds the counts of many rows, and common terms are spread."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from deskpulse.operators import features as feat
from deskpulse.plans import post_queries as P
from deskpulse.sources.tables import MESSAGE_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_without_a_table_of_all_rows(spark, tmp_path):
    # made-up messages
    rows = [(i, i, "a", i % 2 == 0, None, f"late bus {i}", None, i - 1, None) for i in range(1, 9)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "support_messages.parquet"))
    assert not re.findall(r"Aggregate\(keys=\[tweet_id[^\]]*term", _plan(P.tfidf_vectors(spark, str(tmp_path))))


def test_terms_of_very_many_rows_keep_their_weights(spark):
    texts = [(1, "late late train Bus"), (2, "late bus 42"), (3, None), (4, ""), (5, "a late")]
    df = spark.createDataFrame(texts, "id bigint, text string")
    counts = feat.row_term_counts(df, "id", "text", 5)
    assert sorted(counts.collect()) == sorted(feat.term_counts(df, "id", "text").collect())
    vocab = feat.vocabulary(counts, 5)
    plain, hot = (feat.tfidf_weights(counts, vocab, "id", hot_rows=n).withColumn("weight", F.round("weight", 12)) for n in (100, 1))
    assert sorted(plain.collect()) == sorted(hot.collect())
    assert plain.count() == 7
