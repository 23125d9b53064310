"""The sentiment score stays one cheap expression when a filter on it moves below it."""

from __future__ import annotations

from deskpulse.operators.sentiment import tag_messages


def test_a_filter_on_the_label_splits_the_text_once_per_copy_of_the_score(spark):
    lexicon = spark.createDataFrame([("bad", -0.7, 1.0, False), ("very", 0.0, 1.3, True)],
                                    "word string, polarity double, intensity double, is_modifier boolean")
    # made-up messages
    texts = spark.createDataFrame([(1, "very bad!"), (2, "not bad"), (3, None), (4, "")], "id int, text string")
    hot = tag_messages(texts, lexicon).filter("sentiment_label = 'negative'").select("id", "sentiment_label", "customer_sentiment")
    assert [tuple(r) for r in hot.collect()] == [(1, "negative", -1.0)]
    plan = hot._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.lower().count("regexp_extract_all") <= 8
