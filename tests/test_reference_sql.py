"""Each job against its reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from deskpulse.plans import reference_sql as R
from deskpulse.plans import post_queries as P
from deskpulse.plans import report_queries as RQ
from deskpulse.plans import rules_queries as Q

CASES = [
    ("build_interactions", Q.build_interactions, R.BUILD_INTERACTIONS_SQL),
    ("score_sentiment", Q.score_sentiment, R.SCORE_SENTIMENT_SQL),
    ("tag_customer_messages", Q.tag_customer_messages, R.TAG_CUSTOMER_MESSAGES_SQL),
    ("tag_interactions", Q.tag_interactions, R.TAG_INTERACTIONS_SQL),
    ("open_pair_actions", Q.open_pair_actions, R.OPEN_PAIR_ACTIONS_SQL),
    ("open_issue_per_customer", Q.open_issue_per_customer, R.OPEN_ISSUE_PER_CUSTOMER_SQL),
    ("next_best_action_rules", Q.next_best_action_rules, R.NEXT_BEST_ACTION_RULES_SQL),
    ("export_result_csv", Q.export_result_csv, R.EXPORT_RESULT_CSV_SQL),
    ("export_actions_json", Q.export_actions_json, R.EXPORT_ACTIONS_JSON_SQL),
    ("action_mix", Q.action_mix, R.ACTION_MIX_SQL),
    ("high_priority_queue", Q.high_priority_queue, R.HIGH_PRIORITY_QUEUE_SQL),
    ("outcome_summary", Q.outcome_summary, R.OUTCOME_SUMMARY_SQL),
    ("count_words", Q.count_words, R.COUNT_WORDS_SQL),
    ("split_by_direction_counts", Q.split_by_direction_counts, R.SPLIT_BY_DIRECTION_COUNTS_SQL),
    ("issue_sentiment_matrix", RQ.issue_sentiment_matrix, R.ISSUE_SENTIMENT_MATRIX_SQL),
    ("brand_reply_summary", RQ.brand_reply_summary, R.BRAND_REPLY_SUMMARY_SQL),
    ("unanswered_customer_messages", RQ.unanswered_customer_messages, R.UNANSWERED_CUSTOMER_MESSAGES_SQL),
    ("multi_reply_messages", RQ.multi_reply_messages, R.MULTI_REPLY_MESSAGES_SQL),
    ("dangling_replies", RQ.dangling_replies, R.DANGLING_REPLIES_SQL),
    ("duplicate_deliveries", RQ.duplicate_deliveries, R.DUPLICATE_DELIVERIES_SQL),
    ("customer_activity", RQ.customer_activity, R.CUSTOMER_ACTIVITY_SQL),
    ("reply_latency_by_brand", RQ.reply_latency_by_brand, R.REPLY_LATENCY_BY_BRAND_SQL),
    ("daily_issue_trend", RQ.daily_issue_trend, R.DAILY_ISSUE_TREND_SQL),
    ("late_arrival_report", RQ.late_arrival_report, R.LATE_ARRIVAL_REPORT_SQL),
    ("first_response_breaches", RQ.first_response_breaches, R.FIRST_RESPONSE_BREACHES_SQL),
    ("brand_hourly_load", RQ.brand_hourly_load, R.BRAND_HOURLY_LOAD_SQL),
    ("sentiment_histogram", RQ.sentiment_histogram, R.SENTIMENT_HISTOGRAM_SQL),
    ("channel_rule_vs_prose_report", RQ.channel_rule_vs_prose_report, R.CHANNEL_RULE_VS_PROSE_REPORT_SQL),
    ("quarantine_bad_messages", RQ.quarantine_bad_messages, R.QUARANTINE_BAD_MESSAGES_SQL),
    ("clean_post_text", P.clean_post_text, R.CLEAN_POST_TEXT_SQL),
    ("post_class_counts", P.post_class_counts, R.POST_CLASS_COUNTS_SQL),
    ("smallest_class", P.smallest_class, R.SMALLEST_CLASS_SQL),
    ("distinct_labels", P.distinct_labels, R.DISTINCT_LABELS_SQL),
    ("filter_frequent_classes", P.filter_frequent_classes, R.FILTER_FREQUENT_CLASSES_SQL),
    ("balanced_class_weights", P.balanced_class_weights, R.BALANCED_CLASS_WEIGHTS_SQL),
    ("duplicate_post_bodies", P.duplicate_post_bodies, R.DUPLICATE_POST_BODIES_SQL),
    ("tfidf_vectors", P.tfidf_vectors, R.TFIDF_VECTORS_SQL),
    ("tfidf_capped_vectors", P.tfidf_capped_vectors, R.TFIDF_CAPPED_VECTORS_SQL),
    ("post_vocabulary", P.post_vocabulary, R.POST_VOCABULARY_SQL),
    ("top_terms_per_issue", P.top_terms_per_issue, R.TOP_TERMS_PER_ISSUE_SQL),
    ("top_terms_per_type", P.top_terms_per_type, R.TOP_TERMS_PER_TYPE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder_name, name, job, sql):
    from comparison import data_dir

    folder = data_dir(folder_name)
    actual = job(spark, folder).toPandas()
    expected = duck(sql, folder)
    assert_same_rows(actual, expected)
