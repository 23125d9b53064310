"""Customer timelines and reply threads: against SQL, and on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from comparison import assert_same_rows, data_dir, duck
from deskpulse.operators import conversations as conv
from deskpulse.operators.ordering import running_count, with_previous
from deskpulse.plans import conversation_queries as Q
from deskpulse.plans import conversation_sql as S

CASES = [
    ("customer_sessions", Q.customer_sessions, S.CUSTOMER_SESSIONS_SQL),
    ("customer_sentiment_shift", Q.customer_sentiment_shift, S.CUSTOMER_SENTIMENT_SHIFT_SQL),
    ("issue_transitions", Q.issue_transitions, S.ISSUE_TRANSITIONS_SQL),
    ("thread_reconstruction", Q.thread_reconstruction, S.THREAD_RECONSTRUCTION_SQL),
    ("thread_summary", Q.thread_summary, S.THREAD_SUMMARY_SQL),
    ("conversation_transcripts", Q.conversation_transcripts, S.CONVERSATION_TRANSCRIPTS_SQL),
    ("customer_profile", Q.customer_profile, S.CUSTOMER_PROFILE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder_name, name, job, sql):
    folder = data_dir(folder_name)
    assert_same_rows(job(spark, folder).toPandas(), duck(sql, folder), tol=1e-9)


def _ts(minutes: float) -> dt.datetime:
    return dt.datetime(2017, 10, 1) + dt.timedelta(minutes=minutes)


def test_previous_row_crosses_buckets_and_breaks_ties_by_id(spark):
    # One hot key spread over several one-hour buckets, with a tie in time.
    rows = [("a", _ts(m), i) for i, m in enumerate([0, 10, 10, 70, 200, 200, 500])]
    rows += [("b", _ts(5), 100)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long")
    got = {r["id"]: r["prev_id"] for r in
           with_previous(df, "k", "ts", "id", ["id"], bucket_seconds=3600).collect()}
    assert got == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 100: None}


def test_running_count_matches_a_plain_cumulative_sum(spark):
    flags = [True, False, True, True, False, True, False]
    rows = [("a", _ts(m * 47), i, f) for i, (m, f) in enumerate(zip(range(7), flags))]
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, f boolean")
    got = {r["id"]: r["n"] for r in
           running_count(df, "k", "ts", "id", "f", "n", bucket_seconds=3600).collect()}
    expected, total = {}, 0
    for i, f in enumerate(flags):
        total += int(f)
        expected[i] = total
    assert got == expected


def _msg(tweet_id, author, inbound, minutes, reply_to=None, text="hi"):
    created = _ts(minutes).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return (tweet_id, tweet_id, author, inbound, created, text, None, reply_to)


MSG_SCHEMA = ("seq long, tweet_id long, author_id string, inbound boolean, created_at string, "
              "text string, response_tweet_id string, in_response_to_tweet_id long")


def test_sessions_keep_an_exact_half_hour_gap(spark):
    rows = [_msg(1, "7", True, 0), _msg(2, "7", True, 30), _msg(3, "7", True, 60.5),
            _msg(4, "7", True, 60.5), _msg(5, "8", True, 0), _msg(6, "Brand", False, 1, 1)]
    out = conv.customer_sessions(spark.createDataFrame(rows, MSG_SCHEMA)).collect()
    got = sorted((r["author_id"], r["session_no"], r["messages"]) for r in out)
    assert got == [("7", 1, 2), ("7", 2, 2), ("8", 1, 1)]


def test_threads_follow_long_chains_and_leave_cycles_null(spark, tmp_path):
    # A chain of 40 replies, a two-message cycle with a reply into it, a self-reply,
    # and a reply to an id that is in no row (a root).
    chain = [_msg(1, "7", True, 0)] + [_msg(i, "7" if i % 2 else "B", i % 2 == 1, i, i - 1)
                                      for i in range(2, 42)]
    odd = [_msg(100, "8", True, 0, 101), _msg(101, "B", False, 1, 100), _msg(102, "8", True, 2, 101),
           _msg(200, "9", True, 0, 200), _msg(300, "9", True, 0, 999)]
    cleaned = spark.createDataFrame(chain + odd, MSG_SCHEMA)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    out = {r["tweet_id"]: (r["root_id"], r["depth"])
           for r in conv.reconstruct_threads(cleaned, lambda d: d.checkpoint()).collect()}
    assert out[1] == (1, 0)
    assert out[41] == (1, 40)
    assert all(out[i] == (None, None) for i in (100, 101, 102, 200))
    assert out[300] == (300, 0)
