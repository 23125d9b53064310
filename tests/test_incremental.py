"""Incremental stage-table jobs: each equals its full rebuild, reruns change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, data_dir
from deskpulse.operators import actions as act
from deskpulse.operators.interactions import build_interactions
from deskpulse.plans import incremental as inc
from deskpulse.plans import incremental_queries as Q
from deskpulse.plans.common import Tables


def _pdf(df):
    return df.toPandas()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_upsert_equals_full_build(spark, folder_name):
    root = data_dir(folder_name)
    got = Q.upsert_interactions_incremental(spark, root)
    want = build_interactions(Tables(spark, root).messages)
    assert_same_rows(_pdf(got), _pdf(want.select(*got.columns)))


def test_daily_upsert_resumes_after_a_stop_and_reruns_change_nothing(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    folder = str(tmp_path / "job")
    inc.upsert_interactions(spark, t.messages, folder, stop_after=3)
    first_days = inc.last_applied(spark, folder)
    days = inc._day_values(t.messages)
    assert first_days == days[2]
    inc.apply_day(spark, t.messages, folder, days[1])  # replay an applied day
    got = inc.upsert_interactions(spark, t.messages, folder)
    assert inc.last_applied(spark, folder) == days[-1]
    assert_same_rows(_pdf(got), _pdf(build_interactions(t.messages).select(*got.columns)))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_case_table_in_batches_equals_one_batch(spark, folder_name, tmp_path):
    t = Tables(spark, data_dir(folder_name))
    tagged = act.tag_interactions(t.messages, t.lexicon)
    many = inc.upsert_customer_states(spark, tagged, str(tmp_path / "many"), batches=5)
    one = inc.upsert_customer_states(spark, tagged, str(tmp_path / "one"), batches=1)
    assert_same_rows(_pdf(many), _pdf(one))
    # Direct statement: latest pair by (seq_customer, seq_support) per customer.
    latest = F.max(F.struct("seq_customer", "seq_support", "nature_of_support_request",
                            "sentiment_label", "resolved"))
    direct = tagged.groupBy(F.col("author_id_customer").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(~F.col("resolved")).alias("open_pairs"),
        latest.alias("l")).select("customer_id", "pairs", "open_pairs",
                                  F.col("l.nature_of_support_request").alias("latest_issue"),
                                  F.col("l.sentiment_label").alias("latest_label"),
                                  F.col("l.resolved").alias("latest_resolved"))
    assert_same_rows(_pdf(many), _pdf(direct))


def test_case_table_batch_rerun_changes_nothing(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    tagged = act.tag_interactions(t.messages, t.lexicon)
    table = str(tmp_path / "states")
    batches = inc.pair_batches(tagged, 3)
    for i, b in enumerate(batches):
        inc.apply_state_batch(spark, b, table, i)
    before = _pdf(inc.state_table(spark, table))
    inc.apply_state_batch(spark, batches[2], table, 2)
    assert_same_rows(_pdf(inc.state_table(spark, table)), before)


def _deliveries(spark, root, inbox, parts):
    msgs = Tables(spark, root).messages
    lo, hi = msgs.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = msgs.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        out = os.path.join(inbox, f"_cut-{i:03d}")
        part.coalesce(1).write.parquet(out)
        (single,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.rename(os.path.join(out, single), os.path.join(inbox, f"delivery-{i:03d}.parquet"))


def _mtimes(folder):
    return sorted((p, os.path.getmtime(os.path.join(d, p)))
                  for d, _, files in os.walk(folder) for p in files)


def test_stage_refresh_laws(spark, tmp_path):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    staged = tmp_path / "staged"
    staged.mkdir()
    _deliveries(spark, root, str(staged), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    names = sorted(n for n in os.listdir(staged) if n.endswith(".parquet"))
    for n in names[:2]:
        os.link(staged / n, inbox / n)
    stages = str(tmp_path / "stages")
    _, action = inc.refresh_stage_tables(spark, str(inbox), t.lexicon, stages)
    assert action == "incremental"
    for n in names[2:]:
        os.link(staged / n, inbox / n)
    two_runs, action = inc.refresh_stage_tables(spark, str(inbox), t.lexicon, stages)
    assert action == "incremental"
    want = act.tag_interactions(t.messages, t.lexicon).select(*inc.TAGGED_STAGE_COLUMNS)
    assert_same_rows(_pdf(two_runs), _pdf(want))
    one_run, _ = inc.refresh_stage_tables(spark, str(inbox), t.lexicon, str(tmp_path / "one"))
    assert_same_rows(_pdf(one_run), _pdf(two_runs))
    before = _mtimes(stages)
    _, action = inc.refresh_stage_tables(spark, str(inbox), t.lexicon, stages)
    assert action == "none" and _mtimes(stages) == before
    # Edit a landed file in place: drop its rows after the first ten.
    import pyarrow.parquet as pq
    edited = pq.read_table(staged / names[0]).slice(0, 10)
    os.unlink(inbox / names[0])
    pq.write_table(edited, inbox / names[0], coerce_timestamps="us")
    rebuilt, action = inc.refresh_stage_tables(spark, str(inbox), t.lexicon, stages)
    assert action == "full"
    fresh, _ = inc.refresh_stage_tables(spark, str(inbox), t.lexicon, str(tmp_path / "fresh"))
    assert_same_rows(_pdf(rebuilt), _pdf(fresh))


def test_pairs_are_worked_out_once_for_all_batches(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(f"c{i % 3}", i, i + 1, "refund", "negative", i % 2 == 0) for i in range(12)]  # made-up pairs
    pairs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted),
                                  "author_id_customer string, seq_customer long, seq_support long, nature_of_support_request string, "
                                  "sentiment_label string, resolved boolean")
    states = inc.upsert_customer_states(spark, pairs, str(tmp_path / "states"), batches=3)
    assert {r["customer_id"]: r["pairs"] for r in states.collect()} == {"c0": 4, "c1": 4, "c2": 4}
    assert read.value == len(rows)
