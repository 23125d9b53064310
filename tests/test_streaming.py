"""Stream jobs on delivery files built here, with a restart between deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from comparison import data_dir
from deskpulse.plans.common import Tables
from deskpulse.sources.files import list_names
from deskpulse.sources.tables import MESSAGE_SCHEMA
from deskpulse.streaming import messages as sm


def _row(seq, tweet_id, author, inbound, text, reply_to=None, day=1):
    created = dt.datetime(2017, 10, day, 9, 0, 0)
    return (seq, tweet_id, author, inbound, created.strftime("%a %b %d %H:%M:%S +0000 %Y"), text,
            None, reply_to, created + dt.timedelta(hours=seq))


# Made-up messages: id 5's first copy has no text and its later copy does;
# reply 21 lands before the customer message 20 it answers; id 7 is repeated.
FIRST = [_row(1, 5, "100", True, None), _row(2, 7, "101", True, "my refund never came"),
         _row(3, 8, "BrandHelp", False, "sorry to hear that", 7),
         _row(4, 21, "BrandHelp", False, "we are on it", 20),
         _row(5, 9, "BrandHelp", False, "reply to the textless one", 5)]
SECOND = [_row(6, 5, "100", True, "now with text"), _row(7, 20, "102", True, "package lost"),
          _row(8, 7, "101", True, "my refund never came"), _row(9, 22, "BrandHelp", False, "again", 7)]


def _deliver(spark, rows, inbox, name, stamp):
    out = os.path.join(inbox, f"_{name}")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(out)
    (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
    target = os.path.join(inbox, f"{name}.parquet")
    os.rename(os.path.join(out, part), target)
    os.utime(target, (stamp, stamp))


def test_cleaning_and_pairing_streams_keep_first_copies_and_pair_late_sides(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    cleaned, pairs = str(tmp_path / "cleaned"), str(tmp_path / "pairs")

    def run():
        sm.clean_to(sm.message_stream(spark, inbox, files_per_batch=1), cleaned, str(tmp_path / "ck-clean"))
        sm.run_available(sm.pairs(sm.cleaned_stream(spark, cleaned, files_per_batch=1)).writeStream.format("parquet")
                         .option("path", pairs), str(tmp_path / "ck-pairs"))

    _deliver(spark, FIRST, inbox, "d1", 1_600_000_000)
    run()
    _deliver(spark, SECOND, inbox, "d2", 1_600_000_100)
    run()
    run()  # nothing new: no change
    ids = sorted(r["tweet_id"] for r in spark.read.parquet(cleaned).collect())
    assert ids == [7, 8, 9, 20, 21, 22]
    got = sorted((r["tweet_id_customer"], r["tweet_id_support"]) for r in spark.read.parquet(pairs).collect())
    assert got == [(7, 8), (7, 22), (20, 21)]


def test_a_batch_that_runs_again_adds_nothing(spark, tmp_path):
    table = str(tmp_path / "cleaned")
    add = sm.add_first_copies(table)
    batches = [spark.createDataFrame(rows, MESSAGE_SCHEMA).select(*sm.FIRST_COPY_COLUMNS) for rows in (FIRST, SECOND)]
    for batch, number in ((0, 0), (0, 0), (1, 1), (0, 0), (1, 1)):
        add(batches[batch], number)
    assert sorted(r["seq"] for r in spark.read.parquet(table).collect()) == [2, 3, 4, 5, 7, 9]


def test_stream_plans_run_without_python(spark, tmp_path):
    _deliver(spark, FIRST, str(tmp_path), "d1", 1_600_000_000)
    lexicon = Tables(spark, data_dir("sf0.001")).lexicon
    alerts = sm.high_priority_alerts(sm.cleaned_stream(spark, str(tmp_path)), lexicon)
    assert "Python" not in alerts._jdf.queryExecution().analyzed().toString()


def test_landing_stream_lands_each_row_once_across_restarts(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    out, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    _deliver(spark, FIRST, inbox, "d1", 1_600_000_000)
    sm.land_messages(sm.message_stream(spark, inbox, files_per_batch=1), out, ck)
    _deliver(spark, SECOND, inbox, "d2", 1_600_000_100)
    sm.land_messages(sm.message_stream(spark, inbox, files_per_batch=1), out, ck)
    sm.land_messages(sm.message_stream(spark, inbox, files_per_batch=1), out, ck)
    landed = spark.read.parquet(out)
    assert sorted(r["seq"] for r in landed.collect()) == list(range(1, 10))
    assert landed.where(F.col("created_ts").isNull()).count() == 0


def test_hourly_counts_merge_batches_into_the_batch_count(spark, tmp_path):
    lexicon = Tables(spark, data_dir("sf0.001")).lexicon
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    cols = ["seq", "tweet_id", "author_id", "inbound", "created_at", "text"]

    def run():
        cleaned = str(tmp_path / "cleaned")
        sm.clean_to(sm.message_stream(spark, inbox, files_per_batch=1), cleaned, str(tmp_path / "ck-clean"), cols)
        sm.run_available(sm.hourly_issue_counts(sm.cleaned_stream(spark, cleaned, cols, files_per_batch=1), lexicon).writeStream.outputMode("update")
                         .foreachBatch(sm.merge_counts(spark, str(tmp_path / "counts"))),
                         str(tmp_path / "ck"))

    _deliver(spark, FIRST, inbox, "d1", 1_600_000_000)
    run()
    _deliver(spark, SECOND, inbox, "d2", 1_600_000_100)
    run()
    got = {(r["issue"], r["messages"]) for r in sm.latest_counts(spark, str(tmp_path / "counts")).collect()}
    assert got == {("refund", 1), ("delivery issue", 1)}


def test_many_small_files_share_a_batch(spark, tmp_path):
    rows = [(i, i, "c", True, "Tue Oct 31 22:10:47 +0000 2017", "hi", None, None, None) for i in range(8)]  # made-up messages
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(8, "seq").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/inbox")
    sm.clean_to(sm.message_stream(spark, f"{tmp_path}/inbox"), f"{tmp_path}/cleaned", f"{tmp_path}/ck")
    assert spark.read.parquet(f"{tmp_path}/cleaned").count() == 8
    assert [n for n in list_names(spark, f"{tmp_path}/cleaned") if n.startswith("batch=")] == ["batch=0"]


def test_a_join_keeps_its_state_in_few_stores(spark, tmp_path):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    _deliver(spark, FIRST[1:3], str(tmp_path / "table"), "d1", 1_600_000_000)
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        sm.run_available(sm.pairs(sm.cleaned_stream(spark, str(tmp_path / "table"))).writeStream.format("parquet")
                         .option("path", str(tmp_path / "pairs")), str(tmp_path / "ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    stores = [d for d, _, files in os.walk(tmp_path / "ck" / "state") if any(f.startswith("1.") for f in files)]
    assert 0 < len(stores) <= 2 * spark.sparkContext.defaultParallelism
    assert [(r["tweet_id_customer"], r["tweet_id_support"]) for r in spark.read.parquet(str(tmp_path / "pairs")).collect()] == [(7, 8)]
