"""Incremental maintenance of the stage tables: merge new input instead of rebuilding.

Three jobs, each keeping its own progress under a job folder in shared
storage so that a stopped run resumes where it left off:

* :func:`upsert_interactions` applies the message log one arrival day at a
  time.  It keeps the first copy of every id seen so far (text or not, so a
  textless first copy still shuts out a later copy with text) and the pair
  table, both partitioned by batch day.  A batch only adds rows: new pairs
  are new customers x all replies so far plus old customers x new replies.
  A batch overwrites just its own day partitions and reads only earlier
  ones, so rerunning it changes nothing; ``_applied`` records the last day.
  Stored rows are read to find those that the batch needs, and only these move.
* :func:`upsert_customer_states` merges batches of tagged pairs into a
  per-customer table: counts add up and the latest pair wins by
  (seq_customer, seq_support).  Each batch writes a new version made from
  the previous one, so a rerun rewrites the same version.
* :func:`refresh_stage_tables` lands all delivery files not seen before in one
  job, keeps the landed-file listing as its checkpoint, and rebuilds the interaction
  and tagged tables only when landed data is newer than they are.  A file that
  was edited in place is landed again; files that left the inbox stay landed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.operators.cleaning import MESSAGE_COLUMNS, customer_messages, first_deliveries, stored_matches, support_messages
from deskpulse.operators.interactions import INTERACTION_COLUMNS, build_interactions, pair_replies
from deskpulse.operators.sentiment import tag_messages
from deskpulse.session import shared_root
from deskpulse.sources.files import file_listing, list_names, read_text, write_text
from deskpulse.sources.tables import MESSAGE_SCHEMA

SEEN_COLUMNS = MESSAGE_COLUMNS + ["seq"]


# -- daily interaction upsert ------------------------------------------------

def _day_values(messages: DataFrame) -> list[str]:
    days = messages.select(F.to_date("arrived_at").cast("string").alias("d")).distinct().collect()
    return sorted(r["d"] for r in days if r["d"] is not None)


def _earlier(spark: SparkSession, table: str, day: str) -> DataFrame | None:
    if not any(n.startswith("day=") for n in list_names(spark, table)):
        return None
    return spark.read.parquet(table).where(F.col("day") < F.lit(day)).drop("day")


def apply_day(spark: SparkSession, messages: DataFrame, folder: str, day: str) -> None:
    """Merge the rows that arrived on ``day`` into the stored first copies and pairs."""
    start = F.lit(day).cast("date")
    batch = messages.where((F.col("arrived_at") >= start.cast("timestamp"))
                           & (F.col("arrived_at") < F.date_add(start, 1).cast("timestamp")))
    firsts = first_deliveries(batch).select(*SEEN_COLUMNS)
    seen = _earlier(spark, f"{folder}/seen", day)
    rows = 0
    if seen is not None:
        rows = batch.count()
        firsts = firsts.join(stored_matches(seen.select("tweet_id"), "tweet_id", batch, "tweet_id", rows), "tweet_id", "left_anti")
    firsts.select(*SEEN_COLUMNS).write.mode("overwrite").parquet(f"{folder}/seen/day={day}")
    new = spark.read.parquet(f"{folder}/seen/day={day}").where(F.col("text").isNotNull())
    if seen is None:
        pairs = pair_replies(new, stored=True)
    else:
        old, asked = seen.where(F.col("text").isNotNull()), customer_messages(new)
        answers = stored_matches(support_messages(old), "in_response_to_tweet_id", asked, "tweet_id", rows)
        answered = stored_matches(customer_messages(old), "tweet_id", support_messages(new), "in_response_to_tweet_id", rows)
        pairs = pair_replies(new.unionByName(answers), asked, stored=True).unionByName(pair_replies(new, answered, stored=True))
    pairs.write.mode("overwrite").parquet(f"{folder}/interactions/day={day}")
    write_text(spark, f"{folder}/_applied", json.dumps({"last_day": day}))


def last_applied(spark: SparkSession, folder: str) -> str | None:
    text = read_text(spark, f"{folder}/_applied")
    return json.loads(text)["last_day"] if text else None


def upsert_interactions(spark: SparkSession, messages: DataFrame, folder: str,
                        stop_after: int | None = None) -> DataFrame:
    """Apply the last applied day again and every later one, in day order; returns the stored table.

    More rows may have landed on the last applied day since.

    ``stop_after`` applies at most that many days in this run (a planned
    stop); the next run resumes at the next unapplied day.
    """
    done = last_applied(spark, folder)
    todo = [d for d in _day_values(messages) if done is None or d >= done]
    for day in todo[:stop_after] if stop_after is not None else todo:
        apply_day(spark, messages, folder, day)
    return stored_interactions(spark, folder)


def stored_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/interactions").select(*INTERACTION_COLUMNS)


# -- per-customer case table -----------------------------------------------------

STATE_COLUMNS = ["customer_id", "pairs", "open_pairs", "latest_issue", "latest_label",
                 "latest_resolved"]
STATE_INPUT = ["author_id_customer", "seq_customer", "seq_support", "nature_of_support_request", "sentiment_label", "resolved"]


def _batch_states(pairs: DataFrame) -> DataFrame:
    latest = F.max(F.struct("seq_customer", "seq_support",
                            F.col("nature_of_support_request").alias("issue"),
                            F.col("sentiment_label").alias("label"), "resolved"))
    return pairs.groupBy(F.col("author_id_customer").alias("customer_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count_if(~F.col("resolved")).cast("bigint").alias("open_pairs"),
        latest.alias("latest"))


def merge_states(old: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored states plus one batch's states: counts add, the later latest pair wins."""
    new = _batch_states(batch)
    if old is None:
        return new
    o = old.select("customer_id", F.col("pairs").alias("_op"), F.col("open_pairs").alias("_oo"),
                   F.col("latest").alias("_ol"))
    j = o.join(new, "customer_id", "full")
    return j.select(
        "customer_id",
        (F.coalesce("_op", F.lit(0)) + F.coalesce("pairs", F.lit(0))).cast("bigint").alias("pairs"),
        (F.coalesce("_oo", F.lit(0)) + F.coalesce("open_pairs", F.lit(0))).cast("bigint")
        .alias("open_pairs"),
        F.greatest("_ol", "latest").alias("latest"))


def _versions(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n[2:]) for n in list_names(spark, table) if n.startswith("v="))


def apply_state_batch(spark: SparkSession, batch: DataFrame, table: str, batch_no: int) -> None:
    """Write version ``batch_no`` of the case table from the version before it."""
    earlier = [v for v in _versions(spark, table) if v < batch_no]
    old = spark.read.parquet(f"{table}/v={earlier[-1]}") if earlier else None
    merge_states(old, batch).write.mode("overwrite").parquet(f"{table}/v={batch_no}")


def state_table(spark: SparkSession, table: str) -> DataFrame:
    versions = _versions(spark, table)
    if not versions:
        raise RuntimeError(f"no batch has been merged into {table} yet")
    s = spark.read.parquet(f"{table}/v={versions[-1]}")
    return s.select("customer_id", "pairs", "open_pairs", F.col("latest.issue").alias("latest_issue"),
                    F.col("latest.label").alias("latest_label"),
                    F.col("latest.resolved").alias("latest_resolved"))


PAIR_ORDER = "greatest(seq_customer, seq_support)"


def pair_batches(tagged: DataFrame, batches: int) -> list[DataFrame]:
    """Tagged pairs cut into ``batches`` runs of the larger of their two seq values."""
    lo, hi = tagged.agg(F.min(F.expr(PAIR_ORDER)), F.max(F.expr(PAIR_ORDER))).first()
    if lo is None:
        return []
    step = (hi - lo) // batches + 1
    return [tagged.where((F.expr(PAIR_ORDER) >= lo + i * step) & (F.expr(PAIR_ORDER) < lo + (i + 1) * step))
            for i in range(batches)]


def upsert_customer_states(spark: SparkSession, tagged: DataFrame, table: str,
                           batches: int = 4) -> DataFrame:
    """Merge the tagged pairs not merged yet in ``batches`` ordered batches; returns the case table.

    What the table needs of these pairs is stored first, so they are worked out
    once and not again for every batch.  Each version's largest order value is recorded once it is written.  The next
    run goes on after it, and writes a version that a stopped run left again.
    """
    done = _listing(spark, f"{table}/_merged.json") or {"version": -1, "order": None}
    if done["order"] is not None:
        tagged = tagged.where(F.expr(PAIR_ORDER) > done["order"])
    shared_root(spark)
    tagged = tagged.select(*STATE_INPUT).checkpoint(eager=True)
    for i, b in enumerate(pair_batches(tagged, batches), done["version"] + 1):
        apply_state_batch(spark, b, table, i)
        last = b.agg(F.max(F.expr(PAIR_ORDER))).first()[0]
        done = {"version": i, "order": done["order"] if last is None else last}
        write_text(spark, f"{table}/_merged.json", json.dumps(done))
    return state_table(spark, table)


# -- stage refresh -----------------------------------------------------------------

TAGGED_STAGE_COLUMNS = ["tweet_id_customer", "tweet_id_support", "customer_sentiment",
                        "sentiment_label", "nature_of_support_request", "resolved"]


def _listing(spark: SparkSession, path: str) -> dict:
    text = read_text(spark, path)
    return json.loads(text) if text else {}


def refresh_stage_tables(spark: SparkSession, inbox: str, lexicon: DataFrame,
                         folder: str) -> tuple[DataFrame, str]:
    """Land new delivery files and rebuild stages that lag; returns (tagged table, action).

    ``action`` is "none" (nothing new, nothing rewritten), "incremental"
    (new files landed, stages rebuilt) or "full" (a landed file changed and was
    landed again, stages rebuilt).
    """
    now = {name: [size, mtime] for name, size, mtime in file_listing(spark, inbox)}
    landed = _listing(spark, f"{folder}/_landed_files.json")  # name: size, time and the landing that read it
    changed = [n for n, meta in landed.items() if n in now and now[n] != meta[:2]]
    new = [n for n in now if n not in landed]
    if not changed and not new and _listing(spark, f"{folder}/_stage.json").get("landed") == landed:
        return spark.read.parquet(f"{folder}/tagged"), "none"
    if to_land := sorted(changed + new):
        landing = 1 + max((meta[2] for meta in landed.values()), default=0)
        rows = spark.read.schema(MESSAGE_SCHEMA).parquet(*[f"{inbox}/{name}" for name in to_land])
        (rows.select("*", F.col("_metadata.file_name").alias("file")).write.mode("overwrite").partitionBy("file")
         .parquet(f"{folder}/landed/landing={landing}"))
        landed |= {name: [*now[name], landing] for name in to_land}
        write_text(spark, f"{folder}/_landed_files.json", json.dumps(landed, sort_keys=True))
    # a file that was landed again counts with its last landing only
    current = F.concat_ws("/", "landing", "file").isin([f"{meta[2]}/{name}" for name, meta in landed.items()])
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("landing", T.IntegerType()), T.StructField("file", T.StringType())])
    messages = spark.read.schema(schema).parquet(f"{folder}/landed").where(current).select(*MESSAGE_SCHEMA.names)
    build_interactions(messages).write.mode("overwrite").parquet(f"{folder}/interactions")
    tagged = tag_messages(spark.read.parquet(f"{folder}/interactions"), lexicon, "text_customer")
    tagged.select(*TAGGED_STAGE_COLUMNS).write.mode("overwrite").parquet(f"{folder}/tagged")
    write_text(spark, f"{folder}/_stage.json", json.dumps({"landed": landed}))
    return spark.read.parquet(f"{folder}/tagged"), "full" if changed else "incremental"
