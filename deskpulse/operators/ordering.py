"""Per-key "previous row" and running counts that do not funnel a hot key into one task.

A plain ``lag`` over ``Window.partitionBy(key).orderBy(time)`` hash-partitions
by the key alone, so a customer that wrote a third of all messages becomes a
third of the data in one task.  Here rows are windowed per (key, time bucket)
instead.  The first row of a bucket takes its predecessor from a small
per-(key, bucket) summary (one row per non-empty bucket), whose own window per
key has only as many rows as the key has non-empty buckets.  Results are the
same as the plain window for any bucket length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
NO_TIME = -(1 << 62)  # the bucket of rows without a time, before all others


def _bucket(ts: str, seconds: int):
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")
    return F.coalesce(bucket, F.lit(NO_TIME))


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, payload: list[str],
                  prefix: str = "prev_", bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``prefix + c`` for each payload column: its value on the key's previous row.

    Rows of a key are ordered by (ts, tiebreak); the first row of a key gets
    nulls.  Rows without a time come first.
    """
    cols = [ts, tiebreak] + [c for c in payload if c not in (ts, tiebreak)]
    b = df.withColumn("_bucket", _bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    packed = F.struct(*[F.col(c) for c in cols])
    b = b.withColumn("_prev", F.lag(packed).over(w))
    last = (b.groupBy(key, "_bucket").agg(F.max(packed).alias("_last"))
            .withColumn("_prev_bucket_last",
                        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
            .select(key, "_bucket", "_prev_bucket_last"))
    # Every row meets its bucket's summary; rows already partitioned by
    # (key, bucket) for the window stay put and only the summary moves.
    out = b.join(last, [key, "_bucket"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_prev_bucket_last")))
    return out.select(*df.columns, *[F.col("_prev")[c].alias(prefix + c) for c in payload])


def running_count(df: DataFrame, key: str, ts: str, tiebreak: str, flag: str, out: str,
                  bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including this row, per key.

    Counted in (ts, tiebreak) order: a running sum inside each (key, bucket)
    plus the totals of the key's earlier buckets, taken from a per-bucket
    summary.
    """
    b = df.withColumn("_bucket", _bucket(ts, bucket_seconds)).withColumn(
        "_f", F.col(flag).cast("bigint"))
    w = (Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_inner", F.sum("_f").over(w))
    before = (b.groupBy(key, "_bucket").agg(F.sum("_f").alias("_n"))
              .withColumn("_before", F.coalesce(
                  F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket")
                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(key, "_bucket", "_before"))
    return (b.join(before, [key, "_bucket"])
            .withColumn(out, (F.col("_before") + F.col("_inner")).cast("bigint"))
            .drop("_bucket", "_f", "_inner", "_before"))


def nth_latest(df: DataFrame, at: str, ties: list[str], n: int) -> Row:
    """(at, *ties) of the n-th row from the end in that order; ``at`` is in whole seconds.

    Rows are counted by day and then by second, so only those of one second are
    sorted.  There must be ``n`` rows.
    """
    for unit in (DAY_SECONDS, 1):
        counts = df.groupBy(F.floor(F.col(at) / unit).alias("span")).count().orderBy(F.desc("span")).collect()
        for span, count in counts:
            if n <= count:
                break
            n -= count
        df = df.filter(F.col(at).between(span * unit, span * unit + unit - 1))
    return df.select(at, *ties).orderBy(*[F.desc(c) for c in ties]).offset(n - 1).first()
