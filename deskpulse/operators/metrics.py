"""Classification report as a table.

Rows per class seen in truth or prediction (precision, recall, f1,
support), then ``accuracy``, ``macro avg`` and ``weighted avg``.  Only the
(truth, prediction) count table is aggregated, which has at most
classes x classes rows, so the report costs one aggregation over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["label", "precision", "recall", "f1", "support"]


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(df: DataFrame, truth: str, prediction: str) -> DataFrame:
    confusion = df.groupBy(F.col(truth).alias("_t"), F.col(prediction).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    sides = confusion.select(
        F.explode(F.array(
            F.struct(F.col("_t").alias("label"), F.col("_n").alias("true_n"), F.lit(0).cast("bigint").alias("pred_n"),
                     F.when(F.col("_t") == F.col("_p"), F.col("_n")).otherwise(F.lit(0)).alias("tp")),
            F.struct(F.col("_p").alias("label"), F.lit(0).cast("bigint").alias("true_n"), F.col("_n").alias("pred_n"),
                     F.lit(0).cast("bigint").alias("tp")),
        )).alias("s")).select("s.*")
    per_class = sides.groupBy("label").agg(F.sum("true_n").alias("support"),
                                           F.sum("pred_n").alias("pred_n"),
                                           F.sum("tp").alias("tp"))
    p = _ratio(F.col("tp"), F.col("pred_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    classes = (per_class.withColumn("precision", p).withColumn("recall", r)
               .withColumn("f1", F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0))
                           .otherwise(2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall")))))
    classes = classes.select("label", "precision", "recall", "f1",
                             F.col("support").cast("bigint").alias("support"), "tp")
    totals = classes.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _ratio(F.col("correct"), F.col("n"))
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), _ratio(F.col("wp"), F.col("n")).alias("precision"),
                 _ratio(F.col("wr"), F.col("n")).alias("recall"), _ratio(F.col("wf"), F.col("n")).alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
    )).alias("s")).where(F.col("s.support").isNotNull()).select("s.*")
    return classes.select(*REPORT_COLUMNS).unionByName(summary)
