"""Helpers shared by the job entry points: table loading and run folders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from deskpulse.session import prepare_session, run_folder, shared_root
from deskpulse.sources import tables

# Reference time of report runs, fixed so that reruns of a report give the
# same send times.  Operational runs pass their own ``as_of``.
REPORT_AS_OF = datetime(2024, 2, 1, 0, 0, 0)


class Tables:
    """The desk's tables under one root folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        prepare_session(spark)
        self.spark = spark
        self.root = root

    @property
    def messages(self):
        return tables.messages(self.spark, self.root)

    @property
    def lexicon(self):
        return tables.lexicon(self.spark, self.root)

    @property
    def posts(self):
        return tables.posts(self.spark, self.root)

    @property
    def stop_words(self):
        return tables.stop_words(self.spark, self.root)

    def folder(self, name: str) -> str:
        return run_folder(self.spark, name)

    def cut(self, df):
        """Reliable checkpoint under the shared root: cuts lineage of iterative jobs."""
        shared_root(self.spark)
        return df.checkpoint(eager=True)
