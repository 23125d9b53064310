"""The rule-based next-best-action job, end to end.

Message log and lexicon in; interaction and tagged tables, five-field JSON
contact records and the seven-column result CSV out.  The tagged table is
landed once as Parquet in the run folder and every later output reads it,
so the cleaning, pairing and scoring run once and lineage is cut at a
written table (executor loss only recomputes from there).  The CSV copies of
both whole tables are gzipped, as they would be most of what the job writes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.timefmt import as_utc
from deskpulse.operators.actions import (ACTION_COLUMNS, decide_open_pairs, first_open_customers,
                                         rule_actions, tag_interactions)
from deskpulse.operators.interactions import INTERACTION_COLUMNS
from deskpulse.policy import DEFAULT_POLICY, Policy
from deskpulse.sources.files import write_csv, write_json, write_parquet


@dataclass
class RuleJobOutput:
    folder: str
    tagged: DataFrame
    selected: DataFrame
    result: DataFrame

    @property
    def interactions_csv(self) -> str:
        return f"{self.folder}/interaction_table_csv"

    @property
    def tagged_csv(self) -> str:
        return f"{self.folder}/tagged_interactions_csv"

    @property
    def actions_json(self) -> str:
        return f"{self.folder}/nba_outputs_json"

    @property
    def result_csv(self) -> str:
        return f"{self.folder}/result_csv"


def run_rule_job(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, folder: str,
                 as_of: datetime | str | None = None, n: int | None = 1000,
                 policy: Policy = DEFAULT_POLICY) -> RuleJobOutput:
    """Run the rule job and write all of its outputs under ``folder``."""
    as_of = as_utc(as_of)
    write_parquet(tag_interactions(messages, lexicon, policy), f"{folder}/tagged")
    tagged = spark.read.parquet(f"{folder}/tagged")
    write_csv(tagged.select(*INTERACTION_COLUMNS), f"{folder}/interaction_table_csv", compression="gzip")
    write_csv(tagged, f"{folder}/tagged_interactions_csv", compression="gzip")

    selected = first_open_customers(decide_open_pairs(tagged, policy), n)
    write_parquet(selected, f"{folder}/selected")
    selected = spark.read.parquet(f"{folder}/selected")
    write_parquet(rule_actions(selected, as_of, policy), f"{folder}/result")
    result = spark.read.parquet(f"{folder}/result")
    write_json(result.select(*ACTION_COLUMNS), f"{folder}/nba_outputs_json")
    write_csv(result, f"{folder}/result_csv")
    return RuleJobOutput(folder, tagged, selected, result)
