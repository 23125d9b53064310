"""The rule job's CSV copies of whole tables are gzipped and read back unchanged."""

from __future__ import annotations

from deskpulse.operators.interactions import INTERACTION_COLUMNS
from deskpulse.plans.common import Tables
from deskpulse.plans.rule_job import run_rule_job
from deskpulse.sources.files import list_names, read_csv


def test_whole_tables_are_written_as_gzipped_csv(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    out = run_rule_job(spark, t.messages, t.lexicon, str(tmp_path))
    for path, table in ((out.interactions_csv, out.tagged.select(*INTERACTION_COLUMNS)), (out.tagged_csv, out.tagged)):
        assert {n.rsplit(".", 1)[1] for n in list_names(spark, path) if n.startswith("part-")} == {"gz"}
        written = read_csv(spark, path, table.schema)
        assert written.count() == table.count() > 0
        assert written.select("text_customer", "text_support").exceptAll(table.select("text_customer", "text_support")).isEmpty()
