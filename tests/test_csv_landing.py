"""The log landed from CSV files keeps every row, its order and its text."""

from __future__ import annotations

import csv

from deskpulse.sources.files import read_csv, write_csv
from deskpulse.sources.landing import CSV_DELIVERY_SCHEMA, land_csv_deliveries

CREATED = "Tue Oct 31 22:10:47 +0000 2017"
# Made-up messages with texts that CSV readers tend to change.
TEXTS = ["two\nlines, and a comma", 'she said "hello"', "", None, "  spaces around  ", "NA", "null", r"a back\slash \n",
         "café \U0001f600", "windows\r\nline", '"', ",", "\\", 'ends with a backslash\\"', "'", "plain"]


def _field(value):
    """An empty field for null, "" for an empty text, quotes where they are needed."""
    if value is None:
        return ""
    value = str(value)
    return '"' + value.replace('"', '""') + '"' if not value or set(value) & set(',"\r\n') else value


def _rows():
    return [(2**53 + 1 + i, str(100 + i), i % 2 == 0, CREATED, text, None if i % 3 else "5,6", None if i % 4 else 2**60 + i)
            for i, text in enumerate(TEXTS)]


def test_csv_files_land_with_all_rows_in_order_and_texts_unchanged(spark, tmp_path):
    rows = _rows()
    rows.append(rows[0])  # a repeated delivery
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, part in (("day-1.csv", rows[:5]), ("day-2.csv", rows[5:])):
        lines = [",".join(CSV_DELIVERY_SCHEMA.names)] + [",".join(map(_field, r)) for r in part]
        (inbox / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    with open(inbox / "day-1.csv", encoding="utf-8", newline="") as f:
        assert len(list(csv.reader(f))) == 6
    landed = land_csv_deliveries(spark, str(inbox), str(tmp_path)).orderBy("position").collect()
    assert [r["position"] for r in landed] == list(range(1, len(rows) + 1))
    assert [tuple(r)[1:] for r in landed] == rows


def test_written_csv_reads_back_unchanged(spark, tmp_path):
    rows = _rows()
    path = write_csv(spark.createDataFrame(rows, CSV_DELIVERY_SCHEMA), str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, path, CSV_DELIVERY_SCHEMA).collect()), key=lambda r: r[0]) == rows
