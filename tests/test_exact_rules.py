"""Rows made up for rules that the given tables don't put to the test."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from arledger.operators.invoices import month_end_balances
from arledger.operators.staging import flatten_ar_records
from arledger.sources.keyed_table import merge_latest, read_keyed
from arledger.sources.stage import parsed_arrays, parsed_lines, stage_files, stage_lines


def test_a_line_is_exactly_one_object(spark):
    lines = ['{"a":1}', '{"a":1} garbage', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},', '{"a":1},{"b":2}', ' {"a":[1,"]"]}\t', "[1]"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no int, line string")
    found = parsed_lines(rows).where("raw IS NOT NULL").collect()
    assert sorted(r.line_no for r in found) == [0, 6]


def test_file_names_are_no_patterns(spark, tmp_path):
    names = ["a*.json", "ab.json", "{x}.json", "[b].json", "a?.json"]
    for name in names:
        (tmp_path / name).write_text('{"n":1}')
    files = stage_files(spark, str(tmp_path))
    assert sorted(r.filename for r in stage_lines(files).collect()) == sorted(names)
    assert sorted(r.filename for r in parsed_arrays(files).collect()) == sorted(names)


def test_a_moved_key_leaves_no_old_row(spark, tmp_path):
    target = os.path.join(tmp_path, "current")
    part = F.date_format("day", "yyyy-MM")
    for rows in ([(1, 1, dt.date(2024, 1, 5)), (2, 1, None)], [(1, 2, dt.date(2024, 2, 5)), (3, 1, None)], [(1, 2, dt.date(2024, 2, 5))]):
        merge_latest(spark, spark.createDataFrame(rows, "id int, version int, day date"), target, "id", "version", partition=part)
    assert sorted((r.id, r.version) for r in read_keyed(spark, target).collect()) == [(1, 2), (2, 1), (3, 1)]


def test_balances_before_the_first_month_end_count(spark):
    rows = [(1, dt.date(2023, 12, 20), dt.date(2024, 1, 31), Decimal(5))]
    found = month_end_balances(spark.createDataFrame(rows, "record_number int, as_of_date date, eom_date date, total_due_base decimal(18,2)"))
    assert [(r.open_invoices, r.due_base) for r in found.collect()] == [(1, Decimal(5))]


def test_flattened_dates_and_ids_are_written_in_full(spark):
    made = ['{"customer_id":7,"due_date":"2023-01-02"}', '{"customer_id":true,"due_date":"2023"}', '{"customer_id":12.7,"due_date":"2023-01"}']
    rows = spark.createDataFrame([("f", x) for x in made], "filename string, line string").select("filename", F.parse_json("line").alias("raw"))
    assert [(r.customer_id, r.due_date) for r in flatten_ar_records(rows).collect()] == [(7, dt.date(2023, 1, 2)), (None, None), (None, None)]
