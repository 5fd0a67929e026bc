"""Rules on text that is almost right: JSON with something after it, values with a line end after them."""

from __future__ import annotations

import pytest

from chartlake import session
from chartlake.functions import columns as C
from chartlake.plans import ingest, snapshot_reports
from chartlake.sources import tables
from conftest import tables_dir
from pyspark.sql import functions as F

# Documents made up for the test, most of them damaged on purpose.
DOCUMENTS = {
    '{"items": [1]}': True,
    ' {"items": []} \n': True,
    '{"a": 1, "a": 2}': True,
    '{"items": []} garbage': False,
    '{"items": []} {"items": []}': False,
    '{"items": []}, {"items": []}': False,
    '{"items": []}]': False,
    '{"items": []}}': False,
    '{"items": [': False,
    "[1]": False,
    "": False,
}


def test_only_one_complete_object_is_read(spark):
    session.prepare(spark)
    rows = spark.createDataFrame(list(DOCUMENTS.items()), "text STRING, whole BOOLEAN")
    got = rows.select("text", C.json_object("text").isNotNull().alias("read"))
    assert {r.text: r.read for r in got.collect()} == DOCUMENTS


def test_the_last_of_repeated_keys_counts(spark):
    session.prepare(spark)
    row = spark.sql("""SELECT '{"a": 1, "a": 2}' AS text""").select(C.variant_text(C.json_object("text"), "$.a").alias("a")).first()
    assert row.a == "2"


def test_a_line_end_after_a_value_is_not_part_of_it(spark):
    rows = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("2024-01-01T00:00:00Z\n",)], "text STRING")
    assert [r.ok for r in rows.select(C.is_iso_utc("text").alias("ok")).collect()] == [True, False]
    ids = spark.createDataFrame([("abcdefghijk",), ("abcdefghijk\n",)], "id STRING")
    assert [r.ok for r in ids.select(F.col("id").rlike(C.VIDEO_ID_PATTERN).alias("ok")).collect()] == [True, False]


def test_no_gap_outside_the_tracked_days(spark):
    tracked = spark.sql("SELECT 'XX' AS region, DATE'2024-03-01' AS tracked_from, DATE'2024-03-02' AS tracked_until, true AS active")
    files = tables.snapshot_files(spark, tables_dir("sf0.001"))
    assert snapshot_reports.snapshot_gap_report(tracked, files, "2024-01-01", "2024-01-31").count() == 0
    assert snapshot_reports.snapshot_gap_report(tracked, files, "2024-01-01", "2024-03-31").count() == 2


def test_a_requested_day_without_a_readable_file_fails(spark, scratch):
    files = tables.snapshot_files(spark, tables_dir("sf0.001"))
    with pytest.raises(Exception, match="1999-01-01"):
        ingest.rerun_snapshot_days(spark, files, ingest.Lake(scratch), dates=["1999-01-01"])
