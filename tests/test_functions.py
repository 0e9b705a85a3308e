import datetime as dt

from pyspark.sql import functions as F

from arledger.feeds import AR, AR_MANIFEST_PATTERN, PAYMENT
from arledger.functions import (audit_message, audit_run_id, file_extension, is_late, late_flag,
                                matches_whole, on_time_score, python_time_text, utc_week_start)


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_python_time_text(spark):
    rows = [(dt.datetime(2024, 1, 8, 0, 2, 0, 250000),), (dt.datetime(2024, 1, 8, 0, 2, 0),),
            (dt.datetime(2024, 1, 8, 0, 2, 0, 7),), (None,)]
    got = _one(spark, python_time_text("t"), rows, "t TIMESTAMP")
    assert got == ["2024-01-08 00:02:00.250000+00:00", "2024-01-08 00:02:00+00:00",
                   "2024-01-08 00:02:00.000007+00:00", "None"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        again = _one(spark, python_time_text("t"), rows, "t TIMESTAMP")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert again == got


def test_whole_path_patterns(spark):
    paths = ["a/ar_details_1.json", "ar_details_xjson", "ar_details_1.json.bak",
             "AR_DETAILS_1.json", "x/PAYMENT_DETAILS_2.json", "payment_details_2.json",
             "ar_details_1.json\n", None]
    rows = [(p,) for p in paths]
    ar = _one(spark, matches_whole("p", AR.load_pattern), rows, "p STRING")
    manifest = _one(spark, matches_whole("p", AR_MANIFEST_PATTERN), rows, "p STRING")
    pay = _one(spark, matches_whole("p", PAYMENT.load_pattern), rows, "p STRING")
    assert ar == [True, False, False, False, False, False, False, False]
    assert manifest == [True, True, False, False, False, False, False, False]
    assert pay == [False, False, False, False, True, False, False, False]


def test_file_extension(spark):
    rows = [("a/b.json",), ("a/b.json.bak",), ("a/ar_details_xjson",), ("dir.v2/file",)]
    assert _one(spark, file_extension("p"), rows, "p STRING") == [
        "JSON", "BAK", "A/AR_DETAILS_XJSON", "V2/FILE"]


def test_run_label_is_stable_and_in_range(spark):
    rows = [(i,) for i in range(0, 5000, 7)]
    labels = _one(spark, audit_run_id(F.lit("JOB"), F.col("r")), rows, "r BIGINT")
    again = _one(spark, audit_run_id(F.lit("JOB"), F.col("r")), rows, "r BIGINT")
    assert labels == again
    numbers = [int(x.rsplit("_", 1)[1]) for x in labels]
    assert all(0 <= n <= 100 for n in numbers) and len(set(numbers)) > 50


def test_audit_messages(spark):
    rows = [("success",), ("failed",), ("running",), (None,), ("up_for_retry",)]
    assert _one(spark, audit_message("s"), rows, "s STRING") == [
        "DAG succeeded", "DAG failed", "DAG is in running state", "DAG is in None state",
        "DAG is in up_for_retry state"]


def test_week_start_is_monday(spark):
    days = [dt.datetime(2024, 1, d, 23, 30) for d in range(1, 15)]
    got = _one(spark, utc_week_start("t"), [(d,) for d in days], "t TIMESTAMP")
    for d, w in zip(days, got):
        assert w.weekday() == 0 and 0 <= (d.date() - w).days < 7


def test_lateness_and_score(spark):
    rows = [(10, 30), (31, 30), (30, 30), (None, 30), (40, None)]
    assert _one(spark, late_flag(), rows, "inv_age INT, term_days INT") == [0, 1, 0, 0, 0]
    assert _one(spark, is_late(), rows, "inv_age INT, term_days INT") == [
        False, True, False, False, False]
    scores = _one(spark, on_time_score("n", "l"), [(4, 1), (3, 3), (7, 0)], "n BIGINT, l BIGINT")
    assert scores == [3.75, 0.0, 5.0]
