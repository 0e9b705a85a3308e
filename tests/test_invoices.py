import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arledger.operators import invoices as ops
from arledger.plans import invoices as jobs
from arledger.sources.keyed_table import read_keyed
from tests.oracle import assert_same, normalize, spark_rows

CASES = [
    ("invoice_latest_snapshot", jobs.invoice_latest_snapshot, ops.INVOICE_LATEST_SNAPSHOT_SQL),
    ("open_receivables_by_customer", jobs.open_receivables_by_customer,
     ops.OPEN_RECEIVABLES_BY_CUSTOMER_SQL),
    ("ar_aging_report", jobs.ar_aging_report, ops.AR_AGING_REPORT_SQL),
    ("invoice_quality_check", jobs.invoice_quality_check, ops.INVOICE_QUALITY_CHECK_SQL),
    ("currency_exposure", jobs.currency_exposure, ops.CURRENCY_EXPOSURE_SQL),
    ("invoice_state_transitions", jobs.invoice_state_transitions,
     ops.INVOICE_STATE_TRANSITIONS_SQL),
    ("month_end_balances", jobs.month_end_balances, ops.MONTH_END_BALANCES_SQL),
    ("paid_late_invoices", jobs.paid_late_invoices, ops.PAID_LATE_INVOICES_SQL),
    ("duplicate_invoice_rows", jobs.duplicate_invoice_rows, ops.DUPLICATE_INVOICE_ROWS_SQL),
    ("out_of_order_modifications", jobs.out_of_order_modifications,
     ops.OUT_OF_ORDER_MODIFICATIONS_SQL),
    ("exposure_by_rating_bucket", jobs.exposure_by_rating_bucket,
     ops.EXPOSURE_BY_RATING_BUCKET_SQL),
    ("invoice_batch_shape", jobs.invoice_batch_shape, ops.INVOICE_BATCH_SHAPE_SQL),
    ("invoice_batch_append", jobs.invoice_batch_append, ops.INVOICE_BATCH_APPEND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_empty_batch_shape_is_zero(spark):
    empty = spark.createDataFrame([], "a INT, b STRING")
    assert [tuple(r) for r in ops.batch_shape(empty).collect()] == [(0, 2)]


def test_wrong_width_batch_writes_nothing(spark, tmp_path):
    narrow = spark.createDataFrame([(1, "x")], "a INT, b STRING")
    target = str(tmp_path / "raw")
    with pytest.raises(ValueError):
        jobs.append_invoice_batch(narrow, target)
    assert not (tmp_path / "raw").exists()


def test_batch_append_reports_size(spark, sf001, tmp_path):
    batch = spark.read.parquet(f"{sf001}/loaded_raw_data.parquet")
    n, width = jobs.append_invoice_batch(batch, str(tmp_path / "raw"))
    assert (n, width) == (batch.count(), 25)


def test_upsert_equals_latest_snapshot_and_is_rerunnable(spark, sf01, tmp_path):
    rows = spark.read.parquet(f"{sf01}/loaded_raw_data.parquet")
    early = rows.where("as_of_date < date'2023-01-01'")
    late = rows.where("as_of_date >= date'2023-01-01'")
    target = str(tmp_path / "current")
    jobs.merge_invoice_batch(spark, late, target)
    jobs.merge_invoice_batch(spark, early, target)   # older batch arrives last
    jobs.merge_invoice_batch(spark, late, target)    # replayed batch
    got = normalize(spark_rows(read_keyed(spark, target).select(*jobs.UPSERT_COLUMNS)))
    want = normalize(spark_rows(ops.latest_snapshot(rows, list(jobs.UPSERT_COLUMNS))))
    assert got == want


def test_month_end_balances_brute_force(spark):
    d = dt.date
    rows = [  # made-up snapshots: record, as_of, due_base
        (1, d(2023, 1, 5), 10), (1, d(2023, 3, 2), 0), (2, d(2023, 2, 28), 5),
        (2, d(2023, 2, 28), 5), (3, d(2023, 1, 10), 7), (3, d(2023, 1, 20), 8),
    ]
    schema = "record_number BIGINT, as_of_date DATE, total_due_base DECIMAL(18,2)"
    df = spark.createDataFrame([(r, a, Decimal(v)) for r, a, v in rows], schema)
    df = df.selectExpr("*", "last_day(as_of_date) as eom_date")
    got = {r.eom_date: (r.open_invoices, float(r.due_base))
           for r in ops.month_end_balances(df).collect()}
    want = {}
    for m in (d(2023, 1, 31), d(2023, 2, 28), d(2023, 3, 31)):
        latest = {}
        for rec, asof, due in sorted(set(rows), key=lambda x: x[1]):
            if asof <= m:
                latest[rec] = due
        open_ = [v for v in latest.values() if v != 0]
        want[m] = (len(open_), float(sum(open_)))
    assert got == want


def test_merge_moves_a_key_whose_partition_changes(spark, tmp_path):
    from arledger.sources import keyed_table
    # made-up rows: key 1 is re-dated into another month by its later version
    schema = "k BIGINT, v INT, month STRING, payload STRING"
    first = spark.createDataFrame([(1, 1, "2023-01", "a"), (2, 1, "2023-01", "b")], schema)
    second = spark.createDataFrame([(1, 2, "2023-03", "c")], schema)
    target = str(tmp_path / "t")
    for batch in (first, second, second):
        keyed_table.merge_latest(spark, batch, target, key="k", version="v",
                                 partition=F.col("month"))
    got = sorted(tuple(r) for r in spark.read.parquet(target)
                 .select("k", "v", "payload", "part").collect())
    assert got == [(1, 2, "c", "2023-03"), (2, 1, "b", "2023-01")]
