"""Invoice jobs over a folder holding ``loaded_raw_data`` (and the master tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.operators import invoices as ops
from arledger.operators import credit_risk, receivables
from arledger.schemas import LOADED_RAW_DATA, LOADED_RAW_DATA_COLUMNS
from arledger.session import fresh_dir
from arledger.sources import keyed_table
from arledger.sources.tables import append, append_counted, read_table

UPSERT_COLUMNS = ("record_number", "as_of_date", "customer_id", "state", "when_modified",
                  "date_fully_paid", "total_amount", "total_paid", "total_due", "total_due_base")


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loaded_raw_data", LOADED_RAW_DATA_COLUMNS)


def invoice_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_snapshot(_invoices(spark, root))


def open_receivables_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return ops.open_receivables_by_customer(_invoices(spark, root))


def ar_aging_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.ar_aging_report(_invoices(spark, root))


def quarantine_invalid_invoices(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Write every failing snapshot with its check name to ``quarantine``; return it."""
    customers = read_table(spark, root, "customer_master", ["customer_id"])
    failures = ops.invoice_quality_check(_invoices(spark, root), customers)
    append(failures, quarantine)
    return spark.read.schema("record_number BIGINT, as_of_date DATE, check_name STRING") \
        .parquet(quarantine)


def invoice_quality_check(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_invalid_invoices(spark, root, fresh_dir(spark, "invoice_quarantine"))


def currency_exposure(spark: SparkSession, root: str) -> DataFrame:
    return ops.currency_exposure(_invoices(spark, root))


def invoice_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    return ops.invoice_state_transitions(_invoices(spark, root))


def month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    return ops.month_end_balances(_invoices(spark, root))


def paid_late_invoices(spark: SparkSession, root: str) -> DataFrame:
    return ops.paid_late_invoices(_invoices(spark, root))


def duplicate_invoice_rows(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_invoice_rows(_invoices(spark, root))


def out_of_order_modifications(spark: SparkSession, root: str) -> DataFrame:
    return ops.out_of_order_modifications(_invoices(spark, root))


def exposure_by_rating_bucket(spark: SparkSession, root: str) -> DataFrame:
    payments = read_table(spark, root, "payment_master", ["customerid", "inv_age", "term_days"])
    return ops.exposure_by_rating_bucket(_invoices(spark, root), payments)


def credit_application(spark: SparkSession, root: str) -> DataFrame:
    return receivables.credit_application(_invoices(spark, root))


def receivables_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return receivables.receivables_dashboard(
        _invoices(spark, root), read_table(spark, root, "customer_master", ["customer_id", "region", "sub_region", "country"]))


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    return credit_risk.customer_statements(_invoices(spark, root))


def cash_forecast(spark: SparkSession, root: str) -> DataFrame:
    payments = read_table(spark, root, "payment_master", ["customerid", "inv_age", "term_days"])
    return credit_risk.cash_forecast(_invoices(spark, root), payments)


def bad_debt_provision(spark: SparkSession, root: str) -> DataFrame:
    return credit_risk.bad_debt_provision(_invoices(spark, root))


def rating_backtest(spark: SparkSession, root: str) -> DataFrame:
    return credit_risk.rating_backtest(_invoices(spark, root))


def payment_master_from_invoices(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_rows_from_invoices(_invoices(spark, root))


def invoice_batch_shape(spark: SparkSession, root: str) -> DataFrame:
    return ops.batch_shape(_invoices(spark, root))


def append_invoice_batch(batch: DataFrame, target: str) -> tuple[int, int]:
    """Check the batch's width, bind it by position and append it to ``target`` in one job.

    Returns (rows appended, width).
    """
    return append_counted(ops.bind_invoice_batch(batch), target), len(batch.columns)


def invoice_batch_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the raw invoice rows as one positional batch to a new table; return the table."""
    target = fresh_dir(spark, "loaded_raw_data")
    append_invoice_batch(_invoices(spark, root), target)
    return spark.read.schema(LOADED_RAW_DATA).parquet(target)


def invoice_month() -> F.Column:
    """Where an invoice is stored: the month of its invoice date.

    New snapshots concern recent invoices, so a weekly batch touches a few
    recent months and the merge rewrites only those.
    """
    return F.date_format("invoice_date", "yyyy-MM")


def merge_invoice_batch(spark: SparkSession, batch: DataFrame, target: str,
                        columns=UPSERT_COLUMNS) -> None:
    """Merge a batch of invoice snapshots into the current-invoice table at ``target``."""
    keyed_table.merge_latest(spark, batch, target, key="record_number", version="as_of_date",
                             columns=columns, partition=invoice_month())
