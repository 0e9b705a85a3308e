"""The weekly run over all three feeds, from staged files to the credit report.

Every step can be repeated.  A run that stopped anywhere is simply started again: loads skip what is
committed, and the tables made from the staging tables are rebuilt and replaced in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.feeds import AR, CUSTOMER, FEEDS, PAYMENT
from arledger.operators import staging as staging_ops
from arledger.operators.feed_history import CUSTOMER_VALUES, current_customers, customer_versions, latest_records
from arledger.operators.manifest import files_for_manifests, mark_flattened
from arledger.operators.rating import scored_customers
from arledger.plans.ingest import Warehouse, ingest_feed
from arledger.sources.tables import replace


def _typed(wh: Warehouse, feed, fields) -> DataFrame:
    """A feed's staged records with typed columns and their place in the stage."""
    return staging_ops.typed_records(wh.read_records(feed), fields, "uploadtime", "line_no")


def refresh_customers(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Rebuild the customer history and the customer master; returns both."""
    history, master = os.path.join(wh.root, "customer_history"), os.path.join(wh.root, "customer_master")
    replace(customer_versions(_typed(wh, CUSTOMER, staging_ops.CUSTOMER_RECORD_FIELDS)), history)
    versions = wh.spark.read.parquet(history)
    replace(current_customers(versions), master)
    return versions, wh.spark.read.parquet(master)


def refresh_invoices(wh: Warehouse) -> DataFrame:
    """Rebuild the table of current invoices."""
    path = os.path.join(wh.root, "current_invoices")
    records = _typed(wh, AR, staging_ops.LOADED_RAW_DATA_FIELDS)
    replace(latest_records(records, "record_number", "as_of_date").drop("uploadtime", "filename", "line_no"), path)
    return wh.spark.read.parquet(path)


def flag_flattened(wh: Warehouse) -> None:
    """Flag the manifest rows of every file whose records are in the staging tables."""
    for feed in FEEDS:
        loaded = wh.read_state(feed).where("status = 'loaded'")
        rows = wh.manifests.read(feed.manifest_table).withColumn("manifest_table", F.lit(feed.manifest_table))
        wh.manifests.replace(feed.manifest_table, mark_flattened(rows, files_for_manifests(loaded)).checkpoint())


def credit_report(invoices: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Each customer's open receivables beside its rating, for ids found in any of the three tables."""
    is_open = F.coalesce(F.col("total_due_base") != 0, F.lit(False))
    owed = invoices.groupBy("customer_id").agg(
        F.count(F.when(is_open, 1)).alias("open_invoices"),
        F.coalesce(F.sum(F.when(is_open, F.col("total_due_base"))), F.lit(0)).cast("decimal(28,2)").alias("due_base"))
    scores = scored_customers(payments).withColumnRenamed("customerid", "customer_id")
    out = customers.join(owed, "customer_id", "full_outer").join(scores, "customer_id", "full_outer")
    return out.where("customer_id IS NOT NULL").select(
        "customer_id", *CUSTOMER_VALUES, F.coalesce("open_invoices", F.lit(0)).cast("bigint").alias("open_invoices"),
        F.coalesce("due_base", F.lit(0)).cast("decimal(28,2)").alias("due_base"), "sys_rating", "rating_bucket")


def weekly_credit_report(spark: SparkSession, stage_root: str, wh: Warehouse) -> DataFrame:
    """Load all feeds, rebuild current invoices and customers, and report on every customer."""
    for feed in FEEDS:
        ingest_feed(spark, stage_root, feed, wh)
    invoices, (_, customers) = refresh_invoices(wh), refresh_customers(wh)
    flag_flattened(wh)
    return credit_report(invoices, customers, _typed(wh, PAYMENT, staging_ops.PAYMENT_RECORD_FIELDS))
