"""Approximate statistics and customer-name clusters over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arledger.operators import approx
from arledger.operators.clusters import name_clusters
from arledger.sources.tables import read_table


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_master", ["customerid", "inv_age", "term_days"])


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_master", ["customer_id", "customer_name", "region",
                                                       "country"])


def approx_payers_per_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_payers_per_country(_payments(spark, root), _customers(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_delay_quantiles(_payments(spark, root), _customers(spark, root))


def approx_top_late_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_late_customers(_payments(spark, root))


def sampled_late_share(spark: SparkSession, root: str) -> DataFrame:
    return approx.sampled_late_share(_payments(spark, root), _customers(spark, root))


def customer_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    return name_clusters(_customers(spark, root))


def agency_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted agency rating for paying customers the agency does not rate."""
    from arledger.operators.models import agency_rating_model as fit
    agency = read_table(spark, root, "agency_rating", ["customer_name", "rating"])
    customers = read_table(spark, root, "customer_master",
                           ["customer_id", "customer_name", "region", "sub_region"])
    return fit(_payments(spark, root), customers, agency)[0]


def late_payment_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each open invoice is paid after its due date."""
    from arledger.operators.models import late_payment_model as fit
    invoices = read_table(spark, root, "loaded_raw_data")
    customers = read_table(spark, root, "customer_master")
    return fit(invoices, customers)[0]
