"""Schemas of the tables the jobs read and write (Spark DDL strings)."""

from __future__ import annotations

PAYMENT_MASTER = (
    "customerid BIGINT, customername STRING, inv_age INT, term_days INT, "
    "age_weighted_amount DECIMAL(28,2), term_weighted_amount DECIMAL(28,2), "
    "transaction_amount_in_usd DECIMAL(18,2), before_due INT")

CUSTOMER_MASTER = (
    "customer_id BIGINT, customer_name STRING, region STRING, sub_region STRING, "
    "country STRING")

AGENCY_RATING = "customer_name STRING, rating STRING"

RATING_MASTER = (
    "customerid BIGINT, customer_name STRING, region STRING, sub_region STRING, "
    "country STRING, sys_rating DOUBLE, global_rating STRING, rating_bucket STRING")

JOB_RUNS = (
    "dag_id STRING, run_id BIGINT, logical_ts TIMESTAMP, state STRING, "
    "start_date TIMESTAMP, end_date TIMESTAMP")

AUDIT_REQUESTS = "dagId STRING, sourceTable STRING, destTable STRING, desc STRING"

# The audit log keeps the mixed-case column spelling of the warehouse table.
AUDIT_LOG_COLUMNS = ("sourceTableName", "DestinationTableName", "jobRunId", "jobName",
                     "status", "message", "jobStartTime", "jobEndTime", "desc")

MANIFEST = "filename STRING, uploadtime TIMESTAMP, isflattened BOOLEAN"

MANIFEST_HISTORY = ("manifest_table STRING, filename STRING, uploadtime TIMESTAMP, "
                    "isflattened BOOLEAN")

# Raw invoice rows: 25 fields bound by position, in this order.
LOADED_RAW_DATA_FIELDS = (
    ("as_of_date", "DATE"), ("eom_date", "DATE"), ("created_at_entity_id", "STRING"),
    ("customer_id", "BIGINT"), ("record_number", "BIGINT"), ("invoice_number", "STRING"),
    ("reference_number", "STRING"), ("document_name", "STRING"), ("description", "STRING"),
    ("state", "STRING"), ("invoice_date", "DATE"), ("gl_posting_date", "DATE"),
    ("due_date", "DATE"), ("date_fully_paid", "DATE"), ("when_modified", "TIMESTAMP"),
    ("base_currency", "STRING"), ("transaction_currency", "STRING"),
    ("total_transaction_amount", "DECIMAL(18,2)"), ("total_amount", "DECIMAL(18,2)"),
    ("total_paid", "DECIMAL(18,2)"), ("total_due", "DECIMAL(18,2)"),
    ("revised_due_date", "DATE"), ("total_amount_base", "DECIMAL(18,2)"),
    ("total_paid_base", "DECIMAL(18,2)"), ("total_due_base", "DECIMAL(18,2)"),
)
LOADED_RAW_DATA_COLUMNS = tuple(name for name, _ in LOADED_RAW_DATA_FIELDS)
LOADED_RAW_DATA = ", ".join(f"{n} {t}" for n, t in LOADED_RAW_DATA_FIELDS)

# Customer records in the customer feed and payment records in the payment feed.
CUSTOMER_RECORD_FIELDS = (("customer_id", "BIGINT"), ("customer_name", "STRING"),
                          ("region", "STRING"), ("sub_region", "STRING"),
                          ("country", "STRING"))
PAYMENT_RECORD_FIELDS = (("customerid", "BIGINT"), ("customername", "STRING"),
                         ("inv_age", "INT"), ("term_days", "INT"),
                         ("age_weighted_amount", "DECIMAL(28,2)"),
                         ("term_weighted_amount", "DECIMAL(28,2)"),
                         ("transaction_amount_in_usd", "DECIMAL(18,2)"),
                         ("before_due", "INT"))

STAGING = "filename STRING, uploadtime TIMESTAMP, raw VARIANT"
