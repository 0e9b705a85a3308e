"""Audit and run-history jobs over a folder holding ``audit_requests`` and ``job_runs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arledger.operators import audit as ops
from arledger.operators import runs as run_ops
from arledger.session import fresh_dir
from arledger.sources.tables import append, read_table

REQUEST_COLUMNS = ("dagId", "sourceTable", "destTable", "desc")

AUDIT_LOG_SCHEMA = (
    "sourceTableName STRING, DestinationTableName STRING, jobRunId STRING, jobName STRING, "
    "status STRING, message STRING, jobStartTime TIMESTAMP, jobEndTime TIMESTAMP, desc STRING")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs", ops.RUN_COLUMNS)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_requests", REQUEST_COLUMNS)


def write_audit_log(requests: DataFrame, runs: DataFrame, audit_table: str) -> None:
    """Append one audit row per valid request to the audit log at ``audit_table``."""
    append(ops.audit_records(requests, runs), audit_table)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Append the audit rows for all requests to a new audit log and return its content."""
    target = fresh_dir(spark, "audit_log")
    write_audit_log(_requests(spark, root), _runs(spark, root), target)
    return spark.read.schema(AUDIT_LOG_SCHEMA).parquet(target)


def valid_audit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that name a job (NULL or empty names write nothing)."""
    return ops.valid_requests(_requests(spark, root))


def requests_with_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Each valid request with its job's latest run."""
    return ops.requests_with_latest_run(_requests(spark, root), _runs(spark, root))


def latest_run_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each job's latest run with its audit message."""
    return ops.latest_run_messages(_runs(spark, root))


def audit_records(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows for all requests, computed but not appended."""
    return ops.audit_records(_requests(spark, root), _runs(spark, root))


def audit_log_text_times(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows with start and end times as text, 'None' when missing."""
    return ops.audit_records(_requests(spark, root), _runs(spark, root), text_times=True)


def audit_rejected_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.rejected_requests(_requests(spark, root), _runs(spark, root))


def latest_run_per_job(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_run_per_job(_runs(spark, root))


def job_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.job_run_summary(_runs(spark, root))


def job_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.job_failure_streaks(_runs(spark, root))


def superseded_unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.superseded_unfinished_runs(_runs(spark, root))


def run_state_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.run_state_daily_counts(_runs(spark, root))


def feed_schedule_gaps(spark: SparkSession, root: str) -> DataFrame:
    return run_ops.feed_schedule_gaps(_runs(spark, root))
