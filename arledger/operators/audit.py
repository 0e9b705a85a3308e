"""Pipeline audit: turn audit requests and run history into audit-log rows.

A request names a job (``dagId``) plus source, destination and description.
It yields one audit row describing that job's latest run, where "latest" is
the greatest ``logical_ts`` and, on a tie, the greatest ``run_id``.  Requests
without a job name or whose job has no runs write nothing;
``rejected_requests`` lists them with the reason.

The latest run per job is an aggregate (max over a struct of the ordering keys
and the run's fields), so every map task reduces its runs to one row per job
before the shuffle, however many runs one job has.  The request side is then
joined with one row per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions import audit_message, audit_run_id, python_time_text
from arledger.schemas import AUDIT_LOG_COLUMNS

RUN_COLUMNS = ("dag_id", "run_id", "logical_ts", "state", "start_date", "end_date")


def latest_run_per_job(runs: DataFrame) -> DataFrame:
    """One row per dag_id: its run with the greatest (logical_ts, run_id)."""
    latest = (runs.groupBy("dag_id")
              .agg(F.max(F.struct("logical_ts", "run_id", "state", "start_date", "end_date"))
                   .alias("r")))
    return latest.select("dag_id", "r.run_id", "r.logical_ts", "r.state", "r.start_date",
                         "r.end_date")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that name a job; NULL and empty names write nothing."""
    return requests.where(F.col("dagId").isNotNull() & (F.col("dagId") != ""))


def requests_with_latest_run(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid requests joined with their job's latest run (inner: jobs without runs drop)."""
    latest = latest_run_per_job(runs)
    return valid_requests(requests).join(latest, F.col("dagId") == F.col("dag_id"), "inner")


def latest_run_messages(runs: DataFrame) -> DataFrame:
    """Each job's latest run with the audit message its state produces."""
    return latest_run_per_job(runs).withColumn("message", audit_message("state"))


def audit_records(requests: DataFrame, runs: DataFrame, text_times: bool = False) -> DataFrame:
    """Audit rows for each request whose job has runs, in the audit log's column order.

    With ``text_times`` the start and end times are written as text the way
    Python prints an aware UTC datetime, with 'None' for a missing time.
    """
    joined = requests_with_latest_run(requests, runs)
    start, end = F.col("start_date"), F.col("end_date")
    if text_times:
        start, end = python_time_text(start), python_time_text(end)
    return joined.select(
        F.col("sourceTable").alias("sourceTableName"),
        F.col("destTable").alias("DestinationTableName"),
        audit_run_id(F.col("dagId"), F.col("run_id")).alias("jobRunId"),
        F.col("dagId").alias("jobName"),
        F.col("state").alias("status"),
        audit_message("state").alias("message"),
        start.alias("jobStartTime"),
        end.alias("jobEndTime"),
        F.col("desc"),
    ).select(*AUDIT_LOG_COLUMNS)


def rejected_requests(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Requests that write no audit row, with ``reason`` 'no job name' or 'no runs'."""
    jobs = runs.select(F.col("dag_id")).distinct()
    flagged = requests.join(jobs, requests.dagId == jobs.dag_id, "left")
    reason = (F.when(F.col("dagId").isNull() | (F.col("dagId") == ""), F.lit("no job name"))
              .when(F.col("dag_id").isNull(), F.lit("no runs")))
    return (flagged.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("dagId", "sourceTable", "destTable", "desc", "reason"))


_RUN_SUFFIX = "cast(('0x' || substr(md5(cast(l.run_id as varchar)), 1, 8)) as ubigint) % 101"

_AUDIT_FROM = """
with latest as (
    select * from (
        select *, row_number() over (partition by dag_id order by logical_ts desc, run_id desc) rn
        from job_runs) where rn = 1)
select r.sourceTable as sourceTableName, r.destTable as DestinationTableName,
       r.dagId || '_' || cast({suffix} as varchar) as jobRunId,
       r.dagId as jobName, l.state as status,
       case when l.state = 'success' then 'DAG succeeded'
            when l.state = 'failed' then 'DAG failed'
            else 'DAG is in ' || coalesce(l.state, 'None') || ' state' end as message,
       {start} as jobStartTime, {end} as jobEndTime, r."desc"
from audit_requests r join latest l on r.dagId = l.dag_id
where r.dagId <> ''
"""


def _duck_text(col: str) -> str:
    return (f"case when {col} is null then 'None' else strftime({col}, '%Y-%m-%d %H:%M:%S') || "
            f"case when epoch_us({col}) % 1000000 = 0 then '' "
            f"else '.' || lpad(cast(epoch_us({col}) % 1000000 as varchar), 6, '0') end "
            f"|| '+00:00' end")


AUDIT_LOG_SQL = _AUDIT_FROM.format(suffix=_RUN_SUFFIX, start="l.start_date", end="l.end_date")

AUDIT_LOG_TEXT_TIMES_SQL = _AUDIT_FROM.format(
    suffix=_RUN_SUFFIX, start=_duck_text("l.start_date"), end=_duck_text("l.end_date"))

LATEST_RUN_PER_JOB_SQL = """
select dag_id, run_id, logical_ts, state, start_date, end_date from (
    select *, row_number() over (partition by dag_id order by logical_ts desc, run_id desc) rn
    from job_runs) where rn = 1
"""

AUDIT_REJECTED_REQUESTS_SQL = """
select dagId, sourceTable, destTable, "desc",
       case when dagId is null or dagId = '' then 'no job name' else 'no runs' end as reason
from audit_requests r
where dagId is null or dagId = ''
   or not exists (select 1 from job_runs j where j.dag_id = r.dagId)
"""

VALID_AUDIT_REQUESTS_SQL = "select * from audit_requests where dagId <> ''"

LATEST_RUN_MESSAGES_SQL = """
select dag_id, run_id, logical_ts, state, start_date, end_date,
       case when state = 'success' then 'DAG succeeded' when state = 'failed' then 'DAG failed'
            else 'DAG is in ' || coalesce(state, 'None') || ' state' end as message
from (select *, row_number() over (partition by dag_id order by logical_ts desc, run_id desc) rn
      from job_runs) where rn = 1
"""

REQUESTS_WITH_LATEST_RUN_SQL = """
select r.*, l.dag_id, l.run_id, l.logical_ts, l.state, l.start_date, l.end_date
from audit_requests r
join (select * from (select *, row_number() over (partition by dag_id
                                                  order by logical_ts desc, run_id desc) rn
                     from job_runs) where rn = 1) l on r.dagId = l.dag_id
where r.dagId <> ''
"""
