import datetime as dt

import pytest

from arledger.operators import audit as ops
from arledger.operators import runs as run_ops
from arledger.plans import audit as jobs
from tests.oracle import assert_same, duck_rows, normalize

CASES = [
    ("audit_log", jobs.audit_log, ops.AUDIT_LOG_SQL),
    ("audit_log_text_times", jobs.audit_log_text_times, ops.AUDIT_LOG_TEXT_TIMES_SQL),
    ("audit_rejected_requests", jobs.audit_rejected_requests, ops.AUDIT_REJECTED_REQUESTS_SQL),
    ("latest_run_per_job", jobs.latest_run_per_job, ops.LATEST_RUN_PER_JOB_SQL),
    ("job_run_summary", jobs.job_run_summary, run_ops.JOB_RUN_SUMMARY_SQL),
    ("job_failure_streaks", jobs.job_failure_streaks, run_ops.JOB_FAILURE_STREAKS_SQL),
    ("superseded_unfinished_runs", jobs.superseded_unfinished_runs,
     run_ops.SUPERSEDED_UNFINISHED_RUNS_SQL),
    ("run_state_daily_counts", jobs.run_state_daily_counts, run_ops.RUN_STATE_DAILY_COUNTS_SQL),
    ("feed_schedule_gaps", jobs.feed_schedule_gaps, run_ops.FEED_SCHEDULE_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_hand_sized_audit_cases(spark):
    # made-up run history and audit requests covering each message and reject reason
    runs = spark.createDataFrame([
        ("ok", 1, _ts("2024-01-01 00:00:00"), "failed", _ts("2024-01-01 00:01:00"), None),
        ("ok", 2, _ts("2024-01-08 00:00:00"), "success", _ts("2024-01-08 00:01:00"),
         _ts("2024-01-08 00:02:00.250000")),
        ("bad", 3, _ts("2024-01-08 00:00:00"), "failed", None, None),
        ("run", 4, _ts("2024-01-08 00:00:00"), "running", _ts("2024-01-08 00:00:01"), None),
        ("nul", 5, _ts("2024-01-08 00:00:00"), None, None, None),
        ("tie", 6, _ts("2024-01-08 00:00:00"), "failed", None, None),
        ("tie", 7, _ts("2024-01-08 00:00:00"), "success", None, None),
    ], "dag_id STRING, run_id BIGINT, logical_ts TIMESTAMP, state STRING, "
          "start_date TIMESTAMP, end_date TIMESTAMP")
    requests = spark.createDataFrame(
        [(j, "S3", "T", "d") for j in ("ok", "ok", "bad", "run", "nul", "tie", "", None, "none")],
        "dagId STRING, sourceTable STRING, destTable STRING, desc STRING")
    rows = ops.audit_records(requests, runs, text_times=True).collect()
    got = sorted((r.jobName, r.status, r.message, r.jobStartTime, r.jobEndTime) for r in rows)
    assert got == sorted([
        ("ok", "success", "DAG succeeded", "2024-01-08 00:01:00+00:00",
         "2024-01-08 00:02:00.250000+00:00"),
        ("ok", "success", "DAG succeeded", "2024-01-08 00:01:00+00:00",
         "2024-01-08 00:02:00.250000+00:00"),
        ("bad", "failed", "DAG failed", "None", "None"),
        ("run", "running", "DAG is in running state", "2024-01-08 00:00:01+00:00", "None"),
        ("nul", None, "DAG is in None state", "None", "None"),
        ("tie", "success", "DAG succeeded", "None", "None"),
    ])
    for r in rows:
        prefix, _, n = r.jobRunId.rpartition("_")
        assert prefix == r.jobName and 0 <= int(n) <= 100
    rejected = {(r.dagId, r.reason) for r in ops.rejected_requests(requests, runs).collect()}
    assert rejected == {("", "no job name"), (None, "no job name"), ("none", "no runs")}


def test_positions_cross_hour_buckets(spark):
    # one job, runs spread over three hours, failures spanning an hour boundary
    rows = [("j", i, _ts(f"2024-01-01 0{h}:{m:02d}:00"), st, None, None)
            for i, (h, m, st) in enumerate([(1, 0, "success"), (1, 50, "failed"), (2, 5, "failed"),
                                            (2, 30, "failed"), (3, 0, "running"),
                                            (3, 10, "failed")])]
    runs = spark.createDataFrame(rows, "dag_id STRING, run_id BIGINT, logical_ts TIMESTAMP, "
                                 "state STRING, start_date TIMESTAMP, end_date TIMESTAMP")
    pos = {r.run_id: r.pos for r in run_ops.run_positions(runs).collect()}
    assert pos == {i: i + 1 for i in range(6)}
    streak = run_ops.job_failure_streaks(runs).collect()[0]
    assert (streak.n_streaks, streak.longest_streak) == (2, 3)
    assert streak.streak_start == _ts("2024-01-01 01:50:00")
    stuck = {r.run_id: r.later_runs for r in run_ops.superseded_unfinished_runs(runs).collect()}
    assert stuck == {4: 1}


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in (
    "audit_log_text_times", "run_state_daily_counts", "feed_schedule_gaps", "job_run_summary")],
    ids=["text_times", "daily", "gaps", "summary"])
def test_results_do_not_depend_on_session_time_zone(spark, sf01, name, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = job(spark, sf01)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert normalize([tuple(r) for r in rows]) == normalize(duck_rows(sf01, sql))
