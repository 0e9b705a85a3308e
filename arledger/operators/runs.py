"""Run-history analytics: outcomes, failure streaks, stuck runs and schedule gaps.

A job's runs are ordered by ``logical_ts`` then ``run_id``.  Per-job counts are
plain aggregates (partial on the map side); the order-dependent measures use
positions built per (job, hour), so no window holds all runs of one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.feeds import FEEDS
from arledger.functions import utc_date

FINISHED_STATES = ("success", "failed", "skipped", "upstream_failed")


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c))


def job_run_summary(runs: DataFrame) -> DataFrame:
    """Per job: runs by outcome, unfinished runs, durations and logical-time span."""
    duration = F.when(F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
                      (_micros("end_date") - _micros("start_date")).cast("double") / 1e6)
    return (runs.groupBy("dag_id")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count(F.when(F.col("state") == "success", 1)).alias("n_success"),
                 F.count(F.when(F.col("state") == "failed", 1)).alias("n_failed"),
                 F.count(F.when(F.col("end_date").isNull(), 1)).alias("n_unfinished"),
                 F.avg(duration).alias("avg_duration_s"),
                 F.max(duration).alias("max_duration_s"),
                 F.min("logical_ts").alias("first_logical_ts"),
                 F.max("logical_ts").alias("last_logical_ts")))


def _bucket() -> F.Column:
    return F.date_trunc("hour", "logical_ts")


def run_positions(runs: DataFrame, name: str = "pos", flag: str | None = None) -> DataFrame:
    """Add each run's 1-based position in its job's (logical_ts, run_id) order.

    The position is the number of the job's runs in earlier hours (from a
    small per-job, per-hour count table and a running sum over it) plus the
    run's rank within its own hour.  No window ever holds all of one job's
    runs, so a job with a large share of the history is spread over as many
    tasks as it has hours.  With ``flag`` (a boolean column), ``<name>_flag``
    also gives each flagged run its position among the job's flagged runs.
    """
    bucketed = runs.withColumn("_b", _bucket())
    is_flag = F.col(flag).cast("int") if flag else F.lit(0)
    counts = bucketed.groupBy("dag_id", "_b").agg(F.count(F.lit(1)).alias("_c"),
                                                   F.sum(is_flag).alias("_cf"))
    earlier = (Window.partitionBy("dag_id").orderBy("_b")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("dag_id", "_b",
                            F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
                            F.coalesce(F.sum("_cf").over(earlier), F.lit(0)).alias("_before_f"))
    in_hour = (Window.partitionBy("dag_id", "_b").orderBy("logical_ts", "run_id")
               .rowsBetween(Window.unboundedPreceding, 0))
    out = (bucketed.withColumn("_local", F.count(F.lit(1)).over(in_hour))
           .withColumn("_local_f", F.sum(is_flag).over(in_hour))
           .join(offsets, ["dag_id", "_b"])
           .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint")))
    if flag:
        out = out.withColumn(f"{name}_flag", (F.col("_before_f") + F.col("_local_f"))
                             .cast("bigint"))
    return out.drop("_b", "_local", "_local_f", "_before", "_before_f")


def job_failure_streaks(runs: DataFrame) -> DataFrame:
    """Per job with failures: number of failed streaks, the longest and when it began.

    Gaps and islands: within a job, the difference between a run's position
    among all runs and its position among failed runs is constant along a
    streak of consecutive failures, so it identifies the streak.  Both
    positions come from one ``run_positions`` pass.
    """
    failed = F.coalesce(F.col("state") == "failed", F.lit(False))
    positioned = run_positions(runs.select("dag_id", "run_id", "logical_ts",
                                           failed.alias("failed")), flag="failed")
    streak_rows = (positioned.where("failed")
                   .withColumn("streak", F.col("pos") - F.col("pos_flag")))
    streaks = (streak_rows.groupBy("dag_id", "streak")
               .agg(F.count(F.lit(1)).alias("length"), F.min("pos").alias("first_pos"),
                    F.min_by("logical_ts", "pos").alias("start")))
    best = F.min(F.struct((-F.col("length")).alias("neg_len"), F.col("first_pos"),
                          F.col("start")))
    per_job = streaks.groupBy("dag_id").agg(F.count(F.lit(1)).alias("n_streaks"),
                                           best.alias("b"))
    return per_job.select("dag_id", "n_streaks",
                          (-F.col("b.neg_len")).cast("bigint").alias("longest_streak"),
                          F.col("b.start").alias("streak_start"))


def superseded_unfinished_runs(runs: DataFrame) -> DataFrame:
    """Unfinished runs for which the same job has a later run, with how many."""
    unfinished = F.col("end_date").isNull() & (
        F.col("state").isNull() | ~F.col("state").isin(*FINISHED_STATES))
    totals = runs.groupBy("dag_id").agg(F.count(F.lit(1)).alias("_total"))
    positioned = run_positions(runs.select("dag_id", "run_id", "state", "logical_ts",
                                           unfinished.alias("open")))
    ranked = (positioned.where("open").join(totals, "dag_id")
              .withColumn("later_runs", F.col("_total") - F.col("pos")))
    return (ranked.where(F.col("later_runs") > 0)
            .select("dag_id", "run_id", "state", "logical_ts", "later_runs"))


def run_state_daily_counts(runs: DataFrame) -> DataFrame:
    """Runs and distinct jobs per UTC logical date and state."""
    return (runs.groupBy(utc_date("logical_ts").alias("day"), "state")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.countDistinct("dag_id").alias("n_jobs")))


def feed_schedule_gaps(runs: DataFrame, jobs=tuple(f.job_name for f in FEEDS)) -> DataFrame:
    """Weekly slots, from each feed job's first to last run date, with no run that day."""
    feed_runs = runs.where(F.col("dag_id").isin(*jobs)).select(
        "dag_id", utc_date("logical_ts").alias("day"))
    span = feed_runs.groupBy("dag_id").agg(F.min("day").alias("first"),
                                           F.max("day").alias("last"))
    slots = span.select("dag_id", F.explode(
        F.sequence("first", "last", F.expr("interval 7 days"))).alias("missing_date"))
    seen = feed_runs.distinct()
    return slots.join(seen, (slots.dag_id == seen.dag_id) & (slots.missing_date == seen.day),
                      "left_anti")


JOB_RUN_SUMMARY_SQL = """
select dag_id, count(*) as n_runs,
       count(*) filter (where state = 'success') as n_success,
       count(*) filter (where state = 'failed') as n_failed,
       count(*) filter (where end_date is null) as n_unfinished,
       avg((epoch_us(end_date) - epoch_us(start_date)) / 1e6) as avg_duration_s,
       max((epoch_us(end_date) - epoch_us(start_date)) / 1e6) as max_duration_s,
       min(logical_ts) as first_logical_ts, max(logical_ts) as last_logical_ts
from job_runs group by dag_id
"""

JOB_FAILURE_STREAKS_SQL = """
with pos as (
    select dag_id, run_id, logical_ts, coalesce(state = 'failed', false) as failed,
           row_number() over (partition by dag_id order by logical_ts, run_id) as p
    from job_runs),
f as (
    select *, p - row_number() over (partition by dag_id order by p) as streak
    from pos where failed),
s as (
    select dag_id, streak, count(*) as len, min(p) as first_p, arg_min(logical_ts, p) as start
    from f group by dag_id, streak)
select dag_id, count(*) as n_streaks, max(len) as longest_streak,
       arg_min(start, (-len, first_p)) as streak_start
from s group by dag_id
"""

SUPERSEDED_UNFINISHED_RUNS_SQL = """
select dag_id, run_id, state, logical_ts, later_runs from (
    select *, count(*) over (partition by dag_id)
              - row_number() over (partition by dag_id order by logical_ts, run_id) as later_runs
    from job_runs)
where end_date is null
  and (state is null or state not in ('success', 'failed', 'skipped', 'upstream_failed'))
  and later_runs > 0
"""

RUN_STATE_DAILY_COUNTS_SQL = """
select cast(logical_ts as date) as day, state, count(*) as n_runs,
       count(distinct dag_id) as n_jobs
from job_runs group by 1, 2
"""

FEED_SCHEDULE_GAPS_SQL = """
with fr as (
    select dag_id, cast(logical_ts as date) as day from job_runs
    where dag_id in ('AR_DATA_TO_SNOWFLAKE', 'CUSTOMER_DATA_TO_SNOWFLAKE',
                     'PAYMENT_DATA_TO_SNOWFLAKE')),
span as (select dag_id, min(day) as first, max(day) as last from fr group by dag_id),
slots as (
    select dag_id, cast(unnest(generate_series(first, last, interval 7 day)) as date) as d
    from span)
select dag_id, d as missing_date from slots s
where not exists (select 1 from fr where fr.dag_id = s.dag_id and fr.day = s.d)
"""
