"""What the feeds' saved state tells: customer versions over time, and how long files wait for a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.feeds import FEEDS
from arledger.functions import utc_date, utc_week_start
from arledger.operators.staging import feed_of

CUSTOMER_VALUES = ("customer_name", "region", "sub_region", "country")


def latest_records(records: DataFrame, key: str, *first: str) -> DataFrame:
    """One record per non-NULL ``key``: the greatest by ``first``, then by file time, path and line."""
    order = [F.desc(c) for c in (*first, "uploadtime", "filename", "line_no")]
    known = records.where(F.col(key).isNotNull())
    return (known.withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
            .where("_place = 1").drop("_place"))


def customer_versions(records: DataFrame) -> DataFrame:
    """Which name and geography each customer had, and from when to when.

    ``records`` are the typed customer records with ``uploadtime``, ``filename`` and ``line_no``.  The
    order they were loaded in doesn't matter: a late file with an old time corrects the past.
    """
    place = F.struct("filename", "line_no")
    known = records.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "uploadtime").agg(
        F.max_by(F.struct(*CUSTOMER_VALUES), place).alias("v"))
    over_time = Window.partitionBy("customer_id").orderBy("uploadtime")
    changed = ~F.col("v").eqNullSafe(F.lag("v").over(over_time))
    starts = known.withColumn("changed", changed).where("changed")
    following = F.lead("uploadtime").over(over_time)
    return starts.select("customer_id", F.col("uploadtime").alias("valid_from"), following.alias("valid_to"),
                         following.isNull().alias("is_current"), "v.*")


def current_customers(versions: DataFrame) -> DataFrame:
    """The customer master: the current version of each customer."""
    return versions.where("is_current").select("customer_id", *CUSTOMER_VALUES)


def files_with_runs(status: DataFrame, runs: DataFrame) -> DataFrame:
    """Per loadable feed file: feed, filename, uploadtime and ``loaded_at``, the start of the run that
    loaded it, or NULL.

    A file is loaded by its job's first successful run that starts at or after the file's time.
    Runs are kept as one sorted list per job and day.  Each list serves the days since the job's
    run before it, so a file meets one or two lists, not all runs.
    """
    jobs = F.create_map(*[F.lit(x) for f in FEEDS for x in (f.job_name, f.key)])
    started = runs.where("state = 'success' AND start_date IS NOT NULL").select(
        jobs[F.col("dag_id")].alias("feed"), "start_date").where("feed IS NOT NULL")
    days = started.groupBy("feed", utc_date("start_date").alias("day")).agg(F.sort_array(F.collect_set("start_date")).alias("starts"))
    by_day = Window.partitionBy("feed").orderBy("day")
    lists = days.withColumn("after", F.lag(F.array_max("starts")).over(by_day))
    first = lists.where("after IS NULL").select("feed", F.array_min("starts").alias("first_start"))
    served = lists.select("feed", "starts", "after", F.explode(F.sequence(F.coalesce(utc_date("after"), F.col("day")), "day")).alias("day"))
    files = status.where("n_corrupt = 0").select(feed_of("filename").alias("feed"), "filename", "uploadtime").where("feed IS NOT NULL")
    files = files.withColumn("day", utc_date("uploadtime")).join(first, "feed", "left")
    fits = ((files.feed == served.feed) & (files.day == served.day) & (F.col("uploadtime") <= F.array_max("starts"))
            & (F.col("after").isNull() | (F.col("uploadtime") > F.col("after"))))
    found = F.array_min(F.filter("starts", lambda s: s >= F.col("uploadtime")))
    early = F.when(F.col("uploadtime") <= F.col("first_start"), F.col("first_start"))
    return files.join(served, fits, "left").select(files.feed, "filename", "uploadtime", F.coalesce(found, early).alias("loaded_at"))


def feed_load_latency(files: DataFrame) -> DataFrame:
    """Per feed and week: files, files still waiting, and the mean and greatest hours until the load."""
    hours = (F.unix_micros("loaded_at") - F.unix_micros("uploadtime")) / F.lit(3_600_000_000)
    return files.groupBy("feed", utc_week_start("uploadtime").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count(F.when(F.col("loaded_at").isNull(), 1)).alias("n_waiting"),
        F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours"))
