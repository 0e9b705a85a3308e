"""Feed ingestion: manifest registration, incremental loads and the weekly feed job.

Warehouse layout under one root folder:

- ``staging/<STAGING_TABLE>/load=<id>/``  records of one load (raw variant)
- ``loaded/<FEED>/load=<id>/``            files the load handled, loaded or rejected (with the
                                          first unparsable line): the saved state and the
                                          quarantine list
- ``commits/<FEED>/``                     one row per finished load
- ``manifest/<MANIFEST_TABLE>/``          manifest rows
- ``job_runs/``, ``audit_log/``           run history of these jobs and their audit rows

An incremental load lists the stage, keeps the feed's files whose (path,
modification time) the saved state lacks, and reads only those.  The list of
files is a table throughout: it is made in tasks, joined with the saved state
and never collected.  Each load writes to folders of its own.  They count once
the load's row is in ``commits``, the last thing it writes, so a load that
stopped before that is as good as absent and its files are loaded by the next
one.  Run one load of a feed at a time: two at once would both load the same
new files.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.feeds import FEEDS, STAGE_SOURCE_LABEL, Feed, feed_by_key
from arledger.functions import matches_whole
from arledger.operators import audit as audit_ops
from arledger.operators.manifest import ManifestStore, manifest_pattern
from arledger.schemas import JOB_RUNS
from arledger.sources.stage import (file_status, loadable_records, parsed_arrays, parsed_lines,
                                    stage_files, stage_lines)
from arledger.sources.tables import append, append_counted, read_or_empty

STATE_SCHEMA = ("filename STRING, uploadtime TIMESTAMP, status STRING, n_records BIGINT, "
                "first_bad_line BIGINT, bad_lines BIGINT, load STRING")
STAGING_SCHEMA = "filename STRING, uploadtime TIMESTAMP, line_no BIGINT, raw VARIANT, load STRING"
COMMIT_SCHEMA = "run BIGINT, load STRING, n_rows BIGINT, committed TIMESTAMP"


class Warehouse:
    """Paths of the tables the ingestion jobs write, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def staging(self, feed: Feed) -> str:
        return os.path.join(self.root, "staging", feed.staging_table)

    def state(self, feed: Feed) -> str:
        return os.path.join(self.root, "loaded", feed.key)

    @property
    def manifests(self) -> ManifestStore:
        return ManifestStore(self.spark, os.path.join(self.root, "manifest"))

    @property
    def job_runs(self) -> str:
        return os.path.join(self.root, "job_runs")

    @property
    def audit_log(self) -> str:
        return os.path.join(self.root, "audit_log")

    def _commits(self, feed: Feed) -> str:
        return os.path.join(self.root, "commits", feed.key)

    def loads(self, feed: Feed) -> DataFrame:
        """One row per finished load: run (from 1), load, n_rows, committed."""
        return read_or_empty(self.spark, self._commits(feed), COMMIT_SCHEMA)

    def commit(self, feed: Feed, load: str, n_rows: int) -> None:
        run = (self.loads(feed).agg(F.max("run")).first()[0] or 0) + 1
        row = [(run, load, n_rows, _dt.datetime.now(_dt.timezone.utc))]
        append(self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1), self._commits(feed))

    def _finished(self, feed: Feed, path: str, schema: str) -> DataFrame:
        """Rows that finished loads wrote to ``path``; other folders there are not read."""
        loads = [r["load"] for r in self.loads(feed).select("load").collect()]
        return read_or_empty(self.spark, path, schema).where(F.col("load").isin(loads))

    def read_state(self, feed: Feed) -> DataFrame:
        """Every file a finished load handled, with its status."""
        return self._finished(feed, self.state(feed), STATE_SCHEMA)

    def read_records(self, feed: Feed) -> DataFrame:
        """Staging rows of finished loads: filename, uploadtime, line_no, raw."""
        return self._finished(feed, self.staging(feed), STAGING_SCHEMA).drop("load")

    def read_staging(self, feed: Feed) -> DataFrame:
        return self.read_records(feed).drop("line_no")

    def read_quarantine(self, feed: Feed) -> DataFrame:
        """Files the loads rejected for an unparsable line, with where the first one is."""
        return (self.read_state(feed).where(F.col("status") == "rejected")
                .select("filename", "uploadtime", "first_bad_line", "bad_lines", "load"))


#: JSON Lines (one record per line), or one JSON array of records per file.
LAYOUTS = {"lines": lambda files: parsed_lines(stage_lines(files)), "array": parsed_arrays}


@dataclass
class StageRead:
    """Staged files, read and parsed once: their status and the records that may be loaded."""

    status: DataFrame
    records: DataFrame


@contextmanager
def reading(files: DataFrame, layout: str = "lines") -> Iterator[StageRead]:
    """Read the files; their parsed lines are kept, on disk if need be, until the block ends."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown file layout {layout!r}; expected one of {', '.join(LAYOUTS)}")
    lines = LAYOUTS[layout](files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = file_status(files, lines).checkpoint()
        yield StageRead(status, loadable_records(lines, status))
    finally:
        lines.unpersist()


def pending_files(wh: Warehouse, feed: Feed, files: DataFrame) -> DataFrame:
    """The files with a column ``pending``: whether they are the feed's and no finished load
    has handled them, by path and time."""
    handled = wh.read_state(feed).select("filename", "uploadtime").distinct().withColumn("handled", F.lit(True))
    return files.join(handled, ["filename", "uploadtime"], "left").select(
        *files.columns, (matches_whole("filename", feed.load_pattern) & F.col("handled").isNull()).alias("pending"))


def _load(read: StageRead, feed: Feed, wh: Warehouse) -> int:
    """Write the records and the status of the pending files, then commit the load."""
    load, bad = uuid.uuid4().hex, F.col("n_corrupt") > 0
    loaded = append_counted(read.records.where("pending").select("filename", "uploadtime", "line_no", "raw"),
                            os.path.join(wh.staging(feed), f"load={load}"))
    append(read.status.where("pending").select(
        "filename", "uploadtime", F.when(bad, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
        F.when(bad, F.lit(0)).otherwise(F.col("n_records")).cast("bigint").alias("n_records"),
        "first_bad_line", F.col("n_corrupt").alias("bad_lines")), os.path.join(wh.state(feed), f"load={load}"))
    wh.commit(feed, load, loaded)
    return loaded


def _register(records: DataFrame, feed: Feed, wh: Warehouse) -> int:
    return wh.manifests.append(feed.manifest_table, records.withColumn("isflattened", F.lit(False)))


def load_feed(spark: SparkSession, stage_root: str, feed: Feed, wh: Warehouse,
              files: DataFrame | None = None, layout: str = "lines") -> int:
    """Load the feed's newly staged files into its staging table; return rows loaded."""
    files = stage_files(spark, stage_root) if files is None else files
    pending = pending_files(wh, feed, files).where("pending").checkpoint()
    if pending.isEmpty():
        return 0
    with reading(pending, layout) as read:
        return _load(read, feed, wh)


def register_manifest(spark: SparkSession, stage_root: str, feed_key: str, wh: Warehouse,
                      files: DataFrame | None = None, layout: str = "lines",
                      pattern: str | None = None) -> int:
    """Append record-grain manifest rows for the feed's staged files; return how many.

    With ``pattern``, the files are those whose whole stage-relative path matches it,
    whichever feed they belong to; the feed still names the manifest.  Existing manifest
    rows are not consulted, so every run appends again.
    """
    feed = feed_by_key(feed_key)
    files = stage_files(spark, stage_root) if files is None else files
    with reading(files.where(matches_whole("filename", pattern or manifest_pattern(feed_key))), layout) as read:
        return _register(read.records, feed, wh)


def _register_and_load(spark: SparkSession, stage_root: str, feed: Feed, wh: Warehouse,
                       layout: str = "lines") -> int:
    """Manifest, then load, reading each staged file once."""
    registered = matches_whole("filename", manifest_pattern(feed.key))
    files = (pending_files(wh, feed, stage_files(spark, stage_root))
             .withColumn("registered", registered).where("registered OR pending").checkpoint())
    with reading(files, layout) as read:
        _register(read.records.where("registered"), feed, wh)
        return 0 if files.where("pending").isEmpty() else _load(read, feed, wh)


def audit_request_row(feed: Feed, rows_loaded: int) -> tuple[str, str, str, str]:
    """The audit request a feed job sends: job, source label, staging table, description."""
    return (feed.job_name, STAGE_SOURCE_LABEL, feed.staging_table,
            f"{feed.audit_prefix} json file load - {rows_loaded}rows")


def _record_run(spark: SparkSession, wh: Warehouse, job: str, state: str,
                started: _dt.datetime, ended: _dt.datetime) -> None:
    run_id = time.time_ns() // 1000
    row = [(job, run_id, started, state, started, ended)]
    append(spark.createDataFrame(row, JOB_RUNS), wh.job_runs)


def ingest_feed(spark: SparkSession, stage_root: str, feed: Feed, wh: Warehouse,
                layout: str = "lines") -> int:
    """The weekly feed job: manifest, then load, then audit; returns rows loaded.

    The job's own final state goes to the run history before the audit row is
    written, so a failed load is audited as failed; the error is re-raised.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    loaded, error = 0, None
    try:
        loaded = _register_and_load(spark, stage_root, feed, wh, layout)
    except Exception as exc:
        error = exc
    ended = _dt.datetime.now(_dt.timezone.utc)
    _record_run(spark, wh, feed.job_name, "failed" if error else "success", started, ended)
    request = spark.createDataFrame(
        [audit_request_row(feed, loaded)],
        "dagId STRING, sourceTable STRING, destTable STRING, desc STRING")
    runs = spark.read.schema(JOB_RUNS).parquet(wh.job_runs)
    append(audit_ops.audit_records(request, runs), wh.audit_log)
    if error is not None:
        raise error
    return loaded


def load_all_feeds(spark: SparkSession, stage_root: str, wh: Warehouse,
                   layout: str = "lines") -> dict[str, int]:
    """One incremental run of all three feeds over one stage listing."""
    files = stage_files(spark, stage_root)
    return {f.key: load_feed(spark, stage_root, f, wh, files, layout) for f in FEEDS}


def manifest_compact(spark: SparkSession, root: str) -> DataFrame:
    """One row per manifest table and file of the ``manifest_history`` table in ``root``."""
    from arledger.operators.manifest import compact
    from arledger.sources.tables import read_table
    return compact(read_table(spark, root, "manifest_history",
                              ["manifest_table", "filename", "uploadtime", "isflattened"]))
