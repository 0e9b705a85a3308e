"""Streaming versions of the recurring jobs.

Each function starts a Structured Streaming query over a folder of Parquet
files that keeps receiving new files, and returns the query handle.  State
(aggregates, committed batches, sink files) lives under ``checkpoint``, so a
stopped query restarts where it left off and never applies an input file
twice.  ``trigger_once=True`` processes what is available and stops, which is
how a scheduled job drives them; without it the query runs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arledger.functions import late_flag, on_time_score
from arledger.operators import audit as audit_ops
from arledger.sources import keyed_table
from arledger.sources.tables import overwrite


# The file source ignores files older than the newest one it has seen by more
# than ``maxFileAge``; back-dated deliveries must still count, so the limit is
# raised far beyond any data's age.  The source then remembers every file
# name it has processed, which grows with the number of files, not rows.
MAX_FILE_AGE = "36500d"


def _source(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def payment_rating_stream(spark: SparkSession, source: str, schema, checkpoint: str,
                          target: str, trigger_once: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    """Keep per-customer payment counts and the on-time score current in ``target``.

    The counts are streaming state; each micro-batch emits the customers it
    changed (update mode) and merges them into the keyed table at ``target``
    by customer id, so a replayed batch rewrites the same values.
    """
    counts = (_source(spark, source, schema, max_files)
              .groupBy("customerid")
              .agg(F.sum(late_flag()).cast("bigint").alias("total_delayed_pays"),
                   F.count(F.lit(1)).alias("total_invoice_pays")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        keyed_table.merge_latest(spark, rows, target, key="customerid", version="batch_id",
                                 buckets=16)

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def read_payment_rating(spark: SparkSession, target: str) -> DataFrame:
    rows = keyed_table.read_keyed(spark, target)
    return rows.select("customerid", "total_delayed_pays", "total_invoice_pays",
                       on_time_score("total_invoice_pays", "total_delayed_pays").alias("rating"))


def audit_log_stream(spark: SparkSession, source: str, schema, runs: DataFrame,
                     checkpoint: str, target: str, trigger_once: bool = True,
                     max_files: int | None = None) -> StreamingQuery:
    """Append audit rows to ``target`` as audit requests arrive.

    Each request batch is joined with the latest run per job from the static
    run history.  The file sink commits each batch once, so a restart never
    writes a request's row twice.
    """
    requests = _source(spark, source, schema, max_files)
    rows = audit_ops.audit_records(requests, runs)
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _start(writer, trigger_once)


def run_state_window_stream(spark: SparkSession, source: str, schema, checkpoint: str,
                            target: str, trigger_once: bool = True,
                            max_files: int | None = None) -> StreamingQuery:
    """Runs per state in one-day event-time windows, counting every row however late.

    No watermark is set, so no late row is dropped; the state holds one count
    per (day, state), which grows with the calendar rather than with the data.
    """
    counts = (_source(spark, source, schema, max_files)
              .groupBy(F.window("logical_ts", "1 day").alias("w"), "state")
              .agg(F.count(F.lit(1)).alias("n_runs"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "state", "n_runs"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite(batch, target)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)


def invoice_upsert_stream(spark: SparkSession, source: str, schema, checkpoint: str,
                          target: str, columns, trigger_once: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of invoice snapshots into the current-invoice table."""
    from arledger.plans.invoices import merge_invoice_batch
    snapshots = _source(spark, source, schema, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_invoice_batch(spark, batch, target, columns=columns)

    writer = (snapshots.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger_once)
