"""Per-feed file manifests: registration, routing, reconciliation and compaction.

A manifest table lists ``(filename, uploadtime, isflattened)`` rows.  The
record-grain registration writes one row per record of a registered file and
ignores rows already present, so reruns repeat rows; the file-grain
registration adds one row per file the manifest has not seen.

The manifest store keeps each manifest table in its own folder under one root
(``<root>/<MANIFEST_TABLE>``), so a feed's rows only ever go to its own table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.feeds import AR, AR_MANIFEST_PATTERN, FEEDS, MANIFEST_TABLES, feed_by_manifest
from arledger.functions import matches_whole
from arledger.schemas import MANIFEST
from arledger.sources.tables import append_counted, overwrite, read_or_empty

MANIFEST_COLUMNS = ("filename", "uploadtime", "isflattened")


def manifest_pattern(feed_key: str) -> str:
    """The path pattern a feed's manifest registration uses.

    The AR registration keeps its looser pattern (unescaped dot before
    'json'); the other feeds register what they load.
    """
    if feed_key not in MANIFEST_TABLES:
        raise ValueError(f"unknown feed type {feed_key!r}")
    return AR_MANIFEST_PATTERN if feed_key == AR.key else next(
        f.load_pattern for f in FEEDS if f.key == feed_key)


class ManifestStore:
    """The three manifest tables as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        feed_by_manifest(table)
        return os.path.join(self.root, table)

    def read(self, table: str) -> DataFrame:
        return read_or_empty(self.spark, self.path(table), MANIFEST)

    def append(self, table: str, rows: DataFrame) -> int:
        """Append rows to a manifest table; returns how many were added."""
        return append_counted(rows.select(*MANIFEST_COLUMNS), self.path(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        overwrite(rows.select(*MANIFEST_COLUMNS), self.path(table))

    def read_all(self) -> DataFrame:
        parts = [self.read(f.manifest_table).select(
            F.lit(f.manifest_table).alias("manifest_table"), *MANIFEST_COLUMNS) for f in FEEDS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def seed(self, history: DataFrame) -> None:
        """Load existing manifest rows (with a ``manifest_table`` column) into the store."""
        for f in FEEDS:
            self.append(f.manifest_table,
                        history.where(F.col("manifest_table") == f.manifest_table))


def files_for_manifests(files: DataFrame, *more: Column) -> DataFrame:
    """(manifest_table, filename, uploadtime, and ``more``) for every file matching a feed's
    load pattern; a file that matches several patterns has a row for each."""
    tables = F.array_compact(F.array(*[F.when(matches_whole("filename", f.load_pattern), F.lit(f.manifest_table))
                                       for f in FEEDS]))
    return files.select(F.explode(tables).alias("manifest_table"), "filename", "uploadtime", *more)


def register_by_file(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """File-grain rows for matching files whose path the feed's manifest lacks."""
    candidates = files_for_manifests(files)
    known = manifests.select("manifest_table", "filename").distinct()
    new = candidates.join(known, ["manifest_table", "filename"], "left_anti")
    return new.select("manifest_table", "filename", "uploadtime",
                      F.lit(False).alias("isflattened"))


def files_pending_load(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Matching files a manifest never saw ('new') or saw only at other times ('changed')."""
    candidates = files_for_manifests(files)
    seen = manifests.select("manifest_table", "filename",
                            F.col("uploadtime").alias("seen_time")).distinct()
    joined = candidates.join(seen, ["manifest_table", "filename"], "left")
    per_file = (joined.groupBy("manifest_table", "filename", "uploadtime")
                .agg(F.count("seen_time").alias("n_seen"),
                     F.max(F.coalesce(F.col("seen_time") == F.col("uploadtime"), F.lit(False)))
                     .alias("same_time")))
    reason = F.when(F.col("n_seen") == 0, F.lit("new")).when(~F.col("same_time"),
                                                            F.lit("changed"))
    return (per_file.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("manifest_table", "filename", "uploadtime", "reason"))


def load_reconciliation(status: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per manifest and file: staged records versus manifest rows, classified."""
    staged = files_for_manifests(status, F.col("n_records").alias("stage_records")).drop("uploadtime")
    counted = manifests.groupBy("manifest_table", "filename").agg(
        F.count(F.lit(1)).alias("manifest_rows"))
    both = staged.join(counted, ["manifest_table", "filename"], "full_outer")
    rows = F.coalesce(F.col("manifest_rows"), F.lit(0)).cast("bigint")
    stage = F.col("stage_records")
    status = (F.when(stage.isNull(), F.lit("missing_from_stage"))
              .when(rows == 0, F.lit("not_registered"))
              .when((stage == 0) | (rows % F.when(stage == 0, 1).otherwise(stage) != 0),
                    F.lit("partial"))
              .otherwise(F.lit("ok")))
    return both.select("manifest_table", "filename", stage.cast("bigint").alias("stage_records"),
                       rows.alias("manifest_rows"), status.alias("status"))


def compact(manifests: DataFrame) -> DataFrame:
    """One row per manifest and file: first/last upload, rows, distinct times, flattened."""
    return (manifests.groupBy("manifest_table", "filename")
            .agg(F.min("uploadtime").alias("first_upload"),
                 F.max("uploadtime").alias("last_upload"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("uploadtime").alias("n_upload_times"),
                 F.coalesce(F.bool_or("isflattened"), F.lit(False)).alias("flattened")))


def flattened_files(status: DataFrame) -> DataFrame:
    """(manifest_table, filename, uploadtime) of staged, loadable files of each feed."""
    return files_for_manifests(status.where("n_corrupt = 0"))


def mark_flattened(manifests: DataFrame, flattened: DataFrame) -> DataFrame:
    """Manifest rows with ``isflattened`` set where the row names a flattened file version."""
    marks = flattened.select("manifest_table", "filename",
                             F.col("uploadtime").alias("flat_time"),
                             F.lit(True).alias("hit")).distinct()
    joined = manifests.join(
        marks, (manifests.manifest_table == marks.manifest_table)
        & (manifests.filename == marks.filename) & (manifests.uploadtime == marks.flat_time),
        "left")
    return joined.select(manifests.manifest_table, manifests.filename, manifests.uploadtime,
                         (manifests.isflattened | F.coalesce(F.col("hit"), F.lit(False)))
                         .alias("isflattened"))

