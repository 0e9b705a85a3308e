"""A Parquet table updated in place by key.

Rows are stored in ``part=<value>`` partitions given by a partition
expression: hash buckets of the key by default, or a stable attribute of the
row such as its invoice month, so that a batch touches only the partitions
its rows belong to.  A merge first finds where the batch's keys are stored
now (a scan of the key and partition columns only), reads just those
partitions and the ones the incoming rows go to, combines stored and incoming
rows, and overwrites exactly those partitions with dynamic partition
overwrite; untouched partitions are never rewritten.  A key whose partition
value changes moves: its old partition is rewritten without it.  The
combined rows are checkpointed to the shared checkpoint folder first, so the
write does not read from the partitions it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from arledger.sources.tables import check_replaceable

PART = "part"
#: True in the one row that a partition keeps when all its rows have moved away: an overwrite
#: replaces only partitions that it has rows for.
GONE = "_gone"


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def latest_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order`` values (earlier entries decide first).

    ``row_number() = 1`` is planned with a map-side group limit, so each map
    task keeps a single row per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return (rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def merge_latest(spark: SparkSession, batch: DataFrame, target: str, key: str,
                 version: str, columns: Sequence[str] | None = None, buckets: int = 64,
                 partition: Column | None = None) -> None:
    """Merge ``batch`` into the keyed table at ``target``.

    Within the batch the row with the greatest ``version`` per key applies.
    It replaces the stored row when its version is equal or later, and is
    inserted when the key is new; stored rows are never deleted.  Merging the
    same batch again changes nothing.  ``columns`` (default: all of the
    batch's) are stored; ``partition`` is evaluated on the batch to place each
    row (default: ``buckets`` hash buckets of the key).
    """
    columns = list(columns or batch.columns)
    part = partition if partition is not None else bucket_of(key, buckets)
    incoming = (latest_by_key(batch.withColumn(PART, part), key, [version])
                .select(*columns, PART).withColumn("_incoming", F.lit(1)))
    check_replaceable(target)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    if not _exists(spark, target):
        (incoming.drop("_incoming").withColumn(GONE, F.lit(False)).write.mode("overwrite").options(**writer_opts)
         .partitionBy(PART).parquet(target))
        return
    fields = {f.name: f for f in incoming.schema.fields}
    part_field = StructField(PART, fields[PART].dataType)
    schema = StructType([StructField(c, fields[c].dataType) for c in columns]
                        + [StructField(GONE, BooleanType()), part_field])
    stored_all = spark.read.schema(schema).parquet(target).where(~F.coalesce(GONE, F.lit(False)))
    current_homes = (stored_all.select(key, PART)
                     .join(incoming.select(key), key, "left_semi").select(PART))
    touched = [r[PART] for r in incoming.select(PART).union(current_homes).distinct().collect()]
    in_touched = F.col(PART).isin([p for p in touched if p is not None])
    stored = (stored_all.where(in_touched | F.col(PART).isNull() if None in touched else in_touched)
              .withColumn("_incoming", F.lit(0)))
    combined = stored.select(*columns, PART, "_incoming").unionByName(
        incoming.select(*columns, PART, "_incoming"))
    merged = latest_by_key(combined, key, [version, "_incoming"]).select(*columns, PART)
    merged = merged.withColumn(GONE, F.lit(False)).checkpoint(eager=True)
    left = {r[PART] for r in merged.select(PART).distinct().collect()}
    emptied = spark.createDataFrame([(p, True) for p in touched if p not in left],
                                    StructType([part_field, StructField(GONE, BooleanType())]))
    merged = merged.unionByName(emptied, allowMissingColumns=True)
    (merged.repartition(PART).write.mode("overwrite").options(**writer_opts)
     .partitionBy(PART).parquet(target))


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    """The table's rows without the partition column."""
    stored = spark.read.parquet(target)
    if GONE in stored.columns:
        stored = stored.where(~F.coalesce(GONE, F.lit(False)))
    return stored.drop(PART, GONE)
