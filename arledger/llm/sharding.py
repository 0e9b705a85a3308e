"""Contiguous shards of nearly equal size, cut at equal steps of a global prefix sum."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.session import checkpoint_root


def text_bytes(text: Column) -> Column:
    """A row's size: its text's UTF-8 bytes (none for null) and one for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each row's global start in bytes and its global number. `bytes` and `rows` hold
    what lies before the partition, which is read in order."""
    bytes_before = rows_before = 0
    for batch in batches:
        size = batch.column("size").to_numpy(zero_copy_only=False)
        end = np.cumsum(size) + bytes_before
        number = np.arange(len(size)) + rows_before
        out = {"begin": batch.column("bytes").to_numpy() + end - size, "number": batch.column("rows").to_numpy() + number}
        bytes_before, rows_before = (int(end[-1]) if len(end) else bytes_before), rows_before + len(size)
        kept = [n for n in batch.schema.names if n not in ("bytes", "rows")]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [pa.array(v) for v in out.values()], names=[*kept, *out])


def balanced_shards(rows: DataFrame, size: Column, order: list[Column], shards: int) -> DataFrame:
    """`rows` with `size`, `shard` (0 to shards - 1) and `slot` (the row's place in its
    shard, from 0), which replace columns of those names.

    Rows are laid end to end in the stated order, and each goes to the shard that its middle
    falls in. A shard is therefore off the equal share by half a row at either end at most.
    Sizes must be positive. Rows that tie in `order` follow each other in any order; the
    layout is checkpointed, so it is the same for all later steps.
    """
    checkpoint_root(rows.sparkSession)
    names = [f"c{i}" for i in range(len(rows.columns))]  # no name can clash with those made here
    kept = [c for c in zip(rows.columns, names) if c[0].lower() not in ("size", "shard", "slot")]
    laid = rows.select(*[F.col(f"`{c}`").alias(n) for c, n in kept], size.alias("size"), *[c.alias(f"o{i}") for i, c in enumerate(order)])
    keys = [f"o{i}" for i in range(len(order))]
    laid = laid.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys).checkpoint()
    part = F.spark_partition_id().alias("part")
    # One row per partition: that many can be summed in one task and sent to all.
    totals = laid.groupBy(part).agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows")).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", *[F.coalesce(F.sum(f"part_{x}").over(before), F.lit(0)).alias(x) for x in ("bytes", "rows")])
    placed = laid.select("*", part).join(F.broadcast(offsets), "part").drop("part")
    fields = ", ".join(f"{n} {t}" for n, t in laid.dtypes)
    placed = placed.mapInArrow(_running, f"{fields}, begin long, number long")
    total = totals.agg(F.sum("part_bytes")).first()[0] or 1
    placed = placed.withColumn("shard", F.expr(f"int((2 * begin + size) * {shards} div {2 * total})"))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    placed = placed.join(F.broadcast(firsts), "shard")
    return placed.select(*[F.col(n).alias(c) for c, n in kept], "size", "shard", (F.col("number") - F.col("first")).alias("slot"))


def document_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, size, text_crc32, shard and slot of every document.

    Documents are ordered by a hash of their text, so sources and languages are mixed, and
    equal texts stand side by side: only a group that a cut falls into is in two shards. A
    null text has size 1 and the CRC of no bytes, 0.
    """
    text_ = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("key"), text_bytes(text_).alias("bytes"), F.crc32(F.coalesce(text_, F.lit(""))).alias("text_crc32"), F.xxhash64(text_).alias("mixed"))
    out = balanced_shards(rows, F.col("bytes"), [F.col("mixed"), F.col("key")], shards)
    return out.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
