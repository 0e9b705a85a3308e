"""Month-end receivables as first reported and as known after late files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days after a month end until the next weekly run reports it.
REPORT_DAYS = 7


def _first_report(uploaded: Column, days: int) -> Column:
    """The first month end whose report, `days` later at 00:00 UTC, came after the upload."""
    day = F.floor(F.unix_seconds(uploaded) / 86400).cast("int")
    return F.last_day(F.date_from_unix_date(day - days + 1))


def month_end_restatement(records: DataFrame, report_days: int = REPORT_DAYS) -> DataFrame:
    """Each month end's balance as reported, as restated, their difference, and how many
    invoices differ.

    ``records`` has invoice records (record_number, as_of_date, total_due_base) and where
    each comes from (filename, uploadtime, line_no). At a month end an invoice has the balance
    of its latest record up to that day; among equal dates the file modified later counts, then
    the greater path and line. The reported balance only knows files modified before the report.

    A record counts from one month end on: for the restated balance that of its own date, for
    the reported one not before the first report that saw its file. So an invoice is
    reduced to its best new record for each month and side, then its changes are added up over
    the months. Months are never paired with invoices.
    """
    known = records.where("record_number is not null and as_of_date is not null")
    own = F.last_day("as_of_date")
    sides = F.array(F.struct(F.lit("restated").alias("side"), own.alias("m")),
                    F.struct(F.lit("reported").alias("side"), F.greatest(own, _first_report(F.col("uploadtime"), report_days)).alias("m")))
    rank = F.struct("as_of_date", "uploadtime", "filename", "line_no", F.coalesce("total_due_base", F.lit(0)).cast("decimal(18,2)").alias("due"))
    best = (known.select("record_number", rank.alias("version"), F.explode(sides).alias("at"))
            .groupBy("record_number", F.col("at.m").alias("m"))
            .agg(*[F.max(F.when(F.col("at.side") == side, F.col("version"))).alias(side) for side in ("reported", "restated")]))

    months_of = Window.partitionBy("record_number").orderBy("m")
    so_far = months_of.rowsBetween(Window.unboundedPreceding, 0)
    due = best.select("record_number", "m", *[F.coalesce(F.max(side).over(so_far)["due"], F.lit(0)).alias(side) for side in ("reported", "restated")])
    due = due.withColumn("differs", (F.col("reported") != F.col("restated")).cast("int"))
    sums = ("reported", "restated", "differs")
    changes = (due.select("m", *[(F.col(c) - F.coalesce(F.lag(c).over(months_of), F.lit(0))).alias(c) for c in sums])
               .groupBy("m").agg(*[F.sum(c).alias(c) for c in sums]))

    span = known.agg(F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi")).where("lo is not null")
    months = span.select(F.explode(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"), F.expr("interval 1 month"))).alias("day"))
    running = Window.orderBy("eom_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    totals = months.select(F.last_day("day").alias("eom_date")).join(changes, F.col("eom_date") == F.col("m"), "left")
    totals = totals.select("eom_date", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in sums])
    money = "decimal(28,2)"
    return totals.select(
        "eom_date", F.col("reported").cast(money).alias("reported_base"), F.col("restated").cast(money).alias("restated_base"),
        (F.col("restated") - F.col("reported")).cast(money).alias("change_base"), F.col("differs").cast("bigint").alias("n_changed"))
