"""Rating jobs over a folder of Parquet tables.

Each function takes the session and the folder holding ``payment_master``,
``customer_master`` and ``agency_rating`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.operators import rating as ops
from arledger.operators.receivables import ratings_by_run
from arledger.schemas import RATING_MASTER
from arledger.session import fresh_dir
from arledger.sources.tables import overwrite, read_named, read_table, replace, replace_named


def _payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment_master", ops.PAYMENT_COLUMNS)


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_master", ops.CUSTOMER_COLUMNS)


def _agency(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agency_rating", ops.AGENCY_COLUMNS)


def rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rating model's rows, computed but not stored."""
    return ops.rating_rows(_payments(spark, root), _customers(spark, root), _agency(spark, root))


def refresh_rating_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rebuild the rating table at ``target`` in full and return what it now holds."""
    replace(rating_rows(spark, root), target)
    return spark.read.schema(RATING_MASTER).parquet(target)


def rebuild_named_rating(spark: SparkSession, database: str, target: str = "RatingMaster") -> DataFrame:
    """Rebuild the rating from the catalog tables of ``database`` and return what it now holds.

    The inputs are PAYMENT_MASTER, CUSTOMER_MASTER and AGENCY_RATING; their columns are
    checked before anything is written.  The table ``target`` in the same database is
    replaced in full.
    """
    rows = ops.rating_rows(
        read_named(spark, f"{database}.PAYMENT_MASTER", ops.PAYMENT_COLUMNS),
        read_named(spark, f"{database}.CUSTOMER_MASTER", ops.CUSTOMER_COLUMNS),
        read_named(spark, f"{database}.AGENCY_RATING", ops.AGENCY_COLUMNS))
    replace_named(rows, f"{database}.{target}")
    return spark.table(f"{database}.{target}")


def add_rating_runs(spark: SparkSession, root: str, history: str,
                    first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """Rebuild the ratings of the run dates from ``first`` to ``last`` (default: all) in the
    history table, which keeps one partition per run date, and return the table.

    Payments come from the invoice snapshots known on each date.  Other dates stay as they are,
    so a repeated run changes nothing.
    """
    rows = ratings_by_run(read_table(spark, root, "loaded_raw_data"), _customers(spark, root), _agency(spark, root), first, last)
    dated = rows.withColumn("run", F.col("run_date")).hint("rebalance", "run")
    overwrite(dated, history, ["run"], partitionOverwriteMode="dynamic")
    return spark.read.schema(dated.schema).parquet(history).drop("run")


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    return add_rating_runs(spark, root, fresh_dir(spark, "rating_history"))


def source_scan(spark: SparkSession, root: str) -> DataFrame:
    """The rating's three inputs, read in full after their required columns are checked:
    one row per input with its row count."""
    parts = [df.groupBy().count().select(F.lit(name).alias("source"),
                                         F.col("count").alias("n_rows"))
             for name, df in (("payment_master", _payments(spark, root)),
                              ("customer_master", _customers(spark, root)),
                              ("agency_rating", _agency(spark, root)))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def customer_rating_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every payer's on-time score and bucket, before any join."""
    return ops.scored_customers(_payments(spark, root))


def customers_with_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scored payers with their customer-master geography, before the agency join."""
    return ops.customers_with_scores(_payments(spark, root), _customers(spark, root))


def rating_master(spark: SparkSession, root: str) -> DataFrame:
    """Rate every paying customer and store the result as a freshly rebuilt table."""
    return refresh_rating_table(spark, root, fresh_dir(spark, "rating_master"))


def payment_delay(spark: SparkSession, root: str) -> DataFrame:
    return ops.payment_delay(_payments(spark, root))


def customer_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_payment_counts(_payments(spark, root))


def customer_payment_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_payment_stats(_payments(spark, root))


def unmatched_payers(spark: SparkSession, root: str) -> DataFrame:
    return ops.unmatched_payers(_payments(spark, root), _customers(spark, root))


def unrated_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.unrated_customers(_payments(spark, root), _customers(spark, root),
                                 _agency(spark, root))


def agency_name_fanout(spark: SparkSession, root: str) -> DataFrame:
    return ops.agency_name_fanout(_agency(spark, root), _customers(spark, root))


def customer_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_key_conflicts(_customers(spark, root))


def rating_by_region_bucket(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_by_region_bucket(rating_rows(spark, root))


def rating_vs_agency_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_vs_agency_crosstab(rating_rows(spark, root))


def late_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_share_by_country(_payments(spark, root), _customers(spark, root))


def top_late_customers(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_late_customers(_payments(spark, root))


def worst_rated_per_region(spark: SparkSession, root: str) -> DataFrame:
    return ops.worst_rated_per_region(rating_rows(spark, root))
