"""Approximate and sampled payment statistics for dashboards.

Payments are first reduced per customer (or per customer and delay value),
which Spark does partially on the map side; only those small rows are joined
to the customer master, so a customer holding a large share of the payments
never concentrates a join on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import delayed_time, is_late, late_flag

HEAVY_HITTER_SHARE = 0.0075
DELAY_QUANTILES = (0.5, 0.9, 0.99)


def approx_payers_per_country(payments: DataFrame, customers: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying customers per country."""
    payers = payments.select("customerid").where(F.col("customerid").isNotNull()).distinct()
    cust = customers.select("customer_id", "country")
    joined = payers.join(cust, payers.customerid == cust.customer_id, "inner")
    return (joined.groupBy("country")
            .agg(F.approx_count_distinct("customerid", rsd).cast("double")
                 .alias("approx_payers")))


def approx_delay_quantiles(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the signed delay per region.

    Delays are whole days, so payments collapse to (customer, delay, count)
    before the join and to (region, delay, count) after it; the quantiles are
    then read off those frequencies.
    """
    per_customer = (payments.where(delayed_time().isNotNull() & F.col("customerid").isNotNull())
                    .groupBy("customerid", delayed_time().alias("d"))
                    .agg(F.count(F.lit(1)).alias("cnt")))
    cust = customers.select("customer_id", "region")
    joined = per_customer.join(cust, per_customer.customerid == cust.customer_id, "inner")
    per_region = joined.groupBy("region", "d").agg(F.sum("cnt").alias("cnt"))
    q = F.percentile(F.col("d"), list(DELAY_QUANTILES), F.col("cnt"))
    out = per_region.groupBy("region").agg(F.sum("cnt").cast("bigint").alias("n"),
                                           q.alias("q"))
    return out.select("region", "n", *[F.col("q")[i].cast("double").alias(name)
                                       for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_late_customers(payments: DataFrame,
                              share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Customers holding at least ``share`` of all late payments, with their late counts.

    Counts per customer are exact (a partial aggregate); the threshold is a
    scalar subquery over them.
    """
    late = (payments.where(is_late() & F.col("customerid").isNotNull())
            .groupBy("customerid").agg(F.count(F.lit(1)).alias("c")))
    total = late.select(F.sum("c")).scalar()
    return (late.where(F.col("c") >= total * F.lit(share))
            .select("customerid", F.col("c").cast("double").alias("approx_late")))


def sampled_late_share(payments: DataFrame, customers: DataFrame, fraction: float = 0.01,
                       seed: int = 20240101) -> DataFrame:
    """Late share per region, estimated from a random sample of the payments of known customers.

    A payment counts once for each row its customer has.  The sample is drawn before the join:
    every payment draws anew for the first, second and further row a customer may have,
    and only what was drawn meets the customer's row of that number.
    """
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("region"))
    numbered = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "region", place.alias("place"))
    most = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().agg(F.max("count")).first()[0] or 1
    range_ = 1 << 30
    rows = payments.where(F.col("customerid").isNotNull()).select("customerid", late_flag().alias("late"), F.monotonically_increasing_id().alias("row"))
    drawn = F.filter(F.sequence(F.lit(1), F.lit(most)),
                     lambda i: F.pmod(F.xxhash64(F.lit(seed), "row", i), F.lit(range_)) < F.lit(int(fraction * range_)))
    sample = rows.select(F.col("customerid").alias("customer_id"), "late", F.explode(drawn).alias("place"))
    return (sample.join(numbered, ["customer_id", "place"]).groupBy("region")
            .agg(F.count(F.lit(1)).alias("sampled_rows"),
                 F.avg(F.col("late").cast("double")).alias("late_share_est")))
