"""Customer credit rating: payment lateness, per-customer scores and the rating table.

A payment is late when ``inv_age > term_days``; a NULL in either counts as on
time.  Each customer's score is ``(payments - late) * 5 / payments``, bucketed
Bad / Average / Good, then enriched with geography from the customer master
and the agency's rating, matched by exact customer name.

Payments are always reduced to one row per customer before any join.  The
aggregation is partial (map-side) so a customer holding a large share of all
payments costs no more than any other in the shuffle, and the joins then see
one row per customer.  No broadcast is forced: both dimensions grow with the
customer count, and adaptive execution picks the join at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import delayed_time, late_flag, on_time_score, rating_bucket
from arledger.sources.tables import require_columns

PAYMENT_COLUMNS = ("customerid", "inv_age", "term_days")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "region", "sub_region", "country")
AGENCY_COLUMNS = ("customer_name", "rating")

RATING_COLUMNS = ("customerid", "customer_name", "region", "sub_region", "country",
                  "sys_rating", "global_rating", "rating_bucket")


def payment_delay(payments: DataFrame) -> DataFrame:
    """Per payment row: ``delayed_pay`` (0/1) and signed ``delayed_time``, inputs passed through."""
    return payments.select(
        late_flag().alias("delayed_pay"),
        delayed_time().alias("delayed_time"),
        "inv_age", "term_days", "customerid", "customername", "age_weighted_amount",
        "term_weighted_amount", "transaction_amount_in_usd", "before_due")


def customer_payment_counts(payments: DataFrame) -> DataFrame:
    """Per customerid (NULL its own group): late and total payment rows and the 0-5 score."""
    require_columns(payments, PAYMENT_COLUMNS, "payment_master")
    counts = (payments.groupBy("customerid")
              .agg(F.sum(late_flag()).cast("bigint").alias("total_delayed_pays"),
                   F.count(F.lit(1)).alias("total_invoice_pays")))
    return counts.select(
        "customerid", "total_delayed_pays", "total_invoice_pays",
        on_time_score("total_invoice_pays", "total_delayed_pays").alias("rating"))


def customer_payment_stats(payments: DataFrame) -> DataFrame:
    """Per customerid: mean signed delay, summed USD amount and the unclamped delay score."""
    stats = (payments.groupBy("customerid")
             .agg(F.avg(delayed_time()).alias("avg_delayed_time"),
                  F.sum("transaction_amount_in_usd").cast("decimal(28,2)")
                  .alias("total_transaction_amnt_weightage")))
    return stats.withColumn(
        "rating1", F.col("avg_delayed_time") * F.lit(5) / F.lit(270))


def scored_customers(payments: DataFrame) -> DataFrame:
    """Per customerid: the on-time score as ``sys_rating`` and its bucket."""
    scores = customer_payment_counts(payments).select(
        "customerid", F.col("rating").alias("sys_rating"))
    return scores.withColumn("rating_bucket", rating_bucket("sys_rating"))


def customers_with_scores(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Scored payers joined to their customer-master rows by id (inner)."""
    require_columns(customers, CUSTOMER_COLUMNS, "customer_master")
    scores = scored_customers(payments)
    cust = customers.select(*CUSTOMER_COLUMNS)
    joined = scores.join(cust, scores.customerid == cust.customer_id, "inner")
    return joined.select("customerid", "customer_name", "region", "sub_region", "country",
                         "sys_rating", "rating_bucket")


def rating_rows(payments: DataFrame, customers: DataFrame, agency: DataFrame) -> DataFrame:
    """The rating model: score, enrich by id then by exact name, bucket.

    Inner joins: payers without a customer row and customers without an agency
    row drop out; repeated customer ids or agency names multiply rows.
    """
    require_columns(payments, PAYMENT_COLUMNS, "payment_master")
    require_columns(customers, CUSTOMER_COLUMNS, "customer_master")
    require_columns(agency, AGENCY_COLUMNS, "agency_rating")
    enriched = customers_with_scores(payments, customers)
    ag = agency.select(F.col("customer_name").alias("agency_name"),
                       F.col("rating").alias("global_rating"))
    rated = enriched.join(ag, enriched.customer_name == ag.agency_name, "inner")
    return rated.select(*RATING_COLUMNS)


def unmatched_payers(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Payer ids with no customer-master row (NULL included), with their payment totals."""
    per_payer = (payments.groupBy("customerid")
                 .agg(F.count(F.lit(1)).alias("n_payments"),
                      F.sum(late_flag()).cast("bigint").alias("n_late"),
                      F.sum("transaction_amount_in_usd").cast("decimal(28,2)")
                      .alias("amount_usd")))
    ids = customers.select(F.col("customer_id")).distinct()
    return per_payer.join(ids, per_payer.customerid == ids.customer_id, "left_anti")


def _trim_upper(c) -> F.Column:
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.upper(trimmed)


def unrated_customers(payments: DataFrame, customers: DataFrame,
                      agency: DataFrame) -> DataFrame:
    """Paying customers whose exact name the agency lacks; ``near_match`` flags a
    match after trimming and upper-casing both sides."""
    payers = payments.select(F.col("customerid")).where(F.col("customerid").isNotNull()).distinct()
    pairs = (customers.select("customer_id", "customer_name").distinct()
             .join(payers, F.col("customer_id") == payers.customerid, "left_semi"))
    exact = agency.select(F.col("customer_name").alias("agency_name")).distinct()
    unrated = pairs.join(exact, pairs.customer_name == exact.agency_name, "left_anti")
    near = (agency.select(_trim_upper(F.col("customer_name")).alias("norm"))
            .where(F.col("norm").isNotNull()).distinct())
    flagged = unrated.join(near, _trim_upper(unrated.customer_name) == near.norm, "left")
    return flagged.select("customer_id", "customer_name",
                          F.col("norm").isNotNull().alias("near_match"))


def agency_name_fanout(agency: DataFrame, customers: DataFrame) -> DataFrame:
    """Agency names with two or more rows, their distinct ratings and matching customers."""
    names = (agency.groupBy("customer_name")
             .agg(F.count(F.lit(1)).alias("n_rows"),
                  F.countDistinct("rating").alias("n_ratings"))
             .where(F.col("n_rows") >= 2))
    matched = (customers.where(F.col("customer_name").isNotNull())
               .groupBy(F.col("customer_name").alias("cname"))
               .agg(F.countDistinct("customer_id").alias("matched_customers")))
    joined = names.join(matched, names.customer_name == matched.cname, "left")
    return joined.select("customer_name", "n_rows", "n_ratings",
                         F.coalesce("matched_customers", F.lit(0)).cast("bigint")
                         .alias("matched_customers"))


def customer_key_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with several master rows: rows, distinct rows (NULLs equal), names."""
    whole_row = F.struct(*[F.col(c) for c in CUSTOMER_COLUMNS])
    return (customers.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct(whole_row).alias("n_distinct_rows"),
                 F.countDistinct("customer_name").alias("n_names"))
            .where(F.col("n_rows") >= 2))


def rating_by_region_bucket(rating: DataFrame) -> DataFrame:
    """Rating rows and distinct customers per region and bucket."""
    return (rating.groupBy("region", "rating_bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("customerid").alias("n_customers")))


def rating_vs_agency_crosstab(rating: DataFrame) -> DataFrame:
    """Rating rows and mean score per system bucket and agency rating."""
    return (rating.groupBy("rating_bucket", "global_rating")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("sys_rating").alias("avg_sys_rating")))


def late_share_by_country(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Late share of payments per customer country (each matching customer row counts)."""
    per_payer = (payments.where(F.col("customerid").isNotNull())
                 .groupBy("customerid")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(late_flag()).alias("late")))
    cust = customers.select("customer_id", "country")
    joined = per_payer.join(cust, per_payer.customerid == cust.customer_id, "inner")
    return (joined.groupBy("country")
            .agg(F.sum("n").cast("bigint").alias("n_payments"),
                 F.sum("late").cast("bigint").alias("n_late"))
            .withColumn("late_share",
                        F.col("n_late").cast("double") / F.col("n_payments").cast("double")))


def top_late_customers(payments: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with most late payments (ties: more payments, then lower id)."""
    counts = (payments.where(F.col("customerid").isNotNull())
              .groupBy("customerid")
              .agg(F.sum(late_flag()).cast("bigint").alias("total_delayed_pays"),
                   F.count(F.lit(1)).alias("total_invoice_pays")))
    order = [F.col("total_delayed_pays").desc(), F.col("total_invoice_pays").desc(),
             F.col("customerid").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "customerid", "total_delayed_pays", "total_invoice_pays")


def worst_rated_per_region(rating: DataFrame, k: int = 5) -> DataFrame:
    """Per region, the ``k`` lowest-scored rated customers (ties by customer id).

    The ``row_number() <= k`` filter lets Spark cut each region to ``k`` rows
    on the map side before the shuffle, so a large region stays cheap.
    """
    distinct = rating.select("region", "customerid", "sys_rating").distinct()
    w = Window.partitionBy("region").orderBy(F.col("sys_rating").asc(),
                                             F.col("customerid").asc())
    return (distinct.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("region", "rank", "customerid", "sys_rating"))


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input tables, as
# independent checks of the DataFrame plans above.

_RATING_CTE = """
with scores as (
    select customerid,
           cast((count(*) - sum(case when inv_age > term_days then 1 else 0 end)) * 5 as double)
               / cast(count(*) as double) as sys_rating
    from payment_master group by customerid),
rated as (
    select s.customerid, c.customer_name, c.region, c.sub_region, c.country, s.sys_rating,
           a.rating as global_rating,
           case when s.sys_rating between 0 and 2.5 then 'Bad'
                when s.sys_rating between 2.5 and 4 then 'Average'
                when s.sys_rating > 4 then 'Good' end as rating_bucket
    from scores s
    join customer_master c on s.customerid = c.customer_id
    join agency_rating a on c.customer_name = a.customer_name)
"""

RATING_MASTER_SQL = _RATING_CTE + "select * from rated"

PAYMENT_DELAY_SQL = """
select cast(case when inv_age > term_days then 1 else 0 end as integer) as delayed_pay,
       inv_age - term_days as delayed_time, inv_age, term_days, customerid, customername,
       age_weighted_amount, term_weighted_amount, transaction_amount_in_usd, before_due
from payment_master
"""

CUSTOMER_PAYMENT_COUNTS_SQL = """
select customerid,
       cast(sum(case when inv_age > term_days then 1 else 0 end) as bigint) as total_delayed_pays,
       count(*) as total_invoice_pays,
       cast((count(*) - sum(case when inv_age > term_days then 1 else 0 end)) * 5 as double)
           / cast(count(*) as double) as rating
from payment_master group by customerid
"""

CUSTOMER_PAYMENT_STATS_SQL = """
select customerid, avg(inv_age - term_days) as avg_delayed_time,
       cast(sum(transaction_amount_in_usd) as decimal(28,2)) as total_transaction_amnt_weightage,
       avg(inv_age - term_days) * 5 / 270 as rating1
from payment_master group by customerid
"""

UNMATCHED_PAYERS_SQL = """
select customerid, count(*) as n_payments,
       cast(sum(case when inv_age > term_days then 1 else 0 end) as bigint) as n_late,
       cast(sum(transaction_amount_in_usd) as decimal(28,2)) as amount_usd
from payment_master p
where not exists (select 1 from customer_master c where c.customer_id = p.customerid)
group by customerid
"""

UNRATED_CUSTOMERS_SQL = """
with pairs as (
    select distinct customer_id, customer_name from customer_master
    where customer_id in (select customerid from payment_master where customerid is not null)),
unrated as (
    select * from pairs p
    where not exists (select 1 from agency_rating a where a.customer_name = p.customer_name))
select customer_id, customer_name,
       coalesce(exists (select 1 from agency_rating a
               where upper(regexp_replace(a.customer_name, '^\\s+|\\s+$', '', 'g'))
                   = upper(regexp_replace(u.customer_name, '^\\s+|\\s+$', '', 'g'))), false)
           as near_match
from unrated u
"""

AGENCY_NAME_FANOUT_SQL = """
select a.customer_name, count(*) as n_rows, count(distinct a.rating) as n_ratings,
       (select count(distinct c.customer_id) from customer_master c
        where c.customer_name = a.customer_name) as matched_customers
from agency_rating a group by a.customer_name having count(*) >= 2
"""

CUSTOMER_KEY_CONFLICTS_SQL = """
select customer_id, count(*) as n_rows,
       count(distinct (customer_id, customer_name, region, sub_region, country)) as n_distinct_rows,
       count(distinct customer_name) as n_names
from customer_master group by customer_id having count(*) >= 2
"""

RATING_BY_REGION_BUCKET_SQL = _RATING_CTE + """
select region, rating_bucket, count(*) as n_rows, count(distinct customerid) as n_customers
from rated group by region, rating_bucket
"""

RATING_VS_AGENCY_CROSSTAB_SQL = _RATING_CTE + """
select rating_bucket, global_rating, count(*) as n_rows, avg(sys_rating) as avg_sys_rating
from rated group by rating_bucket, global_rating
"""

LATE_SHARE_BY_COUNTRY_SQL = """
select c.country, count(*) as n_payments,
       cast(sum(case when p.inv_age > p.term_days then 1 else 0 end) as bigint) as n_late,
       sum(case when p.inv_age > p.term_days then 1 else 0 end) / count(*) as late_share
from payment_master p join customer_master c on p.customerid = c.customer_id
group by c.country
"""

TOP_LATE_CUSTOMERS_SQL = """
with counts as (
    select customerid,
           cast(sum(case when inv_age > term_days then 1 else 0 end) as bigint) as total_delayed_pays,
           count(*) as total_invoice_pays
    from payment_master where customerid is not null group by customerid)
select cast(row_number() over (order by total_delayed_pays desc, total_invoice_pays desc,
                                    customerid asc) as integer) as rank,
       customerid, total_delayed_pays, total_invoice_pays
from counts
order by rank limit 100
"""

WORST_RATED_PER_REGION_SQL = _RATING_CTE + """
select region, rank, customerid, sys_rating from (
    select region, customerid, sys_rating,
           cast(row_number() over (partition by region order by sys_rating, customerid)
                as integer) as rank
    from (select distinct region, customerid, sys_rating from rated))
where rank <= 5
"""

CUSTOMER_RATING_BUCKETS_SQL = _RATING_CTE + """
select customerid, sys_rating,
       case when sys_rating between 0 and 2.5 then 'Bad'
            when sys_rating between 2.5 and 4 then 'Average'
            when sys_rating > 4 then 'Good' end as rating_bucket
from scores
"""

CUSTOMERS_WITH_SCORES_SQL = _RATING_CTE + """
select s.customerid, c.customer_name, c.region, c.sub_region, c.country, s.sys_rating,
       case when s.sys_rating between 0 and 2.5 then 'Bad'
            when s.sys_rating between 2.5 and 4 then 'Average'
            when s.sys_rating > 4 then 'Good' end as rating_bucket
from scores s join customer_master c on s.customerid = c.customer_id
"""

SOURCE_SCAN_SQL = """
select 'payment_master' as source, count(*) as n_rows from payment_master
union all select 'customer_master', count(*) from customer_master
union all select 'agency_rating', count(*) from agency_rating
"""
