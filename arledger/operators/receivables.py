"""Receivables over time and by customer: applied credits, the monthly dashboard and past ratings.

An invoice snapshot holds from its ``as_of_date`` until the invoice's next one.  Reports over
many dates add what a snapshot brings on the first date it holds, take it off again where it ends,
and sum up along the dates.  No invoice is repeated per date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import late_flag, on_time_score, rating_bucket
from arledger.operators.invoices import REPORT_DATE, latest_snapshot, snapshot_as_of
from arledger.operators.rating import RATING_COLUMNS

MONEY = "decimal(28,2)"


def credit_application(invoices: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """What is still owed per open invoice once the customer's credits have paid the oldest ones.

    Invoices are paid in order of (revised) due date, those without one last, then of record
    number.  The running sums are built per customer and due date first, so a customer
    with a large share of all invoices is spread over many tasks.
    """
    snap = snapshot_as_of(invoices, as_of, ["record_number", "customer_id", "total_due_base", "due_date", "revised_due_date"])
    due_on = F.coalesce("revised_due_date", "due_date", F.lit(_dt.date(9999, 12, 31)))
    known = snap.where(F.col("customer_id").isNotNull()).select(
        "record_number", "customer_id", due_on.alias("due_on"), F.col("total_due_base").alias("due_base"))
    per_day = known.groupBy("customer_id", "due_on").agg(
        F.coalesce(F.sum(F.when(F.col("due_base") > 0, F.col("due_base"))), F.lit(0)).cast(MONEY).alias("due"),
        F.coalesce(-F.sum(F.when(F.col("due_base") < 0, F.col("due_base"))), F.lit(0)).cast(MONEY).alias("credit"))
    customer = Window.partitionBy("customer_id")
    earlier = customer.orderBy("due_on").rowsBetween(Window.unboundedPreceding, -1)
    left = per_day.select("customer_id", "due_on", (F.sum("credit").over(customer)
                                                    - F.coalesce(F.sum("due").over(earlier), F.lit(0))).alias("credit"))
    same_day = Window.partitionBy("customer_id", "due_on").orderBy("record_number").rowsBetween(Window.unboundedPreceding, -1)
    items = known.where("due_base > 0").withColumn("before", F.coalesce(F.sum("due_base").over(same_day), F.lit(0)))
    applied = F.greatest(F.lit(0).cast(MONEY), F.least(F.col("due_base").cast(MONEY), (F.col("credit") - F.col("before")).cast(MONEY)))
    return (items.join(left, ["customer_id", "due_on"]).withColumn("applied_base", applied)
            .select("record_number", "customer_id", "due_base", "applied_base",
                    (F.col("due_base") - F.col("applied_base")).cast(MONEY).alias("remaining_base")))


def _with_next(invoices: DataFrame, *columns: str) -> DataFrame:
    """Each snapshot once, with ``next_as_of``, when the invoice's next one replaces it."""
    once = invoices.select("record_number", "as_of_date", *columns).dropDuplicates(["record_number", "as_of_date"])
    return once.withColumn("next_as_of", F.lead("as_of_date").over(Window.partitionBy("record_number").orderBy("as_of_date")))


def _geography(customers: DataFrame) -> DataFrame:
    """One row per customer id; its geography is NULL where its rows disagree."""
    place = F.struct("region", "sub_region", "country")
    one = customers.groupBy("customer_id").agg(F.min(place).alias("a"), F.max(place).alias("b"))
    return one.select("customer_id", *[F.when(F.col("a").eqNullSafe(F.col("b")), F.col(f"a.{c}")).alias(c)
                                       for c in ("region", "sub_region", "country")])


LEVELS = {7: "all", 3: "region", 1: "sub_region", 0: "country"}


def receivables_dashboard(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month end and group: receivables, the month's billing and days sales outstanding.

    The groups are the whole and each region, sub-region and country.  An invoice belongs to the
    customer of its latest snapshot.
    """
    first, last = invoices.agg(F.min("eom_date"), F.max("eom_date")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    months = F.transform(months, F.last_day)
    owner = latest_snapshot(invoices, ["record_number", "customer_id", "invoice_date", "total_amount_base"])
    held = _with_next(invoices, "total_due_base").join(owner.select("record_number", "customer_id"), "record_number")

    def month(day: str) -> Column:
        return F.greatest(F.last_day(day), F.lit(first))

    no, due = F.lit(0).cast(MONEY), F.col("total_due_base").cast(MONEY)
    changes = held.select("customer_id", F.explode(F.array(
        F.struct(month("as_of_date").alias("eom_date"), due.alias("due")),
        F.struct(F.when(F.col("next_as_of").isNotNull(), month("next_as_of")).alias("eom_date"), (-due).cast(MONEY).alias("due")))).alias("c"))
    rows = changes.select("customer_id", "c.eom_date", "c.due", no.alias("billed")).union(
        owner.select("customer_id", F.last_day("invoice_date"), no, F.col("total_amount_base").cast(MONEY)))
    rows = rows.where(F.col("eom_date").between(F.lit(first), F.lit(last)))
    sums = rows.groupBy("customer_id", "eom_date").agg(F.sum("due").alias("due"), F.sum("billed").alias("billed"))
    places = _geography(customers)
    empty = owner.select("customer_id").distinct().join(places, "customer_id", "left").select(
        "region", "sub_region", "country").distinct().select("*", F.explode(months).alias("eom_date"), no.alias("due"), no.alias("billed"))
    placed = sums.join(places, "customer_id", "left").select("region", "sub_region", "country", "eom_date", "due", "billed").union(empty)
    keys = ["region", "sub_region", "country"]
    small = placed.groupBy(*keys, "eom_date").agg(F.sum("due").alias("due"), F.sum("billed").alias("billed"))
    grouped = small.groupingSets([["eom_date", *keys[:k]] for k in range(4)], "eom_date", *keys).agg(
        F.grouping_id().alias("level"), F.sum("due").alias("due"), F.sum("billed").alias("billed_base"))
    so_far = Window.partitionBy("level", *keys).orderBy("eom_date")
    summed = grouped.withColumn("due_base", F.sum("due").over(so_far).cast(MONEY)).withColumn("billed_base", F.col("billed_base").cast(MONEY))
    level = F.coalesce(*[F.when(F.col("level") == n, F.lit(name)) for n, name in LEVELS.items()])
    dso = F.when(F.col("billed_base") != 0, F.col("due_base").cast("double") / F.col("billed_base").cast("double") * F.dayofmonth("eom_date"))
    return summed.select("eom_date", level.alias("level"), *keys, "due_base", "billed_base", dso.alias("dso"))


def _run_date(day: str | Column) -> Column:
    """The first Sunday on or after a day."""
    return F.next_day(F.date_sub(day, 1), "SUN")


def ratings_by_run(invoices: DataFrame, customers: DataFrame, agency: DataFrame,
                   first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """The customer rating as rebuilt every Sunday, from the invoices paid as known on that day.

    ``previous_bucket`` is the customer's bucket a week before.  The runs go from the first to the
    last snapshot's week, or from ``first`` to ``last``.
    """
    start, end = invoices.agg(_run_date(F.min("as_of_date")), _run_date(F.max("as_of_date"))).first()
    columns = ("state", "date_fully_paid", "document_name", "customer_id", "invoice_date", "due_date")
    paid = _with_next(invoices, *columns).where(
        "state = 'Paid' AND date_fully_paid IS NOT NULL AND NOT document_name <=> 'Credit Memo' AND customer_id IS NOT NULL")
    late = late_flag(F.datediff("date_fully_paid", "invoice_date"), F.datediff("due_date", "invoice_date"))
    changes = paid.select("customer_id", late.alias("late"), F.explode(F.array(
        F.struct(_run_date("as_of_date").alias("run_date"), F.lit(1).alias("sign")),
        F.struct(_run_date("next_as_of").alias("run_date"), F.lit(-1).alias("sign")))).alias("c")).where("c.run_date IS NOT NULL")
    summed = changes.groupBy("customer_id", "c.run_date").agg(F.sum("c.sign").alias("total"), F.sum(F.col("late") * F.col("c.sign")).alias("late"))
    runs = Window.partitionBy("customer_id").orderBy("run_date")
    steps = summed.select("customer_id", "run_date", F.sum("total").over(runs).alias("total"), F.sum("late").over(runs).alias("late"),
                          F.coalesce(F.date_sub(F.lead("run_date").over(runs), 7), F.lit(end)).alias("until"))
    weeks = F.sequence("run_date", "until", F.expr("interval 7 days"))
    scores = steps.where("total > 0").select("customer_id", F.explode(weeks).alias("run_date"), on_time_score("total", "late").alias("sys_rating"))
    scores = scores.withColumn("rating_bucket", rating_bucket("sys_rating"))
    before = F.when(F.lag("run_date").over(runs) == F.date_sub("run_date", 7), F.lag("rating_bucket").over(runs))
    scores = scores.withColumn("previous_bucket", before).where(F.col("run_date").between(F.lit(first or start), F.lit(last or end)))
    named = customers.select("customer_id", "customer_name", "region", "sub_region", "country").join(
        agency.select("customer_name", F.col("rating").alias("global_rating")), "customer_name")
    return scores.join(named, "customer_id").withColumnRenamed("customer_id", "customerid").select("run_date", *RATING_COLUMNS, "previous_bucket")


_AS_OF = "select distinct on (record_number) * from loaded_raw_data where as_of_date <= {day} order by record_number, as_of_date desc"

CREDIT_APPLICATION_SQL = f"""
with snap as ({_AS_OF.format(day="date '2023-12-31'")}),
credit as (select customer_id, -sum(total_due_base) as credit from snap where total_due_base < 0 group by 1),
items as (select record_number, customer_id, total_due_base as due_base,
                 sum(total_due_base) over (partition by customer_id order by coalesce(revised_due_date, due_date), record_number) as upto
          from snap where total_due_base > 0 and customer_id is not null),
applied as (select items.*, greatest(0, least(due_base, coalesce(credit, 0) - (upto - due_base))) as applied_base
            from items left join credit using (customer_id))
select record_number, customer_id, due_base, applied_base, due_base - applied_base as remaining_base from applied
"""

RECEIVABLES_DASHBOARD_SQL = """
with months as (select last_day(m) as eom from (select unnest(generate_series(date_trunc('month', min(eom_date)), date_trunc('month', max(eom_date)),
                                                      interval 1 month))::date as m from loaded_raw_data)),
owner as (select distinct on (record_number) record_number, customer_id, last_day(invoice_date) as billed_in, total_amount_base
          from loaded_raw_data order by record_number, as_of_date desc),
place as (select customer_id, any_value(row(region, sub_region, country)) as p from customer_master group by 1
          having count(distinct row(region, sub_region, country)) = 1),
placed as (select owner.*, p[1] as region, p[2] as sub_region, p[3] as country from owner left join place using (customer_id)),
due as (select distinct on (eom, record_number) eom, record_number, total_due_base from months join loaded_raw_data on as_of_date <= eom
        order by eom, record_number, as_of_date desc),
cells as (select eom, region, sub_region, country, coalesce(total_due_base, 0) as due, case when billed_in = eom then total_amount_base else 0 end as billed
          from months cross join placed left join due using (eom, record_number))
select eom, case grouping(region, sub_region, country) when 7 then 'all' when 3 then 'region' when 1 then 'sub_region' else 'country' end as level,
       region, sub_region, country, sum(due) as due_base, sum(billed) as billed_base, sum(due)::double / nullif(sum(billed), 0)::double * day(eom) as dso
from cells group by grouping sets ((eom), (eom, region), (eom, region, sub_region), (eom, region, sub_region, country))
"""

RATING_HISTORY_SQL = """
with ends as (select min(as_of_date) as a, max(as_of_date) as b from loaded_raw_data),
runs as (select unnest(generate_series(a + (7 - dayofweek(a)::int) % 7, b + (7 - dayofweek(b)::int) % 7, interval 7 days))::date as run_date from ends),
snap as (select distinct on (run_date, record_number) * from runs join loaded_raw_data on as_of_date <= run_date order by run_date, record_number, as_of_date desc),
scores as (select run_date, customer_id as customerid,
                  (count(*) - count(*) filter (date_fully_paid > due_date)) * 5.0::double / count(*) as sys_rating
           from snap where state = 'Paid' and date_fully_paid is not null and document_name is distinct from 'Credit Memo' group by 1, 2),
buckets as (select *, case when sys_rating <= 2.5 then 'Bad' when sys_rating <= 4 then 'Average' else 'Good' end as rating_bucket from scores)
select s.run_date, s.customerid, c.customer_name, c.region, c.sub_region, c.country, s.sys_rating, a.rating as global_rating, s.rating_bucket,
       p.rating_bucket as previous_bucket
from buckets s join customer_master c on c.customer_id = s.customerid join agency_rating a on a.customer_name = c.customer_name
left join buckets p on p.customerid = s.customerid and p.run_date = s.run_date - 7
"""
