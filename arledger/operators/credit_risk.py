"""What past payments tell about money still owed: statements, expected receipts, losses, and
how well the customer rating foretells late payment.

Invoices are summed per customer and day before running sums or joins, so a customer with a
large share of all invoices costs a few rows for each day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import delayed_time, on_time_score, rating_bucket
from arledger.operators.invoices import REPORT_DATE, aging_bucket, ar_aging_report, latest_snapshot, snapshot_as_of

MONEY = "decimal(28,2)"
LAST_HISTORY_MONTH = _dt.date(2022, 12, 31)


def customer_statements(invoices: DataFrame) -> DataFrame:
    """Every billing, payment and correction on each customer's account, with the running balance.

    An entry is the difference between an invoice's snapshot and the one before it.  The invoice
    belongs to the customer of its latest snapshot; a missing amount counts as zero.
    """
    amounts = {"billed_base": "total_amount_base", "paid_base": "total_paid_base", "due_change": "total_due_base"}
    once = invoices.dropDuplicates(["record_number", "as_of_date"])
    invoice = Window.partitionBy("record_number").orderBy("as_of_date")
    whole = invoice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {name: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for name, c in amounts.items()}
    entries = once.select(
        F.last("customer_id").over(whole).alias("customer_id"), F.col("as_of_date").alias("entry_date"), "record_number",
        *[(v - F.coalesce(F.lag(v).over(invoice), F.lit(0))).cast(MONEY).alias(name) for name, v in filled.items()])
    entries = entries.where("customer_id IS NOT NULL AND (billed_base <> 0 OR paid_base <> 0 OR due_change <> 0)")
    days = Window.partitionBy("customer_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = entries.groupBy("customer_id", "entry_date").agg(F.sum("due_change").alias("day")).select(
        "customer_id", "entry_date", F.coalesce(F.sum("day").over(days), F.lit(0)).alias("opening"))
    in_day = Window.partitionBy("customer_id", "entry_date").orderBy("record_number")
    balance = (F.col("opening") + F.col("so_far")).cast(MONEY)
    return (entries.withColumn("so_far", F.sum("due_change").over(in_day)).join(opening, ["customer_id", "entry_date"])
            .select("customer_id", "entry_date", "record_number", *amounts, balance.alias("balance_base")))


def cash_forecast(invoices: DataFrame, payments: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Expected receipts per week from the invoices open at ``as_of``.

    Each customer is expected to pay as many days after the due date as it does on average.
    What should have come in by ``as_of`` forms one row without a week.
    """
    snap = snapshot_as_of(invoices, as_of, ["record_number", "customer_id", "total_due_base", "due_date", "revised_due_date"])
    owed = snap.where("total_due_base > 0").groupBy("customer_id", F.coalesce("revised_due_date", "due_date").alias("due_on")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_due_base").alias("due"))
    habit = payments.where(F.col("customerid").isNotNull()).groupBy(F.col("customerid").alias("customer_id")).agg(
        F.round(F.avg(delayed_time())).cast("int").alias("delay"))
    expected = owed.join(habit, "customer_id", "left").withColumn("day", F.date_add("due_on", F.coalesce("delay", F.lit(0))))
    monday = F.when(F.col("day") > F.lit(as_of), F.next_day(F.date_sub("day", 7), "MON"))
    return expected.groupBy(monday.alias("week_start")).agg(
        F.sum("n").alias("n_invoices"), F.sum("due").cast(MONEY).alias("expected_base"))


def loss_rates(invoices: DataFrame, last_month: _dt.date = LAST_HISTORY_MONTH) -> DataFrame:
    """Per age bucket, the share of the balances open at a month end that was still open a year later.

    An invoice's snapshots are brought together once; its months are then made and summed up within
    the same stage, so only one row per task and bucket is shuffled.
    """
    snapshot = F.struct("as_of_date", F.col("total_due_base").alias("due"), F.coalesce("revised_due_date", "due_date").alias("due_on"))
    known = invoices.dropDuplicates(["record_number", "as_of_date"]).groupBy("record_number").agg(F.sort_array(F.collect_list(snapshot)).alias("s"))
    first = F.last_day(F.col("s")[0]["as_of_date"])
    months = F.transform(F.sequence(F.trunc(first, "month"), F.lit(last_month), F.expr("interval 1 month")), F.last_day)
    each = known.where(first <= F.lit(last_month)).select("s", F.explode(months).alias("month"))

    def at(day: str) -> F.Column:
        return F.element_at(F.filter("s", lambda s: s["as_of_date"] <= F.col(day)), -1)

    both = each.withColumn("later", F.last_day(F.add_months("month", 12))).select("month", at("month").alias("then"), at("later").alias("later"))
    unpaid = F.greatest(F.lit(0), F.least("later.due", "then.due"))
    rates = both.where("then.due > 0").groupBy(aging_bucket(F.datediff("month", "then.due_on")).alias("bucket")).agg(
        F.sum(unpaid).cast("double").alias("lost"), F.sum("then.due").cast("double").alias("due"))
    return rates.select("bucket", (F.col("lost") / F.col("due")).alias("loss_rate"))


def bad_debt_provision(invoices: DataFrame, as_of: _dt.date = REPORT_DATE, last_month: _dt.date = LAST_HISTORY_MONTH) -> DataFrame:
    """Each customer's open balances per age bucket, and the part of them that past losses put at risk."""
    open_ = ar_aging_report(invoices, as_of).select("customer_id", "bucket", "due_base")
    rates = F.broadcast(loss_rates(invoices, last_month))  # one row for each of five buckets
    return open_.join(rates, "bucket", "left").select(
        "customer_id", "bucket", "due_base", "loss_rate", (F.col("due_base").cast("double") * F.col("loss_rate")).alias("provision_base"))


def rating_backtest(invoices: DataFrame) -> DataFrame:
    """How many invoices were paid late, by the rating their customer had on the invoice's date.

    That rating rests on the customer's other invoices paid before the date.  Payments and
    invoices are counted per customer and day, and running sums of the payments meet the
    invoices of the day; no invoice is compared with another.
    """
    columns = ["record_number", "customer_id", "state", "document_name", "invoice_date", "due_date", "date_fully_paid"]
    paid = latest_snapshot(invoices, columns).where(
        "state = 'Paid' AND date_fully_paid IS NOT NULL AND customer_id IS NOT NULL AND NOT document_name <=> 'Credit Memo'")
    late = (F.col("date_fully_paid") > F.col("due_date")).cast("int")
    early = (F.col("date_fully_paid") < F.col("invoice_date")).cast("int")  # then the invoice itself is among those paid before
    no = F.lit(0)
    events = paid.select("customer_id", F.explode(F.array(
        F.struct(F.col("date_fully_paid").alias("day"), F.lit(1).alias("paid"), late.alias("paid_late"), no.alias("asked"), no.alias("late"), no.alias("early")),
        F.struct(F.col("invoice_date").alias("day"), no.alias("paid"), no.alias("paid_late"), F.lit(1).alias("asked"), late.alias("late"), early.alias("early"))
    )).alias("e")).select("customer_id", "e.*")
    daily = events.groupBy("customer_id", "day", "late", "early").agg(*[F.sum(c).alias(c) for c in ("paid", "paid_late", "asked")])
    before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = Window.partitionBy("customer_id", "day")
    n, n_late = (F.sum(c).over(before) - F.sum(c).over(same_day) - own for c, own in
                 (("paid", F.col("early")), ("paid_late", F.col("early") * F.col("late"))))
    rated = daily.select("asked", "late", n.alias("n"), n_late.alias("n_late")).where("asked > 0")
    bucket = F.when(F.col("n") == 0, "Unrated").otherwise(rating_bucket(on_time_score(F.greatest("n", F.lit(1)), "n_late")))
    out = rated.groupBy(bucket.alias("rating_bucket")).agg(F.sum("asked").alias("n_invoices"), F.sum(F.col("asked") * F.col("late")).alias("n_late"))
    return out.withColumn("late_share", F.col("n_late") / F.col("n_invoices"))


CUSTOMER_STATEMENTS_SQL = """
with snap as (select distinct on (record_number, as_of_date) * from loaded_raw_data),
owner as (select record_number, arg_max(coalesce(customer_id, -1), as_of_date) as customer_id from snap group by 1),
pairs as (select o.customer_id, s.as_of_date as entry_date, record_number,
                 coalesce(total_amount_base, 0) - coalesce(lag(total_amount_base) over w, 0) as billed_base,
                 coalesce(total_paid_base, 0) - coalesce(lag(total_paid_base) over w, 0) as paid_base,
                 coalesce(total_due_base, 0) - coalesce(lag(total_due_base) over w, 0) as due_change
          from snap s join owner o using (record_number) window w as (partition by record_number order by as_of_date))
select *, sum(due_change) over (partition by customer_id order by entry_date, record_number) as balance_base
from pairs where customer_id <> -1 and (billed_base <> 0 or paid_base <> 0 or due_change <> 0)
"""

_OPEN_SQL = """select distinct on (record_number) *, coalesce(revised_due_date, due_date) as due_on
from loaded_raw_data where as_of_date <= date '2023-12-31' order by record_number, as_of_date desc"""

CASH_FORECAST_SQL = f"""
with habit as (select customerid as customer_id, round(avg(inv_age - term_days))::int as delay from payment_master group by 1),
expected as (select total_due_base, due_on + coalesce(delay, 0)::int as day from ({_OPEN_SQL}) left join habit using (customer_id) where total_due_base > 0)
select case when day > date '2023-12-31' then date_trunc('week', day)::date end as week_start, count(*) as n_invoices, sum(total_due_base) as expected_base
from expected group by 1
"""

_BUCKET_SQL = "case when {d} <= 0 then 'current' when {d} <= 30 then '1-30' when {d} <= 60 then '31-60' when {d} <= 90 then '61-90' else '90+' end"

BAD_DEBT_PROVISION_SQL = f"""
with months as (select last_day(m)::date as m, last_day(m + interval 12 month)::date as later
                from (select unnest(generate_series(date_trunc('month', min(as_of_date)), timestamp '2022-12-01', interval 1 month)) as m from loaded_raw_data)),
then_ as (select distinct on (m, record_number) m, record_number, total_due_base as due, coalesce(revised_due_date, due_date) as due_on
          from months join loaded_raw_data on as_of_date <= m order by m, record_number, as_of_date desc),
later_ as (select distinct on (m, record_number) m, record_number, total_due_base as due
           from months join loaded_raw_data on as_of_date <= later order by m, record_number, as_of_date desc),
rates as (select {_BUCKET_SQL.format(d="(m - t.due_on)")} as bucket, sum(greatest(0, least(l.due, t.due)))::double / sum(t.due)::double as loss_rate
          from then_ t join later_ l using (m, record_number) where t.due > 0 group by 1),
due as (select customer_id, {_BUCKET_SQL.format(d="(date '2023-12-31' - due_on)")} as bucket, sum(total_due_base) as due_base
        from ({_OPEN_SQL}) where total_due_base > 0 group by 1, 2)
select customer_id, bucket, due_base, loss_rate, due_base::double * loss_rate as provision_base from due left join rates using (bucket)
"""

RATING_BACKTEST_SQL = """
with snap as (select distinct on (record_number) * from loaded_raw_data order by record_number, as_of_date desc),
paid as (select record_number, customer_id, invoice_date, date_fully_paid, (date_fully_paid > due_date)::int as late from snap
         where state = 'Paid' and date_fully_paid is not null and customer_id is not null and document_name is distinct from 'Credit Memo'),
rated as (select a.record_number, any_value(a.late) as late, count(b.record_number) as n, coalesce(sum(b.late), 0) as n_late
          from paid a left join paid b on a.customer_id = b.customer_id and a.record_number <> b.record_number and b.date_fully_paid < a.invoice_date group by 1)
select case when n = 0 then 'Unrated' when (n - n_late) * 5 <= 2.5 * n then 'Bad' when (n - n_late) * 5 <= 4 * n then 'Average' else 'Good' end as rating_bucket,
       count(*) as n_invoices, sum(late) as n_late, sum(late) / count(*) as late_share
from rated group by 1
"""
