"""Invoice snapshots: current state, as-of views, receivables reports and merges.

``loaded_raw_data`` holds 1-4 snapshots per invoice (``record_number``) with
rising ``as_of_date``; ``(record_number, as_of_date)`` identifies a snapshot
and exact repeats may be delivered.  "Latest" always means greatest
``as_of_date``; ``when_modified`` never decides.

Picking one row per invoice is a ``row_number() = 1`` window, which Spark
plans with a map-side group limit, so repeats collapse before the shuffle.  Reports keyed by customer aggregate invoices per
customer before joining anything, which keeps a customer with a large share of
the invoices from concentrating a join on one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import late_flag, on_time_score, rating_bucket
from arledger.schemas import LOADED_RAW_DATA_COLUMNS, LOADED_RAW_DATA_FIELDS

REPORT_DATE = _dt.date(2023, 12, 31)

SNAPSHOT_COLUMNS = ("record_number",) + tuple(
    c for c in LOADED_RAW_DATA_COLUMNS if c != "record_number")


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, keeping ``columns``.

    ``row_number() = 1`` is planned with a map-side group limit, so each map
    task keeps a single row per key before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    keep = [key] + [c for c in columns if c != key]
    return (df.select(*dict.fromkeys(keep + order)).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*keep))


def latest_snapshot(invoices: DataFrame, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Each invoice's most recent snapshot, all requested columns unchanged."""
    out = latest_per_key(invoices, "record_number", ["as_of_date"], list(columns))
    return out.select(*columns)


def snapshot_as_of(invoices: DataFrame, as_of: _dt.date, columns) -> DataFrame:
    """Each invoice's latest snapshot on or before ``as_of``; invoices with none drop out."""
    return latest_snapshot(invoices.where(F.col("as_of_date") <= F.lit(as_of)), columns)


def open_receivables_by_customer(invoices: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Open invoices (non-zero USD balance) and their balance per customer at ``as_of``."""
    snap = snapshot_as_of(invoices, as_of, ["record_number", "customer_id", "total_due_base"])
    return (snap.where(F.col("total_due_base") != 0)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("open_invoices"),
                 F.sum("total_due_base").cast("decimal(28,2)").alias("open_due_base")))


def aging_bucket(days_past_due: F.Column) -> F.Column:
    """'current' when not yet due, then 1-30, 31-60, 61-90 and 90+ days past due."""
    d = days_past_due
    return (F.when(d <= 0, F.lit("current")).when(d <= 30, F.lit("1-30"))
            .when(d <= 60, F.lit("31-60")).when(d <= 90, F.lit("61-90"))
            .otherwise(F.lit("90+")))


def ar_aging_report(invoices: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Amounts still due per customer and days-past-due bucket at ``as_of``."""
    snap = snapshot_as_of(invoices, as_of, ["record_number", "customer_id", "total_due_base",
                                            "due_date", "revised_due_date"])
    due = F.coalesce(F.col("revised_due_date"), F.col("due_date"))
    return (snap.where(F.col("total_due_base") > 0)
            .withColumn("bucket", aging_bucket(F.datediff(F.lit(as_of), due)))
            .groupBy("customer_id", "bucket")
            .agg(F.count(F.lit(1)).alias("n_invoices"),
                 F.sum("total_due_base").cast("decimal(28,2)").alias("due_base")))


QUALITY_CHECKS = ("null_customer", "unknown_customer", "due_before_invoice", "due_mismatch",
                  "paid_date_state", "eom_mismatch")


def invoice_quality_check(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct snapshot and failed check.

    Checks: NULL customer, customer id unknown to the master, due before
    invoice date, total_due not equal to total_amount - total_paid, paid date
    inconsistent with state 'Paid', eom_date not the month end of as_of_date.
    Apart from the NULL-customer check a NULL operand passes.
    """
    needed = ["record_number", "as_of_date", "customer_id", "due_date", "invoice_date",
              "total_due", "total_amount", "total_paid", "date_fully_paid", "state", "eom_date"]
    snaps = invoices.select(*needed).dropDuplicates(["record_number", "as_of_date"])
    known = customers.select(F.col("customer_id").alias("known_id")).distinct()
    flagged = snaps.join(known, snaps.customer_id == known.known_id, "left")
    checks = [
        F.when(F.col("customer_id").isNull(), F.lit("null_customer")),
        F.when(F.col("customer_id").isNotNull() & F.col("known_id").isNull(),
               F.lit("unknown_customer")),
        F.when(F.col("due_date") < F.col("invoice_date"), F.lit("due_before_invoice")),
        F.when(F.col("total_due") != F.col("total_amount") - F.col("total_paid"),
               F.lit("due_mismatch")),
        F.when((F.col("date_fully_paid").isNotNull() & (F.col("state") != "Paid"))
               | ((F.col("state") == "Paid") & F.col("date_fully_paid").isNull()),
               F.lit("paid_date_state")),
        F.when(F.col("eom_date") != F.last_day("as_of_date"), F.lit("eom_mismatch")),
    ]
    failed = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return flagged.select("record_number", "as_of_date",
                          F.explode(failed).alias("check_name"))


def currency_exposure(invoices: DataFrame) -> DataFrame:
    """Open amounts per transaction currency over every invoice's current snapshot."""
    snap = latest_snapshot(invoices, ["record_number", "transaction_currency", "total_due",
                                      "total_due_base"])
    return (snap.where(F.col("total_due") != 0)
            .groupBy("transaction_currency")
            .agg(F.count(F.lit(1)).alias("n_open"),
                 F.sum("total_due").cast("decimal(28,2)").alias("due_txn"),
                 F.sum("total_due_base").cast("decimal(28,2)").alias("due_base")))


def invoice_state_transitions(invoices: DataFrame) -> DataFrame:
    """Counts of (earlier state, later state) over consecutive snapshots of an invoice."""
    snaps = invoices.select("record_number", "as_of_date", "state").dropDuplicates(
        ["record_number", "as_of_date"])
    w = Window.partitionBy("record_number").orderBy("as_of_date")
    pairs = snaps.select(F.lag(F.struct("state")).over(w).alias("prev"),
                         F.col("state").alias("to_state"))
    return (pairs.where(F.col("prev").isNotNull())
            .groupBy(F.col("prev.state").alias("from_state"), "to_state")
            .agg(F.count(F.lit(1)).alias("n")))


def month_end_balances(invoices: DataFrame) -> DataFrame:
    """Open invoices and balance at every month end, carrying snapshots forward.

    A snapshot is an invoice's latest known state for the month ends from its
    own month up to the month before its next snapshot.  Each open snapshot
    adds +1 / +balance where that coverage starts and -1 / -balance just after
    it ends; a running sum over the (few) month ends then gives the balance at
    every month end without pairing months with invoices.
    """
    snaps = invoices.select("record_number", "as_of_date", "total_due_base").dropDuplicates(
        ["record_number", "as_of_date"])
    w = Window.partitionBy("record_number").orderBy("as_of_date")
    spans = snaps.select(
        "total_due_base",
        F.last_day("as_of_date").alias("first_m"),
        F.last_day(F.add_months(F.lead("as_of_date").over(w), -1)).alias("last_m"))
    open_spans = spans.where((F.col("total_due_base") != 0)
                             & (F.col("last_m").isNull() | (F.col("last_m") >= F.col("first_m"))))
    starts = open_spans.select(F.col("first_m").alias("m"), F.lit(1).alias("dn"),
                               F.col("total_due_base").alias("da"))
    ends = open_spans.where(F.col("last_m").isNotNull()).select(
        F.last_day(F.add_months("last_m", 1)).alias("m"), F.lit(-1).alias("dn"),
        (-F.col("total_due_base")).alias("da"))
    deltas = (starts.unionByName(ends).groupBy("m")
              .agg(F.sum("dn").alias("dn"), F.sum("da").alias("da")))
    bounds = invoices.agg(F.min("eom_date").alias("lo"), F.max("eom_date").alias("hi"))
    months = bounds.select(F.explode(F.sequence(F.trunc("lo", "MM"), F.trunc("hi", "MM"),
                                                F.expr("interval 1 month"))).alias("first_day"))
    months = months.select(F.last_day("first_day").alias("eom_date"))
    # A change may be dated before the first month end; it counts from there on.
    joined = months.join(deltas, months.eom_date == deltas.m, "full")
    running = Window.orderBy(F.coalesce("eom_date", "m")).rowsBetween(Window.unboundedPreceding, 0)
    sums = joined.select("eom_date", F.sum("dn").over(running).alias("dn"),
                         F.sum("da").over(running).alias("da"))
    return sums.where(F.col("eom_date").isNotNull()).select(
        "eom_date",
        F.coalesce("dn", F.lit(0)).cast("bigint").alias("open_invoices"),
        F.coalesce("da", F.lit(0)).cast("decimal(28,2)").alias("due_base"))


def paid_late_invoices(invoices: DataFrame) -> DataFrame:
    """Per customer: paid invoices, those paid after their (revised) due date, mean days late."""
    snap = latest_snapshot(invoices, ["record_number", "customer_id", "state", "date_fully_paid",
                                      "due_date", "revised_due_date"])
    paid = snap.where((F.col("state") == "Paid") & F.col("date_fully_paid").isNotNull())
    days_late = F.datediff("date_fully_paid", F.coalesce("revised_due_date", "due_date"))
    return (paid.withColumn("days_late", days_late)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_paid"),
                 F.count(F.when(F.col("days_late") > 0, 1)).alias("n_paid_late"),
                 F.avg(F.when(F.col("days_late") > 0, F.col("days_late")).cast("double"))
                 .alias("avg_days_late")))


def duplicate_invoice_rows(invoices: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all 25 columns (NULL equal to NULL).

    Equal rows share their (record_number, as_of_date), so keys seen twice are
    found first with a narrow shuffle of two columns; only the rows of those
    keys are then grouped on every column.
    """
    key = ["record_number", "as_of_date"]
    repeated = (invoices.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select(*key))
    candidates = invoices.join(repeated, [invoices[k].eqNullSafe(repeated[k]) for k in key],
                               "left_semi")
    return (candidates.groupBy(*LOADED_RAW_DATA_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("record_number", "as_of_date", "copies"))


def out_of_order_modifications(invoices: DataFrame) -> DataFrame:
    """Snapshots modified before some snapshot of the same invoice with an earlier as_of_date."""
    snaps = invoices.select("record_number", "as_of_date", "when_modified").distinct()
    earlier = (Window.partitionBy("record_number").orderBy(F.unix_date("as_of_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    with_prior = snaps.withColumn("prior_max_modified", F.max("when_modified").over(earlier))
    return with_prior.where(F.col("when_modified") < F.col("prior_max_modified"))


def exposure_by_rating_bucket(invoices: DataFrame, payments: DataFrame,
                              as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Open receivables at ``as_of`` grouped by the customer's on-time rating bucket."""
    scores = (payments.where(F.col("customerid").isNotNull()).groupBy("customerid")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(late_flag()).alias("late"))
              .select("customerid", rating_bucket(on_time_score("n", "late")).alias("bucket")))
    per_customer = (open_receivables_by_customer(invoices, as_of)
                    .where(F.col("customer_id").isNotNull()))
    joined = per_customer.join(scores, per_customer.customer_id == scores.customerid, "left")
    return (joined.groupBy(F.coalesce("bucket", F.lit("Unrated")).alias("rating_bucket"))
            .agg(F.countDistinct("customer_id").alias("n_customers"),
                 F.sum("open_invoices").cast("bigint").alias("open_invoices"),
                 F.sum("open_due_base").cast("decimal(28,2)").alias("open_due_base")))


def payment_rows_from_invoices(invoices: DataFrame) -> DataFrame:
    """Payment-master rows derived from each invoice's current snapshot.

    A fully paid invoice (state 'Paid' with a paid date, credit memos left
    out) gives one payment: ``inv_age`` = days from invoice to payment,
    ``term_days`` = days from invoice to the original due date, amounts in
    USD.  The invoice feed carries no customer names, so ``customername`` is
    NULL; the rating joins names from the customer master anyway.
    """
    snap = latest_snapshot(invoices, ["record_number", "customer_id", "state", "document_name",
                                      "invoice_date", "due_date", "date_fully_paid",
                                      "total_amount_base"])
    paid = snap.where((F.col("state") == "Paid") & F.col("date_fully_paid").isNotNull()
                      & (F.col("document_name") != "Credit Memo"))
    inv_age = F.datediff("date_fully_paid", "invoice_date")
    term = F.datediff("due_date", "invoice_date")
    amount = F.col("total_amount_base")
    return paid.select(
        F.col("customer_id").alias("customerid"),
        F.lit(None).cast("string").alias("customername"),
        inv_age.alias("inv_age"), term.alias("term_days"),
        (amount * inv_age).cast("decimal(28,2)").alias("age_weighted_amount"),
        (amount * term).cast("decimal(28,2)").alias("term_weighted_amount"),
        amount.cast("decimal(18,2)").alias("transaction_amount_in_usd"),
        F.when(inv_age < term, 1).when(inv_age.isNotNull() & term.isNotNull(), 0)
        .alias("before_due"))


def batch_shape(batch: DataFrame) -> DataFrame:
    """One row: the batch's row count (0 when empty) and its width."""
    return batch.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(batch.columns)).cast("int").alias("n_columns"))


def bind_invoice_batch(batch: DataFrame) -> DataFrame:
    """Bind a batch's fields by position to the 25 raw-invoice columns and types.

    A batch of another width is refused before anything is written; a value
    that does not convert fails the job (ANSI casts) and so writes nothing.
    """
    if len(batch.columns) != len(LOADED_RAW_DATA_FIELDS):
        raise ValueError(f"invoice batch has {len(batch.columns)} fields, "
                         f"expected {len(LOADED_RAW_DATA_FIELDS)}")
    named = batch.toDF(*LOADED_RAW_DATA_COLUMNS)
    return named.select(*[F.col(n).cast(t).alias(n) for n, t in LOADED_RAW_DATA_FIELDS])


_LATEST = """
with latest as (
    select * from (select *, row_number() over (partition by record_number
                                                order by as_of_date desc) rn
                   from loaded_raw_data {where}) where rn = 1)
"""

INVOICE_LATEST_SNAPSHOT_SQL = _LATEST.format(where="") + (
    "select " + ", ".join(SNAPSHOT_COLUMNS) + " from latest")

OPEN_RECEIVABLES_BY_CUSTOMER_SQL = _LATEST.format(
    where="where as_of_date <= date '2023-12-31'") + """
select customer_id, count(*) as open_invoices,
       cast(sum(total_due_base) as decimal(28,2)) as open_due_base
from latest where total_due_base <> 0 group by customer_id
"""

AR_AGING_REPORT_SQL = _LATEST.format(where="where as_of_date <= date '2023-12-31'") + """
select customer_id, bucket, count(*) as n_invoices,
       cast(sum(total_due_base) as decimal(28,2)) as due_base
from (select *, case when d <= 0 then 'current' when d <= 30 then '1-30'
                     when d <= 60 then '31-60' when d <= 90 then '61-90' else '90+' end as bucket
      from (select *, date '2023-12-31' - coalesce(revised_due_date, due_date) as d
            from latest where total_due_base > 0))
group by customer_id, bucket
"""

INVOICE_QUALITY_CHECK_SQL = """
with s as (select distinct * from loaded_raw_data)
select record_number, as_of_date, 'null_customer' as check_name from s where customer_id is null
union all
select record_number, as_of_date, 'unknown_customer' from s
where customer_id is not null
  and customer_id not in (select customer_id from customer_master)
union all
select record_number, as_of_date, 'due_before_invoice' from s where due_date < invoice_date
union all
select record_number, as_of_date, 'due_mismatch' from s
where total_due <> total_amount - total_paid
union all
select record_number, as_of_date, 'paid_date_state' from s
where (date_fully_paid is not null and state <> 'Paid')
   or (state = 'Paid' and date_fully_paid is null)
union all
select record_number, as_of_date, 'eom_mismatch' from s where eom_date <> last_day(as_of_date)
"""

CURRENCY_EXPOSURE_SQL = _LATEST.format(where="") + """
select transaction_currency, count(*) as n_open,
       cast(sum(total_due) as decimal(28,2)) as due_txn,
       cast(sum(total_due_base) as decimal(28,2)) as due_base
from latest where total_due <> 0 group by transaction_currency
"""

INVOICE_STATE_TRANSITIONS_SQL = """
with s as (select distinct record_number, as_of_date, state from loaded_raw_data),
p as (select lag(state) over w as from_state, state as to_state,
             row_number() over w as rn
      from s window w as (partition by record_number order by as_of_date))
select from_state, to_state, count(*) as n from p where rn > 1 group by 1, 2
"""

MONTH_END_BALANCES_SQL = """
with s as (select distinct record_number, as_of_date, total_due_base from loaded_raw_data),
months as (
    select last_day(cast(unnest(generate_series(
        date_trunc('month', min(eom_date)), date_trunc('month', max(eom_date)),
        interval 1 month)) as date)) as m
    from loaded_raw_data),
snap_at as (
    select m.m, s.record_number, arg_max(s.total_due_base, s.as_of_date) as due
    from months m join s on s.as_of_date <= m.m
    group by m.m, s.record_number)
select m.m as eom_date, count(a.due) filter (where a.due <> 0) as open_invoices,
       cast(coalesce(sum(a.due) filter (where a.due <> 0), 0) as decimal(28,2)) as due_base
from months m left join snap_at a on a.m = m.m
group by m.m
"""

PAID_LATE_INVOICES_SQL = _LATEST.format(where="") + """
select customer_id, count(*) as n_paid,
       count(*) filter (where d > 0) as n_paid_late,
       avg(d) filter (where d > 0) as avg_days_late
from (select *, date_fully_paid - coalesce(revised_due_date, due_date) as d from latest
      where state = 'Paid' and date_fully_paid is not null)
group by customer_id
"""

DUPLICATE_INVOICE_ROWS_SQL = (
    "select record_number, as_of_date, count(*) as copies from loaded_raw_data group by "
    + ", ".join(LOADED_RAW_DATA_COLUMNS) + " having count(*) >= 2")

OUT_OF_ORDER_MODIFICATIONS_SQL = """
with s as (select distinct record_number, as_of_date, when_modified from loaded_raw_data),
p as (select a.record_number, a.as_of_date, a.when_modified,
             (select max(b.when_modified) from s b
              where b.record_number = a.record_number and b.as_of_date < a.as_of_date)
                 as prior_max_modified
      from s a)
select * from p where when_modified < prior_max_modified
"""

EXPOSURE_BY_RATING_BUCKET_SQL = _LATEST.format(
    where="where as_of_date <= date '2023-12-31'") + """,
scores as (
    select customerid,
           cast((count(*) - sum(case when inv_age > term_days then 1 else 0 end)) * 5 as double)
               / count(*) as r
    from payment_master where customerid is not null group by customerid)
select coalesce(case when r between 0 and 2.5 then 'Bad' when r between 2.5 and 4 then 'Average'
                     when r > 4 then 'Good' end, 'Unrated') as rating_bucket,
       count(distinct customer_id) as n_customers, count(*) as open_invoices,
       cast(sum(total_due_base) as decimal(28,2)) as open_due_base
from latest l left join scores s on l.customer_id = s.customerid
where total_due_base <> 0 and customer_id is not null
group by 1
"""

INVOICE_BATCH_SHAPE_SQL = "select count(*) as n_rows, 25 as n_columns from loaded_raw_data"

INVOICE_BATCH_APPEND_SQL = "select " + ", ".join(LOADED_RAW_DATA_COLUMNS) + " from loaded_raw_data"
