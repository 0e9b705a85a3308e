import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from arledger.operators import models
from arledger.plans import analytics as jobs
from arledger.sources.tables import append_counted
from tests.oracle import duck_rows


def test_agency_model_learns_planted_signal(spark):
    # made-up customers: the agency rates punctual payers AAA and late payers D
    rng = random.Random(3)
    payments, customers, agency = [], [], []
    for cid in range(1, 402):
        late = cid % 2 == 0
        for _ in range(10):
            age = rng.randint(40, 90) if late else rng.randint(0, 25)
            payments.append((cid, f"Co {cid}", age, 30, None, None, None, None))
        customers.append((cid, f"Co {cid}", "EMEA", "West", "NL"))
        if cid <= 380:
            agency.append((f"Co {cid}", "D" if late else "AAA"))
    # customer 401 is rated, but under its second name
    customers.append((401, "Zed 401", "EMEA", "West", "NL"))
    agency.append(("Zed 401", "AAA"))
    pay = spark.createDataFrame(payments, "customerid BIGINT, customername STRING, inv_age INT, "
                                "term_days INT, age_weighted_amount DECIMAL(28,2), "
                                "term_weighted_amount DECIMAL(28,2), "
                                "transaction_amount_in_usd DECIMAL(18,2), before_due INT")
    cust = spark.createDataFrame(customers, "customer_id BIGINT, customer_name STRING, "
                                 "region STRING, sub_region STRING, country STRING")
    ag = spark.createDataFrame(agency, "customer_name STRING, rating STRING")
    predictions, held_out = models.agency_rating_model(pay, cust, ag)
    acc = held_out.agg(F.avg((F.col("rating") == F.col("predicted_rating")).cast("double")))
    assert acc.first()[0] >= 0.95
    got = {r.customer_id: r.predicted_rating for r in predictions.collect()}
    assert set(got) == set(range(381, 401))
    assert all(v == ("D" if k % 2 == 0 else "AAA") for k, v in got.items())


def test_late_payment_model_scores_every_open_invoice(spark, sf01):
    scores = jobs.late_payment_model(spark, sf01)
    n_open = duck_rows(sf01, """
        select count(*) from (
            select *, row_number() over (partition by record_number order by as_of_date desc) rn
            from loaded_raw_data) where rn = 1 and state <> 'Paid' and total_due_base > 0""")[0][0]
    rows = scores.collect()
    assert len(rows) == n_open
    assert all(0.0 <= r.p_late <= 1.0 for r in rows)


def invoices_of(spark, rows):
    """Made-up paid invoices from (number, customer, issued, days until paid), due after 30 days."""
    start = dt.date(2022, 1, 1)
    table = [(n, c, "Paid", "Sales Invoice", start + dt.timedelta(2000), start + dt.timedelta(day), start + dt.timedelta(day + 30), None,
              start + dt.timedelta(day + age), Decimal(100), Decimal(0)) for n, c, day, age in rows]
    return spark.createDataFrame(table, "record_number long, customer_id long, state string, document_name string, as_of_date date, invoice_date date, due_date date, "
                                 "revised_due_date date, date_fully_paid date, total_amount_base decimal(18,2), total_due_base decimal(18,2)")


def test_late_payment_model_learns_from_earlier_payments_alone(spark):
    customers = spark.createDataFrame([(c, f"Co {c}", "EMEA", "West") for c in range(100)], "customer_id long, customer_name string, region string, sub_region string")
    # every second customer always pays late; each invoice is issued after the one before was paid
    known = invoices_of(spark, [(c * 8 + i, c, i * 60, 45 if c % 2 else 20) for c in range(100) for i in range(8)])
    held_out = models.late_payment_model(known, customers)[1].where("record_number % 8 > 0").collect()
    assert len(held_out) > 50 and all((r.p_late > 0.5) == (r.label == 1) for r in held_out)
    # with one invoice each, nothing is known beforehand
    single = invoices_of(spark, [(c, c, 0, 45 if c % 2 else 20) for c in range(100)])
    assert len({round(r.p_late, 6) for r in models.late_payment_model(single, customers)[1].collect()}) == 1


def test_late_payment_model_scores_after_a_write_counted_its_rows(spark, tmp_path):
    assert append_counted(spark.range(3), str(tmp_path / "counted")) == 3
    customers = spark.createDataFrame([(1, "Co 1", "EMEA", "West")], "customer_id long, customer_name string, region string, sub_region string")
    paid = invoices_of(spark, [(n, 1, n, 45 if n % 2 else 20) for n in range(60)])
    still_open = paid.where("record_number < 5").selectExpr(
        "record_number + 100 as record_number", "customer_id", "'Posted' as state", "document_name", "as_of_date", "invoice_date", "due_date",
        "revised_due_date", "cast(null as date) as date_fully_paid", "total_amount_base", "total_amount_base as total_due_base")
    scores = models.late_payment_model(paid.union(still_open), customers)[0].collect()
    assert {r.record_number for r in scores} == set(range(100, 105)) and all(0 <= r.p_late <= 1 for r in scores)


def test_agency_model_scores_only_unrated_payers(spark, sf01):
    got = jobs.agency_rating_model(spark, sf01)
    rated = {r[0] for r in duck_rows(sf01, "select customer_name from agency_rating")}
    for r in got.collect():
        assert r.customer_name not in rated and 0.0 < r.confidence <= 1.0
