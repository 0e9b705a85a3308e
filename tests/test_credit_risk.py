import datetime as dt
from decimal import Decimal

import pytest

from arledger.operators import credit_risk
from arledger.plans import invoices
from tests.oracle import assert_same

CASES = [("customer_statements", invoices.customer_statements, credit_risk.CUSTOMER_STATEMENTS_SQL),
         ("cash_forecast", invoices.cash_forecast, credit_risk.CASH_FORECAST_SQL),
         ("bad_debt_provision", invoices.bad_debt_provision, credit_risk.BAD_DEBT_PROVISION_SQL),
         ("rating_backtest", invoices.rating_backtest, credit_risk.RATING_BACKTEST_SQL)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_a_rating_rests_on_other_invoices_paid_before(spark):
    # made-up invoices of one customer: (number, invoiced, due, paid); the last was paid before it was invoiced
    rows = [(1, "2023-01-01", "2023-02-01", "2023-03-01"), (2, "2023-03-01", "2023-04-01", "2023-03-20"), (3, "2023-03-02", "2023-04-01", "2023-04-02"),
            (4, "2023-03-21", "2023-04-21", "2023-04-01"), (5, "2022-01-01", "2022-02-01", "2021-12-01")]
    table = spark.createDataFrame([(n, 7, "Paid", "Sales Invoice", day("2023-12-01"), day(a), day(b), day(c)) for n, a, b, c in rows],
                                  "record_number long, customer_id long, state string, document_name string, as_of_date date, invoice_date date, due_date date, date_fully_paid date")
    found = {r.rating_bucket: (r.n_invoices, r.n_late) for r in credit_risk.rating_backtest(table).collect()}
    # 1 and 2 know of 5 alone, paid in time; 3 knows 5 and 1 (late); 4 knows 5, 1 and 2; 5 knows none
    assert found == {"Good": (2, 1), "Bad": (1, 1), "Average": (1, 0), "Unrated": (1, 0)}


def test_a_year_later_half_is_unpaid(spark):
    # made-up invoice: 100 open at the end of June 2022, half of it paid in May 2023
    rows = [(1, 7, day("2022-06-30"), Decimal(100)), (1, 7, day("2022-06-30"), Decimal(100)), (1, 7, day("2023-05-31"), Decimal(50))]
    table = spark.createDataFrame([(*r, day("2022-07-31"), None) for r in rows],
                                  "record_number long, customer_id long, as_of_date date, total_due_base decimal(18,2), due_date date, revised_due_date date")
    rates = {r.bucket: r.loss_rate for r in credit_risk.loss_rates(table, day("2022-06-30")).collect()}
    assert rates == {"current": 0.5}
    (row,) = credit_risk.bad_debt_provision(table, day("2022-07-01"), day("2022-06-30")).collect()
    assert (row.bucket, row.due_base, row.provision_base) == ("current", Decimal(100), 50.0)
