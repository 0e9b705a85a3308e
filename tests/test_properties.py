import datetime as dt
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arledger.operators import invoices as inv
from arledger.operators import rating as ops
from arledger.sources import keyed_table

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

PAYMENT_SCHEMA = ("customerid BIGINT, customername STRING, inv_age INT, term_days INT, "
                  "age_weighted_amount DECIMAL(28,2), term_weighted_amount DECIMAL(28,2), "
                  "transaction_amount_in_usd DECIMAL(18,2), before_due INT")

payment_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 5)),
              st.one_of(st.none(), st.integers(0, 120)),
              st.one_of(st.none(), st.sampled_from([30, 45, 60, 90]))),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=payment_rows)
def test_scores_match_brute_force(spark, rows):
    df = spark.createDataFrame([(c, None, a, t, None, None, None, None) for c, a, t in rows],
                               PAYMENT_SCHEMA)
    want = {}
    for c, a, t in rows:
        n, late = want.get(c, (0, 0))
        want[c] = (n + 1, late + (1 if a is not None and t is not None and a > t else 0))
    got = {r.customerid: (r.total_invoice_pays, r.total_delayed_pays, r.rating)
           for r in ops.customer_payment_counts(df).collect()}
    assert set(got) == set(want)
    for c, (n, late) in want.items():
        assert got[c][:2] == (n, late)
        assert 0.0 <= got[c][2] <= 5.0
        assert abs(got[c][2] - (n - late) * 5 / n) < 1e-12
    # the score ignores how the input is partitioned
    again = {r.customerid: (r.total_invoice_pays, r.total_delayed_pays) for r in
             ops.customer_payment_counts(df.repartition(3)).collect()}
    assert again == {c: v[:2] for c, v in got.items()}


@SETTINGS
@given(score=st.floats(0, 5, allow_nan=False))
def test_bucket_edges(spark, score):
    from pyspark.sql import functions as F
    from arledger.functions import rating_bucket
    got = spark.range(1).select(rating_bucket(F.lit(score)).alias("b")).first().b
    want = "Bad" if score <= 2.5 else "Average" if score <= 4 else "Good"
    assert got == want


snapshots = st.lists(
    st.tuples(st.integers(1, 6), st.dates(dt.date(2023, 1, 1), dt.date(2023, 6, 30)),
              st.sampled_from([0, 5, 10, -3])),
    min_size=1, max_size=25)


@SETTINGS
@given(rows=snapshots)
def test_month_end_balances_match_brute_force(spark, rows):
    # the same (record, date) always carries the same amount, as repeats are copies
    first = {}
    for rec, asof, due in rows:
        first.setdefault((rec, asof), due)
    rows = [(rec, asof, first[(rec, asof)]) for rec, asof, _ in rows]
    df = spark.createDataFrame(
        [(r, a, Decimal(v)) for r, a, v in rows],
        "record_number BIGINT, as_of_date DATE, total_due_base DECIMAL(18,2)"
    ).selectExpr("*", "last_day(as_of_date) as eom_date")
    got = {r.eom_date: (r.open_invoices, float(r.due_base))
           for r in inv.month_end_balances(df).collect()}
    months = sorted({dt.date(a.year, a.month, 1) for _, a, _ in rows})
    lo, hi = months[0], months[-1]
    want = {}
    m = lo
    while m <= hi:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        latest = {}
        for rec, asof, due in sorted(set(rows), key=lambda x: x[1]):
            if asof <= end:
                latest[rec] = due
        open_ = [v for v in latest.values() if v != 0]
        want[end] = (len(open_), float(sum(open_)))
        m = nxt
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 8), st.integers(0, 30), st.integers(0, 99)),
                     min_size=1, max_size=30, unique_by=lambda r: (r[0], r[1])),
       order=st.permutations([0, 1, 2]))
def test_keyed_merge_is_order_free_and_replayable(spark, rows, order):
    df = spark.createDataFrame(rows, "k BIGINT, v INT, payload INT")
    parts = [df.where(f"pmod(payload, 3) = {i}") for i in range(3)]
    target = tempfile.mkdtemp(prefix="keyed-") + "/t"
    for i in order + [order[0]]:
        keyed_table.merge_latest(spark, parts[i], target, key="k", version="v", buckets=4)
    got = {r.k: (r.v, r.payload) for r in keyed_table.read_keyed(spark, target).collect()}
    want = {}
    for k, v, p in rows:
        if k not in want or v > want[k][0]:
            want[k] = (v, p)
    assert got == want
