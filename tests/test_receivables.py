import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arledger.feeds import CUSTOMER
from arledger.operators import feed_history, receivables
from arledger.plans import ingest, invoices, rating, weekly
from tests.oracle import assert_same

CASES = [("credit_application", invoices.credit_application, receivables.CREDIT_APPLICATION_SQL),
         ("receivables_dashboard", invoices.receivables_dashboard, receivables.RECEIVABLES_DASHBOARD_SQL),
         ("rating_history", rating.rating_history, receivables.RATING_HISTORY_SQL)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def day(text):
    return dt.date.fromisoformat(text)


def test_credits_pay_the_oldest_invoices_first(spark):
    # made-up invoices: one pays in part, one shares its due date, one is revised, one has no customer
    rows = [(1, 7, "2023-01-01", None, 50), (2, 7, "2023-02-01", None, 30), (3, 7, "2023-02-01", None, 30), (4, 7, "2022-01-01", "2023-09-01", 9),
            (5, 7, "2023-03-01", None, -60), (6, 7, "2023-12-01", None, -30), (7, 8, "2023-01-01", None, 5), (8, None, "2023-01-01", None, 5)]
    table = spark.createDataFrame([(r, c, day("2023-12-01"), day(d), day(v) if v else None, Decimal(x)) for r, c, d, v, x in rows],
                                  "record_number long, customer_id long, as_of_date date, due_date date, revised_due_date date, total_due_base decimal(18,2)")
    found = {r.record_number: (int(r.applied_base), int(r.remaining_base)) for r in receivables.credit_application(table).collect()}
    assert found == {1: (50, 0), 2: (30, 0), 3: (10, 20), 4: (0, 9), 7: (0, 5)}


def test_dashboard_levels_add_up(spark, sf01):
    rows = invoices.receivables_dashboard(spark, sf01)
    sums = rows.groupBy("eom_date", "level").agg(F.sum("due_base").alias("d"), F.sum("billed_base").alias("b"))
    assert sums.groupBy("eom_date").agg(F.countDistinct("d", "b").alias("n"), F.count("*").alias("levels")).where("n <> 1 OR levels <> 4").isEmpty()


def test_a_repeated_rating_run_replaces_only_its_date(spark, sf001, tmp_path):
    history = str(tmp_path / "history")
    before = sorted(map(str, rating.add_rating_runs(spark, sf001, history).collect()))
    others = {p: p.stat().st_mtime_ns for p in (tmp_path / "history").glob("run=*/*.parquet")}
    one = max(p.parent.name for p in others)
    date = day(one.removeprefix("run="))
    after = sorted(map(str, rating.add_rating_runs(spark, sf001, history, date, date).collect()))
    assert after == before and before
    assert all(p.exists() and p.stat().st_mtime_ns == t for p, t in others.items() if p.parent.name != one)


def time_(text):
    return dt.datetime.fromisoformat(text + "+00:00")


def test_customer_versions_do_not_depend_on_the_load_order(spark, tmp_path):
    # made-up customer files: a return to old values, a late file from the past, two records at one time
    files = {"b": (3, ['{"customer_id": 1, "customer_name": "Old"}']), "a": (1, ['{"customer_id": 1, "customer_name": "Old"}']),
             "d": (4, ['{"customer_id": 1, "customer_name": "X"}', '{"customer_id": 1, "customer_name": "Old"}']),
             "late": (2, ['{"customer_id": 1, "customer_name": "New"}', '{"customer_name": "no id"}'])}
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))
    (tmp_path / "stage").mkdir()
    for name, (days, lines) in files.items():
        path = tmp_path / "stage" / f"customer_details_{name}.json"
        path.write_text("\n".join(lines))
        os.utime(path, (86_400 * days, 86_400 * days))
        ingest.load_feed(spark, str(tmp_path / "stage"), CUSTOMER, wh)
    versions, master = weekly.refresh_customers(wh)
    found = sorted((r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current, r.customer_name) for r in versions.collect())
    assert found == [(2, 3, False, "Old"), (3, 4, False, "New"), (4, None, True, "Old")]
    assert [r.customer_name for r in master.collect()] == ["Old"]


def test_files_are_loaded_by_the_next_successful_run(spark):
    job = CUSTOMER.job_name
    runs = [(job, "success", "2024-01-08 06:00"), (job, "failed", "2024-01-09 06:00"), (job, "success", "2024-01-20 06:00"),
            (job, "success", "2024-01-20 09:00"), (job, "success", None), ("other", "success", "2024-01-10 00:00")]
    files = {"2023-12-01 00:00": "2024-01-08 06:00", "2024-01-08 06:00": "2024-01-08 06:00", "2024-01-08 06:01": "2024-01-20 06:00",
             "2024-01-14 00:00": "2024-01-20 06:00", "2024-01-20 07:00": "2024-01-20 09:00", "2024-01-20 10:00": None}
    status = spark.createDataFrame([(f"customer_details_{t}.json", time_(t), 0) for t in files], "filename string, uploadtime timestamp, n_corrupt long")
    table = spark.createDataFrame([(j, s, time_(t) if t else None) for j, s, t in runs], "dag_id string, state string, start_date timestamp")
    found = {r.filename[17:-5]: r.at for r in feed_history.files_with_runs(status, table).select(
        "filename", F.date_format("loaded_at", "yyyy-MM-dd HH:mm").alias("at")).collect()}
    assert found == files


class Stopped(Exception):
    """Raised by the test to stop a run midway."""


@pytest.mark.parametrize("step", ["refresh_invoices", "refresh_customers", "flag_flattened", "credit_report"])
def test_a_stopped_weekly_run_is_simply_repeated(spark, tmp_path, monkeypatch, step):
    # made-up files of all three feeds, one of them broken
    texts = {"ar_details_1.json": '{"record_number": 1, "customer_id": 5, "as_of_date": "2024-01-01", "total_due_base": 10.5}',
             "customer_details_1.json": '{"customer_id": 5, "customer_name": "A"}\n{"customer_id": 6, "customer_name": "B"}',
             "PAYMENT_DETAILS_1.json": '{"customerid": 5, "inv_age": 40, "term_days": 30}\n{"customerid": 7, "inv_age": 4, "term_days": 30}',
             "PAYMENT_DETAILS_2.json": '{"customerid": 9'}
    (tmp_path / "stage").mkdir()
    for name, text in texts.items():
        (tmp_path / "stage" / name).write_text(text)
    wh = ingest.Warehouse(spark, str(tmp_path / "wh"))

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(weekly, step, stop)
        weekly.weekly_credit_report(spark, str(tmp_path / "stage"), wh)
    rows = weekly.weekly_credit_report(spark, str(tmp_path / "stage"), wh).collect()
    assert sorted((r.customer_id, r.customer_name, r.open_invoices, float(r.due_base), r.sys_rating, r.rating_bucket) for r in rows) == [
        (5, "A", 1, 10.5, 0.0, "Bad"), (6, "B", 0, 0.0, None, None), (7, None, 0, 0.0, 5.0, "Good")]
    assert wh.manifests.read_all().where("NOT isflattened").isEmpty()
