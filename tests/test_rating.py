import pytest
from pyspark.sql import functions as F

from arledger.operators import rating as ops
from arledger.plans import rating as jobs
from arledger.sources import tables
from tests.oracle import assert_same, normalize, spark_rows

CASES = [
    ("rating_master", jobs.rating_master, ops.RATING_MASTER_SQL),
    ("payment_delay", jobs.payment_delay, ops.PAYMENT_DELAY_SQL),
    ("customer_payment_counts", jobs.customer_payment_counts, ops.CUSTOMER_PAYMENT_COUNTS_SQL),
    ("customer_payment_stats", jobs.customer_payment_stats, ops.CUSTOMER_PAYMENT_STATS_SQL),
    ("unmatched_payers", jobs.unmatched_payers, ops.UNMATCHED_PAYERS_SQL),
    ("unrated_customers", jobs.unrated_customers, ops.UNRATED_CUSTOMERS_SQL),
    ("agency_name_fanout", jobs.agency_name_fanout, ops.AGENCY_NAME_FANOUT_SQL),
    ("customer_key_conflicts", jobs.customer_key_conflicts, ops.CUSTOMER_KEY_CONFLICTS_SQL),
    ("rating_by_region_bucket", jobs.rating_by_region_bucket, ops.RATING_BY_REGION_BUCKET_SQL),
    ("rating_vs_agency_crosstab", jobs.rating_vs_agency_crosstab,
     ops.RATING_VS_AGENCY_CROSSTAB_SQL),
    ("late_share_by_country", jobs.late_share_by_country, ops.LATE_SHARE_BY_COUNTRY_SQL),
    ("top_late_customers", jobs.top_late_customers, ops.TOP_LATE_CUSTOMERS_SQL),
    ("worst_rated_per_region", jobs.worst_rated_per_region, ops.WORST_RATED_PER_REGION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _payments(spark, rows):
    schema = ("customerid BIGINT, customername STRING, inv_age INT, term_days INT, "
              "age_weighted_amount DECIMAL(28,2), term_weighted_amount DECIMAL(28,2), "
              "transaction_amount_in_usd DECIMAL(18,2), before_due INT")
    return spark.createDataFrame(
        [(cid, f"c{cid}", age, 30, None, None, None, None) for cid, age in rows], schema)


def test_hand_sized_rating_cases(spark):
    # made-up payments, customers and agency rows for the rating's edge cases
    payments = _payments(spark, [
        (1, 10), (1, 30),                      # paying on the last day is on time
        (2, 40), (2, 20),                      # exactly 2.5 is Bad
        (3, 60), (3, 10), (3, 10), (3, 10), (3, 10),   # exactly 4 is Average
        (4, 330),
        (5, None),                             # unknown age counts as on time
        (6, 45), (6, 10), (6, 20),             # two agency rows
        (7, 10),                               # no customer row
        (8, 10),                               # agency name differs in case
        (None, 10),                            # NULL key never joins
    ])
    customers = spark.createDataFrame(
        [(i, f"Name {i}", "EMEA", "West", "NL") for i in (1, 2, 3, 4, 5, 6, 8, 9)],
        "customer_id BIGINT, customer_name STRING, region STRING, sub_region STRING, "
        "country STRING")
    agency = spark.createDataFrame(
        [(f"Name {i}", "A") for i in (1, 2, 3, 4, 5, 6, 9)] + [("Name 6", "B"), ("NAME 8", "C")],
        "customer_name STRING, rating STRING")
    got = {(r.customerid, r.global_rating): (r.sys_rating, r.rating_bucket)
           for r in ops.rating_rows(payments, customers, agency).collect()}
    assert got == {
        (1, "A"): (5.0, "Good"), (2, "A"): (2.5, "Bad"), (3, "A"): (4.0, "Average"),
        (4, "A"): (0.0, "Bad"), (5, "A"): (5.0, "Good"),
        (6, "A"): (pytest.approx(10 / 3), "Average"), (6, "B"): (pytest.approx(10 / 3), "Average"),
    }
    stats = {r.customerid: r for r in ops.customer_payment_stats(payments).collect()}
    assert stats[4].rating1 == pytest.approx(300 * 5 / 270)
    assert stats[5].avg_delayed_time is None and stats[5].rating1 is None


def test_score_properties(spark, sf01):
    counts = jobs.customer_payment_counts(spark, sf01)
    bad = counts.where((F.col("rating") < 0) | (F.col("rating") > 5)
                       | (F.col("total_delayed_pays") > F.col("total_invoice_pays")))
    assert bad.count() == 0
    again = ops.customer_payment_counts(
        spark.read.parquet(f"{sf01}/payment_master.parquet").repartition(7))
    assert normalize(spark_rows(counts)) == normalize(spark_rows(again))


def test_rating_table_is_replaced(spark, sf001, tmp_path):
    target = str(tmp_path / "rating")
    first = jobs.refresh_rating_table(spark, sf001, target).count()
    second = jobs.refresh_rating_table(spark, sf001, target).count()
    assert first == second > 0


def test_missing_column_fails_before_running(spark):
    from arledger.sources.tables import MissingColumnsError
    payments = spark.createDataFrame([(1, 2)], "customerid BIGINT, inv_age INT")
    customers = spark.createDataFrame([(1, "a")], "customer_id BIGINT, customer_name STRING")
    with pytest.raises(MissingColumnsError):
        ops.rating_rows(payments, customers, customers)


def test_plan_has_no_cartesian_product_or_python(spark, sf01):
    plan = jobs.rating_rows(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "age_weighted_amount" not in plan


def test_named_rating_is_replaced_in_full(spark, tmp_path):
    # made-up tables: the first rebuild rates two customers, the second only one
    db = "rating_rebuild_test"
    spark.sql(f"create database {db} location '{tmp_path / 'db'}'")
    schemas = {"CUSTOMER_MASTER": "customer_id BIGINT, customer_name STRING, region STRING, sub_region STRING, country STRING",
               "AGENCY_RATING": "customer_name STRING, rating STRING"}
    rows = {"CUSTOMER_MASTER": [(1, "A", "r", "s", "c"), (2, "B", "r", "s", "c")], "AGENCY_RATING": [("A", "AAA"), ("B", "D")]}
    for name, schema in schemas.items():
        tables.replace_named(spark.createDataFrame(rows[name], schema), f"{db}.{name}")
    for ids in ([1, 2], [2], [2]):
        payments = spark.createDataFrame([(i, 10, 30) for i in ids], "customerid BIGINT, inv_age INT, term_days INT")
        tables.replace_named(payments, f"{db}.PAYMENT_MASTER")
        rebuilt = jobs.rebuild_named_rating(spark, db)
        assert sorted(r.customerid for r in spark.table(f"{db}.ratingmaster").collect()) == ids
        assert rebuilt.columns[-1] == "rating_bucket"
    tables.replace_named(payments.drop("term_days"), f"{db}.PAYMENT_MASTER")
    with pytest.raises(tables.MissingColumnsError):
        jobs.rebuild_named_rating(spark, db)
    assert spark.table(f"{db}.RatingMaster").count() == 1
