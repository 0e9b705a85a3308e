"""Shape of the physical plans that matter at scale."""

import pytest

from arledger.plans import analytics, audit, invoices, rating


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [rating.rating_rows, rating.late_share_by_country,
                                 invoices.month_end_balances, invoices.exposure_by_rating_bucket,
                                 analytics.approx_delay_quantiles, audit.audit_log_text_times],
                         ids=lambda j: j.__name__)
def test_no_pairing_joins_or_python(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, node


def test_latest_run_is_an_aggregate_not_a_window(spark, sf01):
    plan = _plan(audit.latest_run_per_job(spark, sf01))
    assert "Window" not in plan
    assert "partial_max" in plan


def test_top_k_per_region_limits_before_the_shuffle(spark, sf01):
    plan = _plan(rating.worst_rated_per_region(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payments_are_reduced_before_joining(spark, sf01):
    for job in (rating.rating_rows, rating.late_share_by_country, rating.unmatched_payers):
        plan = _plan(job(spark, sf01))
        assert "partial_count" in plan or "partial_sum" in plan
        scan = [line for line in plan.splitlines() if "payment_master" in line]
        assert scan and all("age_weighted_amount" not in line for line in scan)


def test_each_staged_line_is_parsed_once(spark, tmp_path):
    from arledger.sources import stage as src
    (tmp_path / "ar_details_1.json").write_text('{"a": 1}')
    files = src.stage_files(spark, str(tmp_path))
    plan = _plan(src.file_status(files, src.parsed_lines(src.stage_lines(files))))
    assert plan.lower().count("parse_json(") + plan.lower().count("parsejson(") == 1, plan
