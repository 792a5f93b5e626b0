"""Plan shapes: no row-at-a-time Python, one exchange per feed check, and no
single-partition exchange in fact- or customer-sized steps."""

from dropwise import jobs
from helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_login_check_uses_one_shuffle(spark):
    plan = _plan(jobs.qa_logins(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan


def _single_partition_inputs(plan: str) -> list:
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_reports_stay_distributed(spark):
    for job in (jobs.active_customers_by_website, jobs.monthly_diff_customer, jobs.avg_customer_basket,
                jobs.global_lag_diff):
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "EvalPython" not in plan, job.__name__
        # The only single-partition step allowed is the offsets table of the
        # range-partitioned numbering: one row per partition.
        for child in _single_partition_inputs(plan):
            assert "keys=[_part" in child, (job.__name__, child)
