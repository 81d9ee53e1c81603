"""Compare each job that has a SQL equivalent with its reference query on sample, dirty and empty tables."""

import pytest

from foldstack.cli import jobs
from foldstack.concurrency import map_concurrently
from foldstack.plans.applications import sql as applications
from foldstack.plans.cars import sql as cars
from foldstack.plans.default_risk import sql as default_risk
from foldstack.plans.deliveries import sql as deliveries
from foldstack.plans.histories import sql as histories
from foldstack.plans.runs import sql as runs
from foldstack.plans.selection import sql as selection
from tests.support import assert_matches_sql, physical_plan

REFERENCE_SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for name in sorted(jobs())
    for module in (
        applications,
        cars,
        default_risk,
        deliveries,
        histories,
        runs,
        selection,
    )
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, name, small_dir, hostile_dir, empty_dir):
    job = jobs()[name]

    def check_job(data_dir):
        result = job(spark, data_dir)
        assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[name])
        plan = physical_plan(result)
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node in plan
        ]

    map_concurrently(spark, check_job, [small_dir, hostile_dir, empty_dir])
