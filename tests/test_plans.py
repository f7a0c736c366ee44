"""Physical-plan properties the jobs are designed to keep at scale."""

import os

import pytest

from tripwright.catalog import JOBS

READ_ONLY_REPORTS = sorted(
    name
    for name, (job, _) in JOBS.items()
    if job.__module__.rsplit(".", 1)[1] in ("batch_tables", "network", "approximate", "quality", "landing")
    and name != "validate_trip_records"
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_no_pairwise_joins_or_row_python(spark, data_root, name):
    plan = _plan(JOBS[name][0](spark, os.path.join(data_root, "sf0.001")))
    assert not [k for k in FORBIDDEN if k in plan]


@pytest.mark.parametrize("name", ["parse_trip_records", "enrich_trips", "enrich_trips_corrected", "late_records",
                                  "duration_anomalies", "quarantine_invalid_trips", "split_date_parts"])
def test_line_level_jobs_do_not_shuffle(spark, data_root, name):
    assert "Exchange" not in _plan(JOBS[name][0](spark, os.path.join(data_root, "sf0.001")))


def test_each_cell_pattern_runs_once_in_enrichment(spark, data_root):
    plan = _plan(JOBS["enrich_trips"][0](spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("regexp_extract(DepartureTime") == 1
    assert plan.count("regexp_extract(ArrivalTime") == 1
    assert plan.count("regexp_extract(Passengers") == 1


def test_report_windows_run_after_aggregation(spark, data_root):
    df = JOBS["top_delayed_routes_per_month"][0](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert plan.index("Window") < plan.index("HashAggregate")
