"""Reports and rollups match their reference SQL on sample and odd data."""

from __future__ import annotations

import pytest

from carelake.operators import analytics, metrics
from carelake.plans import reports
from tests.compare import assert_same

ROLLUPS = {
    "provider_metrics": metrics.PROVIDER_METRICS_SQL,
    "member_metrics": metrics.MEMBER_METRICS_SQL,
    "procedure_metrics": metrics.PROCEDURE_METRICS_SQL,
    "diagnosis_metrics": metrics.DIAGNOSIS_METRICS_SQL,
}


@pytest.mark.parametrize("name", sorted(ROLLUPS))
def test_rollups(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, ROLLUPS[name])


@pytest.mark.parametrize("name", sorted(analytics.REPORT_SQL))
def test_reports_odd(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, analytics.REPORT_SQL[name])


@pytest.mark.parametrize("name", ["procedure_cost_analysis", "care_by_geography", "top_providers"])
def test_reports_sf001(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), sf001, analytics.REPORT_SQL[name])


def test_calendar(spark, odd):
    assert_same(reports.dim_dates(spark, odd).drop("loaded_at"), odd, analytics.DIM_DATES_SQL)
    assert_same(reports.claims_by_calendar_day(spark, odd), odd, analytics.CLAIMS_BY_CALENDAR_DAY_SQL)
