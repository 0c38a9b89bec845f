"""Reports on stored marts equal those from the raw tables, and names outlast the session that published them."""

from __future__ import annotations

import tempfile

from carelake.plans import stored_reports
from carelake.sources import catalog
from tests.compare import assert_same


def test_reports_read_stored_marts(spark, odd):
    marts = tempfile.mkdtemp(prefix="published-")
    assert_same(stored_reports.reports_from_stored_marts(spark, odd, marts), odd, stored_reports.STORED_REPORTS_SQL)
    built = catalog.TableStore(spark, marts).current()["fact_claims"]
    assert_same(stored_reports.reports_from_stored_marts(spark, odd, marts), odd, stored_reports.STORED_REPORTS_SQL)
    assert catalog.TableStore(spark, marts).current()["fact_claims"] == built  # no new build
    later = spark.newSession()  # shares no temporary views
    assert len(stored_reports.open_warehouse(later, marts)) == 12
    raw = spark.read.parquet(f"{odd}/raw_claims.parquet").count()
    assert later.sql("SELECT * FROM stg_claims").count() == raw
    joined = later.sql("SELECT count(*) AS n FROM fact_claims f JOIN dim_providers p ON f.provider_key = p.provider_key")
    assert joined.first().n > 0
