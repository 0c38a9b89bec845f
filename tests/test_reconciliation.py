"""Episode costs and the reconciliation of marts match their reference SQL; a faulty mart breaks a sum."""

from __future__ import annotations

import datetime
import tempfile
from decimal import Decimal

import pytest

from carelake.operators import episodes
from carelake.sources.raw import RawTables
from carelake.sources.schemas import RAW_SCHEMAS


def test_episodes_end_after_the_gap(spark):
    """A run of visits may last longer than the gap; the provider paid most owns it, ties by id."""
    empty = {name[4:]: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    ids = lambda key, *values: spark.createDataFrame([(v,) for v in values], f"{key} string")
    raw = RawTables(**empty | {"members": ids("member_id", "M", None), "providers": ids("provider_id", " a", "B")})
    day = lambda n: datetime.date(2025, 1, 1) + datetime.timedelta(n)
    visits = [("M", "A", 0, 5), ("M", "B", 30, 5), ("M", "B", 60, None), ("M", "B", 91, 7), ("M", "C", 92, 9), ("X", "A", 0, 1), (None, "A", 0, 1)]
    rows = [(m, p, "flu", day(n), None if paid is None else Decimal(paid)) for m, p, n, paid in visits]
    mart = spark.createDataFrame(rows, "member_id string, provider_id string, diagnosis_category string, service_date date, paid_amount decimal(18,2)")
    got = {(r.starts, r.provider_id, int(r.cost)) for r in episodes.provider_episodes(mart, raw).collect()}
    assert got == {(day(0), "A", 10), (day(91), "B", 7)}
