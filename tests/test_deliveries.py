"""Deliveries are loaded once, with malformed lines set aside; a stopped run loses and repeats nothing."""

from __future__ import annotations

import pathlib

import pytest

from carelake.plans.deliveries import DeliveredClaims
from carelake.sources.catalog import TableStore
from carelake.sources.schemas import RAW_CLAIMS

HEADER = ",".join(RAW_CLAIMS.names)


def deliver(landing: pathlib.Path, name: str, *lines: str) -> None:
    folder = landing / f"delivery={name}"
    folder.mkdir(parents=True)
    (folder / "claims.csv").write_text("\n".join([HEADER, *lines]) + "\n")


def line(claim: str, service_date: str = "2025-01-02", billed: str = "10.5") -> str:
    values = {"claim_id": claim, "service_date": service_date, "billed_amount": billed}
    return ",".join(values.get(n, "") for n in RAW_CLAIMS.names)


def test_each_delivery_once(spark, tmp_path, monkeypatch):
    """The lines, deliberately broken ones among them, are made up for this test."""
    landing = tmp_path / "landing"
    deliver(landing, "2025-01-01", line("a"), line("a"), line('"b, ""x""\nc"'), "a,b,c", line("d") + ",more")
    deliver(landing, "2025-01-02", line("e", billed="n/a"), line("f", "2025-02-30"), line("g", "2025"), line("", "", ""))
    deliver(landing, "2025-01-03")
    target = DeliveredClaims(spark, str(tmp_path / "store"))
    assert target.claims().count() == 0
    assert target.ingest(str(landing), "2025-01-01") == ["2025-01-01"]

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(TableStore, "commit", stopped)
        target.ingest(str(landing))
    assert target.ingest(str(landing)) == ["2025-01-02", "2025-01-03"]
    assert target.ingest(str(landing)) == []
    claims = target.claims().collect()
    assert sorted((r.claim_id or "", r.billed_amount) for r in claims) == [("", None), ("a", 10.5), ("a", 10.5), ('b, "x"\nc', 10.5)]
    assert all(r.arrived_at is not None for r in claims)
    assert sorted((r.delivery, r.reason) for r in target.quarantine().collect()) == [
        ("2025-01-01", "wrong number of fields"), ("2025-01-01", "wrong number of fields"), ("2025-01-02", "billed_amount is no double"),
        ("2025-01-02", "service_date is no date"), ("2025-01-02", "service_date is no date"),
    ]
    assert {tuple(r) for r in target.report().collect()} == {("2025-01-01", 3, 2), ("2025-01-02", 1, 3), ("2025-01-03", 0, 0)}
