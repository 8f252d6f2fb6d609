"""Plan checks: no Python UDFs, dimensions broadcast, scans pruned."""

from __future__ import annotations

import contextlib
import io

import pytest

from erario.plans import audits, loading, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [reports.spend_by_municipality, reports.spend_by_category, loading.select_education_lines])
def test_dimensions_are_broadcast(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fact_scan_reads_only_used_columns(spark, small_dir):
    plan = _plan(reports.spend_by_municipality(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "valor" in line]
    assert scans and all("anexo_origem" not in s for s in scans)


def test_line_scan_prunes_unused_payload(spark, small_dir):
    plan = _plan(loading.select_education_lines(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "coluna" in line]
    assert scans and all("rotulo" not in s and "anexo:" not in s for s in scans)


def test_status_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(audits.late_requests(spark, small_dir))
    assert "PushedFilters" in plan and "http_status" in plan.split("PushedFilters", 1)[1].splitlines()[0]
