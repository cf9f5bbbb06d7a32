"""The jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from cotrade.plans import fi_ingest, reports, us_ingest, us_steps
from cotrade.sources import tables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables")
    return d


def test_ingest_jobs_run(spark, odd_dir):
    docs = us_steps.scan_ownership_docs(spark, odd_dir)
    assert docs.count() == docs.select("fetch_id").distinct().count()
    assert us_ingest.ingest_us_filings(spark, odd_dir).count() >= 0
    spans = fi_ingest.page_date_spans(spark, odd_dir)
    assert spans.count() == tables.register_pages(spark, odd_dir).count()


def test_reports_run(spark, odd_dir):
    summary = {r.market: r for r in reports.flag_summary(spark, odd_dir).collect()}
    assert set(summary) == {"US", "FI"}
    assert summary["US"].flagged_rows <= summary["US"].total_rows
