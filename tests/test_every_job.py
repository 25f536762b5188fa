"""Smoke tests that run every job on empty input tables."""

import math

import pyarrow as pa
import pytest

from tapeloom.cli import discover_jobs
from tapeloom.plans.nightly import ungated_nightly_refresh
from tapeloom.warehouse import INPUTS
from tests.helpers import Site, run_jobs_concurrently

JOBS = discover_jobs() | {"nightly_refresh": ungated_nightly_refresh}

# Jobs that return a fixed number of rows, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "layer_counts": 1,
    "mart_gate_figures": 1,
    "storage_report": 1,
    "build_vocabulary": 2,
    "quality_report": 2,
    "nightly_refresh": 13,
    "mart_checks": 14,
    "calendar_coverage": 104,
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    site = Site(spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUTS, []))
    return run_jobs_concurrently(spark, JOBS.values(), site.input, site.output)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_row_count_on_empty_input(on_empty_tables, name):
    assert on_empty_tables[JOBS[name]].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
