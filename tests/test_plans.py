"""Properties of the audit over the landed tables, and the shape of its physical plan."""

from __future__ import annotations

import re

import pytest

from landing import data_dir
from tapeaudit import catalog


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.001"


def _counts(spark, folder):
    out = {}
    for r in catalog.audit_all_series(spark, folder).collect():
        out.setdefault((r["market"], r["dataset"], r["symbol"], r["interval"]), {})[r["issue"]] = r["count"]
    return out


def test_step_mismatch_is_gap_plus_overlap(spark, folder):
    for series, issues in _counts(spark, folder).items():
        assert issues.get("timestamp_step_mismatch", 0) == issues.get("timestamp_gap", 0) + issues.get("timestamp_overlap", 0), series


def test_rows_read_minus_written_is_malformed(spark, folder):
    counts = _counts(spark, folder)
    for r in catalog.run_stats(spark, folder).collect():
        series = (r["market"], r["dataset"], r["symbol"], r["interval"])
        assert r["rows_read"] - r["rows_written"] == counts.get(series, {}).get("malformed_row_column_count", 0), series


def test_audit_scans_the_lines_once_and_runs_no_python(spark, folder):
    df = catalog.audit_all_series(spark, folder)
    df.collect()
    # After execution the adaptive plan holds the final physical plan first.
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[file_path#\d+,line_no#\d+L,line#\d+\]", plan)) == 1
    for node in ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert node not in plan


def test_no_window_over_bar_rows_without_partitioning(spark, folder):
    for query in (catalog.audit_all_series, catalog.open_time_deltas, catalog.issue_examples):
        df = query(spark, folder)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
            # A window spec with no partition key starts with its ordering or frame.
            assert not re.match(r"\s*(specifiedwindowframe|\w+#\d+L? (ASC|DESC))", spec), spec
