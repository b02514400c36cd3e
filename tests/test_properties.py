"""Properties: totals add up, partitioning does not change results, bad files are isolated."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scanlake.functions.severity import TOTAL_LABEL
from scanlake.operators import findings_reports as fr
from scanlake.operators import parse
from scanlake.sources.tables import read_table
from tests.compare import normalize_rows
from tests.conftest import data_root

RUN_TS = "2026-08-01T00:00:00Z"


def _tables(size="sf0.01"):
    return os.path.join(data_root(), size)


def _rows(df):
    return normalize_rows(tuple(r) for r in df.collect())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_crosstab_totals_are_sums_of_cells(spark, size):
    rows = fr.severity_tool_crosstab(read_table(spark, _tables(size), "finding_exports")).collect()
    cells = [r for r in rows if TOTAL_LABEL not in (r.severity, r.source_tool)]
    by_sev = {r.severity: r.n for r in rows if r.source_tool == TOTAL_LABEL and r.severity != TOTAL_LABEL}
    by_tool = {r.source_tool: r.n for r in rows if r.severity == TOTAL_LABEL and r.source_tool != TOTAL_LABEL}
    grand = [r.n for r in rows if r.severity == TOTAL_LABEL and r.source_tool == TOTAL_LABEL]
    for sev, n in by_sev.items():
        assert n == sum(c.n for c in cells if c.severity == sev)
    for tool, n in by_tool.items():
        assert n == sum(c.n for c in cells if c.source_tool == tool)
    assert grand == [sum(c.n for c in cells)]
    assert len(cells) == len(by_sev) * len(by_tool)


@pytest.mark.parametrize("report", ["severity_counts", "repo_counts", "summary_report", "critical_detail",
                                    "priority_risk_by_repo", "top_repo_severity_crosstab", "canonical_order"])
def test_results_do_not_depend_on_partitioning(spark, report):
    exports = read_table(spark, _tables(), "finding_exports")
    one = getattr(fr, report)(exports.repartition(1))
    many = getattr(fr, report)(exports.repartition(7, "dataset_file"))
    assert _rows(one) == _rows(many)


def test_corrupt_report_changes_no_other_rows(spark):
    reports = read_table(spark, _tables(), "sarif_reports")
    before = parse.sarif_findings(reports, RUN_TS)
    # made-up corrupt reports: truncated, trailing junk, blank
    bad = spark.createDataFrame(
        [("data/results/run-9/codeql/broken-a.sarif", '{"runs": [{"results": [', None),
         ("data/results/run-9/codeql/broken-b.sarif", '{"runs": []} trailing', None),
         ("data/results/run-9/codeql/broken-c.sarif", "   ", None)],
        "path string, body string, landed_at timestamp")
    after = parse.sarif_findings(reports.unionByName(bad), RUN_TS)
    assert _rows(after) == _rows(before)
    ledger = parse.sarif_ledger(parse.parsed_sarif(reports.unionByName(bad)))
    assert {r.path for r in ledger.where(F.col("status") == "failed").collect()} >= {
        "data/results/run-9/codeql/broken-a.sarif", "data/results/run-9/codeql/broken-b.sarif",
        "data/results/run-9/codeql/broken-c.sarif"}


def test_reports_on_empty_input(spark):
    empty = read_table(spark, _tables(), "finding_exports").limit(0)
    assert [tuple(r) for r in fr.headline_metrics(empty).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in fr.summary_report(empty).collect()] == [("total", None, 0, 1)]
    for name in ("severity_counts", "tool_counts", "repo_counts", "type_counts", "repo_severity_matrix",
                 "severity_tool_crosstab", "dependency_repo_ranking", "top_repo_severity_crosstab",
                 "in_top_repos", "priority_risk_by_repo", "canonical_order", "top_repositories",
                 "top_packages", "recent_findings", "critical_detail", "distinct_findings", "cwe_counts",
                 "daily_severity_trend", "fix_availability", "vulnerability_spread", "rule_counts",
                 "approx_repos_per_vulnerability", "approx_findings_quantiles"):
        assert getattr(fr, name)(empty).count() == 0, name


def test_version_ranges_match_python_on_generated_cases(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from scanlake.functions.versions import parse_constraint, parse_version, range_status
    from tests import brute_force as bf

    part = st.integers(min_value=0, max_value=30).map(str)
    version = st.one_of(
        st.lists(part, min_size=1, max_size=4).map(".".join),
        st.lists(part, min_size=1, max_size=3).map(lambda p: "v" + ".".join(p)),
        st.sampled_from(["", "3f2a9c1", "1.x", "1..2", "v"]))
    op = st.sampled_from(["<", "<=", ">", ">=", "=", "= "])
    comparator = st.tuples(op, version).map(lambda t: t[0] + t[1])
    constraint = st.tuples(st.lists(comparator, min_size=1, max_size=3).map(",".join),
                           st.sampled_from(["", " (python)", " (unknown)"])).map("".join)
    cases = []

    @settings(max_examples=300, deadline=None)
    @given(version, constraint)
    def collect(v, c):
        cases.append((v, c))

    collect()
    df = spark.createDataFrame(cases, "installed string, constraint string")
    got = [r.s for r in df.select(range_status(parse_version("installed"),
                                               parse_constraint("constraint")).alias("s")).collect()]
    assert got == [bf.range_status(v, c) for v, c in cases]
