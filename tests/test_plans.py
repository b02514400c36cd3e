"""Physical plans: no Python evaluation, row-local parsing, top-k without a full sort, pushed filters."""

from __future__ import annotations

import os
import re

import pytest

from scanlake.operators import advisories as adv
from scanlake.operators import findings_reports as fr
from scanlake.operators import ledger, parse
from scanlake.plans import queries
from tests.conftest import data_root

RUN_TS = "2026-08-01T00:00:00Z"
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", ["severity_tool_crosstab", "summary_report", "sarif_findings", "grype_findings",
                                  "sbom_packages", "advisory_scan", "current_findings", "eligible_steps",
                                  "report_ledger_reconcile", "findings_upsert", "ledger_upsert",
                                  "approx_repos_per_vulnerability", "daily_severity_trend", "repo_language"])
def test_no_python_evaluation(spark, name):
    assert not PYTHON_NODES.search(_plan(getattr(queries, name)(spark, _tables())))


def test_parsing_is_row_local(spark):
    t = _tables()
    n = spark.sparkContext.defaultParallelism
    for table, fn in (("sarif_reports", parse.sarif_findings), ("grype_reports", parse.grype_findings)):
        reports = spark.read.parquet(os.path.join(t, f"{table}.parquet")).repartition(n).checkpoint()
        plan = _plan(fn(reports, RUN_TS))
        assert "Exchange" not in plan, plan
        assert plan.count("from_json") == 1
    outputs = spark.read.parquet(os.path.join(t, "syft_outputs.parquet")).repartition(n).checkpoint()
    assert "Exchange" not in _plan(parse.sbom_packages(outputs))


@pytest.mark.parametrize("report", ["top_packages", "top_repositories", "recent_findings"])
def test_top_k_is_planned_without_a_full_sort(spark, report):
    exports = spark.read.parquet(os.path.join(_tables(), "finding_exports.parquet"))
    plan = _plan(getattr(fr, report)(exports))
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark):
    exports = spark.read.parquet(os.path.join(_tables(), "finding_exports.parquet"))
    plan = _plan(fr.fix_availability(exports))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(type,dependency\)", plan)
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "description" not in schema and "detected_at" not in schema
    runs = spark.read.parquet(os.path.join(_tables(), "checkout_files.parquet"))
    assert "StringStartsWith(root,data/repos/)" in _plan(ledger.repo_language(runs))


def test_no_broadcast_is_forced(spark):
    t = _tables()
    packages = parse.sbom_packages(spark.read.parquet(os.path.join(t, "syft_outputs.parquet")))
    scan = adv.advisory_scan(packages, spark.read.parquet(os.path.join(t, "advisories.parquet")))
    assert "strategy=broadcast" not in scan._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("report", ["distinct_findings", "vulnerability_spread", "repo_severity_matrix",
                                    "cwe_counts", "fix_availability", "rule_counts"])
def test_hot_keys_are_pre_aggregated_before_the_shuffle(spark, report):
    exports = spark.read.parquet(os.path.join(_tables(), "finding_exports.parquet"))
    assert re.search(r"functions=\[partial_", _plan(getattr(fr, report)(exports)))


def test_merge_states_are_pre_aggregated(spark):
    from scanlake.operators import upsert

    exports = spark.read.parquet(os.path.join(_tables(), "finding_exports.parquet"))
    assert re.search(r"functions=\[partial_", _plan(upsert.findings_state(exports)))
    rows = spark.read.parquet(os.path.join(_tables(), "step_ledger.parquet"))
    assert re.search(r"functions=\[partial_", _plan(ledger.ledger_state(rows)))
