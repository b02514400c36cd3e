"""Merges, clusters, approximate statistics and latest-report views, checked by brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scanlake.operators import findings_reports as fr
from scanlake.operators import graph, ledger, snapshots, upsert
from scanlake.sources.tables import read_table
from tests import brute_force as bf
from tests.compare import normalize_rows
from tests.conftest import data_root

RUN_TS = "2026-08-01 00:00:00"


def _tables(size):
    return os.path.join(data_root(), size)


def _rows(df):
    return normalize_rows(tuple(r) for r in df.collect())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_findings_upsert_is_independent_of_batches(spark, size):
    exports = read_table(spark, _tables(size), "finding_exports")
    whole = upsert.findings_upsert(exports)
    files = sorted(r[0] for r in exports.select("dataset_file").distinct().collect())
    batches = [files[i::3] for i in (2, 0, 1)]  # three batches, merged out of file order
    state = upsert.findings_state(exports.where(F.col("dataset_file").isin(batches[0])))
    for b in batches[1:]:
        state = upsert.merge_findings_state(state, exports.where(F.col("dataset_file").isin(b)))
    assert _rows(upsert.findings_master(state)) == _rows(whole)
    # merging a batch again changes only the sightings
    again = upsert.findings_master(upsert.merge_findings_state(
        state, exports.where(F.col("dataset_file").isin(batches[0]))))
    assert _rows(again.drop("sightings")) == _rows(whole.drop("sightings"))


def test_merges_rewrite_only_the_parts_they_touch(spark, tmp_dir):
    exports = read_table(spark, _tables("sf0.001"), "finding_exports")
    table = upsert.findings_table(os.path.join(tmp_dir, "master"))
    files = sorted(r[0] for r in exports.select("dataset_file").distinct().collect())
    for chunk in (files[: len(files) // 2], files[len(files) // 2:]):
        stored = table.merge(upsert.findings_state(exports.where(F.col("dataset_file").isin(chunk))))
    assert _rows(upsert.findings_master(stored)) == _rows(upsert.findings_upsert(exports))
    before = table.part_folders(spark)
    known = exports.limit(1)
    repeated = table.merge(upsert.findings_state(known))
    after = table.part_folders(spark)
    assert sum(before[p] != after[p] for p in after) == 1 and before.keys() == after.keys()
    assert repeated.agg(F.sum("sightings")).first()[0] == exports.count() + 1
    # whoever read the table before the merge still reads the same rows
    assert stored.agg(F.sum("sightings")).first()[0] == exports.count()


def test_merging_nothing_leaves_a_readable_table(spark, tmp_dir):
    nothing = read_table(spark, _tables("sf0.001"), "finding_exports").limit(0)
    table = upsert.findings_table(os.path.join(tmp_dir, "master"))
    assert table.merge(upsert.findings_state(nothing)).count() == 0
    assert table.read(spark, upsert.findings_state(nothing).schema).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ledger_merge_is_independent_of_batches(spark, size):
    rows = read_table(spark, _tables(size), "step_ledger")
    whole = ledger.ledger_upsert(rows)
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    state = ledger.ledger_state(parts[2])
    for p in (parts[0], parts[1]):
        state = ledger.merge_ledger_state(state, p)
    assert _rows(ledger.ledger_view(state)) == _rows(whole)
    again = ledger.ledger_view(ledger.merge_ledger_state(state, parts[0]))
    assert _rows(again.drop("received")) == _rows(whole.drop("received"))


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, size):
    got = {r.repository: (r.cluster, r.cluster_size) for r in
           graph.shared_vulnerability_clusters(read_table(spark, _tables(size), "finding_exports")).collect()}
    df = pd.read_parquet(os.path.join(_tables(size), "finding_exports.parquet"))
    dep = df[(df["type"] == "dependency") & df["repository"].notna()]
    parent = {r: r for r in dep["repository"].unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = dep[dep["vulnerability_id"].notna() & dep["package_name"].notna()]
    for _, group in linked.groupby(["vulnerability_id", "package_name"]):
        repos = list(group["repository"].unique())
        for r in repos[1:]:
            a, b = find(repos[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for r in parent:
        members[find(r)].append(r)
    want = {r: (min(m), len(m)) for m in members.values() for r in m}
    assert got == want


def test_clusters_chain_through_keys(spark):
    # made-up repositories linked a-b by one advisory and b-c by another
    rows = [("a", "dependency", "V1", "p"), ("b", "dependency", "V1", "p"),
            ("b", "dependency", "V2", "q"), ("c", "dependency", "V2", "q"),
            ("d", "dependency", "V3", None), ("e", "codeql", "V1", "p")]
    df = spark.createDataFrame(rows, "repository string, type string, vulnerability_id string, package_name string")
    got = sorted(tuple(r) for r in graph.shared_vulnerability_clusters(df).collect())
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_approximate_statistics_within_bounds(spark, size):
    exports = read_table(spark, _tables(size), "finding_exports")
    exact = {r.vulnerability_id: r.n for r in
             exports.groupBy("vulnerability_id").agg(F.countDistinct("repository").alias("n")).collect()}
    for r in fr.approx_repos_per_vulnerability(exports).collect():
        e = exact[r.vulnerability_id]
        assert abs(r.repositories - e) <= 0.05 * e and (e == 0 or r.repositories >= 1)
    counts = sorted(r.n for r in exports.where(F.col("repository").isNotNull())
                    .groupBy("repository").agg(F.count("*").alias("n")).collect())
    n = len(counts)
    got = {r.quantile: r.value for r in fr.approx_findings_quantiles(exports).collect()}
    import math
    for q in (0.5, 0.9, 0.99):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[q]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
    assert got[0.5] <= got[0.9] <= got[0.99]


def _readable_reports(size, table):
    df = pd.read_parquet(os.path.join(_tables(size), f"{table}.parquet"))
    df = df[df["body"].map(lambda b: bf.one_object(b) is not None)]
    df = df.assign(repository=df["path"].map(bf.repository))
    return df.sort_values(["landed_at", "path"])


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_current_findings_use_each_latest_readable_report(spark, size):
    t = _tables(size)
    got = _rows(snapshots.current_findings(read_table(spark, t, "sarif_reports"),
                                           read_table(spark, t, "grype_reports"), RUN_TS).drop("detected_at"))
    want = []
    for table, rows in (("sarif_reports", bf.sarif_rows), ("grype_reports", bf.grype_rows)):
        latest = _readable_reports(size, table).groupby("repository").tail(1)
        for p, b in zip(latest["path"], latest["body"]):
            want.extend(rows(p, b))
    assert got == normalize_rows(want)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_new_and_resolved_between_last_two_reports(spark, size):
    t = _tables(size)
    got = _rows(snapshots.new_and_resolved_findings(read_table(spark, t, "sarif_reports"),
                                                    read_table(spark, t, "grype_reports"), RUN_TS))
    want = []
    for table, kind, rows in (("sarif_reports", "codeql", bf.sarif_rows),
                              ("grype_reports", "grype", bf.grype_rows)):
        for repo, g in _readable_reports(size, table).groupby("repository"):
            if len(g) < 2:
                continue
            (p0, b0), (p1, b1) = list(zip(g["path"], g["body"]))[-2:]

            def ident(r):
                return (r[2], r[6], r[10] if kind == "grype" else None, r[11] if kind == "grype" else None)

            prev, last = {ident(r) for r in rows(p0, b0)}, {ident(r) for r in rows(p1, b1)}
            want += [(repo, kind, *i, "new") for i in last - prev]
            want += [(repo, kind, *i, "resolved") for i in prev - last]
    assert got == normalize_rows(want)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_rule_catalog_matches_python(spark, size):
    got = {r.rule_id: (r.reports, list(r.levels), list(r.cwes)) for r in
           snapshots.rule_catalog(read_table(spark, _tables(size), "sarif_reports")).collect()}
    reports, levels, cwes = defaultdict(set), defaultdict(set), defaultdict(set)
    for p, b in zip(*[pd.read_parquet(os.path.join(_tables(size), "sarif_reports.parquet"))[c]
                      for c in ("path", "body")]):
        doc = bf.one_object(b)
        if doc is None:
            continue
        for run in bf._l(doc.get("runs")):
            for rule in bf._l(bf._d(bf._d(bf._d(run).get("tool")).get("driver")).get("rules")):
                rule = bf._d(rule)
                if rule.get("id") is None:
                    continue
                rid = bf._text(rule["id"])
                reports[rid].add(p)
                lvl = bf._text(bf._d(rule.get("defaultConfiguration")).get("level"))
                if lvl is not None:
                    levels[rid].add(lvl)
                c = bf.cwe_from_tags(bf._d(rule.get("properties")).get("tags"))
                if c is not None:
                    cwes[rid].add(c)
    want = {k: (len(v), sorted(levels[k]), sorted(cwes[k])) for k, v in reports.items()}
    assert got == want


def test_report_bundles_hold_their_component_reports(spark):
    import json

    from scanlake.operators.ledger import run_summary
    from scanlake.plans import jobs

    t = _tables("sf0.01")
    exports = read_table(spark, t, "finding_exports")
    bundle = jobs.dashboard_metrics(exports, read_table(spark, t, "step_ledger"), read_table(spark, t, "scan_runs"))
    sections = defaultdict(list)
    for r in bundle.collect():
        sections[r.section].append(json.loads(r.row))
    assert len(sections["severity_counts"]) == fr.severity_counts(exports).count()
    assert sections["headline_metrics"][0]["total"] == exports.count()
    assert len(sections["recent_findings"]) == 10
    assert len(sections["run_summary"]) == run_summary(read_table(spark, t, "scan_runs"),
                                                       read_table(spark, t, "step_ledger")).count()
    notebook = jobs.notebook_reports(exports)
    names = {r.section for r in notebook.select("section").distinct().collect()}
    assert names == {"severity_tool_crosstab", "dependency_repo_ranking", "top_repo_severity_crosstab",
                     "priority_risk_by_repo", "critical_detail"}
    assert notebook.where(F.col("section") == "critical_detail").count() == fr.critical_detail(exports).count()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_export_changes_match_pandas(spark, size):
    from scanlake.operators import insights

    got = _rows(insights.export_changes(read_table(spark, _tables(size), "finding_exports")))
    df = pd.read_parquet(os.path.join(_tables(size), "finding_exports.parquet"))
    df = df[df["repository"].notna()].copy()
    df["ts"] = pd.to_datetime(df["detected_at"], utc=True, errors="coerce", format="ISO8601")
    df["source_tool"] = df["source_tool"].str.lower()
    ident = ["source_tool", "vulnerability_id", "location", "package_name", "installed_version"]
    want = []
    for repo, g in df.groupby("repository"):
        files = g.groupby("dataset_file")["ts"].max().reset_index()
        files["tk"] = files["ts"].map(lambda t: (0, None) if pd.isna(t) else (1, t))
        order = sorted(zip(files["tk"], files["dataset_file"]))
        if len(order) < 2:
            continue
        last, prev = order[-1][1], order[-2][1]

        def idents(f):
            sub = g[g["dataset_file"] == f][ident]
            return {tuple(None if pd.isna(x) else x for x in row) for row in sub.itertuples(index=False)}

        a, b = idents(last), idents(prev)
        want += [(repo, *i, "new", last, prev) for i in a - b]
        want += [(repo, *i, "resolved", last, prev) for i in b - a]
    assert got == normalize_rows(want)


def test_ledger_merges_into_a_stored_table(spark, tmp_dir):
    rows = read_table(spark, _tables("odd"), "step_ledger")
    table = ledger.ledger_table(os.path.join(tmp_dir, "ledger"))
    for part in rows.randomSplit([1.0, 1.0], seed=3):
        stored = table.merge(ledger.ledger_state(part))
    assert _rows(ledger.ledger_view(stored)) == _rows(ledger.ledger_upsert(rows))
