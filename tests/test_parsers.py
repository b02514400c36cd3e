"""Report parsers against plain-Python oracles on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from scanlake.operators import advisories as adv
from scanlake.operators import parse
from scanlake.sources.tables import read_table
from tests import brute_force as bf
from tests.compare import normalize_rows
from tests.conftest import data_root

RUN_TS = "2026-08-01 00:00:00"
SIZES = ["sf0.01", "odd"]
FINDING_COLS = ["path", "finding_seq", "vulnerability_id", "type", "source_tool", "repository",
                "location", "severity", "description", "cwe_id", "package_name", "installed_version",
                "fixed_version"]


def _bodies(size, table):
    df = pd.read_parquet(os.path.join(data_root(), size, f"{table}.parquet"), columns=["path", "body"])
    return list(df.itertuples(index=False, name=None))


def _spark(df, cols):
    return normalize_rows(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("size", SIZES)
def test_sarif_findings_match_python(spark, size):
    tables = os.path.join(data_root(), size)
    got = _spark(parse.sarif_findings(read_table(spark, tables, "sarif_reports"), RUN_TS), FINDING_COLS)
    want = normalize_rows(r for p, b in _bodies(size, "sarif_reports") for r in bf.sarif_rows(p, b))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_grype_findings_match_python(spark, size):
    tables = os.path.join(data_root(), size)
    got = _spark(parse.grype_findings(read_table(spark, tables, "grype_reports"), RUN_TS), FINDING_COLS)
    want = normalize_rows(r for p, b in _bodies(size, "grype_reports") for r in bf.grype_rows(p, b))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_json_salvage_matches_python(spark, size):
    tables = os.path.join(data_root(), size)
    got = _spark(parse.json_salvage(read_table(spark, tables, "syft_outputs")),
                 ["path", "repository", "status", "json"])
    want = normalize_rows((p, bf.repository(p), *bf.salvage(b)) for p, b in _bodies(size, "syft_outputs"))
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_sbom_packages_match_python(spark, size):
    tables = os.path.join(data_root(), size)
    cols = ["path", "artifact_seq", "repository", "ecosystem", "package_name", "installed_version",
            "location", "purl"]
    got = _spark(parse.sbom_packages(read_table(spark, tables, "syft_outputs")), cols)
    want = normalize_rows(r for p, b in _bodies(size, "syft_outputs") for r in bf.sbom_rows(p, b))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_ingest_ledger_matches_python(spark, size):
    tables = os.path.join(data_root(), size)
    ledger = parse.ingest_ledger(read_table(spark, tables, "sarif_reports"),
                                 read_table(spark, tables, "grype_reports"),
                                 read_table(spark, tables, "syft_outputs"))
    rows = ledger.collect()
    got = normalize_rows((r.path, r.repo_name, r.step_name, r.status, r.output_path, r.n_rows) for r in rows)
    assert all((r.status == "failed") == bool(r.error_message) for r in rows)

    def expect(table, step, count):
        for p, b in _bodies(size, table):
            n = count(b)
            yield (p, bf.repository(p), step, "success" if n is not None else "failed",
                   p if n is not None else None, n or 0)

    def sarif_n(b):
        doc = bf.one_object(b)
        return None if doc is None else sum(len(bf._l(bf._d(r).get("results"))) for r in bf._l(doc.get("runs")))

    def grype_n(b):
        doc = bf.one_object(b)
        return None if doc is None else len(bf._l(doc.get("matches")))

    def syft_n(b):
        status, text = bf.salvage(b)
        if status != "ok":
            return None
        doc = bf.one_object(text)
        return len(bf._l(doc.get("artifacts"))) if doc else 0

    want = normalize_rows([*expect("sarif_reports", "codeql", sarif_n),
                           *expect("grype_reports", "grype", grype_n),
                           *expect("syft_outputs", "syft", syft_n)])
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_advisory_scan_matches_python(spark, size):
    tables = os.path.join(data_root(), size)
    packages = parse.sbom_packages(read_table(spark, tables, "syft_outputs"))
    advisories = read_table(spark, tables, "advisories")
    cols = ["path", "artifact_seq", "repository", "ecosystem", "package_name", "installed_version",
            "vulnerability_id", "version_constraint", "severity", "fixed_version", "status"]
    got = _spark(adv.advisory_scan(packages, advisories), cols)

    adv_pd = pd.read_parquet(os.path.join(tables, "advisories.parquet"))
    adv_rows = {(r.vulnerability_id, r.ecosystem, r.package_name, r.version_constraint,
                 r.severity.lower(), r.fixed_version if isinstance(r.fixed_version, str) else None)
                for r in adv_pd.itertuples()}
    by_pkg = {}
    for a in adv_rows:
        by_pkg.setdefault((a[1], a[2]), []).append(a)
    want = []
    for p, b in _bodies(size, "syft_outputs"):
        for (path, seq, repo, eco, name, ver, _loc, _purl) in bf.sbom_rows(p, b):
            for (vid, _e, _n, cons, sev, fix) in by_pkg.get((eco, name), []):
                status = bf.range_status(ver, cons)
                if status:
                    want.append((path, seq, repo, eco, name, ver, vid, cons, sev, fix, status))
    assert got == normalize_rows(want)


def test_version_ranges_follow_the_rules(spark):
    # made-up versions covering padding, a leading 'v', suffixes and hashes
    cases = [("v4", ">=4.0.0,<4.1.3 (unknown)"), ("4.1.3", ">=4.0.0,<4.1.3"),
             ("4.10", ">=4.0.0,<4.9"), ("4.10", ">4.9"), ("1.0.2", "= 1.0.2 (python)"),
             ("3f2a9c1", "<2.0"), ("1.2", "<=v1.2.0"), ("2.0", ">=1.0,<x"), ("", "<1")]
    df = spark.createDataFrame(cases, "installed string, constraint string")
    from scanlake.functions.versions import parse_constraint, parse_version, range_status
    got = [r.s for r in df.select(range_status(parse_version("installed"),
                                               parse_constraint("constraint")).alias("s")).collect()]
    assert got == [bf.range_status(v, c) for v, c in cases]
    assert got == ["affected", None, None, "affected", "affected", "unevaluated", "affected",
                   "unevaluated", "unevaluated"]


@pytest.mark.parametrize("size", SIZES)
def test_ecosystem_exposure_matches_python(spark, size):
    from scanlake.operators import insights

    tables = os.path.join(data_root(), size)
    scan = adv.advisory_scan(parse.sbom_packages(read_table(spark, tables, "syft_outputs")),
                             read_table(spark, tables, "advisories"))
    got = {(r.ecosystem, r.severity): (r.occurrences, r.packages, r.repositories, r.advisories)
           for r in insights.ecosystem_exposure(scan).collect()}
    rows = [r for r in scan.collect() if r.status == "affected"]
    want = {}
    for key in {(r.ecosystem, r.severity) for r in rows}:
        g = [r for r in rows if (r.ecosystem, r.severity) == key]
        want[key] = (len(g),
                     len({(r.package_name, r.installed_version) for r in g
                          if r.package_name is not None and r.installed_version is not None}),
                     len({r.repository for r in g}), len({r.vulnerability_id for r in g}))
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_corrected_findings_match_python(spark, size):
    tables = os.path.join(data_root(), size)
    got = _spark(parse.report_findings(read_table(spark, tables, "sarif_reports"),
                                       read_table(spark, tables, "grype_reports"), RUN_TS, corrected=True),
                 FINDING_COLS)
    want = normalize_rows([*(r for p, b in _bodies(size, "sarif_reports") for r in bf.corrected_sarif_rows(p, b)),
                           *(r for p, b in _bodies(size, "grype_reports") for r in bf.corrected_grype_rows(p, b))])
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("size", SIZES)
def test_ledger_from_kept_report_rows_equals_ingest_ledger(spark, size):
    tables = os.path.join(data_root(), size)
    ps = parse.parsed_sarif(read_table(spark, tables, "sarif_reports"))
    pg = parse.parsed_grype(read_table(spark, tables, "grype_reports"))
    one_pass = parse.ledger_from_report_rows(parse.sarif_rows(ps, RUN_TS, keep_reports=True), "codeql").unionByName(
        parse.ledger_from_report_rows(parse.grype_rows(pg, RUN_TS, keep_reports=True), "grype"))
    direct = parse.sarif_ledger(ps).unionByName(parse.grype_ledger(pg))
    assert _spark(one_pass, one_pass.columns) == _spark(direct, one_pass.columns)
    kept = parse.sarif_rows(ps, RUN_TS, keep_reports=True).where("finding_seq IS NOT NULL").drop(parse.READABLE)
    assert _spark(kept, FINDING_COLS) == _spark(parse.sarif_rows(ps, RUN_TS), FINDING_COLS)
