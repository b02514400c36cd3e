"""Dataset load/export round trips and hand-written report edge cases."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from scanlake.operators import parse
from scanlake.plans import jobs
from scanlake.sources.dataset import (
    MissingColumnsError,
    dataset_load,
    read_dataset_json,
    read_envelope,
    read_envelope_text,
)
from scanlake.sources.tables import read_table
from tests.conftest import data_root

RUN_TS = "2026-08-01 00:00:00"


def test_dataset_load_names_every_missing_column(spark):
    df = spark.createDataFrame([("x", "y")], "vulnerability_id string, severity string")
    with pytest.raises(MissingColumnsError) as err:
        dataset_load(df)
    assert "repository" in str(err.value) and "detected_at" in str(err.value)
    assert "severity" not in err.value.missing


def test_dataset_export_round_trip(spark, tmp_dir):
    tables = os.path.join(data_root(), "sf0.001")
    exports = read_table(spark, tables, "finding_exports")
    runs = read_table(spark, tables, "scan_runs")
    run_id = runs.agg(F.max("run_id")).first()[0]
    out = os.path.join(tmp_dir, "export")
    written = jobs.dataset_export(exports, read_table(spark, tables, "step_ledger"), runs, run_id, out)
    assert written.count() == exports.count()
    assert sorted(r.position for r in written.select("position").collect()) == list(
        range(1, exports.count() + 1))
    doc = json.loads(read_envelope_text(os.path.join(out, "envelope")))
    assert len(doc["vulnerabilities"]) == exports.count()
    assert doc["summary"]["total_vulnerabilities"] == exports.count()
    first = doc["vulnerabilities"][0]
    assert set(first) == {"vulnerability_id", "type", "source_tool", "repository", "location", "severity",
                          "description", "cwe_id", "package_name", "installed_version", "fixed_version",
                          "detected_at"}
    assert any(v["cwe_id"] is None for v in doc["vulnerabilities"])  # nulls are written, not dropped
    ranks = [{"critical": 0, "high": 1, "medium": 2, "low": 3}.get(v["severity"], 4)
             for v in doc["vulnerabilities"]]
    assert ranks == sorted(ranks)
    steps = read_table(spark, tables, "step_ledger").where(F.col("run_id") == run_id)
    assert len(doc["summary"]["step_results"]) == steps.count()
    # the folder reads back in parallel
    back = read_envelope(spark, os.path.join(out, "envelope"))
    assert back.findings.exceptAll(written.drop("position")).isEmpty() and back.findings.count() == exports.count()
    assert back.steps.exceptAll(steps.select(back.steps.columns)).isEmpty() and back.steps.count() == steps.count()
    totals = {k: v for k, v in doc["summary"].items() if k in back.summary.columns}
    assert [r.asDict() for r in back.summary.collect()] == [totals]
    # the envelope reads back through the dataset reader
    env_file = os.path.join(tmp_dir, "envelope.json")
    with open(env_file, "w", encoding="utf-8") as fh:
        fh.write(read_envelope_text(os.path.join(out, "envelope")))
    assert read_dataset_json(spark, env_file).count() == exports.count()


def test_dataset_export_of_no_findings_writes_empty_tables(spark, tmp_dir):
    tables = os.path.join(data_root(), "sf0.001")
    exports = read_table(spark, tables, "finding_exports").limit(0)
    runs = read_table(spark, tables, "scan_runs")
    run_id = runs.agg(F.max("run_id")).first()[0]
    out = os.path.join(tmp_dir, "export")
    written = jobs.dataset_export(exports, read_table(spark, tables, "step_ledger"), runs, run_id, out)
    assert written.count() == 0
    assert spark.read.parquet(os.path.join(out, "steps")).count() > 0
    doc = json.loads(read_envelope_text(os.path.join(out, "envelope")))
    assert doc["vulnerabilities"] == [] and doc["summary"]["total_vulnerabilities"] == 0


def test_scan_dataset_build_writes_all_tables(spark, tmp_dir):
    tables = os.path.join(data_root(), "odd")
    out = os.path.join(tmp_dir, "build")
    found = jobs.scan_dataset_build(read_table(spark, tables, "sarif_reports"),
                                    read_table(spark, tables, "grype_reports"),
                                    read_table(spark, tables, "syft_outputs"),
                                    read_table(spark, tables, "step_ledger"), RUN_TS, out)
    direct = parse.report_findings(read_table(spark, tables, "sarif_reports"),
                                   read_table(spark, tables, "grype_reports"), RUN_TS)
    assert found.count() == direct.count()
    steps = spark.read.parquet(os.path.join(out, "steps"))
    files = sum(read_table(spark, tables, t).count() for t in ("sarif_reports", "grype_reports", "syft_outputs"))
    assert steps.count() == read_table(spark, tables, "step_ledger").count() + files
    # the ingest rows written by the one-parse build equal the ingest ledger's
    cols = ["repo_name", "step_name", "status", "output_path"]
    ingest = parse.ingest_ledger(read_table(spark, tables, "sarif_reports"),
                                 read_table(spark, tables, "grype_reports"),
                                 read_table(spark, tables, "syft_outputs")).select(*cols)
    written_ingest = steps.join(ingest.select("repo_name").distinct(), "repo_name", "left_semi").select(*cols)
    assert set(map(tuple, ingest.collect())) <= set(map(tuple, written_ingest.collect()))
    summary = spark.read.parquet(os.path.join(out, "summary")).collect()
    assert len(summary) == 1 and summary[0].total_vulnerabilities == found.count()
    doc = json.loads(read_envelope_text(os.path.join(out, "envelope")))
    assert len(doc["vulnerabilities"]) == found.count()


def _reports(spark, bodies, kind="codeql", ext="sarif"):
    rows = [(f"data/results/run-1/{kind}/{name}.{ext}", body, None) for name, body in bodies]
    return spark.createDataFrame(rows, "path string, body string, landed_at timestamp")


def test_sarif_edge_cases(spark):
    # made-up reports: defaults, line handling, rule lookup within a run, broken bodies
    rule = {"id": "py/x", "defaultConfiguration": {"level": "error"},
            "properties": {"tags": ["security", "external/cwe/cwe-020", "CWE-9"]}}
    good = {"runs": [
        {"tool": {"driver": {"rules": [{"id": "py/x", "properties": {"tags": ["CWE-1"]}}, rule]}},
         "results": [{}, {"ruleId": "py/x", "level": "ERROR", "locations": [
             {"physicalLocation": {"artifactLocation": {"uri": "a.py"}, "region": {"startLine": 7}}}]},
             {"ruleId": "py/x", "level": "note", "locations": [
                 {"physicalLocation": {"artifactLocation": {"uri": "a.py"}, "region": {"startLine": 0}}}]},
             {"ruleId": "py/y", "level": "none", "locations": [{}]},
             {"ruleId": "py/y", "level": "recommendation",
              "locations": [{"physicalLocation": {"region": {"startLine": 7}}}]}]},
        {"results": [{"ruleId": "py/x"}]}]}
    bodies = [("ok", json.dumps(good)), ("junk", '{"runs": []} junk'), ("blank", "  \n"),
              ("empty", ""), ("cut", '{"runs": [{"results": ['), (".github", json.dumps(good)[:-1] + "}")]
    rows = parse.sarif_findings(_reports(spark, bodies), RUN_TS).orderBy("path", "finding_seq").collect()
    ok = [r for r in rows if r.repository == "ok"]
    assert [(r.vulnerability_id, r.severity, r.location, r.description, r.cwe_id) for r in ok] == [
        ("unknown", "medium", "unknown", "", None),
        ("py/x", "high", "a.py:7", "", "CWE-cwe-020"),
        ("py/x", "low", "a.py", "", "CWE-cwe-020"),
        ("py/y", "unknown", "", "", None),
        ("py/y", "low", ":7", "", None),
        ("py/x", "medium", "unknown", "", None),
    ]
    assert ok[-1].finding_seq == 1 << 32
    assert {r.repository for r in rows} == {"ok", ".github"}
    corrected = parse.sarif_findings(_reports(spark, bodies[:1]), RUN_TS, use_rule_level=True,
                                     normalize_cwe_ids=True).orderBy("finding_seq").collect()
    assert [(r.severity, r.cwe_id) for r in corrected][:2] == [("medium", None), ("high", "CWE-20")]
    # the second run declares no rules, so the first run's rule level does not apply
    assert corrected[-1].severity == "medium"


def test_grype_edge_cases(spark):
    # made-up match reports
    body = {"matches": [{}, {"vulnerability": {"id": "GHSA-1", "severity": "Negligible",
                                               "fix": {"versions": ["2", "3"]}, "cweIds": [],
                                               "cwes": [{"cwe": "CWE-079"}]},
                             "artifact": {"name": "p", "version": "v4", "locations": [{"path": ""}]}}]}
    df = _reports(spark, [("r", json.dumps(body)), ("none", '{"matches": []}'),
                          ("bad", '{"matches": []} trailing')], "vulnerabilities", "json")
    rows = parse.grype_findings(df, RUN_TS).orderBy("finding_seq").collect()
    assert [(r.vulnerability_id, r.severity, r.location, r.package_name, r.installed_version,
             r.fixed_version, r.cwe_id, r.description) for r in rows] == [
        ("unknown", "unknown", "unknown", "", "", None, None, ""),
        ("GHSA-1", "negligible", "unknown", "p", "v4", "2", None, "")]
    fixed = parse.grype_findings(df, RUN_TS, use_cwes=True, normalize_cwe_ids=True).orderBy(
        "finding_seq").collect()
    assert fixed[1].cwe_id == "CWE-79"
    ledger = {r.repo_name: (r.status, r.n_rows) for r in parse.grype_ledger(parse.parsed_grype(df)).collect()}
    assert ledger == {"r": ("success", 2), "none": ("success", 0), "bad": ("failed", 0)}


def test_salvage_edge_cases(spark):
    # made-up tool outputs: colour codes, byte-order mark, log lines, arrays, broken text
    cases = ["\x1b[32m﻿{\"a\":1}\x1b[0m", '42 lines {"a":1}', 'log [1,2] end', 'log [{"a":1}] end',
             "   \n\t ", "{broken", '[{"artifacts": []}]', '{"a":1}]']
    df = spark.createDataFrame([(f"x/sboms/r{i}.json", c) for i, c in enumerate(cases)], "path string, body string")
    got = [(r.status, r.json) for r in parse.json_salvage(df).orderBy("path").collect()]
    assert got == [("ok", '{"a":1}'), ("ok", '{"a":1}'), ("ok", "[1,2]"), ("ok", '{"a":1}'),
                   ("empty", None), ("unrecoverable", None), ("ok", '[{"artifacts": []}]'),
                   ("ok", '{"a":1}')]


def test_dataset_reader_accepts_a_bare_array(spark, tmp_dir):
    # made-up findings written as a bare JSON array, one with explicit nulls
    rows = [{"vulnerability_id": "py/x", "type": "codeql", "source_tool": "codeql", "repository": "r",
             "location": "a.py:1", "severity": "medium", "description": "", "cwe_id": None,
             "package_name": None, "installed_version": None, "fixed_version": None,
             "detected_at": "2026-01-01T00:00:00+00:00"}] * 2
    path = os.path.join(tmp_dir, "bare.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(rows, fh)
    df = read_dataset_json(spark, path)
    assert df.count() == 2
    assert dataset_load(df).where("detected_at IS NOT NULL").count() == 2


def test_dataset_documents_load_whole_and_bad_ones_stand_apart(spark, tmp_dir):
    # made-up documents: an envelope, a bare array, and texts that are not one dataset
    found = {"vulnerability_id": "py/x", "repository": "r", "detected_at": "2026-01-01T02:00:00+02:00"}
    step = {"repo_name": "r", "step_name": "grype", "status": "success"}
    whole = json.dumps({"vulnerabilities": [found, found], "summary": {"step_results": [step], "repos_processed": 1}})
    bare = json.dumps([{"vulnerability_id": "py/y", "detected_at": "soon"}])
    bodies = {"whole": whole, "bare": f" {bare}\n", "none": "[]", "no_summary": '{"vulnerabilities": []}', "cut": whole[:-1],
              "tail": whole + " x", "array_tail": bare + "]", "two": f"{bare},{bare}", "blank": " ", "null": None,
              "no_list": '{"summary": {"repos_processed": 1}}', "text": '"x"'}
    files = spark.createDataFrame(list(bodies.items()), "path string, body string")
    got = jobs.dataset_files_load(files, os.path.join(tmp_dir, "load"))
    seconds = F.unix_seconds("detected_at").alias("at")
    rows = got.findings.select("path", "finding_seq", "vulnerability_id", "repository", seconds).orderBy("path", "finding_seq")
    assert list(map(tuple, rows.collect())) == [
        ("bare", 0, "py/y", None, None), ("whole", 0, "py/x", "r", 1767225600), ("whole", 1, "py/x", "r", 1767225600)]
    assert list(map(tuple, got.steps.collect())) == [("whole", "r", "grype", "success", None, None)]
    assert list(map(tuple, got.summary.collect())) == [("whole", 1, None, None, None, None)]
    failures = spark.read.parquet(os.path.join(tmp_dir, "load", "failures")).collect()
    assert {r.path for r in failures} == set(bodies) - {"whole", "bare", "none", "no_summary"}


def test_license_inventory_joins_the_names_of_all_reports(spark):
    # made-up bills of materials
    first = [{"name": "p", "version": "1", "type": "npm", "licenses": [{"value": " MIT License ", "spdxExpression": "MIT"}, {"value": " Own "}]},
             {"name": "p", "version": "1", "type": "npm", "licenses": [{"value": None, "spdxExpression": " "}]},
             {"name": "p", "type": "npm"}, {"name": None, "type": "npm"}]
    second = [{"name": "p", "version": "1", "type": "npm", "licenses": [{"value": "Apache", "spdxExpression": ""}, {"spdxExpression": "MIT"}]}]
    outputs = [(f"x/{name}.json", "log " + json.dumps({"artifacts": a})) for name, a in (("a", first), ("b", second))]
    rows = parse.license_inventory(spark.createDataFrame([*outputs, ("x/c.json", "{")], "path string, body string"))
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("npm", "p", "1", ["Apache", "MIT", "Own"], 2, 3, 1), ("npm", "p", None, [], 1, 1, 1)]
