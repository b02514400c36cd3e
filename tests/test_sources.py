"""Reading report files from a folder, filters and the opt-in dataset deduplication."""

from __future__ import annotations

import json
import os
import time

import pytest

from scanlake.operators import findings_reports as fr
from scanlake.operators import parse
from scanlake.plans import jobs
from scanlake.sources.tables import read_table
from tests.conftest import data_root


# made-up report and file names; the values say which files count as static-analysis reports
REPORT = json.dumps({"runs": [{"results": [{"ruleId": "py/x"}]}]})
REPORT_TREE = {
    "codeql/plain.sarif": True, "run-1/codeql/.github.sarif": True, "run-1/codeql/_private.sarif": True,
    "run 1/codeql/a b+c%20 é.sarif": True, ".cache/_x/codeql/deep.sarif": True, "codeql/[x]{y}*.sarif": True,
    "codeql/notes.txt": False, "codeql/sub/x.sarif": False, "sboms/x.sarif": False, "codeql/x.json": False,
}


def _write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_broken_files_of_a_folder_become_failures(spark, tmp_dir):
    # made-up reports: two good ones, one cut short, one empty
    match = json.dumps({"matches": [{"vulnerability": {"id": "GHSA-1"}}, {}]})
    _write(os.path.join(tmp_dir, "in"), {"codeql/a.sarif": REPORT, "vulnerabilities/.b.json": match, "codeql/_cut.sarif": REPORT[:-1], "vulnerabilities/none.json": ""})
    out = os.path.join(tmp_dir, "out")
    found = jobs.report_folder_build(spark, os.path.join(tmp_dir, "in"), "2026-08-01T00:00:00Z", out)
    assert sorted((r.path, r.finding_seq, r.repository) for r in found.collect()) == [
        ("codeql/a.sarif", 0, "a"), ("vulnerabilities/.b.json", 0, ".b"), ("vulnerabilities/.b.json", 1, ".b")]
    failures = spark.read.parquet(os.path.join(out, "failures"))
    assert sorted(r.path for r in failures.collect()) == ["codeql/_cut.sarif", "vulnerabilities/none.json"]
    assert jobs.report_folder_build(spark, os.path.join(tmp_dir, "none"), "2026-08-01T00:00:00Z", os.path.join(tmp_dir, "o2")).count() == 0


def test_filters_and_display_columns(spark):
    # made-up findings with mixed case and a null severity
    rows = [("a", "Grype", "High"), ("b", "grype", "critical"), ("c", "codeql", None), ("d", "CodeQL", "high")]
    df = spark.createDataFrame(rows, "repository string, source_tool string, severity string")
    assert sorted(r.repository for r in fr.by_tool(df, "grype").collect()) == ["a", "b"]
    assert sorted(r.repository for r in fr.by_severity(df, ["critical", "high"]).collect()) == ["a", "b", "d"]
    assert sorted(r.repository for r in fr.by_severity(df, ["high"], ignore_case=False).collect()) == ["d"]
    shown = fr.display_columns(df, {"repository": "Repositorio", "severity": "Severidad"})
    assert shown.columns == ["Repositorio", "Severidad"]


def test_dataset_build_deduplicates_on_request(spark, tmp_dir):
    tables = os.path.join(data_root(), "odd")
    args = [read_table(spark, tables, t) for t in ("sarif_reports", "grype_reports", "syft_outputs", "step_ledger")]
    kept = jobs.scan_dataset_build(*args, "2026-08-01 00:00:00", os.path.join(tmp_dir, "a"))
    deduped = jobs.scan_dataset_build(*args, "2026-08-01 00:00:00", os.path.join(tmp_dir, "b"),
                                      deduplicate=True)
    ident = [c for c in kept.columns if c not in ("path", "finding_seq", "detected_at", "position")]
    assert deduped.count() == kept.select(*ident).distinct().count() < kept.count()


def test_single_repo_findings_equal_the_filtered_build(spark):
    from pyspark.sql import functions as F

    tables = os.path.join(data_root(), "odd")
    sarif, grype = read_table(spark, tables, "sarif_reports"), read_table(spark, tables, "grype_reports")
    everything = parse.report_findings(sarif, grype, "2026-08-01T00:00:00Z")
    repo = everything.groupBy("repository").count().orderBy(F.desc("count")).first()["repository"]
    one = parse.single_repo_findings(sarif, grype, repo, "2026-08-01T00:00:00Z")
    want = everything.where(F.col("repository") == repo)
    assert one.count() == want.count() > 0
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, want.collect()))
    assert parse.single_repo_findings(sarif, grype, "no-such-repository", "2026-08-01T00:00:00Z").count() == 0


def test_manifest_json_reader(spark, tmp_dir):
    from pyspark.errors import AnalysisException

    from scanlake.operators.ledger import manifest_load
    from scanlake.sources.manifest import read_manifest_json

    # made-up manifest: a repeated entry, a trailing slash and a hidden name
    doc = {"repositories": [{"url": "https://example.invalid/a.git", "path": "data/repos/a"},
                            {"url": "https://example.invalid/a.git", "path": "data/repos/a"},
                            {"url": "https://example.invalid/b.c.git", "path": "data/repos/b.c/"},
                            {"url": None, "path": "data/repos/.github"}]}
    good = os.path.join(tmp_dir, "repos.json")
    with open(good, "w", encoding="utf-8") as fh:
        json.dump(doc, fh, indent=2)
    rows = manifest_load(read_manifest_json(spark, good)).collect()
    assert sorted(r.repository for r in rows) == [".github", "a", "a", "b.c"]
    empty = os.path.join(tmp_dir, "other.json")
    with open(empty, "w", encoding="utf-8") as fh:
        json.dump({"something": []}, fh)
    assert read_manifest_json(spark, empty).count() == 0
    with pytest.raises(AnalysisException):
        read_manifest_json(spark, os.path.join(tmp_dir, "missing.json")).count()


def test_command_line_runs_a_named_query(spark, tmp_dir, capsys):
    from scanlake.__main__ import main, query_names

    assert "severity_counts" in query_names() and "_busiest_report_repository" not in query_names()
    out = os.path.join(tmp_dir, "out")
    assert main(["severity_counts", os.path.join(data_root(), "sf0.001"), out, "--format", "json"]) == 0
    written = spark.read.json(out)
    assert written.count() == fr.severity_counts(
        read_table(spark, os.path.join(data_root(), "sf0.001"), "finding_exports")).count()
    assert main(["--list"]) == 0
    assert "headline_metrics" in capsys.readouterr().out


def test_detail_tables_carry_the_dashboards_labels(spark):
    steps = spark.createDataFrame([], "run_id long, " + ", ".join(f"{c} string" for c in fr.STEP_COLUMNS))
    recent = spark.createDataFrame([], ", ".join(f"{c} string" for c in fr.RECENT_COLUMNS))
    assert fr.display_columns(steps, fr.STEP_COLUMNS).columns == [
        "Nombre del Repo", "Nombre del Paso", "Estado", "Ruta de Salida", "Mensaje de Error"]
    assert fr.display_columns(recent, fr.RECENT_COLUMNS).columns == [
        "Repositorio", "Paquete", "Severidad", "Descripción", "Detectado en"]
