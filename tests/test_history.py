"""Reports over a repository's history, each compared with a plain-Python version."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pandas as pd
import pytest

from scanlake.operators import advisories, history, inventories, parse
from scanlake.plans import jobs
from scanlake.sources.tables import read_table
from tests import brute_force as bf
from tests.compare import normalize_rows
from tests.conftest import data_root

SIZES = ["sf0.01", "odd"]
KEY = ("repository", "source_tool", "vulnerability_id", "location", "package_name", "installed_version")


def _pandas(size, name):
    return pd.read_parquet(os.path.join(data_root(), size, f"{name}.parquet"))


def _rows(df):
    return normalize_rows(tuple(r) for r in df.collect())


def _documents(files):
    """(written_at, path), covered repositories and severities by finding of each readable document, in order."""
    out = []
    for f in sorted(files.itertuples(), key=lambda f: (f.written_at, f.path)):
        try:
            doc = json.loads(f.body)
        except ValueError:
            continue
        listed = doc if isinstance(doc, list) else doc.get("vulnerabilities") if isinstance(doc, dict) else None
        if not isinstance(listed, list):
            continue
        steps = ((doc.get("summary") or {}).get("step_results") or []) if isinstance(doc, dict) else []
        by_status = {s: {x["repo_name"] for x in steps if x["status"] == s} for s in ("success", "failed")}
        severities = defaultdict(set)
        for v in listed:
            tool = v.get("source_tool")
            key = tuple(tool.lower() if c == "source_tool" and tool else v.get(c) for c in KEY)
            severities[key].add("unknown" if v.get("severity") is None else v["severity"].strip(" ").lower())
        found = {k: min(s) for k, s in severities.items() if k[0] is not None}
        out.append((f.written_at, by_status["success"] - by_status["failed"] - {None}, found))
    return out


def _lead_times(docs):
    groups = defaultdict(list)
    for i, (start, _, found) in enumerate(docs):
        for key, severity in found.items():
            if any(key in earlier for _, _, earlier in docs[:i]):
                continue
            gone = next((at for at, covers, later in docs[i + 1 :] if key[0] in covers and key not in later), None)
            groups[key[0], severity].append(None if gone is None else (gone - start) / pd.Timedelta(days=1))
    for key, days in groups.items():
        done = [d for d in days if d is not None]
        yield (*key, len(days), len(done), sum(done) / len(done) if done else None, max(done, default=None))


def _trend(docs):
    covering = [at for at, covers, _ in docs if covers]
    if not covering:
        return
    for day in pd.date_range(min(covering).normalize(), max(covering).normalize()):
        latest = {}
        for at, covers, found in docs:
            if at.normalize() <= day:
                latest |= {r: {k: s for k, s in found.items() if k[0] == r} for r in covers}
        counts = defaultdict(lambda: [0, set()])
        for repository, found in latest.items():
            for severity in found.values():
                counts[severity][0] += 1
                counts[severity][1].add(repository)
        yield from ((day.date(), s, n, len(r)) for s, (n, r) in counts.items())


@pytest.mark.parametrize("size", ["sf0.001", *SIZES])
def test_lead_times_and_backlog_match_a_walk_through_the_documents(spark, size):
    docs = _documents(_pandas(size, "dataset_files"))
    files = read_table(spark, os.path.join(data_root(), size), "dataset_files")
    assert _rows(history.remediation_lead_time(files)) == normalize_rows(_lead_times(docs))
    assert _rows(history.open_findings_trend(files)) == normalize_rows(_trend(docs))


def _periods(docs):
    for key in {k for _, _, found in docs for k in found}:
        covering = [(at, found.get(key)) for at, covers, found in docs if key[0] in covers]
        number, opened = 0, None
        for i, (at, severity) in enumerate([*covering, (None, None)]):
            if severity is not None:
                number, opened, size = (number, opened, size + 1) if opened is not None else (number + 1, at, 1)
            elif opened is not None:
                yield (*key, number, covering[i - 1][1], opened.to_pydatetime(), at and at.to_pydatetime(), size)
                opened = None


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_periods_match_whatever_the_batches(spark, size, tmp_dir):
    files = read_table(spark, os.path.join(data_root(), size), "dataset_files")
    want = normalize_rows(_periods(_documents(_pandas(size, "dataset_files"))))
    assert _rows(history.finding_periods(history.covered_findings(files))) == want and want
    stored = history.FindingHistory(os.path.join(tmp_dir, "history"), parts=4)
    # documents dealt by hash come out of order; the second batch comes twice, as after a stop
    batches = [files.where(f"pmod(xxhash64(path), 2) = {i}") for i in range(2)]
    for revision, i in enumerate([1, 0]):
        stored.add(batches[i], revision)
    stored.add(batches[0], 1)
    assert _rows(stored.read(spark)) == want


def _files(spark, documents):
    """Made-up documents: day, findings as {id: severity}, scanned repositories with their status."""
    rows = []
    for i, (day, found, scans) in enumerate(documents):
        listed = [{"repository": "r", "source_tool": "Grype", "vulnerability_id": v, "severity": s} for v, s in found.items()]
        steps = [{"repo_name": r, "step_name": "grype", "status": s} for r, s in scans.items()]
        rows.append((f"d{i}", json.dumps({"vulnerabilities": listed, "summary": {"step_results": steps}}), dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(rows, "path string, body string, written_at timestamp")


def test_failed_scans_and_returning_findings(spark):
    ok, bad = {"r": "success"}, {"r": "failed"}
    files = _files(spark, [(1, {"a": " High ", "b": None}, ok), (2, {}, bad), (3, {"b": "low"}, ok), (5, {"a": "low", "b": "low"}, ok), (6, {}, {"q": "success"})])
    assert _rows(history.remediation_lead_time(files)) == normalize_rows([("r", "high", 1, 1, 2.0, 2.0), ("r", "unknown", 1, 0, None, None)])
    trend = {(r.day.day, r.severity): (r.open_findings, r.repositories) for r in history.open_findings_trend(files).collect()}
    assert trend == {(1, "high"): (1, 1), (1, "unknown"): (1, 1), (2, "high"): (1, 1), (2, "unknown"): (1, 1),
                     (3, "low"): (1, 1), (4, "low"): (1, 1), (5, "low"): (2, 1), (6, "low"): (2, 1)}
    assert history.remediation_lead_time(files.limit(0)).count() == history.open_findings_trend(files.limit(0)).count() == 0


def _usable(outputs):
    """Salvaged outputs in order by repository: (path, landed_at, artifacts or None)."""
    known = defaultdict(list)
    for o in sorted(outputs.itertuples(), key=lambda o: (o.landed_at, o.path)):
        status, text = bf.salvage(o.body)
        if status == "ok":
            doc = json.loads(text)
            listed = doc.get("artifacts") if isinstance(doc, dict) else None
            known[bf.repository(o.path)].append((o.path, o.landed_at, listed if isinstance(listed, list) else None))
    return known


@pytest.mark.parametrize("size", SIZES)
def test_package_changes_match_comparing_neighbours(spark, size):
    want = []
    for repository, outputs in _usable(_pandas(size, "sbom_history")).items():
        sets = []
        for path, _, listed in outputs:
            if listed is not None:
                versions = defaultdict(set)
                for a in listed:
                    if a.get("type") is not None and a.get("name") is not None:
                        versions[a["type"], a["name"]].add(a.get("version") or "")
                sets.append((path, versions))
        for (_, old), (path, new) in zip(sets, sets[1:]):
            for package in old.keys() | new.keys():
                before, after = sorted(old.get(package, ())), sorted(new.get(package, ()))
                if before != after:
                    want.append((path, repository, *package, "changed" if before and after else "added" if after else "removed", before, after))
    got = inventories.sbom_changes(read_table(spark, os.path.join(data_root(), size), "sbom_history"))
    assert _rows(got) == normalize_rows(want) and want


@pytest.mark.parametrize("size", SIZES)
def test_late_alerts_match_matching_the_latest_inventory(spark, size):
    known, alerts = _pandas(size, "advisories"), defaultdict(list)
    by_package = {k: list(g.itertuples()) for k, g in known.groupby(["ecosystem", "package_name"])}
    ranks = ["critical", "high", "medium", "low"]
    for repository, outputs in _usable(_pandas(size, "sbom_history")).items():
        _, landed, listed = outputs[-1]
        for a in listed or []:
            for x in by_package.get((a.get("type"), a.get("name")), []):
                if x.published_at > landed and bf.range_status(a.get("version"), x.version_constraint) == "affected":
                    severity = x.severity.lower()
                    rank = ranks.index(severity) if severity in ranks else 4
                    alerts[repository, a["type"], a["name"], a["version"], x.vulnerability_id, landed].append((rank, severity, x.published_at))
    want = [(*k[:5], min(v)[1], min(p for _, _, p in v).to_pydatetime(), k[5].to_pydatetime()) for k, v in alerts.items()]
    tables = os.path.join(data_root(), size)
    got = advisories.late_advisory_alerts(read_table(spark, tables, "sbom_history"), read_table(spark, tables, "advisories"))
    assert _rows(got) == normalize_rows(want)


@pytest.mark.parametrize("size", SIZES)
def test_exposure_windows_match_a_walk_through_the_inventories(spark, size):
    by_package = {k: list(g.itertuples()) for k, g in _pandas(size, "advisories").groupby(["ecosystem", "package_name"])}
    want = []
    for repository, outputs in _usable(_pandas(size, "sbom_history")).items():
        windows = {}
        for path, landed, listed in [o for o in outputs if o[2] is not None]:
            hits = defaultdict(set)
            for a in listed:
                for x in by_package.get((a.get("type"), a.get("name")), []):
                    if bf.range_status(a.get("version"), x.version_constraint) == "affected":
                        hits[a["type"], a["name"], x.vulnerability_id].add((a["version"], x.published_at))
            for key in windows.keys() - hits.keys():
                start, found = windows.pop(key)
                want.append((start, key, found, landed))
            for key, found in hits.items():
                windows.setdefault(key, ((path, repository, landed), set()))[1].update(found)
        want += [(start, key, found, None) for key, (start, found) in windows.items()]
    rows = [(path, repository, *key, sorted({v for v, _ in found}), landed.to_pydatetime(), until and until.to_pydatetime(), min(p for _, p in found).to_pydatetime())
            for (path, repository, landed), key, found, until in want]
    tables = os.path.join(data_root(), size)
    got = advisories.exposure_windows(read_table(spark, tables, "sbom_history"), read_table(spark, tables, "advisories"))
    assert _rows(got) == normalize_rows(rows) and any(r[7] for r in rows)


@pytest.mark.parametrize("size", SIZES)
def test_blind_spots_match_looking_up_each_manifest(spark, size):
    found = {}
    for repository, outputs in _usable(_pandas(size, "syft_outputs")).items():
        listed = [(path, artifacts) for path, _, artifacts in outputs if artifacts is not None]
        if listed:
            packages = defaultdict(set)
            for a in listed[-1][1]:
                for at in a.get("locations") or []:
                    if at.get("path") is not None:
                        packages[at["path"].removeprefix("/")].add((a.get("type"), a.get("name"), a.get("version")))
            found[repository] = listed[-1][0], packages
    want = set()
    for f in _pandas(size, "checkout_files").itertuples():
        if f.is_dir is False and f.root and f.root.startswith("data/repos/") and f.rel_path and f.rel_path.split("/")[-1] in inventories.MANIFESTS:
            repository = f.root.removeprefix("data/repos/")
            path, packages = found.get(repository, (None, None))
            want.add((repository, f.rel_path, None if path is None else len(packages.get(f.rel_path, ())), path))
    tables = os.path.join(data_root(), size)
    got = inventories.dependency_blind_spots(read_table(spark, tables, "checkout_files"), read_table(spark, tables, "syft_outputs"))
    assert _rows(got) == normalize_rows(want) and any(r[2] for r in want)


def test_a_broken_newer_inventory_hides_nothing(spark):
    # made-up outputs: the last one is cut short, the advisory comes after the good one
    body = json.dumps({"artifacts": [{"type": "npm", "name": "p", "version": "1.0"}]})
    outputs = spark.createDataFrame([("a/r.json", body, "2026-01-01"), ("b/r.json", body[:-3], "2026-03-01")], "path string, body string, landed_at string")
    rows = [("A-1", "npm", "p", "<2", "Low", "2.0", "2026-02-01"), ("A-1", "npm", "p", "<3", "HIGH", "3.0", "2026-02-02"), ("A-2", "npm", "p", "<2", "high", "2", "2025-12-01")]
    known = spark.createDataFrame(rows, "vulnerability_id string, ecosystem string, package_name string, version_constraint string, severity string, fixed_version string, published_at string")
    at = {c: "timestamp" for c in ("landed_at", "published_at")}
    got = advisories.late_advisory_alerts(outputs.withColumn("landed_at", outputs.landed_at.cast(at["landed_at"])), known.withColumn("published_at", known.published_at.cast(at["published_at"])))
    assert [(r.vulnerability_id, r.severity, r.published_at.month, r.scanned_at.month) for r in got.collect()] == [("A-1", "high", 2, 1)]


def _upgrade(package, installed, known):
    def order(v):
        parts = bf.parse_version(v)
        while parts and len(parts) > 1 and parts[-1] == 0:
            parts = parts[:-1]
        return parts

    fixes = {x.fixed_version for x in known if bf.parse_version(x.fixed_version) is not None}
    safe = [v for v in fixes if all(bf.range_status(v, x.version_constraint) != "affected" for x in known)]
    return min(((order(v), v) for v in safe if order(v) > order(installed)), default=(None, None))[1]


@pytest.mark.parametrize("size", SIZES)
def test_upgrades_match_trying_every_fixed_version(spark, size):
    tables = os.path.join(data_root(), size)
    packages = parse.sbom_packages(read_table(spark, tables, "syft_outputs"))
    known = read_table(spark, tables, "advisories")
    by_package = {k: list(g.itertuples()) for k, g in _pandas(size, "advisories").groupby(["ecosystem", "package_name"])}
    hits = defaultdict(set)
    for r in advisories.advisory_scan(packages, known).where("status = 'affected'").collect():
        hits[r.repository, r.ecosystem, r.package_name, r.installed_version].add(r.vulnerability_id)
    want = [(*k, len(ids), _upgrade(k[1:3], k[3], by_package[k[1:3]])) for k, ids in hits.items()]
    assert _rows(advisories.upgrade_plan(packages, known)) == normalize_rows(want)


def test_upgrade_skips_covered_versions_and_takes_one_spelling(spark):
    # made-up advisories: 1.5 is itself covered, 2.0 is written twice, one range can't be compared
    rows = [("A", "<1.5", "1.5"), ("B", ">=1.5,<2", "2.0"), ("C", "<2", "2"), ("D", "<abc", "1.0.1-beta"), ("E", ">=9", None)]
    known = spark.createDataFrame([(i, "npm", "p", c, "low", f) for i, c, f in rows], "vulnerability_id string, ecosystem string, package_name string, version_constraint string, severity string, fixed_version string")
    installed = [("r", "npm", "p", v, "x/r.json", i) for i, v in enumerate(["1.0", "1.0", "9.1", "dev"])]
    packages = spark.createDataFrame(installed, "repository string, ecosystem string, package_name string, installed_version string, path string, artifact_seq long")
    assert _rows(advisories.upgrade_plan(packages, known)) == normalize_rows([("r", "npm", "p", "1.0", 2, "2"), ("r", "npm", "p", "9.1", 1, None)])


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_each_run_is_one_document_that_loads_again(spark, size, tmp_dir):
    tables = os.path.join(data_root(), size)
    runs, steps, sarif, grype = (read_table(spark, tables, t) for t in ("scan_runs", "step_ledger", "sarif_reports", "grype_reports"))
    out = os.path.join(tmp_dir, "documents")
    documents = {r.run_id: r for r in jobs.run_datasets_export(runs, steps, sarif, grype, "2026-08-01T00:00:00Z", out).collect()}
    found = defaultdict(list)
    for r in parse.report_findings(sarif, grype, "2026-08-01T00:00:00Z").collect():
        rank = {"critical": 0, "high": 1, "medium": 2, "low": 3}.get(r.severity, 4)
        for folder in set(r.path.split("/")[:-1]):
            found[folder].append((rank, r.repository, r.vulnerability_id, r.source_tool, r.path, r.finding_seq, r.location, r.description, r.cwe_id))
    recorded = defaultdict(set)
    for r in steps.collect():
        recorded[r.run_id].add(r)
    assert documents.keys() == {r.run_id for r in runs.collect()}
    for run in runs.collect():
        doc = json.loads(documents[run.run_id].document)
        assert [(v["vulnerability_id"], v["location"], v["description"], v["cwe_id"]) for v in doc["vulnerabilities"]] == [(x[2], *x[6:]) for x in sorted(found[f"run-{run.run_id}"], key=lambda x: x[:6])]
        assert len(doc["summary"]["step_results"]) == len(recorded[run.run_id])
        assert doc["summary"]["started_at"].endswith("+00:00") and (doc["summary"]["finished_at"] == "") == (run.finished_at is None)
        assert doc["summary"]["total_vulnerabilities"] == len(doc["vulnerabilities"]) == documents[run.run_id].total_vulnerabilities
    # every written file is one whole document, and the loader reads them back
    files = spark.read.option("wholetext", True).text(out, recursiveFileLookup=True).selectExpr("_metadata.file_path as path", "value as body")
    assert files.count() == len(documents)
    loaded = jobs.dataset_files_load(files, os.path.join(tmp_dir, "loaded"))
    assert loaded.findings.count() == sum(r.total_vulnerabilities for r in documents.values())
    assert loaded.steps.count() == sum(map(len, (recorded[i] for i in documents)))
    assert spark.read.parquet(os.path.join(tmp_dir, "loaded", "failures")).count() == 0
