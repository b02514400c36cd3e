"""Named queries over a tables folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``<table>.parquet`` for the project's tables
(``finding_exports``, ``sarif_reports``, ``grype_reports``, ``syft_outputs``,
``step_ledger``, ``scan_runs``, ``repo_manifest``, ``checkout_files``,
``sbom_history``, ``dataset_files``, ``advisories``). Parameters that a query needs take the defaults below;
call the operators directly to choose others. Jobs that write tables or
streaming checkpoints do so in a new folder under the session's shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.operators import advisories as adv
from scanlake.operators import findings_reports as fr
from scanlake.operators import graph, history, insights, inventories, ledger, parse, snapshots, upsert
from scanlake.plans import jobs
from scanlake.session import new_work_dir
from scanlake.sources.dataset import dataset_load as _dataset_load
from scanlake.sources.tables import read_table, table_path
from scanlake.streaming import jobs as stream

# The instant a batch of reports is parsed at; it stamps detected_at.
REPORT_TIME = "2026-08-01T00:00:00Z"
# Cut-off of the staleness report: as of the report time, 30 days.
STALE_AS_OF = REPORT_TIME
STALE_DAYS = 30
# Size of the top lists.
TOP_REPOS = 10
TOP_DEPENDENCY_REPOS = 3


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _exports(spark, d):
    return _t(spark, d, "finding_exports")


def _packages(spark, d):
    """One package row per ``artifacts[]`` element of every recovered bill of materials."""
    return parse.sbom_packages(_t(spark, d, "syft_outputs"))


# ---------------------------------------------------------------------------
# Reports over exported findings


def headline_metrics(spark, d):
    """total, critical, high (exact severity match) and distinct repositories; one row."""
    return fr.headline_metrics(_exports(spark, d))


def severity_counts(spark, d):
    """Findings per exact severity value, with its display label, most first."""
    return fr.severity_counts(_exports(spark, d))


def tool_counts(spark, d):
    """Findings per exact source tool, ordered by tool name."""
    return fr.tool_counts(_exports(spark, d))


def repo_counts(spark, d):
    """Findings per repository, most first, ties by name."""
    return fr.repo_counts(_exports(spark, d))


def type_counts(spark, d):
    """Findings per finding type with its display label, most first."""
    return fr.type_counts(_exports(spark, d))


def repo_severity_matrix(spark, d):
    """Repository x severity counts; the six known values plus ``other``; absent cells 0."""
    return fr.repo_severity_matrix(_exports(spark, d))


def severity_tool_crosstab(spark, d):
    """Severity x tool counts in long form, with 'Total General' row, column and grand totals."""
    return fr.severity_tool_crosstab(_exports(spark, d))


def dependency_repo_ranking(spark, d):
    """Repositories by number of dependency-scanner findings; position 1 is the worst."""
    return fr.dependency_repo_ranking(_exports(spark, d))


def top_repo_severity_crosstab(spark, d):
    """Dependency findings of the ``k`` worst repositories by severity, with totals."""
    return fr.top_repo_severity_crosstab(_exports(spark, d), TOP_DEPENDENCY_REPOS)


def in_top_repos(spark, d):
    """Dependency-scanner rows of the ``k`` worst repositories, unchanged, repeats kept."""
    return fr.in_top_repos(_exports(spark, d), TOP_DEPENDENCY_REPOS)


def priority_risk_by_repo(spark, d):
    """Critical and high findings per repository (case-insensitive, untrimmed), largest sum first."""
    return fr.priority_risk_by_repo(_exports(spark, d))


def summary_report(spark, d):
    """The scan summary as rows (section, name, n, position)."""
    return fr.summary_report(_exports(spark, d), TOP_REPOS)


def canonical_order(spark, d):
    """Every row with ``severity_rank`` and ``position`` in the dataset's canonical order."""
    return fr.canonical_order(_exports(spark, d))


def top_repositories(spark, d):
    """The ``k`` repositories with most rows, ties by most severe finding, then name."""
    return fr.top_repositories(_exports(spark, d), TOP_REPOS)


def top_packages(spark, d):
    """The ``k`` most frequent package names ('' counts as a name; nulls do not)."""
    return fr.top_packages(_exports(spark, d), TOP_REPOS)


def recent_findings(spark, d):
    """The ``k`` most recently detected findings (repeats take their own places)."""
    return fr.recent_findings(_exports(spark, d), TOP_REPOS)


def critical_detail(spark, d):
    """Distinct detail rows of critical findings, sorted by repository and id, nulls as 'N/A'."""
    return fr.critical_detail(_exports(spark, d))


def distinct_findings(spark, d):
    """One row per distinct finding (eleven identity fields, nulls equal)."""
    return fr.distinct_findings(_exports(spark, d))


def cwe_counts(spark, d):
    """Rows and distinct repositories per normalised weakness id (null ids left out)."""
    return fr.cwe_counts(_exports(spark, d))


def daily_severity_trend(spark, d):
    """Rows per UTC day and severity (trimmed, lower-cased, null as 'unknown'), with running totals."""
    return fr.daily_severity_trend(_exports(spark, d))


def fix_availability(spark, d):
    """Per repository: dependency findings with and without a fixed version."""
    return fr.fix_availability(_exports(spark, d))


def vulnerability_spread(spark, d):
    """Per vulnerability or rule id: rows, repositories, first and last seen, tools."""
    return fr.vulnerability_spread(_exports(spark, d))


def rule_counts(spark, d):
    """Per static-analysis rule: rows, repositories and distinct (repository, file) pairs."""
    return fr.rule_counts(_exports(spark, d))


def approx_repos_per_vulnerability(spark, d):
    """Estimated distinct repositories (HLL sketch) and exact rows per vulnerability id."""
    return fr.approx_repos_per_vulnerability(_exports(spark, d))


def approx_findings_quantiles(spark, d):
    """Approximate percentiles of the number of rows per repository."""
    return fr.approx_findings_quantiles(_exports(spark, d))


def dataset_load(spark, d):
    """Check the required columns, then type ``detected_at`` as a UTC instant."""
    return _dataset_load(_exports(spark, d))


def findings_upsert(spark, d):
    """Merge the exported findings into a keyed master table and return its rows."""
    table = upsert.findings_table(new_work_dir(spark, "findings-master"))
    return upsert.findings_master(table.merge(upsert.findings_state(_exports(spark, d))))


def shared_vulnerability_clusters(spark, d):
    """Per dependency repository: its cluster (smallest member name) and the cluster's size."""
    return graph.shared_vulnerability_clusters(_exports(spark, d))


def notebook_reports(spark, d):
    """The analysis notebook's four reports in one bundle, from the loaded dataset."""
    return jobs.notebook_reports(_exports(spark, d))


def dashboard_metrics(spark, d):
    """The dashboard's tables in one bundle: headline, distributions, matrix, top lists, runs."""
    return jobs.dashboard_metrics(_exports(spark, d), _t(spark, d, "step_ledger"), _t(spark, d, "scan_runs"))


def _latest_run_id(spark, d) -> int | None:
    """The run that started last (ties by larger id); None without runs."""
    row = _t(spark, d, "scan_runs").select(F.max(F.struct("started_at", "run_id")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]["run_id"]


def dataset_export(spark, d):
    """Write the exported findings, the latest run's steps and its summary for hand-over."""
    run_id = _latest_run_id(spark, d)
    return jobs.dataset_export(_exports(spark, d), _t(spark, d, "step_ledger"), _t(spark, d, "scan_runs"),
                               run_id if run_id is not None else -1, new_work_dir(spark, "dataset-export"))


def dataset_files_load(spark, d):
    """Findings of all exported dataset documents; steps, summaries and failures are written beside them."""
    return jobs.dataset_files_load(_t(spark, d, "dataset_files"), new_work_dir(spark, "dataset-files")).findings


def run_datasets_export(spark, d):
    """One dataset document per scan run, each written as a complete JSON file for hand-over."""
    return jobs.run_datasets_export(_t(spark, d, "scan_runs"), _t(spark, d, "step_ledger"), _t(spark, d, "sarif_reports"),
                                    _t(spark, d, "grype_reports"), REPORT_TIME, f"{new_work_dir(spark, 'run-datasets')}/documents")


def remediation_lead_time(spark, d):
    """Per repository and severity: findings, those resolved, and the days until they were gone."""
    return history.remediation_lead_time(_t(spark, d, "dataset_files"))


def open_findings_trend(spark, d):
    """Findings open at the end of each day per severity, and the repositories that have them."""
    return history.open_findings_trend(_t(spark, d, "dataset_files"))


# ---------------------------------------------------------------------------
# Reports and parsing


def report_scan(spark, d):
    """Every landed report of the three kinds with kind, repository and size; broken ones included."""
    return ledger.report_scan(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                              _t(spark, d, "syft_outputs"))


def sarif_findings(spark, d):
    """One finding per ``runs[].results[]`` element of every readable SARIF report."""
    return parse.sarif_findings(_t(spark, d, "sarif_reports"), REPORT_TIME)


def grype_findings(spark, d):
    """One finding per ``matches[]`` element of every readable dependency-match report."""
    return parse.grype_findings(_t(spark, d, "grype_reports"), REPORT_TIME)


def corrected_findings(spark, d):
    """Findings of both report kinds with the documented corrections switched on."""
    return parse.report_findings(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                                 REPORT_TIME, corrected=True)


def current_findings(spark, d):
    """Findings of each repository's latest readable report of each kind."""
    return snapshots.current_findings(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                                      REPORT_TIME)


def new_and_resolved_findings(spark, d):
    """Findings that appeared ('new') or disappeared ('resolved') with each repository's latest report."""
    return snapshots.new_and_resolved_findings(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                                               REPORT_TIME)


def rule_catalog(spark, d):
    """Rules declared in readable SARIF reports: reports declaring each, levels and weakness ids."""
    return snapshots.rule_catalog(_t(spark, d, "sarif_reports"))


def json_salvage(spark, d):
    """Recovered JSON of each bill-of-materials output, with status ok, empty or unrecoverable."""
    return parse.json_salvage(_t(spark, d, "syft_outputs"))


def sbom_packages(spark, d):
    """One package row per artifact of every recovered bill of materials."""
    return _packages(spark, d)


def license_inventory(spark, d):
    """Licenses that the bills of materials name for each package version."""
    return parse.license_inventory(_t(spark, d, "sbom_history"))


def ingest_ledger(spark, d):
    """One row per report file of the three kinds: readable ('success') or not ('failed')."""
    return parse.ingest_ledger(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                               _t(spark, d, "syft_outputs"))


def _busiest_report_repository(spark, d) -> str | None:
    """The repository with most report files of both kinds (ties by name)."""
    from scanlake.functions.names import report_repository

    reports = _t(spark, d, "sarif_reports").select("path").unionByName(_t(spark, d, "grype_reports").select("path"))
    row = (reports.groupBy(report_repository("path").alias("r")).count()
           .orderBy(F.desc("count"), F.asc("r")).first())
    return None if row is None else row["r"]


def single_repo_build(spark, d):
    """Findings of both report kinds for one repository only (here the one with most reports)."""
    repo = _busiest_report_repository(spark, d)
    return parse.single_repo_findings(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                                      repo, REPORT_TIME)


def scan_dataset_build(spark, d):
    """The whole scan job: reports to findings, steps and summary tables plus the JSON envelope."""
    return jobs.scan_dataset_build(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                                   _t(spark, d, "syft_outputs"), _t(spark, d, "step_ledger"),
                                   REPORT_TIME, new_work_dir(spark, "scan-dataset"))


def sbom_inventory_build(spark, d):
    """Recover every bill-of-materials output; write documents, packages and a ledger."""
    return jobs.sbom_inventory_build(_t(spark, d, "syft_outputs"), new_work_dir(spark, "sbom-inventory"))


# ---------------------------------------------------------------------------
# Advisories and packages


def advisory_scan(spark, d):
    """Packages inside an advisory's version range ('affected'), or with versions that can't be compared."""
    return adv.advisory_scan(_packages(spark, d), _t(spark, d, "advisories"))


def advisory_scan_agreement(spark, d):
    """Per repository: matcher findings versus the in-house advisory scan, and undecidable versions."""
    scan = adv.advisory_scan(_packages(spark, d), _t(spark, d, "advisories"))
    matcher = parse.grype_findings(_t(spark, d, "grype_reports"), REPORT_TIME)
    return adv.advisory_scan_agreement(matcher, scan)


def package_exposure(spark, d):
    """Per (ecosystem, package): repositories, versions, occurrences and advisories naming it."""
    return adv.package_exposure(_packages(spark, d), _t(spark, d, "advisories"))


def version_drift(spark, d):
    """Packages seen in two or more versions, with the sorted versions and repository count."""
    return adv.version_drift(_packages(spark, d))


def ecosystem_exposure(spark, d):
    """Advisory-scan hits per package ecosystem and severity."""
    return insights.ecosystem_exposure(adv.advisory_scan(_packages(spark, d), _t(spark, d, "advisories")))


def upgrade_plan(spark, d):
    """For each affected package of a repository, the lowest fixed version that no advisory covers."""
    return adv.upgrade_plan(_packages(spark, d), _t(spark, d, "advisories"))


def late_advisory_alerts(spark, d):
    """Packages hit by advisories published after their repository's latest bill of materials."""
    return adv.late_advisory_alerts(_t(spark, d, "sbom_history"), _t(spark, d, "advisories"))


def sbom_changes(spark, d):
    """Packages added, removed or changed in version between a repository's bills of materials."""
    return inventories.sbom_changes(_t(spark, d, "sbom_history"))


def exposure_windows(spark, d):
    """Periods in which a repository's bills of materials held a version that an advisory covers."""
    return adv.exposure_windows(_t(spark, d, "sbom_history"), _t(spark, d, "advisories"))


def dependency_blind_spots(spark, d):
    """Per dependency manifest in a checkout: packages the latest bill of materials took from it."""
    return inventories.dependency_blind_spots(_t(spark, d, "checkout_files"), _t(spark, d, "syft_outputs"))


# ---------------------------------------------------------------------------
# Ledger, runs, manifest and checkouts


def run_summary(spark, d):
    """Per run: repositories processed cleanly, with a failure, with neither, and the run's times."""
    return ledger.run_summary(_t(spark, d, "scan_runs"), _t(spark, d, "step_ledger"))


def step_tally(spark, d):
    """Per run and step: outcomes, successes, failures as the scanner counts them, skips."""
    return ledger.step_tally(_t(spark, d, "step_ledger"))


def clean_repos(spark, d):
    """(run_id, repo_name) pairs with at least one success and no failure."""
    return ledger.clean_repos(_t(spark, d, "step_ledger"))


def eligible_steps(spark, d):
    """Which scan steps a run's options and earlier outcomes allowed, and whether each was recorded."""
    return ledger.eligible_steps(_t(spark, d, "scan_runs"), _t(spark, d, "step_ledger"))


def export_changes(spark, d):
    """Findings that appeared ('new') or disappeared ('resolved') with each repository's latest export."""
    return insights.export_changes(_exports(spark, d))


def rescan_cadence(spark, d):
    """Per repository and report kind: reports landed, first and last landing, mean days between."""
    return insights.rescan_cadence(_t(spark, d, "sarif_reports"), _t(spark, d, "grype_reports"),
                                   _t(spark, d, "syft_outputs"))


def step_durations(spark, d):
    """Per run and step: repositories timed, mean and longest seconds since the previous step."""
    return insights.step_durations(_t(spark, d, "step_ledger"))


def error_excerpts(spark, d):
    """The stored excerpt of each failed step's error text (clone 500, CodeQL 2,000 characters)."""
    return ledger.error_excerpts(_t(spark, d, "step_ledger"))


def failure_breakdown(spark, d):
    """Failed steps grouped by step and first error line: failures, repositories, runs."""
    return ledger.failure_breakdown(_t(spark, d, "step_ledger"))


def ledger_upsert(spark, d):
    """Merge the arriving ledger rows into a keyed current table and return its rows."""
    table = ledger.ledger_table(new_work_dir(spark, "ledger-current"))
    return ledger.ledger_view(table.merge(ledger.ledger_state(_t(spark, d, "step_ledger"))))


def repo_step_status(spark, d):
    """Current status of every repository and step: from the latest run that recorded it."""
    return ledger.repo_step_status(_t(spark, d, "step_ledger"), _t(spark, d, "scan_runs"))


def run_progress(spark, d):
    """Per run: ledger rows (all and distinct), repositories, last recording, stop and late rows."""
    return ledger.run_progress(_t(spark, d, "scan_runs"), _t(spark, d, "step_ledger"))


def manifest_load(spark, d):
    """One row per manifest entry with a path: repository name (last path segment), url, path."""
    return ledger.manifest_load(_t(spark, d, "repo_manifest"))


def manifest_coverage(spark, d):
    """Listed versus scanned repositories: listed flag, manifest entries, distinct runs."""
    return ledger.manifest_coverage(_t(spark, d, "repo_manifest"), _t(spark, d, "step_ledger"))


def stale_repositories(spark, d):
    """Manifest repositories whose last successful analysis or match is older than the cut-off."""
    return ledger.stale_repositories(_t(spark, d, "repo_manifest"), _t(spark, d, "step_ledger"),
                                     STALE_AS_OF, STALE_DAYS)


def resume_pending_steps(spark, d):
    """Each manifest repository's steps whose output does not exist yet."""
    return ledger.resume_pending_steps(_t(spark, d, "repo_manifest"), _t(spark, d, "checkout_files"),
                                       _t(spark, d, "sarif_reports"), _t(spark, d, "syft_outputs"),
                                       _t(spark, d, "grype_reports"))


def repo_language(spark, d):
    """Analysis language of each checkout from its root marker files, and its query suite."""
    return ledger.repo_language(_t(spark, d, "checkout_files"))


def repo_build_system(spark, d):
    """Build system of each Java checkout by marker priority: maven, gradle wrapper, gradle."""
    return ledger.repo_build_system(_t(spark, d, "checkout_files"))


def reports_with_sbom(spark, d):
    """Dependency-match reports whose repository also has a bill-of-materials output."""
    return ledger.reports_with_sbom(_t(spark, d, "grype_reports"), _t(spark, d, "syft_outputs"))


def report_ledger_reconcile(spark, d):
    """Ledger successes whose report never landed, and landed reports no success mentions."""
    return ledger.report_ledger_reconcile(_t(spark, d, "step_ledger"), _t(spark, d, "sarif_reports"),
                                          _t(spark, d, "syft_outputs"), _t(spark, d, "grype_reports"))


# ---------------------------------------------------------------------------
# Streaming jobs, run to completion over the tables' files


def _stream_dirs(spark, purpose):
    base = new_work_dir(spark, purpose)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def incremental_report_ingest(spark, d):
    """Stream the report tables into an appended findings sink; the end state equals a batch build."""
    sink, ckpt = _stream_dirs(spark, "report-ingest")
    stream.incremental_report_ingest(spark, table_path(d, "sarif_reports"), table_path(d, "grype_reports"),
                                     REPORT_TIME, sink, ckpt)
    return stream.ingested_findings(spark, sink)


def streaming_severity_counts(spark, d):
    """Live finding counts per tool and severity kept by a checkpointed streaming aggregate."""
    sink, ckpt = _stream_dirs(spark, "severity-counts")
    stream.streaming_severity_counts(spark, table_path(d, "sarif_reports"), table_path(d, "grype_reports"),
                                     sink, ckpt, run_ts=REPORT_TIME)
    return stream.severity_count_view(spark, sink)


def hourly_step_outcomes_stream(spark, d):
    """Streaming count of ledger outcomes per UTC hour, step and status, late rows included."""
    sink, ckpt = _stream_dirs(spark, "hourly-outcomes")
    schema = _t(spark, d, "step_ledger").schema
    stream.hourly_step_outcomes_stream(spark, table_path(d, "step_ledger"), schema, sink, ckpt)
    return stream.hourly_outcome_view(spark, sink)


def export_stream_dedup(spark, d):
    """Stream exported findings and emit each distinct finding once to an append-only sink."""
    sink, ckpt = _stream_dirs(spark, "export-dedup")
    schema = _exports(spark, d).schema
    stream.export_stream_dedup(spark, table_path(d, "finding_exports"), schema, sink, ckpt)
    return spark.read.parquet(sink)


def finding_history(spark, d):
    """Stream exported documents into a table of every period in which a finding was open."""
    table, ckpt = _stream_dirs(spark, "finding-history")
    stream.finding_history_stream(spark, table_path(d, "dataset_files"), _t(spark, d, "dataset_files").schema, table, ckpt)
    return history.FindingHistory(table).read(spark)
