"""End-to-end jobs: dataset build, bill-of-materials inventory, dataset export, report bundles.

Jobs write their tables under an output folder they are given and return the
main result read back from what they wrote, so later actions do not re-run
the parsing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.functions.severity import severity_rank
from scanlake.operators import findings_reports as fr
from scanlake.operators.ledger import run_summary
from scanlake.operators.ordering import with_position
from scanlake.operators.parse import (
    NOT_ONE_OBJECT,
    READABLE,
    grype_rows,
    ledger_from_report_rows,
    json_salvage,
    packages_from_salvaged,
    parsed_grype,
    parsed_sarif,
    report_findings,
    sarif_rows,
    syft_ledger,
)
from scanlake.schemas import DATASET_FIELDS, FINDING_IDENTITY, STEP_FIELDS
from scanlake.session import work_root, written as write_step
from scanlake.sources.dataset import Dataset, iso_text, parsed_datasets, write_envelope
from scanlake.sources.reports import report_files


def _summary_row(steps: DataFrame, total: int, started_at, finished_at) -> DataFrame:
    """One-row run summary over a steps table (any failed step marks a repository failed)."""
    flags = steps.groupBy("repo_name").agg(
        F.max(F.col("status") == "success").alias("s"), F.max(F.col("status") == "failed").alias("f"))
    return flags.agg(
        F.count(F.when(F.col("s") & ~F.col("f"), 1)).alias("repos_processed"),
        F.count(F.when(F.col("f"), 1)).alias("repos_failed"),
        F.count(F.when(~F.col("s") & ~F.col("f"), 1)).alias("repos_neither"),
    ).select("repos_processed", "repos_failed", "repos_neither",
             F.lit(total).cast("bigint").alias("total_vulnerabilities"),
             F.lit(started_at).cast("timestamp").alias("started_at"),
             F.lit(finished_at).cast("timestamp").alias("finished_at"))


def scan_dataset_build(sarif_reports: DataFrame, grype_reports: DataFrame, syft_outputs: DataFrame,
                       step_ledger: DataFrame, run_ts, out_dir: str, deduplicate: bool = False) -> DataFrame:
    """Landed reports to the findings dataset, step ledger and run summary, written as tables.

    Writes under ``out_dir``: ``findings`` (every finding of every readable
    report, duplicates kept, numbered in canonical order), ``steps`` (the
    ledger rows plus one ingest row per report file, without run_id and
    recorded_at, so unreadable reports are recorded as failed), ``summary`` (one row) and ``envelope`` (the JSON
    hand-over document). Returns the findings table.

    Duplicates are kept by default (two results can flatten to the same row);
    ``deduplicate=True`` keeps one row per distinct finding (all dataset
    fields but the detection time), the one from the first report path.
    """
    spark = sarif_reports.sparkSession
    work_root(spark)
    # One parse of every report feeds both the findings and the ingest ledger:
    # the rows keep one marker row per report without findings, and are
    # checkpointed so neither use parses again.
    ps, pg = parsed_sarif(sarif_reports), parsed_grype(grype_reports)
    staged = (sarif_rows(ps, run_ts, keep_reports=True).withColumn("_step", F.lit("codeql"))
              .unionByName(grype_rows(pg, run_ts, keep_reports=True).withColumn("_step", F.lit("grype")))
              ).checkpoint(eager=True)
    findings = staged.where(F.col("finding_seq").isNotNull()).drop(READABLE, "_step")
    if deduplicate:
        keys = list(FINDING_IDENTITY)
        first = F.min(F.struct("path", "finding_seq", "detected_at")).alias("_first")
        findings = findings.groupBy(*keys).agg(first).select(
            F.col("_first.path").alias("path"), F.col("_first.finding_seq").alias("finding_seq"),
            *keys, F.col("_first.detected_at").alias("detected_at"))
    order = [F.asc(severity_rank("severity")), F.asc("repository"), F.asc("vulnerability_id"),
             F.asc("source_tool"), F.asc("path"), F.asc("finding_seq")]
    numbered = with_position(findings, order)
    findings_dir = os.path.join(out_dir, "findings")
    numbered.write.mode("errorifexists").parquet(findings_dir)
    written = spark.read.parquet(findings_dir)

    ingest = (ledger_from_report_rows(staged.where(F.col("_step") == "codeql"), "codeql")
              .unionByName(ledger_from_report_rows(staged.where(F.col("_step") == "grype"), "grype"))
              .unionByName(syft_ledger(json_salvage(syft_outputs))))
    steps = step_ledger.select("run_id", *STEP_FIELDS, "recorded_at").unionByName(
        ingest.select(*STEP_FIELDS), allowMissingColumns=True)
    steps_dir = os.path.join(out_dir, "steps")
    steps.write.mode("errorifexists").parquet(steps_dir)
    steps_written = spark.read.parquet(steps_dir)

    total = written.count()
    finished = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    summary = _summary_row(steps_written, total, run_ts, finished)
    summary.write.mode("errorifexists").parquet(os.path.join(out_dir, "summary"))

    export = written.select(*[F.col(c) for c in DATASET_FIELDS[:-1]],
                            iso_text(F.col("detected_at")).alias("detected_at"), "position")
    step_rows = with_position(steps_written, [F.asc(c) for c in STEP_FIELDS])
    write_envelope(export, step_rows, _summary_json_row(summary), os.path.join(out_dir, "envelope"))
    return written


def _summary_json_row(summary: DataFrame) -> DataFrame:
    return summary.select("repos_processed", "repos_failed", "repos_neither", "total_vulnerabilities",
                          iso_text(F.col("started_at")).alias("started_at"),
                          iso_text(F.col("finished_at")).alias("finished_at"))


def dataset_export(finding_exports: DataFrame, step_ledger: DataFrame, scan_runs: DataFrame,
                   run_id: int, out_dir: str) -> DataFrame:
    """Write exported findings for hand-over: findings, that run's steps and its summary.

    Findings keep every row (repeats too) with the twelve dataset fields,
    ``detected_at`` as ISO-8601 text ending in '+00:00', and ``position`` in
    canonical order. Empty input still writes empty tables and the steps.
    Returns the written findings.
    """
    spark = finding_exports.sparkSession
    rendered = F.coalesce(iso_text(F.col("detected_at").try_cast("timestamp")), F.col("detected_at"))
    rows = finding_exports.select(*DATASET_FIELDS[:-1], rendered.alias("detected_at"))
    order = [F.asc(severity_rank("severity")), F.asc("repository"), F.asc("vulnerability_id")] + [
        F.asc(c) for c in DATASET_FIELDS if c not in ("repository", "vulnerability_id")]
    numbered = with_position(rows, order)
    findings_dir = os.path.join(out_dir, "findings")
    numbered.write.mode("errorifexists").parquet(findings_dir)
    written = spark.read.parquet(findings_dir)

    steps = step_ledger.where(F.col("run_id") == F.lit(run_id)).select(*STEP_FIELDS)
    steps_dir = os.path.join(out_dir, "steps")
    steps.write.mode("errorifexists").parquet(steps_dir)
    steps_written = spark.read.parquet(steps_dir)

    total = written.count()
    summary = run_summary(scan_runs.where(F.col("run_id") == F.lit(run_id)),
                          step_ledger.where(F.col("run_id") == F.lit(run_id))).select(
        "repos_processed", "repos_failed", "repos_neither",
        F.lit(total).cast("bigint").alias("total_vulnerabilities"), "started_at", "finished_at")
    summary.write.mode("errorifexists").parquet(os.path.join(out_dir, "summary"))
    step_rows = with_position(steps_written, [F.asc(c) for c in STEP_FIELDS])
    write_envelope(written, step_rows, _summary_json_row(summary), os.path.join(out_dir, "envelope"))
    return written


def dataset_files_load(files: DataFrame, out_dir: str) -> Dataset:
    """Load exported dataset documents (path, body) whole, unreadable ones set apart.

    Writes under ``out_dir``: ``findings`` (one row per listed finding, repeats kept, with
    its place in the list), ``steps``, ``summaries`` and ``failures`` (paths of documents
    that are not one JSON dataset). Returns the first three. Each document is parsed once.
    """
    docs = write_step(parsed_datasets(files))
    listed = docs.select("path", F.posexplode("vulnerabilities").alias("finding_seq", "v"))
    typed = [F.col(f"v.{c}") for c in DATASET_FIELDS[:-1]] + [F.col("v.detected_at").try_cast("timestamp").alias("detected_at")]
    totals = ["repos_processed", "repos_failed", "total_vulnerabilities", "started_at", "finished_at"]
    tables = {
        "findings": listed.select("path", F.col("finding_seq").cast("long").alias("finding_seq"), *typed),
        "steps": docs.select("path", F.inline("summary.step_results")),
        "summaries": docs.where("summary is not null").select("path", *[f"summary.{c}" for c in totals]),
        "failures": docs.where("vulnerabilities is null").select("path"),
    }
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    read = files.sparkSession.read
    return Dataset(*[read.parquet(os.path.join(out_dir, name)) for name in ("findings", "steps", "summaries")])


def run_datasets_export(scan_runs: DataFrame, step_ledger: DataFrame, sarif_reports: DataFrame, grype_reports: DataFrame,
                        run_ts, out_dir: str) -> DataFrame:
    """One dataset document per scan run, each written as one complete JSON file.

    A run's findings are those of the reports below a folder ``run-<run_id>``, in canonical
    order; its steps are its ledger rows, repeated ones once. Files lie in
    ``<out_dir>/run_id=<run_id>`` and load again with :func:`dataset_files_load`. Runs are
    written in parallel; a document is held whole by one task. Returns the documents with
    their totals.
    """
    json_options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    folders = F.filter(F.split(F.regexp_replace("path", "[^/]*$", ""), "/"), lambda part: part.startswith("run-"))
    fields = [iso_text(F.col(c)).alias(c) if c == "detected_at" else F.col(c) for c in DATASET_FIELDS]
    order = ["rank", "repository", "vulnerability_id", "source_tool", "path", "finding_seq"]
    rows = report_findings(sarif_reports, grype_reports, run_ts).withColumn("rank", severity_rank("severity")).select(
        F.explode(F.array_distinct(folders)).alias("folder"), *order, F.to_json(F.struct(*fields), json_options).alias("text"))
    findings = rows.groupBy("folder").agg(F.array_sort(F.collect_list(F.struct(*order, "text"))).alias("findings"))
    steps = step_ledger.select("run_id", *STEP_FIELDS, "recorded_at").distinct().groupBy("run_id").agg(
        F.collect_list(F.struct(*STEP_FIELDS)).alias("step_results"))
    runs = run_summary(scan_runs, step_ledger).withColumn("folder", F.format_string("run-%d", "run_id"))
    whole = runs.join(findings, "folder", "left").join(steps, "run_id", "left")
    total = F.coalesce(F.size("findings"), F.lit(0)).cast("bigint")
    step_results = F.coalesce("step_results", F.array().cast(steps.schema["step_results"].dataType))
    summary = F.struct(step_results.alias("step_results"), "repos_processed", "repos_failed", total.alias("total_vulnerabilities"),
                       iso_text(F.col("started_at")).alias("started_at"), F.coalesce(iso_text(F.col("finished_at")), F.lit("")).alias("finished_at"))
    listed = F.coalesce(F.array_join(F.transform("findings", lambda f: f["text"]), ","), F.lit(""))
    document = F.concat(F.lit('{"vulnerabilities":['), listed, F.lit('],"summary":'), F.to_json(summary, json_options), F.lit("}"))
    documents = write_step(whole.select("run_id", document.alias("document"), "repos_processed", "repos_failed", total.alias("total_vulnerabilities")))
    documents.select("run_id", "document").write.partitionBy("run_id").mode("errorifexists").text(out_dir)
    return documents


def report_folder_build(spark: SparkSession, folder: str, run_ts, out_dir: str) -> DataFrame:
    """Findings of all static-analysis and dependency-match reports in a folder tree.

    Writes ``findings`` and ``failures`` under ``out_dir``; failures are the files, empty
    ones included, that aren't exactly one JSON object. Returns the findings, whose ``path``
    is the file's path below ``folder``. See :func:`~scanlake.sources.reports.report_files`.
    """
    static = sarif_rows(parsed_sarif(report_files(spark, folder, "codeql")), run_ts, keep_reports=True)
    matches = grype_rows(parsed_grype(report_files(spark, folder, "vulnerabilities")), run_ts, keep_reports=True)
    rows = write_step(static.unionByName(matches))
    failures = rows.where(~F.col(READABLE)).select("path", F.lit(NOT_ONE_OBJECT).alias("error_message"))
    failures.write.mode("errorifexists").parquet(os.path.join(out_dir, "failures"))
    findings_dir = os.path.join(out_dir, "findings")
    rows.where("finding_seq is not null").drop(READABLE).write.mode("errorifexists").parquet(findings_dir)
    return spark.read.parquet(findings_dir)


def sbom_inventory_build(syft_outputs: DataFrame, out_dir: str) -> DataFrame:
    """Recover every bill-of-materials output, write packages, documents and a ledger.

    Writes ``documents`` (the recovered JSON of each usable output),
    ``packages`` and ``ledger`` (one row per output; empty and unrecoverable
    outputs get different errors) under ``out_dir``. Returns the packages.
    """
    spark = syft_outputs.sparkSession
    salvaged_dir = os.path.join(out_dir, "salvaged")
    json_salvage(syft_outputs).write.mode("errorifexists").parquet(salvaged_dir)
    salvaged = spark.read.parquet(salvaged_dir)
    salvaged.where(F.col("status") == "ok").select("path", "repository", "json").write.mode(
        "errorifexists").parquet(os.path.join(out_dir, "documents"))
    syft_ledger(salvaged).write.mode("errorifexists").parquet(os.path.join(out_dir, "ledger"))
    packages_dir = os.path.join(out_dir, "packages")
    packages_from_salvaged(salvaged).write.mode("errorifexists").parquet(packages_dir)
    return spark.read.parquet(packages_dir)


def _bundle(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    """Several small reports as one DataFrame: (section, position, row as JSON text)."""
    out = None
    for name, df in parts:
        pos = F.col("position") if "position" in df.columns else F.lit(None).cast("bigint")
        cols = [c for c in df.columns if c != "position"]
        piece = df.select(F.lit(name).alias("section"), pos.alias("position"),
                          F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timeZone": "UTC"}).alias("row"))
        out = piece if out is None else out.unionByName(piece)
    return out


def notebook_reports(finding_exports: DataFrame) -> DataFrame:
    """The analysis notebook end to end, as one bundle of its four reports.

    Sections: severity_tool_crosstab, dependency_repo_ranking,
    top_repo_severity_crosstab, priority_risk_by_repo, critical_detail.
    """
    from scanlake.sources.dataset import dataset_load

    findings = dataset_load(finding_exports)
    return _bundle([
        ("severity_tool_crosstab", fr.severity_tool_crosstab(findings)),
        ("dependency_repo_ranking", fr.dependency_repo_ranking(findings)),
        ("top_repo_severity_crosstab", fr.top_repo_severity_crosstab(findings)),
        ("priority_risk_by_repo", fr.priority_risk_by_repo(findings)),
        ("critical_detail", fr.critical_detail(findings)),
    ])


def dashboard_metrics(finding_exports: DataFrame, step_ledger: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """The dashboard end to end, as one bundle: headline numbers, distributions, matrix,
    top packages, recent findings and the run summaries."""
    return _bundle([
        ("headline_metrics", fr.headline_metrics(finding_exports)),
        ("severity_counts", fr.severity_counts(finding_exports)),
        ("repo_counts", fr.repo_counts(finding_exports)),
        ("type_counts", fr.type_counts(finding_exports)),
        ("repo_severity_matrix", fr.repo_severity_matrix(finding_exports)),
        ("top_packages", fr.top_packages(finding_exports)),
        ("recent_findings", fr.recent_findings(finding_exports)),
        ("run_summary", run_summary(scan_runs, step_ledger)),
    ])
