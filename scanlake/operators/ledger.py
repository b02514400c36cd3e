"""The scan ledger: run summaries, step tallies, merges and resume bookkeeping.

``step_ledger`` has one row per reported step outcome: ``run_id``,
``repo_name``, ``step_name`` (clone, codeql_db, codeql_analyze, codeql, syft,
grype), ``status`` (success, failed, skipped), ``output_path``,
``error_message`` and ``recorded_at``. Rows may be re-sent, arrive late, or be
missing for a stopped run. Statuses compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.names import STEP_OUTPUTS, checkout_name, report_repository
from scanlake.functions.text import error_excerpt, error_signature
from scanlake.operators.upsert import KeyedTable

SCAN_STEPS = ("clone", "codeql_db", "codeql_analyze", "syft", "grype")

# Precedence of statuses recorded at the same instant: higher wins.
STATUS_PRECEDENCE = {"failed": 2, "success": 1}


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _per_repo_flags(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("run_id", "repo_name").agg(
        F.max(F.col("status") == "success").alias("any_success"),
        F.max(F.col("status") == "failed").alias("any_failed"))


def run_summary(scan_runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run: repositories processed cleanly, with a failure, with neither, and the run's times.

    A repository with any failed step counts as failed; with a success and no
    failure as processed; otherwise (only skipped) as neither.
    """
    flags = _per_repo_flags(ledger)
    per_run = flags.groupBy("run_id").agg(
        _count_if(F.col("any_success") & ~F.col("any_failed")).alias("repos_processed"),
        _count_if(F.col("any_failed")).alias("repos_failed"),
        _count_if(~F.col("any_success") & ~F.col("any_failed")).alias("repos_neither"))
    runs = scan_runs.select("run_id", "started_at", "finished_at")
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("repos_processed", "repos_failed", "repos_neither")],
        "started_at", "finished_at")


def step_tally(ledger: DataFrame) -> DataFrame:
    """Per run and step: outcomes, successes, failures as the scanner counts them, skips.

    Re-sent identical rows count once. ``failed`` = total - succeeded (skipped
    included, as the scanner reports it); ``hard_failed`` counts status
    'failed' only.
    """
    agg = ledger.distinct().groupBy("run_id", "step_name").agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status") == "success").alias("succeeded"),
        _count_if(F.col("status") == "skipped").alias("skipped"),
        _count_if(F.col("status") == "failed").alias("hard_failed"))
    return agg.select("run_id", "step_name", "total", "succeeded",
                      (F.col("total") - F.col("succeeded")).alias("failed"),
                      "skipped", "hard_failed")


def clean_repos(ledger: DataFrame) -> DataFrame:
    """(run_id, repo_name) pairs with at least one success and no failure."""
    return _per_repo_flags(ledger).where(
        F.col("any_success") & ~F.col("any_failed")).select("run_id", "repo_name")


def eligible_steps(scan_runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Which scan steps a run's options and earlier outcomes allowed, and whether each was recorded.

    For each run and each repository with a ledger row in it, one row per
    step. The clone gates CodeQL and Syft; the database gates analysis; the
    bill of materials gates the dependency match. A CodeQL failure never
    blocks Syft. Skip flags remove a stage; a dry run, or a run limited to
    another repository, allows nothing. A step's status is 'failed' if any
    row of it failed.
    """
    def status_of(step: str) -> Column:
        has = F.max(F.col("step_name") == step)
        failed = F.max((F.col("step_name") == step) & (F.col("status") == "failed"))
        ok = F.max((F.col("step_name") == step) & F.col("status").isin("success", "skipped"))
        # success or skipped, and no failed row of that step
        return (has & ok & ~failed).alias(f"ok_{step}")

    def recorded(step: str) -> Column:
        return F.max(F.col("step_name") == step).alias(f"rec_{step}")

    per_repo = ledger.groupBy("run_id", "repo_name").agg(
        *[status_of(s) for s in ("clone", "codeql_db", "syft")],
        *[recorded(s) for s in SCAN_STEPS])
    runs = scan_runs.select("run_id", "only_repo", "skip_codeql", "skip_syft", "skip_grype", "dry_run")
    j = per_repo.join(runs, "run_id")
    active = ~F.coalesce(F.col("dry_run"), F.lit(False)) & (
        F.col("only_repo").isNull() | (F.col("only_repo") == F.col("repo_name")))
    def no(c: str) -> Column:
        return ~F.coalesce(F.col(c), F.lit(False))

    clone = active
    codeql_db = clone & no("skip_codeql") & F.col("ok_clone")
    codeql_analyze = codeql_db & F.col("ok_codeql_db")
    syft = clone & no("skip_syft") & F.col("ok_clone")
    grype = clone & no("skip_grype") & F.col("ok_syft")
    steps = F.array(*[
        F.struct(F.lit(name).alias("step_name"), F.coalesce(expr, F.lit(False)).alias("eligible"),
                 F.coalesce(F.col(f"rec_{name}"), F.lit(False)).alias("recorded"))
        for name, expr in (("clone", clone), ("codeql_db", codeql_db),
                           ("codeql_analyze", codeql_analyze), ("syft", syft), ("grype", grype))])
    return j.select("run_id", "repo_name", F.inline(steps))


def error_excerpts(ledger: DataFrame) -> DataFrame:
    """The stored excerpt of each failed step's error text (clone 500, CodeQL 2,000 characters)."""
    return ledger.where((F.col("status") == "failed") & F.col("error_message").isNotNull()).select(
        "run_id", "repo_name", "step_name",
        error_excerpt(F.col("step_name"), F.col("error_message")).alias("excerpt"))


def failure_breakdown(ledger: DataFrame) -> DataFrame:
    """Failed steps grouped by step and first error line: failures, repositories, runs."""
    failed = ledger.where(F.col("status") == "failed").distinct()
    return failed.select(
        "step_name", error_signature(F.col("error_message")).alias("signature"), "repo_name", "run_id",
    ).groupBy("step_name", "signature").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("repo_name").alias("repositories"),
        F.countDistinct("run_id").alias("runs"))


# ---------------------------------------------------------------------------
# Keyed merge of ledger rows

LEDGER_KEY = ("run_id", "repo_name", "step_name")


def _status_weight(status: Column) -> Column:
    return (F.when(status == "failed", F.lit(STATUS_PRECEDENCE["failed"]))
            .when(status == "success", F.lit(STATUS_PRECEDENCE["success"]))
            .otherwise(F.lit(0)))


def ledger_state(rows: DataFrame) -> DataFrame:
    """Reduce ledger rows to the mergeable state: one row per (run, repository, step).

    The winner is the latest ``recorded_at``; at equal times 'failed' beats
    'success', which beats everything else; then the greatest output path and
    error message (nulls lowest). ``received`` counts the rows.
    """
    ranked = rows.select(*LEDGER_KEY, F.struct(
        F.col("recorded_at"), _status_weight(F.col("status")).alias("w"),
        F.col("output_path"), F.col("error_message"), F.col("status")).alias("v"))
    return ranked.groupBy(*LEDGER_KEY).agg(
        F.max("v").alias("v"), F.count(F.lit(1)).alias("received"))


def combined_ledger(states: DataFrame) -> DataFrame:
    """One state from several, such as a stored one and that of a new batch.

    The winner rule is a maximum and ``received`` a sum, so the result does not
    depend on batch order and re-merging a batch only raises ``received``.
    """
    return states.groupBy(*LEDGER_KEY).agg(
        F.max("v").alias("v"), F.sum("received").cast("bigint").alias("received"))


def merge_ledger_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge new ledger rows into a state from :func:`ledger_state` (or an earlier merge)."""
    return combined_ledger(state.unionByName(ledger_state(rows)))


def ledger_table(folder: str) -> KeyedTable:
    """The stored current ledger; merge states from :func:`ledger_state` into it."""
    return KeyedTable(folder, LEDGER_KEY, combined_ledger)


def ledger_view(state: DataFrame) -> DataFrame:
    """The current ledger table from a merge state."""
    return state.select(*LEDGER_KEY, F.col("v.status").alias("status"),
                        F.col("v.output_path").alias("output_path"),
                        F.col("v.error_message").alias("error_message"),
                        F.col("v.recorded_at").alias("recorded_at"), "received")


def ledger_upsert(ledger: DataFrame) -> DataFrame:
    """One current row per (run, repository, step) from all arriving ledger rows."""
    return ledger_view(ledger_state(ledger))


def repo_step_status(ledger: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Current status of every repository and step: from the latest run that recorded it.

    Runs are ordered by ``started_at`` then run id; ledger rows of unknown
    runs are ignored. ``runs`` counts the runs that recorded the pair.
    """
    current = ledger_upsert(ledger).join(scan_runs.select("run_id", "started_at"), "run_id")
    return current.groupBy("repo_name", "step_name").agg(
        F.max(F.struct("started_at", "run_id", "status", "recorded_at")).alias("w"),
        F.countDistinct("run_id").alias("runs"),
    ).select("repo_name", "step_name", F.col("w.run_id").alias("run_id"),
             F.col("w.status").alias("status"), F.col("w.recorded_at").alias("recorded_at"), "runs")


def run_progress(scan_runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run: ledger rows (all and distinct), repositories, last recording, stop and late rows."""
    runs = scan_runs.select("run_id", "finished_at")
    distinct_rows = ledger.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    j = ledger.join(runs, "run_id")
    per_run = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("repo_name").alias("repos"),
        F.max("recorded_at").alias("last_recorded_at"),
        _count_if(F.col("finished_at").isNotNull() & (F.col("recorded_at") > F.col("finished_at")))
        .alias("late_rows"),
        F.countDistinct(F.when((F.col("step_name") == "grype") & (F.col("status") == "success"),
                               F.col("repo_name"))).alias("grype_done"))
    out = runs.join(per_run, "run_id", "left").join(distinct_rows, "run_id", "left")
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select("run_id", zero("rows"), zero("distinct_rows"), zero("repos"),
                      "last_recorded_at", F.col("finished_at").isNull().alias("stopped"),
                      zero("late_rows"), zero("grype_done"))


# ---------------------------------------------------------------------------
# Manifest, checkouts and resume


def manifest_load(manifest: DataFrame) -> DataFrame:
    """One row per manifest entry with a path: repository name (last path segment), url, path."""
    return manifest.where(F.col("path").isNotNull()).select(
        checkout_name("path").alias("repository"), "url", "path")


def manifest_names(manifest: DataFrame) -> DataFrame:
    return manifest_load(manifest).select("repository").distinct()


def manifest_coverage(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed versus scanned repositories: listed flag, manifest entries, distinct runs."""
    listed = manifest_load(manifest).groupBy("repository").agg(F.count(F.lit(1)).alias("entries"))
    scanned = ledger.groupBy(F.col("repo_name").alias("repository")).agg(
        F.countDistinct("run_id").alias("runs"))
    j = listed.join(scanned, "repository", "full_outer")
    return j.select("repository", F.col("entries").isNotNull().alias("listed"),
                    F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
                    F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"))


def stale_repositories(manifest: DataFrame, ledger: DataFrame, as_of, days: int) -> DataFrame:
    """Manifest repositories whose last successful analysis or match is older than the cut-off.

    ``last_code`` is the latest successful 'codeql_analyze' and
    ``last_dependency`` the latest successful 'grype'; a repository is stale
    when either is missing or earlier than ``as_of`` minus ``days`` days.
    """
    ok = ledger.where(F.col("status") == "success")
    last = ok.groupBy(F.col("repo_name").alias("repository")).agg(
        F.max(F.when(F.col("step_name") == "codeql_analyze", F.col("recorded_at"))).alias("last_code"),
        F.max(F.when(F.col("step_name") == "grype", F.col("recorded_at"))).alias("last_dependency"))
    cutoff = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(int(days)))
    j = manifest_names(manifest).join(last, "repository", "left")
    stale = (F.col("last_code").isNull() | F.col("last_dependency").isNull()
             | (F.col("last_code") < cutoff) | (F.col("last_dependency") < cutoff))
    return j.where(stale).select("repository", "last_code", "last_dependency")


def checkout_entries(checkout_files: DataFrame, folder: str) -> DataFrame:
    """repository and rel_path of the files listed for checkouts ('repos') or databases ('codeql-dbs')."""
    prefix = f"data/{folder}/"
    return checkout_files.where(F.col("root").startswith(prefix)).select(
        F.substring(F.col("root"), len(prefix) + 1, 1 << 20).alias("repository"), "rel_path")


def resume_pending_steps(manifest: DataFrame, checkout_files: DataFrame, sarif_reports: DataFrame,
                         syft_outputs: DataFrame, grype_reports: DataFrame) -> DataFrame:
    """Each manifest repository's steps whose output does not exist yet.

    Markers: a '.git' entry in the checkout (clone), 'codeql-database.yml' in
    the database folder (codeql_db), and a report file named after the
    repository under codeql/, sboms/ or vulnerabilities/ (analysis, bill of
    materials, match), whatever its body.
    """
    repos = manifest_names(manifest)
    clone = checkout_entries(checkout_files, "repos").where(F.col("rel_path") == ".git").select(
        "repository", F.lit("clone").alias("step_name"))
    db = checkout_entries(checkout_files, "codeql-dbs").where(
        F.col("rel_path") == "codeql-database.yml").select(
        "repository", F.lit("codeql_db").alias("step_name"))

    def report_done(reports: DataFrame, step: str) -> DataFrame:
        # the repository is the file name of a path ending in /<folder>/<name>.<ext>
        folder, ext = STEP_OUTPUTS[step]
        name = F.regexp_extract("path", rf"/{folder}/([^/]+)\.{ext}$", 1)
        return reports.select(name.alias("repository")).where(F.col("repository") != "").select(
            "repository", F.lit(step).alias("step_name"))

    done = (clone.unionByName(db)
            .unionByName(report_done(sarif_reports, "codeql_analyze"))
            .unionByName(report_done(syft_outputs, "syft"))
            .unionByName(report_done(grype_reports, "grype"))
            .distinct())
    wanted = repos.select("repository", F.explode(F.array(*[F.lit(s) for s in SCAN_STEPS]))
                          .alias("step_name"))
    return wanted.join(done, ["repository", "step_name"], "left_anti")


# Root marker files that decide a checkout's analysis language and build system.
JAVA_MARKERS = ("pom.xml", "build.gradle", "build.gradle.kts")
PYTHON_MARKERS = ("pyproject.toml", "setup.py", "requirements.txt", "Pipfile")
MAVEN_MARKERS = ("pom.xml",)
GRADLE_WRAPPER_MARKERS = ("gradlew", "gradlew.bat")
GRADLE_MARKERS = ("build.gradle", "build.gradle.kts")
# Name of the analysis query suite for a language: <language> + this suffix.
QUERY_SUITE_SUFFIX = "-code-scanning.qls"


def _root_flags(checkout_files: DataFrame) -> DataFrame:
    entries = checkout_entries(checkout_files, "repos")
    root_entry = ~F.col("rel_path").contains("/")
    name = F.col("rel_path")

    def any_of(names) -> Column:
        return F.max(root_entry & name.isin(*names))

    return entries.groupBy("repository").agg(
        any_of(JAVA_MARKERS).alias("java"),
        F.max(root_entry & (name.isin(*PYTHON_MARKERS) | name.endswith(".py"))).alias("python"),
        any_of(MAVEN_MARKERS).alias("maven"),
        any_of(GRADLE_WRAPPER_MARKERS).alias("gradle_wrapper"),
        any_of(GRADLE_MARKERS).alias("gradle"))


def _language() -> Column:
    return (F.when(F.col("java"), F.lit("java"))
            .when(F.col("python"), F.lit("python")))


def repo_language(checkout_files: DataFrame) -> DataFrame:
    """Analysis language of each checkout from its root marker files, and its query suite."""
    lang = _language()
    suite = F.concat(lang, F.lit(QUERY_SUITE_SUFFIX))
    return _root_flags(checkout_files).select("repository", lang.alias("language"), suite.alias("suite"))


def repo_build_system(checkout_files: DataFrame) -> DataFrame:
    """Build system of each Java checkout by marker priority: maven, gradle wrapper, gradle."""
    lang = _language()
    java_build = (F.when(F.col("maven"), F.lit("maven"))
                  .when(F.col("gradle_wrapper"), F.lit("gradle_wrapper"))
                  .when(F.col("gradle"), F.lit("gradle")))
    build = F.when(lang == "java", java_build)
    return _root_flags(checkout_files).select("repository", lang.alias("language"),
                                              build.cast("string").alias("build_system"))


# ---------------------------------------------------------------------------
# Reports on disk versus the ledger

REPORT_STEPS = {"codeql_analyze": "sarif", "syft": "syft", "grype": "grype"}


def report_scan(sarif_reports: DataFrame, grype_reports: DataFrame, syft_outputs: DataFrame) -> DataFrame:
    """Every landed report of the three kinds with kind, repository and size; broken ones included."""
    from scanlake.functions.names import report_kind

    def one(df: DataFrame) -> DataFrame:
        return df.select("path", report_kind("path").alias("kind"),
                         report_repository("path").alias("repository"), "body",
                         F.length("body").cast("bigint").alias("n_chars"), "landed_at")

    return one(sarif_reports).unionByName(one(grype_reports)).unionByName(one(syft_outputs))


def reports_with_sbom(grype_reports: DataFrame, syft_outputs: DataFrame) -> DataFrame:
    """Dependency-match reports whose repository also has a bill-of-materials output."""
    sboms = syft_outputs.select(report_repository("path").alias("repository")).distinct()
    reports = grype_reports.select("path", report_repository("path").alias("repository"), "landed_at")
    return reports.join(sboms, "repository", "left_semi").select("path", "repository", "landed_at")


def report_ledger_reconcile(ledger: DataFrame, sarif_reports: DataFrame, syft_outputs: DataFrame,
                            grype_reports: DataFrame) -> DataFrame:
    """Ledger successes whose report never landed, and landed reports no success mentions.

    A report matches an output path that equals its path or ends with '/'
    followed by it. The match is an equi-join on the report path: each output
    path is expanded to its suffixes that start after a '/', so no pairs are
    compared beyond those.
    """
    outputs = ledger.where(
        (F.col("status") == "success") & F.col("step_name").isin(*REPORT_STEPS)
        & F.col("output_path").isNotNull()
    ).select("run_id", "repo_name", "step_name", "output_path").distinct()
    # Every suffix of the output path that begins after a '/', and the whole path.
    parts = F.split(F.col("output_path"), "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "/"))
    out_keys = outputs.select("*", F.explode(F.array_distinct(suffixes)).alias("path"))

    reports = (sarif_reports.select("path", F.lit("codeql_analyze").alias("step_name"))
               .unionByName(syft_outputs.select("path", F.lit("syft").alias("step_name")))
               .unionByName(grype_reports.select("path", F.lit("grype").alias("step_name"))))

    matched = out_keys.join(reports, ["step_name", "path"], "left_semi")
    missing = outputs.join(matched.select("run_id", "repo_name", "step_name", "output_path"),
                           ["run_id", "repo_name", "step_name", "output_path"], "left_anti").select(
        F.lit("missing_report").alias("issue"), "step_name", "run_id", "repo_name",
        F.col("output_path").alias("path"))
    orphans = reports.join(out_keys.select("step_name", "path"), ["step_name", "path"], "left_anti").select(
        F.lit("orphan_report").alias("issue"), "step_name", F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("string").alias("repo_name"), "path")
    return missing.unionByName(orphans)
