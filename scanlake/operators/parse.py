"""Flatten scanner reports into findings, packages and a per-file ingest ledger.

Each report table has one row per file: ``path``, ``body`` (the whole text)
and ``landed_at``. A report is readable when its body is exactly one JSON
object; anything else (empty, blank, truncated, trailing text) gives no rows
and a 'failed' ledger row, without stopping other files.

Parsing is a narrow, row-local stage: ``from_json`` with a narrow schema, then
``posexplode``. There is no shuffle. Rules of a static-analysis run are reduced
to (id, level, weakness id) before results are exploded so that they are not
copied onto every result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.functions.jsondoc import with_parsed_object, with_salvaged_json
from scanlake.functions.names import report_repository
from scanlake.functions.severity import (
    cwe_from_tags,
    grype_severity,
    normalize_cwe,
    sarif_severity,
)
from scanlake.functions.text import strip_ws
from scanlake.schemas import GRYPE_REPORT, LICENSED_SBOM, SARIF_REPORT, SBOM_DOCUMENT

# Static-analysis result index space per run: finding_seq = run * 2^32 + result.
RUN_STRIDE = 1 << 32


def _ts(run_ts) -> Column:
    return F.lit(run_ts).cast("timestamp") if not isinstance(run_ts, Column) else run_ts.cast("timestamp")


def parsed_sarif(reports: DataFrame) -> DataFrame:
    """Reports with ``doc``: the parsed SARIF struct, null when the body is not readable."""
    return with_parsed_object(reports.select("path", "landed_at", "body"), "body", SARIF_REPORT,
                              "doc").drop("body")


def parsed_grype(reports: DataFrame) -> DataFrame:
    """Reports with ``doc``: the parsed match report, null when the body is not readable."""
    return with_parsed_object(reports.select("path", "landed_at", "body"), "body", GRYPE_REPORT,
                              "doc").drop("body")


READABLE = "report_readable"


def _explode(keep_reports: bool):
    return F.posexplode_outer if keep_reports else F.posexplode


def sarif_rows(parsed: DataFrame, run_ts, use_rule_level: bool = False,
               normalize: bool = False, keep_reports: bool = False, carry: tuple = ()) -> DataFrame:
    """Findings of already parsed SARIF reports (see :func:`sarif_findings`).

    With ``keep_reports`` every report also yields a row without a finding
    (``finding_seq`` null) when it has no results or is unreadable, and a
    ``report_readable`` column tells the two apart; one pass then feeds both
    the findings and the per-file ledger. ``carry`` names further columns of
    ``parsed`` (such as ``landed_at``) to keep on every row.
    """
    # An unreadable report has a null document, whose runs explode to nothing.
    explode = _explode(keep_reports)
    extra = ([F.col("doc").isNotNull().alias(READABLE)] if keep_reports else []) + list(carry)
    runs = parsed.select("path", *extra, explode(F.col("doc.runs")).alias("run_idx", "run"))
    rules = F.transform(
        F.filter(F.col("run.tool.driver.rules"), lambda r: r["id"].isNotNull()),
        lambda r: F.named_struct(
            F.lit("id"), r["id"],
            F.lit("level"), r["defaultConfiguration"]["level"],
            F.lit("cwe"), cwe_from_tags(r["properties"]["tags"]),
        ),
    )
    carried = ([READABLE] if keep_reports else []) + list(carry)
    results = runs.select(
        "path", *carried, "run_idx", rules.alias("rules"),
        explode(F.col("run.results")).alias("res_idx", "r"))
    # The rule a result refers to: the last rule of the run with that id,
    # looked up once per result into its own column.
    results = results.withColumn(
        "rule", F.try_element_at(F.filter("rules", lambda x: x["id"] == F.col("r.ruleId")), F.lit(-1))
    ).drop("rules")
    rule = F.col("rule")
    loc = F.get(F.col("r.locations"), 0)
    uri = F.coalesce(loc["physicalLocation"]["artifactLocation"]["uri"], F.lit(""))
    line = loc["physicalLocation"]["region"]["startLine"]
    location = (
        F.when(F.coalesce(F.size(F.col("r.locations")), F.lit(0)) <= 0, F.lit("unknown"))
        .when(line.isNotNull() & (line != 0), F.concat(uri, F.lit(":"), line.cast("string")))
        .otherwise(uri)
    )
    severity = sarif_severity(F.col("r.level"), rule["level"] if use_rule_level else None)
    cwe = normalize_cwe(rule["cwe"]) if normalize else rule["cwe"]
    return results.select(
        "path",
        (F.col("run_idx").cast("bigint") * RUN_STRIDE + F.col("res_idx")).alias("finding_seq"),
        F.coalesce(F.col("r.ruleId"), F.lit("unknown")).alias("vulnerability_id"),
        F.lit("codeql").alias("type"),
        F.lit("codeql").alias("source_tool"),
        report_repository("path").alias("repository"),
        location.alias("location"),
        severity.alias("severity"),
        F.coalesce(F.col("r.message.text"), F.lit("")).alias("description"),
        cwe.alias("cwe_id"),
        F.lit(None).cast("string").alias("package_name"),
        F.lit(None).cast("string").alias("installed_version"),
        F.lit(None).cast("string").alias("fixed_version"),
        _ts(run_ts).alias("detected_at"),
        *carried,
    )


def grype_rows(parsed: DataFrame, run_ts, use_cwes: bool = False,
               normalize: bool = False, keep_reports: bool = False, carry: tuple = ()) -> DataFrame:
    """Findings of already parsed dependency-match reports (see :func:`grype_findings`).

    ``keep_reports`` and ``carry`` work as in :func:`sarif_rows`.
    """
    extra = ([F.col("doc").isNotNull().alias(READABLE)] if keep_reports else []) + list(carry)
    m = parsed.select("path", *extra,
                      _explode(keep_reports)(F.col("doc.matches")).alias("finding_seq", "m"))
    vuln, art = F.col("m.vulnerability"), F.col("m.artifact")
    cwe = F.get(vuln["cweIds"], 0)
    if use_cwes:
        cwe = F.coalesce(cwe, F.get(vuln["cwes"], 0)["cwe"])
    if normalize:
        cwe = normalize_cwe(cwe)
    first_path = F.get(art["locations"], 0)["path"]
    return m.select(
        "path",
        F.col("finding_seq").cast("bigint").alias("finding_seq"),
        F.coalesce(vuln["id"], F.lit("unknown")).alias("vulnerability_id"),
        F.lit("dependency").alias("type"),
        F.lit("grype").alias("source_tool"),
        report_repository("path").alias("repository"),
        F.coalesce(F.nullif(first_path, F.lit("")), F.lit("unknown")).alias("location"),
        grype_severity(vuln["severity"]).alias("severity"),
        F.coalesce(vuln["description"], F.lit("")).alias("description"),
        cwe.alias("cwe_id"),
        F.coalesce(art["name"], F.lit("")).alias("package_name"),
        F.coalesce(art["version"], F.lit("")).alias("installed_version"),
        F.get(vuln["fix"]["versions"], 0).alias("fixed_version"),
        _ts(run_ts).alias("detected_at"),
        *([READABLE] if keep_reports else []), *carry,
    )


def sarif_findings(reports: DataFrame, run_ts, use_rule_level: bool = False,
                   normalize_cwe_ids: bool = False) -> DataFrame:
    """One finding per ``runs[].results[]`` element of every readable SARIF report.

    ``finding_seq`` = run index * 2^32 + result index. Severity comes from the
    result's level (absent counts as 'warning'): error high, warning medium,
    note and recommendation low, other unknown. Location is the first
    location's ``uri:startLine`` (just the uri for line 0 or none; 'unknown'
    without locations). The weakness id comes from the tags of the last rule
    of the same run with the result's rule id. Duplicates are kept.

    Options switch on corrections: ``use_rule_level`` falls back to the
    rule's default level before 'warning'; ``normalize_cwe_ids`` rewrites
    'CWE-cwe-078' as 'CWE-78'.
    """
    return sarif_rows(parsed_sarif(reports), run_ts, use_rule_level, normalize_cwe_ids)


def grype_findings(reports: DataFrame, run_ts, use_cwes: bool = False,
                   normalize_cwe_ids: bool = False) -> DataFrame:
    """One finding per ``matches[]`` element of every readable dependency-match report.

    Defaults for missing fields: id and severity 'unknown' when
    absent (severity is only lower-cased), location 'unknown' for a missing or
    empty path, package texts '' when absent, first fix version and first
    ``cweIds`` entry or null. ``use_cwes`` falls back to ``cwes[].cwe``.
    """
    return grype_rows(parsed_grype(reports), run_ts, use_cwes, normalize_cwe_ids)


def report_findings(sarif_reports: DataFrame, grype_reports: DataFrame, run_ts,
                    corrected: bool = False) -> DataFrame:
    """Findings of both report kinds, duplicates kept."""
    return sarif_findings(sarif_reports, run_ts, corrected, corrected).unionByName(
        grype_findings(grype_reports, run_ts, corrected, corrected))


def single_repo_findings(sarif_reports: DataFrame, grype_reports: DataFrame, repo: str,
                         run_ts) -> DataFrame:
    """Findings of both report kinds for one repository (exact name), as a run limited to it.

    The repository is read from each report's file name, so other
    repositories' reports are dropped before any of them is parsed. An
    unknown name gives no rows.
    """
    def mine(df: DataFrame) -> DataFrame:
        return df.where(report_repository("path") == F.lit(repo))

    return report_findings(mine(sarif_reports), mine(grype_reports), run_ts)


# ---------------------------------------------------------------------------
# Bills of materials


def json_salvage(outputs: DataFrame) -> DataFrame:
    """Recovered JSON of each bill-of-materials output, with status ok, empty or unrecoverable."""
    return with_salvaged_json(
        outputs.select("path", report_repository("path").alias("repository"), "body"), "body"
    ).drop("body")


def packages_from_salvaged(salvaged: DataFrame) -> DataFrame:
    """Package rows of salvaged outputs (see :func:`sbom_packages`)."""
    # json is null unless recovery succeeded, and a null document explodes to nothing.
    docs = salvaged.select("path", "repository", "json")
    arts = with_parsed_object(docs, "json", SBOM_DOCUMENT, "doc").select(
        "path", "repository", F.posexplode(F.col("doc.artifacts")).alias("artifact_seq", "a"))
    first_path = F.get(F.col("a.locations"), 0)["path"]
    return arts.select(
        "path",
        F.col("artifact_seq").cast("bigint").alias("artifact_seq"),
        "repository",
        F.col("a.type").alias("ecosystem"),
        F.col("a.name").alias("package_name"),
        F.col("a.version").alias("installed_version"),
        F.coalesce(F.nullif(first_path, F.lit("")), F.lit("unknown")).alias("location"),
        F.col("a.purl").alias("purl"),
    )


def sbom_packages(outputs: DataFrame) -> DataFrame:
    """One package row per ``artifacts[]`` element of every recovered bill of materials.

    Outputs that are empty, unrecoverable or not an object with an artifacts
    list give no rows. ``artifact_seq`` is the 0-based index; location is the
    first location's path ('unknown' if none or '').
    """
    return packages_from_salvaged(json_salvage(outputs))


def license_inventory(outputs: DataFrame) -> DataFrame:
    """Licenses named for each package version in bills of materials, for license review.

    An entry names its SPDX expression or, without one, its declared text. ``licenses`` are
    the distinct names in order, ``unlicensed`` counts artifacts that name none. Artifacts
    without a type or name are left out; a missing version is a version of its own.
    """
    arts = with_parsed_object(json_salvage(outputs), "json", LICENSED_SBOM, "doc").select(
        "repository", F.explode("doc.artifacts").alias("a")).where("a.type is not null and a.name is not null")
    named = F.transform("a.licenses", lambda x: F.coalesce(
        F.nullif(strip_ws(x["spdxExpression"]), F.lit("")), F.nullif(strip_ws(x["value"]), F.lit(""))))
    names = F.coalesce(F.array_sort(F.array_distinct(F.filter(named, lambda x: x.isNotNull()))), F.array().cast("array<string>"))
    rows = arts.select(F.col("a.type").alias("ecosystem"), F.col("a.name").alias("package_name"),
                       F.col("a.version").alias("installed_version"), "repository", names.alias("names"))
    return rows.groupBy("ecosystem", "package_name", "installed_version").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("licenses"),
        F.count_distinct("repository").alias("repositories"), F.count("*").alias("occurrences"),
        F.count_if(F.size("names") == 0).alias("unlicensed"))


# ---------------------------------------------------------------------------
# Ingest ledger

def _ledger(df: DataFrame, step: str, readable: Column, n_rows: Column, error: Column) -> DataFrame:
    return df.select(
        "path",
        report_repository("path").alias("repo_name"),
        F.lit(step).alias("step_name"),
        F.when(readable, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(readable, F.col("path")).alias("output_path"),
        F.when(readable, F.lit(None).cast("string")).otherwise(error).alias("error_message"),
        F.when(readable, n_rows).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
    )


NOT_ONE_OBJECT = "report is not exactly one JSON object (empty, truncated or trailing text)"


def sarif_ledger(parsed: DataFrame) -> DataFrame:
    """Ledger rows for parsed SARIF reports; n_rows = results over all runs."""
    n = F.aggregate(F.coalesce(F.col("doc.runs"), F.array()), F.lit(0).cast("bigint"),
                    lambda acc, r: acc + F.coalesce(F.size(r["results"]), F.lit(0)).cast("bigint"))
    n = F.when(F.col("doc.runs").isNull(), F.lit(0)).otherwise(n)
    return _ledger(parsed, "codeql", F.col("doc").isNotNull(), F.greatest(n, F.lit(0)),
                   F.lit(NOT_ONE_OBJECT))


def grype_ledger(parsed: DataFrame) -> DataFrame:
    """Ledger rows for parsed dependency-match reports; n_rows = matches."""
    n = F.greatest(F.coalesce(F.size(F.col("doc.matches")), F.lit(0)), F.lit(0))
    return _ledger(parsed, "grype", F.col("doc").isNotNull(), n, F.lit(NOT_ONE_OBJECT))


def ledger_from_report_rows(rows: DataFrame, step: str) -> DataFrame:
    """Ledger rows of one report kind from rows made with ``keep_reports=True``.

    ``n_rows`` counts the report's findings; readability comes from the same
    parse, so the reports are not parsed again.
    """
    per_file = rows.groupBy("path").agg(
        F.max(READABLE).alias("ok"), F.count("finding_seq").alias("n"))
    return _ledger(per_file, step, F.col("ok"), F.col("n"), F.lit(NOT_ONE_OBJECT))


def syft_ledger(salvaged: DataFrame) -> DataFrame:
    """Ledger rows for salvaged bill-of-materials outputs; n_rows = artifacts.

    Empty output and unrecoverable output get different error messages.
    """
    docs = with_parsed_object(salvaged, "json", SBOM_DOCUMENT, "doc")
    n = F.greatest(F.coalesce(F.size(F.col("doc.artifacts")), F.lit(0)), F.lit(0))
    error = (F.when(F.col("status") == "empty", F.lit("tool output is empty"))
             .otherwise(F.lit("tool output holds no recoverable JSON document")))
    return _ledger(docs, "syft", F.col("status") == "ok", n, error)


def ingest_ledger(sarif_reports: DataFrame, grype_reports: DataFrame,
                  syft_outputs: DataFrame) -> DataFrame:
    """One row per report file of the three kinds: readable ('success') or not ('failed')."""
    return (
        sarif_ledger(parsed_sarif(sarif_reports))
        .unionByName(grype_ledger(parsed_grype(grype_reports)))
        .unionByName(syft_ledger(json_salvage(syft_outputs)))
    )
