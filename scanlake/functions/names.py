"""Repository names and report kinds derived from paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checkout_name(path: Column | str) -> Column:
    """Last segment of a checkout path after removing one trailing '/'.

    ``data/repos/a.b/`` gives ``a.b``; case and dots are kept as written.
    """
    stripped = F.regexp_replace(_col(path), "/$", "")
    return F.substring_index(stripped, "/", -1)


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a file path."""
    return F.substring_index(_col(path), "/", -1)


def report_repository(path: Column | str) -> Column:
    """Repository of a report file: its file name without the final extension.

    ``a.b.json`` gives ``a.b`` and ``.github.sarif`` gives ``.github``; a name
    whose only dot is its first character keeps that dot.
    """
    return F.regexp_replace(file_name(path), r"(?<=.)\.[^./]*$", "")


def report_kind(path: Column | str) -> Column:
    """Folder name just before the file name: codeql, vulnerabilities or sboms."""
    return F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1)


# Where each scan step leaves its output, relative to the results folder:
# (sub-folder, file extension) of the report named after the repository.
STEP_OUTPUTS = {
    "codeql_analyze": ("codeql", "sarif"),
    "syft": ("sboms", "json"),
    "grype": ("vulnerabilities", "json"),
}


def expected_output_path(step_name: Column | str, repository: Column | str,
                         results_root: str = "data/results") -> Column:
    """Expected report path of a repository's step, e.g. ``data/results/codeql/<name>.sarif``.

    Null for steps that leave no report (clone, database creation).
    """
    step, repo = _col(step_name), _col(repository)
    expr = None
    for name, (folder, ext) in STEP_OUTPUTS.items():
        path = F.concat(F.lit(f"{results_root}/{folder}/"), repo, F.lit(f".{ext}"))
        expr = F.when(step == name, path) if expr is None else expr.when(step == name, path)
    return expr
