"""Severity mapping, ranking, display labels and weakness-id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static-analysis result levels and the finding severity each maps to.
SARIF_LEVELS = {
    "error": "high",
    "warning": "medium",
    "note": "low",
    "recommendation": "low",
}

# Canonical severity order used for sorting: lower is more severe.
SEVERITY_RANKS = {"critical": 0, "high": 1, "medium": 2, "low": 3}
OTHER_RANK = 4

# Dashboard display labels (Spanish, as the dashboard shows them).
SEVERITY_LABELS = {"critical": "Crítica", "high": "Alta", "medium": "Media", "low": "Baja"}
TYPE_LABELS = {"dependency": "Dependencia", "code": "Código"}
# Labels of the notebook's high-priority risk levels.
RISK_LABELS = {"critical": "Críticas", "high": "Altas"}

# Labels for missing values and total rows in the notebook's crosstabs.
UNKNOWN_SEVERITY_LABEL = "Desconocida"
TOTAL_LABEL = "Total General"
MISSING_DETAIL = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(value: Column, mapping: dict, default: Column | None) -> Column:
    expr = None
    for key, out in mapping.items():
        expr = (F.when(value == F.lit(key), F.lit(out)) if expr is None
                else expr.when(value == F.lit(key), F.lit(out)))
    return expr.otherwise(default) if default is not None else expr


def sarif_severity(level: Column | str, fallback_level: Column | None = None) -> Column:
    """Severity of a static-analysis result from its level.

    The level is lower-cased; an absent level counts as ``warning`` (after
    ``fallback_level``, the rule's default level, when that is given).
    """
    lvl = _col(level)
    if fallback_level is not None:
        lvl = F.coalesce(lvl, fallback_level)
    lvl = F.lower(F.coalesce(lvl, F.lit("warning")))
    return _lookup(lvl, SARIF_LEVELS, F.lit("unknown"))


def grype_severity(severity: Column | str) -> Column:
    """Dependency-match severity: lower-cased, ``unknown`` when absent; no other mapping."""
    return F.coalesce(F.lower(_col(severity)), F.lit("unknown"))


def severity_rank(severity: Column | str) -> Column:
    """0 for exactly 'critical', 1 'high', 2 'medium', 3 'low', 4 for anything else."""
    return _lookup(_col(severity), SEVERITY_RANKS, F.lit(OTHER_RANK)).cast("bigint")


def severity_label(severity: Column | str) -> Column:
    """Dashboard label of a severity value; null for values without one."""
    return _lookup(_col(severity), SEVERITY_LABELS, None)


def type_label(finding_type: Column | str) -> Column:
    """Dashboard label of a finding type; other values are their own label."""
    t = _col(finding_type)
    return _lookup(t, TYPE_LABELS, t)


def risk_label(severity: Column | str) -> Column:
    """Risk-level label of a critical or high finding (case-insensitive); null otherwise."""
    return _lookup(F.lower(_col(severity)), RISK_LABELS, None)


def normalize_cwe(cwe: Column | str) -> Column:
    """Normalise a weakness id: 'CWE-cwe-020', 'CWE-020' and 'CWE-20' become 'CWE-20'.

    A leading 'CWE-' is removed, then a leading 'cwe-' in any case, then the
    leading zeros of the number; 'CWE-' is put back. Values whose remainder is
    not a number are returned unchanged.
    """
    c = _col(cwe)
    rest = F.regexp_replace(F.regexp_replace(c, r"^CWE-", ""), r"^(?i)cwe-", "")
    digits = F.regexp_replace(rest, r"^0+(?=[0-9])", "")
    return F.when(rest.rlike(r"^[0-9]+$"), F.concat(F.lit("CWE-"), digits)).otherwise(c)


def cwe_from_tags(tags: Column) -> Column:
    """First tag starting with 'external/cwe/' or 'CWE-', with 'external/cwe/' replaced by 'CWE-'.

    ``external/cwe/cwe-078`` becomes ``CWE-cwe-078``, as the findings dataset
    writes it; null when no tag qualifies.
    """
    hit = F.get(
        F.filter(tags, lambda t: t.startswith("external/cwe/") | t.startswith("CWE-")), 0
    )
    return F.regexp_replace(hit, r"^external/cwe/", "CWE-")
