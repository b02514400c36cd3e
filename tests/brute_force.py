"""Plain-Python statements of the report parsers, used as test oracles.

Each function reads report rows (path, body) with ``json.loads`` and builds
the expected output rows directly, one report at a time.
"""

from __future__ import annotations

import json
import re

SARIF_LEVELS = {"error": "high", "warning": "medium", "note": "low", "recommendation": "low"}


def repository(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return re.sub(r"(?<=.)\.[^./]*$", "", name)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v)


def one_object(body):
    """The parsed object when ``body`` is exactly one JSON object, else None."""
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _d(v):
    return v if isinstance(v, dict) else {}


def _l(v):
    return v if isinstance(v, list) else []


def cwe_from_tags(tags):
    for t in _l(tags):
        if isinstance(t, str) and (t.startswith("external/cwe/") or t.startswith("CWE-")):
            return "CWE-" + t[len("external/cwe/"):] if t.startswith("external/cwe/") else t
    return None


def sarif_rows(path, body):
    doc = one_object(body)
    if doc is None:
        return []
    out = []
    for ri, run in enumerate(_l(doc.get("runs"))):
        run = _d(run)
        rules = [r for r in _l(_d(_d(run.get("tool")).get("driver")).get("rules"))
                 if isinstance(r, dict) and r.get("id") is not None]
        for xi, r in enumerate(_l(run.get("results"))):
            r = _d(r)
            rule_id = _text(r.get("ruleId"))
            match = [x for x in rules if _text(x.get("id")) == rule_id] if rule_id is not None else []
            cwe = cwe_from_tags(_d(match[-1].get("properties")).get("tags")) if match else None
            level = _text(r.get("level"))
            level = "warning" if level is None else level.lower()
            locs = _l(r.get("locations"))
            if not locs:
                location = "unknown"
            else:
                pl = _d(_d(locs[0]).get("physicalLocation"))
                uri = _text(_d(pl.get("artifactLocation")).get("uri")) or ""
                line = _d(pl.get("region")).get("startLine")
                location = f"{uri}:{line}" if line is not None and line != 0 else uri
            text = _text(_d(r.get("message")).get("text"))
            out.append((path, ri * (1 << 32) + xi, rule_id if rule_id is not None else "unknown",
                        "codeql", "codeql", repository(path), location,
                        SARIF_LEVELS.get(level, "unknown"), text if text is not None else "",
                        cwe, None, None, None))
    return out


def grype_rows(path, body):
    doc = one_object(body)
    if doc is None:
        return []
    out = []
    for i, m in enumerate(_l(doc.get("matches"))):
        m = _d(m)
        v, a = _d(m.get("vulnerability")), _d(m.get("artifact"))
        locs = _l(a.get("locations"))
        p = _text(_d(locs[0]).get("path")) if locs else None
        sev = _text(v.get("severity"))
        cwes = _l(v.get("cweIds"))
        fixes = _l(_d(v.get("fix")).get("versions"))
        vid, desc = _text(v.get("id")), _text(v.get("description"))
        name, ver = _text(a.get("name")), _text(a.get("version"))
        out.append((path, i, vid if vid is not None else "unknown", "dependency", "grype",
                    repository(path), p if p else "unknown",
                    sev.lower() if sev is not None else "unknown", desc if desc is not None else "",
                    _text(cwes[0]) if cwes else None, name if name is not None else "",
                    ver if ver is not None else "", _text(fixes[0]) if fixes else None))
    return out


def _valid(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _between(text, opener, closer):
    s, e = text.find(opener), text.rfind(closer)
    if s < 0 or e < 0 or e < s:
        return None
    return text[s:e + 1]


def salvage(body):
    """(status, json) of a bill-of-materials tool output."""
    cleaned = re.sub(r"\x1b\[[0-9;]*[A-Za-z]", "", body or "").replace("﻿", "").strip()
    if not cleaned:
        return "empty", None
    for cand in (cleaned, _between(cleaned, "{", "}"), _between(cleaned, "[", "]")):
        if cand is not None and _valid(cand):
            return "ok", cand
    return "unrecoverable", None


def sbom_rows(path, body):
    status, text = salvage(body)
    doc = one_object(text) if status == "ok" else None
    if doc is None:
        return []
    out = []
    for i, a in enumerate(_l(doc.get("artifacts")) if isinstance(doc.get("artifacts"), list) else []):
        a = _d(a)
        locs = _l(a.get("locations"))
        p = _text(_d(locs[0]).get("path")) if locs else None
        out.append((path, i, repository(path), _text(a.get("type")), _text(a.get("name")),
                    _text(a.get("version")), p if p else "unknown", _text(a.get("purl"))))
    return out


def parse_version(v):
    if v is None:
        return None
    v = v[1:] if v.startswith("v") else v
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)*", v):
        return None
    return [int(x) for x in v.split(".")]


def _cmp(a, b):
    n = max(len(a), len(b))
    a, b = a + [0] * (n - len(a)), b + [0] * (n - len(b))
    return (a > b) - (a < b)


def range_status(installed, constraint):
    body = re.sub(r"\s*\([^()]*\)\s*$", "", constraint)
    iv = parse_version(installed)
    parts = []
    for part in body.split(","):
        m = re.fullmatch(r"\s*(<=|>=|<|>|=)\s*(\S+)\s*", part)
        parts.append((m.group(1), parse_version(m.group(2))) if m else (None, None))
    if iv is None or any(v is None for _, v in parts):
        return "unevaluated"
    ok = {"<": lambda c: c < 0, "<=": lambda c: c <= 0, ">": lambda c: c > 0,
          ">=": lambda c: c >= 0, "=": lambda c: c == 0}
    return "affected" if all(ok[op](_cmp(iv, v)) for op, v in parts) else None


def normalize_cwe(c):
    if c is None:
        return None
    rest = c[4:] if c.startswith("CWE-") else c
    rest = rest[4:] if rest.lower().startswith("cwe-") else rest
    return "CWE-" + str(int(rest)) if re.fullmatch(r"[0-9]+", rest) else c


def corrected_sarif_rows(path, body):
    doc = one_object(body)
    if doc is None:
        return []
    out = []
    for row, (ri, xi, r, rules) in zip(sarif_rows(path, body), _results(doc)):
        rule_id = _text(r.get("ruleId"))
        match = [x for x in rules if _text(x.get("id")) == rule_id] if rule_id is not None else []
        level = _text(r.get("level"))
        if level is None and match:
            level = _text(_d(match[-1].get("defaultConfiguration")).get("level"))
        level = "warning" if level is None else level.lower()
        out.append(row[:7] + (SARIF_LEVELS.get(level, "unknown"), row[8], normalize_cwe(row[9])) + row[10:])
    return out


def _results(doc):
    for ri, run in enumerate(_l(doc.get("runs"))):
        run = _d(run)
        rules = [r for r in _l(_d(_d(run.get("tool")).get("driver")).get("rules"))
                 if isinstance(r, dict) and r.get("id") is not None]
        for xi, r in enumerate(_l(run.get("results"))):
            yield ri, xi, _d(r), rules


def corrected_grype_rows(path, body):
    doc = one_object(body)
    if doc is None:
        return []
    out = []
    for row, m in zip(grype_rows(path, body), _l(doc.get("matches"))):
        cwe = row[9]
        if cwe is None:
            cwes = _l(_d(_d(m).get("vulnerability")).get("cwes"))
            cwe = _text(_d(cwes[0]).get("cwe")) if cwes else None
        out.append(row[:9] + (normalize_cwe(cwe),) + row[10:])
    return out
