"""Explicit schemas: the narrow parts of the scanner reports we read, and the findings table.

Report schemas list only the fields the jobs use, so the JSON parser skips the
rest of each document.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype) -> StructField:
    return StructField(name, dtype, True)


STR = StringType()
LONG = LongType()

SARIF_RULE = _s(
    _f("id", STR),
    _f("defaultConfiguration", _s(_f("level", STR))),
    _f("properties", _s(_f("tags", ArrayType(STR)))),
)

SARIF_RESULT = _s(
    _f("ruleId", STR),
    _f("level", STR),
    _f("message", _s(_f("text", STR))),
    _f(
        "locations",
        ArrayType(
            _s(
                _f(
                    "physicalLocation",
                    _s(
                        _f("artifactLocation", _s(_f("uri", STR))),
                        _f("region", _s(_f("startLine", LONG))),
                    ),
                )
            )
        ),
    ),
)

SARIF_REPORT = _s(
    _f(
        "runs",
        ArrayType(
            _s(
                _f("tool", _s(_f("driver", _s(_f("rules", ArrayType(SARIF_RULE)))))),
                _f("results", ArrayType(SARIF_RESULT)),
            )
        ),
    )
)

GRYPE_MATCH = _s(
    _f(
        "vulnerability",
        _s(
            _f("id", STR),
            _f("severity", STR),
            _f("description", STR),
            _f("cweIds", ArrayType(STR)),
            _f("cwes", ArrayType(_s(_f("cwe", STR)))),
            _f("fix", _s(_f("versions", ArrayType(STR)))),
        ),
    ),
    _f(
        "artifact",
        _s(
            _f("name", STR),
            _f("version", STR),
            _f("type", STR),
            _f("purl", STR),
            _f("locations", ArrayType(_s(_f("path", STR)))),
        ),
    ),
)

GRYPE_REPORT = _s(_f("matches", ArrayType(GRYPE_MATCH)))

SBOM_ARTIFACT = _s(
    _f("id", STR),
    _f("name", STR),
    _f("version", STR),
    _f("type", STR),
    _f("purl", STR),
    _f("locations", ArrayType(_s(_f("path", STR)))),
)

SBOM_DOCUMENT = _s(_f("artifacts", ArrayType(SBOM_ARTIFACT)))

# The part of a bill of materials that names licenses.
LICENSED_SBOM = _s(_f("artifacts", ArrayType(_s(
    _f("name", STR), _f("version", STR), _f("type", STR),
    _f("licenses", ArrayType(_s(_f("value", STR), _f("spdxExpression", STR))))))))

# Columns of a findings dataset, in export order.
DATASET_FIELDS = [
    "vulnerability_id",
    "type",
    "source_tool",
    "repository",
    "location",
    "severity",
    "description",
    "cwe_id",
    "package_name",
    "installed_version",
    "fixed_version",
    "detected_at",
]

# The eleven fields that identify a finding regardless of when it was seen.
FINDING_IDENTITY = DATASET_FIELDS[:-1]

# Parsed findings: report path and sequence number, then the dataset fields.
PARSED_FINDINGS = _s(
    _f("path", STR),
    _f("finding_seq", LONG),
    *[_f(c, STR) for c in DATASET_FIELDS[:-1]],
    _f("detected_at", TimestampType()),
)

REPORT_TABLE = _s(_f("path", STR), _f("body", STR), _f("landed_at", TimestampType()))

STEP_FIELDS = ["repo_name", "step_name", "status", "output_path", "error_message"]
