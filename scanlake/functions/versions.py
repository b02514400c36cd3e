"""Dotted version numbers and comparator ranges such as ``>=2.0.0,<2.4.7 (python)``.

A version is evaluable when, after removing one leading 'v', it is
non-negative integers joined by '.'. Versions compare part by part as numbers,
the shorter padded with zeros, so ``v4`` equals ``4.0.0`` and ``4.10`` is
greater than ``4.9``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION = r"^[0-9]+(\.[0-9]+)*$"
# A comparator: operator, optional spaces, version.
_COMPARATOR = r"^\s*(<=|>=|<|>|=)\s*(\S+)\s*$"
# A trailing format note such as " (python)" or " (unknown)".
_SUFFIX = r"\s*\([^()]*\)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_version(version: Column | str) -> Column:
    """The version's parts as array<struct<size, digits>>, or null when it is not evaluable.

    Without leading zeros, numbers of any length compare by size, then as text.
    """
    v = F.regexp_replace(_col(version), r"^v", "")
    digits = F.transform(F.split(v, r"\."), lambda p: F.regexp_replace(p, r"^0+(?=.)", ""))
    parts = F.transform(digits, lambda p: F.struct(F.length(p).alias("size"), p.alias("digits")))
    return F.when(v.rlike(_VERSION), parts)


def version_order(version: Column | str) -> Column:
    """The version's parts without zeros at the end, null when it is not evaluable.

    These compare directly, and are equal for versions written differently such as 1.2 and 1.2.0.
    """
    return parse_version(F.regexp_replace(_col(version), r"(\.0+)+$", ""))


def parse_constraint(constraint: Column | str) -> Column:
    """array<struct<op, version>> of a comparator list; parts are ANDed.

    ``version`` is null for a comparator that cannot be evaluated (a malformed
    part or a version that is not dotted numbers).
    """
    body = F.regexp_replace(_col(constraint), _SUFFIX, "")
    parts = F.split(body, ",")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.regexp_extract(p, _COMPARATOR, 1).alias("op"),
            F.when(p.rlike(_COMPARATOR), parse_version(F.regexp_extract(p, _COMPARATOR, 2)))
            .alias("version"),
        ),
    )


def _pad(a: Column, b: Column) -> Column:
    zero = F.struct(F.lit(1).alias("size"), F.lit("0").alias("digits"))
    return F.concat(a, F.array_repeat(zero, F.greatest(F.size(b) - F.size(a), F.lit(0))))


def _holds(installed: Column, op: Column, bound: Column) -> Column:
    left, right = _pad(installed, bound), _pad(bound, installed)
    return (
        F.when(op == "<", left < right)
        .when(op == "<=", left <= right)
        .when(op == ">", left > right)
        .when(op == ">=", left >= right)
        .when(op == "=", left == right)
        .otherwise(F.lit(False))
    )


def range_status(installed: Column, comparators: Column) -> Column:
    """'affected', 'unevaluated' or null (not affected) for a parsed version and range.

    ``installed`` comes from :func:`parse_version` and ``comparators`` from
    :func:`parse_constraint`.
    """
    evaluable = installed.isNotNull() & F.forall(comparators, lambda c: c["version"].isNotNull())
    inside = F.forall(comparators, lambda c: _holds(installed, c["op"], c["version"]))
    return F.when(~evaluable, F.lit("unevaluated")).when(inside, F.lit("affected"))
