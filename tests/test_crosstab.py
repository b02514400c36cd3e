"""Crosstabs with more distinct values than Spark's pivot takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from scanlake.operators.findings_reports import severity_tool_crosstab


def test_more_than_ten_thousand_tools(spark):
    tools = 10_500
    findings = spark.range(tools).select(
        F.when(F.col("id") % 2 == 0, "high").otherwise("low").alias("severity"), F.concat(F.lit("tool"), "id").alias("source_tool")
    )
    cells = severity_tool_crosstab(findings)
    assert cells.count() == 3 * (tools + 1)
    assert {(r.severity, r.n) for r in cells.where("source_tool = 'tool7'").collect()} == {("high", 0), ("low", 1), ("Total General", 1)}
