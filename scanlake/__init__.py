"""scanlake: security-scan analytics on Spark.

The package turns the raw output of three kinds of scanners -- static-analysis
reports (SARIF), software bills of materials and dependency-match reports --
into one findings table with a ledger of what succeeded and failed, and
answers the questions a security team asks of that table.

Layout:

* ``functions``  -- column expressions (names, severities, versions, JSON checks)
* ``sources``    -- table readers and the dataset reader/writer
* ``operators``  -- DataFrame -> DataFrame jobs (parsing, reports, ledger, joins)
* ``plans``      -- whole jobs composed from the operators, and one function per
                    named query taking ``(spark, tables_dir)``
* ``streaming``  -- Structured Streaming versions of the ingest jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
