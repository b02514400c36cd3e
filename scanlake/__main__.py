"""Run one named query over a tables folder and write its result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files scanlake.zip \\
        scanlake/__main__.py <query> <tables_dir> <out_dir> [--format parquet|json|csv]
    python -m scanlake <query> <tables_dir> <out_dir>      (local PySpark)

``<query>`` is any function of ``scanlake.plans.queries`` that takes
``(spark, tables_dir)``; ``--list`` prints them. The output folder must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from scanlake.plans import queries
from scanlake.session import build_session


def query_names() -> list[str]:
    """Names of the runnable queries."""
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "d"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scanlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    names = query_names()
    if args.list:
        print("\n".join(f"{n}: {(getattr(queries, n).__doc__ or '').strip()}" for n in names))
        return 0
    if not (args.query and args.tables_dir and args.out_dir):
        parser.error("query, tables_dir and out_dir are required")
    if args.query not in names:
        parser.error(f"unknown query {args.query!r}; --list shows the names")
    spark = build_session(app_name=f"scanlake-{args.query}")
    df = getattr(queries, args.query)(spark, args.tables_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
