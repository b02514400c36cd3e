"""Structured Streaming jobs: incremental ingest, live counts, hourly outcomes, dedup.

All jobs read Parquet files as they land (the file source remembers which
files it has processed in the checkpoint), run with ``trigger(availableNow)``
by default and can be stopped and restarted without loss or repeats.
"""
