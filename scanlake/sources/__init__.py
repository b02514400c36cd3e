"""Readers and writers: project tables, report files and findings datasets."""
