"""Batch jobs that write tables.

Each job takes its input DataFrames, its target tables and a ``report_dir``. Rejected or quarantined records
are written to a subdirectory of ``report_dir``, with one ``run=...`` partition per run.
"""
