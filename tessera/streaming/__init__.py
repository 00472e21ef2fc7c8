"""Incremental versions of the ingest and counting jobs on Structured Streaming.

Every job reads a folder (or a single Parquet file) as a file stream, keeps
its progress and operator state in a checkpoint under a state folder, and
writes results per micro-batch into folders named by batch id with
overwrite semantics. A replayed batch therefore rewrites the same output,
so stops and restarts neither lose nor double-count rows.
"""
