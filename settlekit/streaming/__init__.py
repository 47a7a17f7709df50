"""Structured Streaming versions of the per-row checks.

Each job reads one table as a stream of newly landed Parquet files, joins
the reference tables as they stand (stream-static joins), and appends its
rows to a Parquet file sink.  The sink's commit log and the query's
checkpoint make the output exactly-once: a restarted query neither loses
nor repeats rows.
"""
