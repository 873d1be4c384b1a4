"""Runnable jobs: each takes a session and a data folder holding the raw
tables (``sale_records``, ``export_lines``, ``doc_dumps``), runs one report
or job over the whole tables, stores what the job stores, and returns the
result as a DataFrame."""
