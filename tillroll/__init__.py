"""tillroll: retail sales analytics on Spark.

Reads sales records from document dumps, delimited exports and Parquet,
normalises them to one typed schema, exports them incrementally in batch or
with Structured Streaming, and computes KPIs, statistics, calendar trends,
rankings and breakdowns as composable DataFrame and SQL operations.
"""

__version__ = "0.1.0"
