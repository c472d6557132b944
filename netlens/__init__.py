"""netlens: network traffic and address analytics on Spark DataFrames.

Subpackages
-----------
functions   column expressions (addresses, domains, time buckets)
operators   DataFrame -> DataFrame operators (rollups, prefixes, reconciliation, similarity)
sources     table, CSV and JDBC readers and writers
plans       multi-step maintenance jobs (incremental rollups, snapshot sync, SQL functions)
streaming   Structured Streaming rollups
jobs        ready-made jobs of (spark, tables_dir) over the standard tables
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
