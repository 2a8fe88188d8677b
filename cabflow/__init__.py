"""cabflow: taxi-trip analytics on Apache Spark.

Batch ETL cleans and conforms the yellow and green trip feeds into one combined trip table,
reports count and sum trips by fleet, vendor, month, zone, payment method and rate code, and
Structured Streaming jobs keep bronze, silver and gold layers up to date with checkpointed,
rule-checked incremental loads.

Sub-packages:

- ``sources``: readers and writers for feeds, lookups, CSV folders and stored tables.
- ``functions``: column expressions (time parts, trip hours, cleaning predicates, casts).
- ``operators``: DataFrame transforms (conform, clean, join, report, views, FHV, quality).
- ``plans``: whole jobs that read tables from a folder and return a result DataFrame.
- ``streaming``: incremental ingestion and the bronze/silver/gold pipelines.
"""

__version__ = "0.1.0"
