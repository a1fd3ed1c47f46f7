"""Daily public-health count series on Spark.

The package turns raw delimited feeds of daily case, death and vaccine-dose
counts into typed, consolidated daily rows and derives monthly and yearly
rollups, running totals, correlation studies and data-quality audits from them.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, so Catalyst plans the work and it scales with the
cluster.

Sub-packages:

* ``functions`` - column expressions: date parsing, count validation, text rendering.
* ``sources`` - readers and writers: feed tables, CSV files, stored collections, snapshots.
* ``operators`` - cleaning, consolidation, rollups, the study and audits.
* ``plans`` - end-to-end jobs that read the feed tables from a folder.
* ``streaming`` - the same consolidation kept current by Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
